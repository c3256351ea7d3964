"""Entry point for accessing warehouse tables and views."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from types import SimpleNamespace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import ObjectAlreadyExistsError
from tillhouse.functions.sql_text import find_placeholders
from tillhouse.functions.times import utc_now
from tillhouse.operators.conforming import conform_to_schema
from tillhouse.schemas import Field, fields_from_dataframe, names
from tillhouse.scratch import create_scratch_folder
from tillhouse.sources.files import FileStore
from tillhouse.warehouse.catalog import (
    OBJECT_DEPTH,
    READABLE_KINDS,
    STORED_KINDS,
    Catalog,
    Entry,
    Kind,
    checked_name,
    is_within,
)
from tillhouse.warehouse.folders import PARTITION_COLUMN, DataFolders, new_id
from tillhouse.warehouse.history import Definition, Lifetime
from tillhouse.warehouse.table import Table


class Warehouse:
    """A session for accessing the databases stored under ``root``.

    Everything except temporary tables is persisted, so another ``Warehouse`` on the same root, in
    any process, can resume from the same state. Names are case-insensitive.
    """

    def __init__(
        self, spark: SparkSession, root: str, clock: Callable[[], datetime] = utc_now
    ):
        self.spark = spark
        self.clock = clock
        self.files = FileStore(spark, root)
        self.folders = DataFolders(spark, self.files)
        self.catalog = Catalog(self.files, clock)
        self._tables: dict[str, Table] = {}

    def __enter__(self) -> Warehouse:
        return self

    def __exit__(self, *_: object) -> None:
        self.close()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch storage, kept until the application ends."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def reopen(self) -> Warehouse:
        """Open a new session on the same storage, with only the persisted state."""
        return Warehouse(self.spark, self.files.root, self.clock)

    def close(self) -> None:
        """Close the session and drop its temporary tables."""
        self._drop_temporary("")

    def create_namespace(self, name: str, replace: bool = False) -> None:
        """Create an empty database or schema. Creating an object also creates its parents."""
        name = checked_name(name, 1, 2)
        self.register(name, {name: Entry()}, replace)

    def create_table(
        self,
        name: str,
        fields: Sequence[Field],
        rows: DataFrame | None = None,
        *,
        key: Sequence[str] = (),
        slice_by: str | None = None,
        lifetime: Lifetime = Lifetime.PERMANENT,
        retention_days: int | None = None,
        replace: bool = False,
    ) -> Table:
        """Create a table with the given schema, optionally loading ``rows`` by column position."""
        name = self.free_name(name, lifetime, replace)
        if PARTITION_COLUMN in map(str.lower, names(fields)):
            raise ValueError(f"the column name {PARTITION_COLUMN} is reserved")
        retention = (
            lifetime.default_retention_days
            if retention_days is None
            else retention_days
        )
        definition = Definition(
            tuple(fields), tuple(key), slice_by, lifetime, retention
        )
        table = self.table_by_id(new_id())
        parts = (
            []
            if rows is None
            else table.write_rows(conform_to_schema(rows, fields), definition)
        )
        table.start(definition, "create", parts)
        self.register(name, {name: Entry(Kind.TABLE, table.id)}, replace, lifetime)
        return table

    def ensure_table(self, name: str, fields: Sequence[Field], **options: Any) -> Table:
        """Return the named table, creating it if missing. Options are passed to ``create_table``."""
        if self.catalog.exists(name):
            return self.table(name)
        return self.create_table(name, fields, **options)

    def create_table_as(
        self,
        name: str,
        rows: DataFrame,
        columns: Sequence[str] | None = None,
        **options: Any,
    ) -> Table:
        """Create a table from a query result (CTAS), optionally renaming its columns."""
        df = rows.toDF(*columns) if columns else rows
        return self.create_table(name, fields_from_dataframe(df), df, **options)

    def create_view(
        self, name: str, query: str, comment: str = "", replace: bool = False
    ) -> None:
        """Create a view, re-evaluated on every read. ``query`` uses the same syntax as ``sql``."""
        name = checked_name(name, OBJECT_DEPTH)
        if name in self.lineage(query):
            raise ValueError(f"{name} would be defined in terms of itself")
        self.register(
            name, {name: Entry(Kind.VIEW, query=query, comment=comment)}, replace
        )

    def drop(self, name: str) -> None:
        """Drop an object, schema or database, with cascade. Data is retained until it expires."""
        name = checked_name(name)
        if name not in self.catalog.temporary:
            self.catalog.drop(name)
        self._drop_temporary(name)

    def restore(self, name: str) -> None:
        """Undo the most recent drop of ``name``. Fails if the name is in use."""
        self.catalog.restore(checked_name(name))

    def table(self, name: str) -> Table:
        """Return a handle to a table or materialized view, for writes or time travel."""
        return self.table_by_id(self.catalog.entry(name, *STORED_KINDS).table_id)

    def tables(self, namespace: str = "") -> dict[str, Table]:
        """Return the tables in ``namespace`` (all by default), keyed by fully qualified name."""
        entries = self.catalog.entries(namespace).items()
        return {
            name: self.table_by_id(entry.table_id)
            for name, entry in entries
            if entry.table_id
        }

    def read(self, name: str) -> DataFrame:
        """Return the current rows of a table or view."""
        entry = self.catalog.entry(name, *READABLE_KINDS)
        return (
            self.table_by_id(entry.table_id).read()
            if entry.table_id
            else self.sql(entry.query)
        )

    def sql(self, query: str, args: Mapping[str, Any] | None = None) -> DataFrame:
        """Run Spark SQL, resolving each ``{database.schema.object}`` to a table or view.

        This uses the placeholder syntax of ``SparkSession.sql``, so literal braces must be doubled.
        """
        # Spark only unescapes doubled braces if it is given at least one format argument.
        databases = SimpleNamespace(_=None)
        for name in find_placeholders(query):
            *parents, object_name = name.split(".")
            namespace = databases
            for parent in parents:
                namespace = vars(namespace).setdefault(parent, SimpleNamespace())
            # Add a projection: Spark allows INSERT into a bare scan, which would alter a shared folder.
            setattr(namespace, object_name, self.read(name).select("*"))
        return self.spark.sql(query, dict(args or {}), **vars(databases))

    def lineage(self, query: str) -> set[str]:
        """Return the names of all tables and views a query reads, directly or transitively."""
        sources = {
            name.lower(): self.catalog.entry(name) for name in find_placeholders(query)
        }
        view_queries = (
            entry.query for entry in sources.values() if entry.kind == Kind.VIEW
        )
        return set(sources).union(*map(self.lineage, view_queries))

    def table_by_id(self, table_id: str) -> Table:
        """Return a table by ID, even if unregistered. IDs are stable across drops and restores."""
        return self._tables.setdefault(
            table_id, Table(table_id, self.folders, self.clock)
        )

    def free_name(self, name: str, lifetime: Lifetime, replace: bool) -> str:
        """Check that a new table's name is valid and available before writing any data."""
        name = checked_name(name, OBJECT_DEPTH)
        is_temporary = lifetime is Lifetime.TEMPORARY
        existing_entries = (
            self.catalog.temporary
            if is_temporary
            else self.catalog.entries(name, False)
        )
        if name in existing_entries and not replace:
            raise ObjectAlreadyExistsError(f"{name} already exists")
        return name

    def register(
        self,
        name: str,
        entries: Mapping[str, Entry],
        replace: bool,
        lifetime: Lifetime = Lifetime.PERMANENT,
    ) -> None:
        """Register fully written objects in the catalog, making them visible to readers."""
        if lifetime is Lifetime.TEMPORARY:
            self._drop_temporary(name)
            self.catalog.temporary.update(entries)
        else:
            self.catalog.create(name, entries, replace)

    def _drop_temporary(self, namespace: str) -> None:
        for name in [
            name for name in self.catalog.temporary if is_within(name, namespace)
        ]:
            table = self.table_by_id(self.catalog.temporary.pop(name).table_id)
            table.record("expire", oldest_version=table.version + 1)
