"""Copy source tables into a warehouse's raw layer, and read raw tables back as a source."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession

from tillhouse.errors import SourceConflictError
from tillhouse.operators.changes import fingerprint
from tillhouse.plans.model import DATABASE, raw_table_name
from tillhouse.schemas import RAW_TABLES, Field
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import Source, read_table
from tillhouse.warehouse import edits, folders
from tillhouse.warehouse.catalog import Kind
from tillhouse.warehouse.core import Warehouse
from tillhouse.warehouse.table import Table

log = logging.getLogger(__name__)

# Orders are keyed by ID for corrections and partitioned by month for retention purges.
CHANGE_KEYS = {"order_header": ("order_id",)}
PARTITION_SPECS = {"order_header": folders.partition_by_month("order_ts")}

_SOURCE_FINGERPRINT_KEY = "copy_of_source"


def get_or_create_raw_table(
    warehouse: Warehouse,
    table: str,
    database: str = DATABASE,
    extra: Sequence[Field] = (),
) -> Table:
    """Return a raw table for loading, creating it with its declared schema if needed.

    The ``extra`` columns are added only on creation. An existing table is returned unchanged.
    """
    return warehouse.ensure_table(
        raw_table_name(table, database),
        (*RAW_TABLES[table], *extra),
        key=CHANGE_KEYS.get(table, ()),
        slice_by=PARTITION_SPECS.get(table),
    )


def prepare_warehouse(
    spark: SparkSession,
    source: Source,
    tables: Iterable[str],
    warehouse: Warehouse | None = None,
    *,
    by_month: bool = False,
) -> Warehouse:
    """Sync the given source tables into ``warehouse``, or a scratch warehouse, and return it.

    Each copy records a fingerprint of its source. If the source has since changed, the diff is
    applied, or ``SourceConflictError`` is raised if the copy has also changed. A table populated
    some other way, such as by loads, is used as is, with a warning.

    Partitioning orders with ``by_month`` requires a sort but speeds up purges.
    """
    target = warehouse or Warehouse.scratch(spark)

    def sync_table(table: str) -> None:
        qualified_name = raw_table_name(table)
        source_df = read_table(spark, source, table)
        if target.catalog.exists(qualified_name):
            return _sync_with_source(
                target.table(qualified_name), qualified_name, source_df
            )
        observation = Observation()
        raw_table = target.create_table_as(
            qualified_name,
            source_df.observe(observation, fingerprint(source_df)),
            key=CHANGE_KEYS.get(table, ()),
            slice_by=PARTITION_SPECS.get(table) if by_month else None,
        )
        raw_table.record(
            "copy",
            progress={
                _SOURCE_FINGERPRINT_KEY: [
                    observation.get["fingerprint"],
                    raw_table.version,
                ]
            },
        )

    run_concurrently(spark, sync_table, tables)
    return target


def read_raw_tables(
    warehouse: Warehouse, database: str = DATABASE
) -> dict[str, DataFrame]:
    """Read a database's current raw tables into a mapping that any job can use as its source."""
    warehouse.catalog.entry(database, Kind.NAMESPACE)
    stored_tables = warehouse.tables(database)
    qualified_names = {
        table: raw_table_name(table, database.lower()) for table in RAW_TABLES
    }
    return {
        table: stored_tables[name].read()
        for table, name in qualified_names.items()
        if name in stored_tables
    }


def _sync_with_source(table: Table, name: str, source_df: DataFrame) -> None:
    if source_df.sameSemantics(table.read()):
        return
    if _SOURCE_FINGERPRINT_KEY not in table.history.progress:
        log.warning("%s is no copy of the source's table, and is used as it is", name)
        return
    synced_fingerprint, synced_version = table.history.progress[_SOURCE_FINGERPRINT_KEY]
    (source_fingerprint,) = source_df.agg(fingerprint(source_df)).first()
    if source_fingerprint == synced_fingerprint:
        return
    if synced_version != table.version:
        raise SourceConflictError(
            f"both {name} and its source have changed since it was copied; drop it to start over"
        )
    edits.synchronize(
        table,
        source_df,
        {_SOURCE_FINGERPRINT_KEY: [source_fingerprint, synced_version + 1]},
    )
