"""Materialized views and joins, updated by an explicit refresh.

A derived table records its source versions in the same commit that changes its rows. This lets a
refresh resume from the last processed versions and makes it idempotent.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from tillhouse.operators.joins import union_all
from tillhouse.schemas import fields_from_dataframe
from tillhouse.warehouse.catalog import Entry, Kind
from tillhouse.warehouse.core import Warehouse
from tillhouse.warehouse.edits import insert, overwrite
from tillhouse.warehouse.folders import new_id
from tillhouse.warehouse.history import Content, Definition, Lifetime
from tillhouse.warehouse.merging import changed_values, differing_rows
from tillhouse.warehouse.table import Table

SOURCE_VERSIONS = "source_versions"


class PendingChanges:
    """Source changes not yet applied to a derived table. Falsy if there are none.

    Source versions are pinned at construction, so commits during a refresh wait for the next one.
    """

    def __init__(self, target: Table, sources: Iterable[Table]):
        self._since = target.history.progress.get(SOURCE_VERSIONS, {})
        self._until = {source: source.version for source in sources}
        self.changed = {
            s for s, version in self._until.items() if self._since.get(s.id) != version
        }

    def __bool__(self) -> bool:
        return bool(self.changed)

    @property
    def progress(self) -> dict[str, dict[str, int]]:
        """The source versions to record in the commit that applies these changes."""
        return {
            SOURCE_VERSIONS: {
                source.id: version for source, version in self._until.items()
            }
        }

    def is_confined_to(self, *sources: Table) -> bool:
        """Check that each changed table is in ``sources`` and retains its last processed version."""
        retained_sources = (
            s for s in sources if s.history.retains(self._since.get(s.id, -1))
        )
        return self.changed <= set(retained_sources)

    def is_growth_of(self, source: Table) -> bool:
        before, after = (
            source.history.parts(Content.ROWS, version=v) for v in self._span(source)
        )
        return set(before) <= set(after)

    def rows_before(self, source: Table) -> DataFrame:
        return source.read(self._since[source.id])

    def rows(self, source: Table) -> DataFrame:
        return source.read(self._until[source])

    def differing_rows(self, source: Table) -> tuple[DataFrame, DataFrame]:
        return differing_rows(source, *self._span(source))

    def changed_values(self, column: str) -> DataFrame:
        """Return a column's distinct values across the changed rows of all changed sources."""
        return union_all(
            changed_values(s, *self._span(s), column) for s in self.changed
        ).distinct()

    def _span(self, source: Table) -> tuple[int, int]:
        return self._since[source.id], self._until[source]


def create_materialized_view(
    warehouse: Warehouse,
    name: str,
    query: str,
    comment: str = "",
    replace: bool = False,
) -> Table:
    """Store a query's result and SQL text. The view can be read and dropped like a table."""
    name = warehouse.free_name(name, Lifetime.PERMANENT, replace)
    table = warehouse.table_by_id(new_id())
    progress = PendingChanges(table, _get_source_tables(warehouse, query)).progress
    df = warehouse.sql(query)
    definition = Definition(fields_from_dataframe(df))
    table.start(
        definition, "create", table.write_rows(df, definition), progress=progress
    )
    warehouse.register(
        name, {name: Entry(Kind.MATERIALIZED_VIEW, table.id, query, comment)}, replace
    )
    return table


def refresh(warehouse: Warehouse, name: str) -> bool:
    """Recompute a materialized view if any source table changed. Return True if refreshed."""
    query = warehouse.catalog.entry(name, Kind.MATERIALIZED_VIEW).query
    table = warehouse.table(name)
    if pending := PendingChanges(table, _get_source_tables(warehouse, query)):
        overwrite(table, warehouse.sql(query), pending.progress)
    return bool(pending)


def refresh_join(
    target: Table,
    left: Table,
    right: Table,
    join: Callable[[DataFrame, DataFrame], DataFrame],
) -> bool:
    """Refresh a materialized inner ``join`` of two tables. Return True if it was stale.

    If both sources have only appends, each side's new rows are joined to the other and appended.
    Rows match regardless of which side arrives first, and no pair is produced twice.
    """
    pending = PendingChanges(target, [left, right])
    if not pending:
        return False
    if pending.is_confined_to(left, right) and all(
        map(pending.is_growth_of, (left, right))
    ):
        (_, new_left_df), (_, new_right_df) = map(pending.differing_rows, (left, right))
        new_left_joined_df = join(new_left_df, pending.rows(right))
        old_left_joined_df = join(pending.rows_before(left), new_right_df)
        insert(target, new_left_joined_df.union(old_left_joined_df), pending.progress)
    else:
        overwrite(
            target, join(pending.rows(left), pending.rows(right)), pending.progress
        )
    return True


def _get_source_tables(warehouse: Warehouse, query: str) -> list[Table]:
    source_names = warehouse.lineage(query)
    return [table for name, table in warehouse.tables().items() if name in source_names]
