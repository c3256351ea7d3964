"""Time travel jobs that modify tables, then read, restore, diff and expire earlier versions.

``order_changes`` is the change feed for the order table. Rows with the same ``committed_at`` form
one commit and produce one table version. A 'DELETE' removes all rows for its order; any other
change is an upsert that leaves the order with a single row.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import HistoryUnavailableError
from tillhouse.functions.times import from_epoch_micros
from tillhouse.operators.changes import normalize_change_feed, row_lifetimes
from tillhouse.operators.joins import matching_rows, union_all
from tillhouse.plans.model import raw_table_name
from tillhouse.plans.raw_layer import prepare_warehouse
from tillhouse.registry import job
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import Source, create_literal_df, read_table
from tillhouse.warehouse import edits, merging, retention, storage
from tillhouse.warehouse.cloning import clone_table
from tillhouse.warehouse.core import Warehouse
from tillhouse.warehouse.table import Table

ORDER_TABLE = raw_table_name("order_header")
YEARS_BACK = 1000

EXPIRY_REPORT_SCHEMA = (
    "retention_days int, version bigint, replaced_at timestamp_ntz, "
    "retained boolean, row_count bigint"
)


def replay_order_changes(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> Warehouse:
    """Apply ``order_changes`` to the order table, one version per commit; return the warehouse."""
    warehouse = prepare_warehouse(spark, source, ["order_header"], warehouse)
    merging.apply_feed(
        warehouse.table(ORDER_TABLE), read_table(spark, source, "order_changes")
    )
    return warehouse


@job
def order_changes_merge(
    spark: SparkSession, source: Source, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the order table and return its rows.

    Commits are atomic and recorded in the table, so a rerun resumes from the first unapplied one.
    Late-arriving changes that cannot be applied in order raise an error.
    """
    return replay_order_changes(spark, source, warehouse).read(ORDER_TABLE)


@job
def order_table_compaction(
    spark: SparkSession, source: Source, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply the order changes, compact the resulting small files and return the table's rows.

    Every commit adds files, and each file adds read overhead. Compaction does not create a
    version: the rows are unchanged, and earlier versions remain readable.
    """
    orders = replay_order_changes(spark, source, warehouse).table(ORDER_TABLE)
    storage.compact(orders)
    return orders.read()


@job
def orders_as_of_timestamp(
    spark: SparkSession,
    source: Source,
    *,
    moment: datetime = datetime(2026, 3, 2, 2),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Read the order table as of ``moment``, to reproduce a past report.

    The snapshot includes exactly the commits at or before that time, regardless of ``order_ts``.
    """
    orders = replay_order_changes(spark, source, warehouse).table(ORDER_TABLE)
    return orders.read(orders.version_as_of(moment))


@job
def orders_before_statement(
    spark: SparkSession,
    source: Source,
    *,
    statement_id: str = "stmt-5",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Clone the order table as of just before a faulty statement into a recovery table.

    The order table stays at its latest version. An unknown statement id raises an error.
    """
    warehouse = replay_order_changes(spark, source, warehouse)
    version = warehouse.table(ORDER_TABLE).version_before(statement_id)
    target = f"{ORDER_TABLE}_recovered"
    return clone_table(
        warehouse, ORDER_TABLE, target, version=version, replace=True
    ).read()


@job
def clone_at_offset(
    spark: SparkSession,
    source: Source,
    *,
    offset_seconds: float = -6,
    now: datetime | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Clone the order table as of a time offset, to recover from a recent mistake.

    The offset is relative to ``now``, which defaults to the table's last commit time.
    """
    warehouse = replay_order_changes(spark, source, warehouse)
    orders = warehouse.table(ORDER_TABLE)
    now = now or merging.get_last_commit_time(orders) or warehouse.clock()
    version = orders.version_as_of(now + timedelta(seconds=offset_seconds))
    return clone_table(
        warehouse, ORDER_TABLE, f"{ORDER_TABLE}_earlier", version=version, replace=True
    ).read()


@job
def order_version_diff(
    spark: SparkSession,
    source: Source,
    *,
    moment: datetime = datetime(2026, 2, 2, 2),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return the orders inserted, updated or deleted since ``moment``, with their totals.

    Use this to explain why a report's figures have changed. The two snapshots are compared on
    all columns, so orders with no net change are omitted.
    """
    orders = replay_order_changes(spark, source, warehouse).table(ORDER_TABLE)
    versions = orders.version_as_of(moment), orders.version
    return merging.diff_versions(orders, *versions, "order_id", "order_total")


@job
def undo_statement(
    spark: SparkSession,
    source: Source,
    *,
    statement_id: str = "stmt-3",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Revert one statement in the live order table, preserving all later changes.

    Orders since modified by another statement are marked 'superseded' and left unchanged. The other
    affected orders are 'restored' to the rows they would have without the statement. The revert is
    a new commit, and repeating it changes no rows. Returns one row per affected order with its row
    counts and totals before and after the revert.
    """
    orders = replay_order_changes(spark, source, warehouse).table(ORDER_TABLE)
    orders_before = orders.read()
    outcomes = merging.undo(
        orders, read_table(spark, source, "order_changes"), statement_id
    )
    report = outcomes
    for suffix, snapshot in (("before", orders_before), ("after", orders.read())):
        aggregates = F.count("*").alias(f"rows_{suffix}"), F.sum("order_total").alias(
            f"total_{suffix}"
        )
        affected_orders = matching_rows(snapshot, outcomes.select("order_id"))
        report = report.join(
            affected_orders.groupBy("order_id").agg(*aggregates), "order_id", "left"
        )
    count_columns = ["rows_before", "rows_after"]
    return report.fillna(0, count_columns).select(
        "order_id", "outcome", *count_columns, "total_before", "total_after"
    )


@job
def order_row_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the SCD Type 2 history of orders, with ``[valid_from, valid_to)`` intervals.

    Filtering the result gives a point-in-time snapshot, even after the table's history has expired.
    A null ``valid_from`` marks an initial row, and a null ``valid_to`` marks a current row.
    """
    orders = read_table(spark, source, "order_header")
    changes = normalize_change_feed(
        read_table(spark, source, "order_changes"), orders.columns
    )
    return row_lifetimes(orders, changes, ["order_id"]).select(
        *orders.columns,
        from_epoch_micros(F.col("written_in")).alias("valid_from"),
        from_epoch_micros(F.col("ended_in")).alias("valid_to"),
    )


@job
def order_commit_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Report rows added, rows removed and net sales change per commit, to find a restore point."""
    events = order_row_history(spark, source).selectExpr(
        "stack(2, valid_from, 1, valid_to, -1) AS (committed_at, sign)", "order_total"
    )
    return (
        events.filter(F.col("committed_at").isNotNull())
        .groupBy("committed_at")
        .agg(
            F.count_if(F.col("sign") > 0).alias("rows_added"),
            F.count_if(F.col("sign") < 0).alias("rows_removed"),
            F.zeroifnull(F.sum(F.col("sign") * F.col("order_total"))).alias(
                "sales_change"
            ),
        )
        .orderBy("committed_at")
    )


@job
def expire_snapshots(
    spark: SparkSession,
    source: Source,
    *,
    now: datetime = datetime(2026, 6, 1),
    retentions: Sequence[int] = (90, 0),
) -> DataFrame:
    """Apply each retention period in turn to a scratch order table and report retained versions.

    This previews a retention period before it is set on the real table. A version expires if it was
    replaced before ``now`` minus the retention period, and files that only it used are deleted.
    Each retained version's rows are counted from storage to verify that it is still readable.
    """
    warehouse = replay_order_changes(spark, source)
    orders = warehouse.table(ORDER_TABLE)
    version_numbers = range(orders.version + 1)
    _, *later_versions = sorted(orders.versions().collect())
    replacement_times = [*(version.committed_at for version in later_versions), None]

    def count_if_retained(version_number: int) -> int | None:
        try:
            return orders.read(version_number).count()
        except HistoryUnavailableError:
            return None

    report = []
    for days in retentions:
        retention.set_retention(orders, days)
        retention.expire_history(orders, now)
        storage.remove_unreferenced_run_files(warehouse)
        row_counts = run_concurrently(spark, count_if_retained, version_numbers)
        report += [
            (days, version_number, replaced_at, row_count is not None, row_count)
            for version_number, replaced_at, row_count in zip(
                version_numbers, replacement_times, row_counts
            )
        ]
    return create_literal_df(spark, report, EXPIRY_REPORT_SCHEMA)


@job
def truck_time_travel(
    spark: SparkSession,
    source: Source,
    *,
    today: date | None = date(2026, 4, 1),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Overwrite model years in a clone of the truck table, then read the originals by time travel.

    A read before the update records a statement id and a timestamp, either of which identifies the
    original version. Each truck appears once per ``read_mode``: 'current', 'at_timestamp' and
    'before_statement'. ``today`` has a fixed default for reproducibility; pass ``None`` to use the
    current date.
    """
    warehouse = prepare_warehouse(spark, source, ["truck"], warehouse)
    trucks = clone_table(
        warehouse, raw_table_name("truck"), raw_table_name("truck_dev"), replace=True
    )
    _, read_statement = trucks.recorded_read()
    backdate_model_years(trucks, today)
    snapshots = {
        "current": trucks.read(),
        "at_timestamp": trucks.read(trucks.version_at(read_statement.at)),
        "before_statement": trucks.read(
            trucks.version_before(read_statement.statement_id)
        ),
    }
    return union_all(
        snapshot.select(F.lit(mode).alias("read_mode"), "truck_id", "year")
        for mode, snapshot in snapshots.items()
    )


def backdate_model_years(trucks: Table, today: date | None = None) -> int:
    """Set every model year to ``YEARS_BACK`` years before ``today`` (default: the current date)."""
    year = F.year(F.lit(today) if today else F.current_date()) - YEARS_BACK
    return edits.update(trucks, {"year": year})
