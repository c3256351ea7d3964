"""Streaming writes of staged files, order lines, orders and order changes to warehouse tables."""

from collections.abc import Mapping
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.changes import (
    DELETED,
    SEQUENCE_COLUMNS,
    normalize_change_feed,
    get_latest_changes,
    drop_superseded_changes,
)
from tillhouse.operators.joins import matching_rows
from tillhouse.plans import model
from tillhouse.schemas import names
from tillhouse.scratch import materialized_briefly
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.stage import Stage
from tillhouse.streaming.lookups import tables_for_batch
from tillhouse.streaming.sink import MicroBatch, start_table_sink
from tillhouse.warehouse.edits import insert
from tillhouse.warehouse.folders import partition_by_day
from tillhouse.warehouse.history import Content
from tillhouse.warehouse.loading import (
    OnError,
    begin_load_from_lines,
    filter_pending_lines,
)
from tillhouse.warehouse.merging import replace_keys
from tillhouse.warehouse.table import Table

ORDER_DAY = partition_by_day("order_ts")


def start_stage_load(
    table: Table, stage: Stage, every: str | None = None
) -> StreamingQuery:
    """Load files as they arrive, with the same validation, rejects and log as a batch load.

    Each stage folder has its own checkpoint. Files already loaded by a batch load or another
    stream are identified from the table's load log and skipped.
    """

    def write_batch(batch: MicroBatch) -> None:
        lines = filter_pending_lines(
            table, stage, stage.whole_records(batch.rows), batch.stream
        )
        begin_load_from_lines(table, stage, lines).finish(
            OnError.CONTINUE, batch.progress, batch.stream
        )

    folder_id = sha256(stage.files.url(stage.prefix).encode()).hexdigest()[:12]
    return start_table_sink(
        table, stage.stream_lines(), f"stage_load_{folder_id}", write_batch, every=every
    )


def start_line_enrichment(
    table: Table,
    lines: DataFrame,
    static_tables: Mapping[str, DataFrame],
    every: str | None = None,
) -> StreamingQuery:
    """Append incoming order lines, enriched from ``static_tables`` by the analytics order view."""

    def write_batch(batch: MicroBatch) -> None:
        with tables_for_batch(batch.rows, static_tables) as tables:
            enriched = model.run_query(table.spark, model.ANALYTICS_ORDER_LINES, tables)
            insert(table, enriched, batch.progress)

    return start_table_sink(table, lines, "line_enrichment", write_batch, every=every)


def start_loyalty_metrics(
    table: Table, orders: DataFrame, customers: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update loyalty metrics. State is one row per customer and never expires."""

    def write_batch(batch: MicroBatch) -> None:
        customer_ids = batch.rows.select("customer_id")
        tables = {
            "activity": batch.rows,
            "customer_loyalty": matching_rows(customers, customer_ids),
        }
        updated_metrics = model.run_query(
            table.spark, model.METRICS_FROM_ACTIVITY, tables
        )
        replace_keys(table, customer_ids, updated_metrics, batch.progress)

    activity = model.run_query(
        table.spark, model.CUSTOMER_ACTIVITY, {"order_header": orders}
    )
    return start_table_sink(
        table, activity, "loyalty_metrics", write_batch, stateful=True, every=every
    )


def start_daily_truck_sales(
    sales_table: Table, orders_table: Table, orders: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update order counts and sales per truck and day, ignoring exact duplicates.

    Duplicates can arrive arbitrarily late, so a watermark cannot bound the deduplication state.
    Instead, orders are persisted in ``orders_table``, which must be partitioned by ``ORDER_DAY``,
    and each batch recomputes only the affected (truck, day) groups from those days' partitions.
    """
    if orders_table.definition.slice_by != ORDER_DAY:
        raise ValueError("the received orders have to be stored by day")

    def write_batch(batch: MicroBatch) -> None:
        if not batch.is_in(orders_table):
            num_partitions = get_shuffle_partitions(sales_table.spark)
            partitioned_orders = batch.rows.repartitionByRange(
                num_partitions, "order_ts", "order_id"
            )
            insert(orders_table, partitioned_orders, batch.progress)
        truck_days = _with_date(batch.rows).selectExpr(
            *model.TRUCK_DAY_KEY, f"{ORDER_DAY} AS day"
        )
        with materialized_briefly(
            truck_days.distinct(), "truck-days"
        ) as affected_groups:
            days = {
                str(row.day)
                for row in affected_groups.select("day").distinct().collect()
            }
            parts = (
                part
                for part in orders_table.history.parts(Content.ROWS)
                if part.slice in days
            )
            keys = affected_groups.drop("day")
            replace_keys(
                sales_table,
                keys,
                _recompute_daily_sales(orders_table.read_parts(parts), keys),
                batch.progress,
            )

    valid_orders = orders.filter(
        F.col("truck_id").isNotNull() & F.col("order_ts").isNotNull()
    )
    return start_table_sink(
        sales_table, valid_orders, "daily_truck_sales", write_batch, every=every
    )


def start_change_feed(
    table: Table, sequence_table: Table, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Apply a possibly out-of-order CDC feed, keeping the latest change by commit time and ID.

    ``sequence_table`` holds one row per key with the sequence of its latest change, including
    deletes. Each batch drops changes older than that sequence.
    """
    key_columns = list(table.definition.key)

    def write_batch(batch: MicroBatch) -> None:
        changes = get_latest_changes(
            normalize_change_feed(batch.rows, names(table.fields)), key_columns
        )
        with materialized_briefly(
            drop_superseded_changes(changes, sequence_table.read(), key_columns), "new"
        ) as latest_changes:
            keys = latest_changes.select(key_columns)
            if not batch.is_in(sequence_table):
                replace_keys(
                    sequence_table,
                    keys,
                    latest_changes.select(*key_columns, *SEQUENCE_COLUMNS),
                    batch.progress,
                )
            upserts = latest_changes.filter(~F.col(DELETED)).select(names(table.fields))
            replace_keys(table, keys, upserts, batch.progress, "merge")

    return start_table_sink(table, feed, "change_feed", write_batch, every=every)


def _recompute_daily_sales(orders: DataFrame, truck_days: DataFrame) -> DataFrame:
    """Return deduplicated order counts and total sales for the given (truck, day) keys."""
    return (
        matching_rows(_with_date(orders), truck_days)
        .distinct()
        .groupBy(*model.TRUCK_DAY_KEY)
        .agg(
            F.count("*").alias("order_count"), F.sum("order_total").alias("total_sales")
        )
    )


def _with_date(orders: DataFrame) -> DataFrame:
    return orders.withColumn("date", F.col("order_ts").cast("date"))
