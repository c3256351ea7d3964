"""Streaming jobs that process all available input and return the target table's contents.

When rerun on the same ``warehouse``, each job resumes from its checkpoint and processes only new
files. Results are independent of arrival order, batch boundaries and restarts.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.sql_text import find_placeholders
from tillhouse.operators.changes import SEQUENCE_COLUMNS
from tillhouse.plans import model
from tillhouse.plans.incremental import get_or_create_metrics_table
from tillhouse.plans.raw_layer import get_or_create_raw_table, prepare_warehouse
from tillhouse.plans.staging import prepare_stage_upload
from tillhouse.registry import job
from tillhouse.schemas import FILE_PATH, Field, fields_from_dataframe
from tillhouse.sources.tables import Source, read_table, read_tables, stream_table
from tillhouse.streaming import feeds
from tillhouse.warehouse.core import Warehouse

RECEIVED_CHANGE_FIELDS = tuple(
    Field(name, "bigint") for name in ("order_id", *SEQUENCE_COLUMNS)
)


@job
def stream_stage_load(
    spark: SparkSession,
    source: Source,
    *,
    delivery_times: Sequence[datetime] = (datetime(2026, 1, 12), datetime(2026, 1, 26)),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load each staged order header file exactly once as it arrives, including late files.

    Archived files are staged in batches with ``delivery_times`` as cutoffs, and the stream is
    restarted between batches. Bad records are quarantined, and each row includes its source file.
    """
    folder = model.MAIN_FOLDERS["order_header"]
    upload = prepare_stage_upload(spark, source, [folder])
    warehouse = warehouse or Warehouse.scratch(spark)
    orders = get_or_create_raw_table(warehouse, "order_header", extra=(FILE_PATH,))
    for cutoff in (*delivery_times, None):
        feeds.start_stage_load(
            orders, upload.deliver(cutoff).under(folder)
        ).awaitTermination()
    return orders.read()


@job
def stream_order_lines(
    spark: SparkSession, source: Source, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Enrich incoming order lines into a materialized copy of the analytics order view.

    Reading the copy avoids the seven-table join. Lines are joined to a snapshot of the other
    tables taken at job start. Late and duplicate lines are retained.
    """
    tables = read_tables(spark, source, find_placeholders(model.ANALYTICS_ORDER_LINES))
    fields = fields_from_dataframe(
        model.run_query(spark, model.ANALYTICS_ORDER_LINES, tables)
    )
    warehouse = warehouse or Warehouse.scratch(spark)
    enriched = warehouse.ensure_table("main.analytics.order_lines", fields)
    lines = stream_table(spark, source, "order_detail")
    feeds.start_line_enrichment(enriched, lines, tables).awaitTermination()
    return enriched.read()


@job
def stream_loyalty_metrics(
    spark: SparkSession, source: Source, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update each loyalty customer's sales and visited locations as orders arrive.

    Late orders and orders with no timestamp are included. Each batch recomputes only the
    affected customers.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    metrics = get_or_create_metrics_table(
        warehouse, "main.analytics.live_loyalty_metrics"
    )
    orders = stream_table(spark, source, "order_header")
    customers = read_table(spark, source, "customer_loyalty")
    feeds.start_loyalty_metrics(metrics, orders, customers).awaitTermination()
    return metrics.read()


@job
def stream_daily_truck_sales(
    spark: SparkSession, source: Source, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update order counts and sales per truck and day, deduplicating redelivered orders.

    Orders are deduplicated on all columns, with no time limit. A late order updates the totals
    for its order date. Orders with a null truck ID or timestamp are skipped.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    orders = stream_table(spark, source, "order_header")
    orders_table = warehouse.ensure_table(
        "main.raw_pos.received_orders",
        fields_from_dataframe(orders),
        slice_by=feeds.ORDER_DAY,
    )
    sales_table = warehouse.ensure_table(
        "main.analytics.daily_truck_sales", model.DAILY_SALES_FIELDS
    )
    feeds.start_daily_truck_sales(sales_table, orders_table, orders).awaitTermination()
    return sales_table.read()


@job
def stream_order_changes(
    spark: SparkSession, source: Source, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply a possibly out-of-order CDC stream to the orders table.

    The latest change per order is determined by commit time and ID, not arrival time, so a stale
    change can neither overwrite a newer update nor reinsert a deleted order.
    """
    warehouse = prepare_warehouse(spark, source, ["order_header"], warehouse)
    orders = warehouse.table(model.raw_table_name("order_header"))
    feed = stream_table(spark, source, "order_changes")
    sequence_table = warehouse.ensure_table(
        "main.raw_pos.received_changes", RECEIVED_CHANGE_FIELDS
    )
    feeds.start_change_feed(orders, sequence_table, feed).awaitTermination()
    return orders.read()
