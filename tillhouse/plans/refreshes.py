"""Jobs that materialize query results and refresh them when their input tables change.

Small results are fully recomputed. Results derived from orders are refreshed incrementally, so
each commit or delivery writes only the affected data.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.sql_text import find_placeholders, string_literal
from tillhouse.plans import build, model
from tillhouse.plans.incremental import (
    LEDGER_FIELDS,
    compute_ledger_balances,
    get_or_create_metrics_table,
    post_to_ledger,
    refresh_metrics,
    refresh_order_lines,
)
from tillhouse.plans.raw_layer import get_or_create_raw_table, prepare_warehouse
from tillhouse.plans.staging import prepare_stage_upload
from tillhouse.registry import job
from tillhouse.schemas import fields_from_dataframe
from tillhouse.sources.tables import Source, read_table
from tillhouse.warehouse import merging
from tillhouse.warehouse.core import Warehouse
from tillhouse.warehouse.materialized import (
    create_materialized_view,
    refresh,
    refresh_join,
)
from tillhouse.warehouse.table import Table


@job
def materialize_join(
    spark: SparkSession, source: Source, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create, refresh and read a materialized view of trucks with their owners' names.

    Any existing view of the same name is replaced. Trucks without a franchise are excluded. A
    refresh replaces all rows in one commit and is a no-op if neither input table has changed.
    """
    view_name = "main.raw_pos.truck_owners"
    tables = find_placeholders(model.TRUCKS_WITH_OWNERS)
    warehouse = prepare_warehouse(spark, source, tables, warehouse)
    query = model.TRUCKS_WITH_OWNERS.format_map(
        {t: f"{{{model.raw_table_name(t)}}}" for t in tables}
    )
    create_materialized_view(warehouse, view_name, query, replace=True)
    refresh(warehouse, view_name)
    return warehouse.read(view_name)


@job
def materialize_filter(
    spark: SparkSession,
    source: Source,
    *,
    make: str = "Tavrelo",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Create a materialized view of trucks of one make in another database and count its rows.

    The view is dropped afterwards, leaving the truck table unchanged.
    """
    view_name = "fleet.reports.trucks_of_make"
    warehouse = prepare_warehouse(spark, source, ["truck"], warehouse)
    make_literal = string_literal(make).replace("{", "{{").replace("}", "}}")
    query = (
        f"SELECT * FROM {{{model.raw_table_name('truck')}}} WHERE make = {make_literal}"
    )
    create_materialized_view(warehouse, view_name, query, replace=True)
    refresh(warehouse, view_name)
    count_df = warehouse.read(view_name).agg(F.count("*").alias("truck_count"))
    warehouse.drop(view_name)
    return count_df


@job
def loyalty_metrics_refresh(
    spark: SparkSession, source: Source, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Materialize the loyalty metrics and refresh them after each commit of ``order_changes``.

    The stored rows always match the loyalty view for some version of the orders and customers.
    Deleted and superseded orders no longer contribute to totals or locations.
    """
    warehouse, tables = _prepare_input_tables(
        spark, source, model.LOYALTY_METRICS, warehouse
    )
    metrics = get_or_create_metrics_table(warehouse)
    refresh_metrics(metrics, tables)
    change_feed = read_table(spark, source, "order_changes")
    merging.apply_feed(
        tables["order_header"], change_feed, lambda: refresh_metrics(metrics, tables)
    )
    return metrics.read()


@job
def order_lines_refresh(
    spark: SparkSession, source: Source, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Materialize the analytics order view and refresh it from its inputs and ``order_changes``.

    The full seven-table join runs only on the initial load or after a lookup table changes.
    Otherwise, only orders with a changed header or new lines are re-enriched. A full refresh writes
    the orders in the change feed separately, so updating them does not rewrite the other files.
    """
    warehouse, tables = _prepare_input_tables(
        spark, source, model.ANALYTICS_ORDER_LINES, warehouse
    )
    fields = fields_from_dataframe(
        model.run_query(spark, model.ANALYTICS_ORDER_LINES, source)
    )
    target_table = warehouse.ensure_table("main.analytics.current_order_lines", fields)
    change_feed = read_table(spark, source, "order_changes")
    refresh_order_lines(target_table, tables, changing=change_feed)
    merging.apply_feed(tables["order_header"], change_feed)
    refresh_order_lines(target_table, tables)
    return target_table.read()


@job
def daily_sales_refresh(
    spark: SparkSession, source: Source, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain order counts and sales per truck and day using a ledger of adjustments.

    The ledger is initialized with the totals of the stored orders. After ``order_changes`` is
    applied, one refresh appends the resulting deltas, which also show which days were restated.
    Returns the balance for each truck and day that has orders; null totals count as 0.
    """
    warehouse = prepare_warehouse(spark, source, ["order_header"], warehouse)
    orders = warehouse.table(model.raw_table_name("order_header"))
    ledger = warehouse.ensure_table("main.analytics.daily_sales_ledger", LEDGER_FIELDS)
    post_to_ledger(ledger, orders)
    merging.apply_feed(orders, read_table(spark, source, "order_changes"))
    post_to_ledger(ledger, orders)
    return compute_ledger_balances(ledger)


@job
def staged_order_matching(
    spark: SparkSession,
    source: Source,
    *,
    delivery_times: Sequence[datetime] = (datetime(2026, 1, 15),),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load orders and order lines one delivery at a time and incrementally materialize their join.

    They arrive in separate files, and either side can be weeks late. Only newly matched pairs are
    appended after each delivery, so a line that precedes its order is neither lost nor duplicated.
    """
    folders = {
        table: model.MAIN_FOLDERS[table] for table in ("order_detail", "order_header")
    }
    stage_upload = prepare_stage_upload(spark, source, folders.values())
    warehouse = warehouse or Warehouse.scratch(spark)
    lines, orders = (get_or_create_raw_table(warehouse, table) for table in folders)
    fields = fields_from_dataframe(_join_lines_to_orders(lines.read(), orders.read()))
    matched_lines = warehouse.ensure_table("main.harmonized.matched_lines", fields)
    for cutoff in (*delivery_times, None):
        build.load_database(warehouse, stage_upload.deliver(cutoff), folders=folders)
        refresh_join(matched_lines, lines, orders, _join_lines_to_orders)
    return matched_lines.read()


def _prepare_input_tables(
    spark: SparkSession, source: Source, query: str, warehouse: Warehouse | None
) -> tuple[Warehouse, dict[str, Table]]:
    warehouse = prepare_warehouse(spark, source, find_placeholders(query), warehouse)
    return warehouse, {
        name: warehouse.table(model.raw_table_name(name))
        for name in find_placeholders(query)
    }


def _join_lines_to_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    details_df = lines.select(
        "order_id", "order_detail_id", "menu_item_id", "quantity", "price"
    )
    headers_df = orders.select(
        "order_id", "order_ts", "truck_id", "location_id", "customer_id"
    )
    return details_df.join(headers_df, "order_id")
