"""Jobs that run the maintenance procedures on clones, leaving the original tables unchanged.

Each run starts from a fresh zero-copy clone. To promote a result, clone it back over the original.
To apply several procedures cumulatively to one table, use ``procedures.call_procedure``.
"""

import logging
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import prepare_lookup
from tillhouse.plans import procedures
from tillhouse.plans.model import CLONE_DATABASE, DATABASE, raw_table_name
from tillhouse.plans.procedures import (
    DISCOUNTED_DISH,
    RETENTION_DAYS,
    PRICE_STEP,
    create_working_clone,
)
from tillhouse.plans.raw_layer import prepare_warehouse
from tillhouse.registry import job
from tillhouse.schemas import MENU_DOCUMENT
from tillhouse.sources.tables import Source, create_literal_df, read_table
from tillhouse.warehouse import retention
from tillhouse.warehouse.cloning import clone_namespace
from tillhouse.warehouse.core import Warehouse
from tillhouse.warehouse.folders import new_id

log = logging.getLogger(__name__)

SET_CUTOFF = """
SET VARIABLE (max_ts, cutoff_ts) = (
    SELECT max(order_ts), max(order_ts) - make_dt_interval({days}) FROM {orders}
)"""

CUTOFF_PREVIEW = """
SELECT count(*) AS order_count, min(order_ts) AS min_ts,
       session.max_ts AS max_ts, session.cutoff_ts AS cutoff_ts,
       max(order_ts) FILTER (WHERE order_ts < session.cutoff_ts) AS last_ts_before_cutoff
FROM {orders}
"""

PRICE_METRICS = """
SELECT min_menu_price(), max_menu_price(), max_menu_price_converted(1.35),
       (SELECT count(*) FROM menu_prices_above(15)), (SELECT count(*) FROM menu_prices_below(3)),
       (SELECT sum(winsorize(sale_price_usd, 11, 4)) FROM menu)
"""

CALL_REPORT_SCHEMA = """
    call_no int, order_count bigint, min_price decimal(5,2), max_price decimal(5,2),
    max_price_converted decimal(5,2), items_above bigint, items_below bigint,
    binned_total decimal(38,4)"""


@job
def purge_cutoff_preview(
    spark: SparkSession, source: Source, *, keep_days: int = RETENTION_DAYS
) -> DataFrame:
    """Preview a purge: order count, time range, cutoff and latest timestamp to be deleted.

    Use this to catch an incorrectly future-dated order, which would shift the cutoff. The session
    variables ``max_ts`` and ``cutoff_ts`` remain set for later queries.
    """
    orders = read_table(spark, source, "order_header")
    spark.sql("DECLARE OR REPLACE VARIABLE max_ts, cutoff_ts TIMESTAMP_NTZ")
    spark.sql(SET_CUTOFF, orders=orders, days=keep_days)
    return spark.sql(CUTOFF_PREVIEW, orders=orders)


@job
def purge_old_orders(
    spark: SparkSession,
    source: Source,
    *,
    keep_days: int = RETENTION_DAYS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Delete orders more than ``keep_days`` older than the latest order and return the rest.

    The cutoff is derived from the data rather than the current time, so the purge is idempotent.
    Orders exactly at the cutoff or with a null timestamp are retained. Only the monthly partition
    containing the cutoff is rewritten.
    """
    warehouse = prepare_warehouse(
        spark, source, ["order_header"], warehouse, by_month=True
    )
    orders = create_working_clone(warehouse, "order_header")
    deleted_count = procedures.purge_orders(orders, keep_days)
    log.info("deleted %d orders", deleted_count)
    return orders.read()


@job
def purge_orphan_lines(
    spark: SparkSession,
    source: Source,
    *,
    keep_days: int = RETENTION_DAYS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Purge old orders, then delete orphaned order lines and return the remaining lines.

    Lines that never had a matching order are also deleted. The second delete depends only on the
    remaining orders, so a run interrupted between the two deletes is safe to retry.
    """
    tables = ("order_header", "order_detail")
    warehouse = prepare_warehouse(spark, source, tables, warehouse, by_month=True)
    orders, lines = (create_working_clone(warehouse, table) for table in tables)
    deleted_order_count = procedures.purge_orders(orders, keep_days)
    deleted_line_count = procedures.purge_orphaned_lines(lines, orders)
    log.info(
        "deleted %d orders and %d order lines", deleted_order_count, deleted_line_count
    )
    return lines.read()


@job
def anonymize_lapsed_customers(
    spark: SparkSession,
    source: Source,
    *,
    keep_days: int = RETENTION_DAYS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Create a shareable clone of the customer table with PII removed for lapsed customers.

    A customer has lapsed if none of their orders would survive a purge and they have not signed up
    since the cutoff. Their row is retained with its location and demographic columns. The clone
    keeps no history, so the PII cannot be recovered through time travel. The original table is
    unchanged, so the PII is not erased until the clone replaces it.
    """
    warehouse = prepare_warehouse(spark, source, ["customer_loyalty"], warehouse)
    customers = create_working_clone(warehouse, "customer_loyalty")
    retention.set_retention(customers, 0)
    anonymized_count = procedures.anonymize_cards(
        customers, read_table(spark, source, "order_header"), keep_days
    )
    log.info("anonymized %d customer rows", anonymized_count)
    return customers.read()


@job
def increase_prices(
    spark: SparkSession,
    source: Source,
    *,
    amount: Decimal = PRICE_STEP,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Increase every price by ``amount`` and return the menu without its document column."""
    menu = create_working_clone(
        prepare_warehouse(spark, source, ["menu"], warehouse), "menu"
    )
    updated_count = procedures.raise_all_prices(menu, amount)
    log.info("updated %d listings", updated_count)
    return menu.read().drop(MENU_DOCUMENT)


@job
def decrease_item_price(
    spark: SparkSession,
    source: Source,
    *,
    dish: str = DISCOUNTED_DISH,
    amount: Decimal = PRICE_STEP,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Decrease one dish's price by ``amount`` and return the menu without its document column.

    Listings of the dish are updated across all brands, even if a price becomes negative.
    """
    menu = create_working_clone(
        prepare_warehouse(spark, source, ["menu"], warehouse), "menu"
    )
    updated_count = procedures.lower_dish_price(menu, dish, amount)
    log.info("updated %d listings", updated_count)
    return menu.read().drop(MENU_DOCUMENT)


@job
def clone_maintenance_run(
    spark: SparkSession, source: Source, *, stop_after: int = 2
) -> DataFrame:
    """Simulate a maintenance run that stops after a step and resumes in a new session.

    The run purges old orders, raises all prices and lowers one. Price changes are not idempotent,
    so each step is recorded in the commit that applies it. Returns one report row per step.
    """
    warehouse = prepare_warehouse(
        spark, source, ["order_header", "menu"], by_month=True
    )
    procedures.run_maintenance(warehouse, "drill", last_step=stop_after)
    return procedures.run_maintenance(warehouse.reopen(), "drill")


@job
def stored_routine_calls(
    spark: SparkSession,
    source: Source,
    *,
    calls: Sequence[str] = ("purge", "increase", "decrease", "increase"),
) -> DataFrame:
    """Simulate separate procedure runs and report their cumulative effect via stored routines.

    The orders and menu are cloned and the price routines are published once. Each call relies only
    on persisted state. A new session collects a row of metrics before the first call and after
    each call.
    """
    warehouse = prepare_warehouse(
        spark, source, ["order_header", "menu"], by_month=True
    )
    clone_namespace(warehouse, DATABASE, CLONE_DATABASE)
    schema = f"drill_{new_id()}"
    procedures.publish_price_routines(warehouse, CLONE_DATABASE, schema)

    def collect_metrics() -> tuple:
        session = spark.newSession()
        session.catalog.setCurrentDatabase(schema)
        session_warehouse = Warehouse(session, warehouse.files.root)
        orders = session_warehouse.read(raw_table_name("order_header", CLONE_DATABASE))
        return orders.count(), *session.sql(PRICE_METRICS).first()

    report_rows = [(0, *collect_metrics())]
    for call_no, procedure_name in enumerate(calls, 1):
        procedures.call_procedure(warehouse.reopen(), procedure_name, CLONE_DATABASE)
        report_rows.append((call_no, *collect_metrics()))
    return create_literal_df(spark, report_rows, CALL_REPORT_SCHEMA)


@job
def price_change_impact(
    spark: SparkSession, source: Source, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compare sales per brand at the prices before and after both price procedures.

    This estimates the revenue impact assuming constant demand. The original prices come from the
    clone's history, and order lines are pre-aggregated by item before joining to both versions.
    """
    menu = create_working_clone(
        prepare_warehouse(spark, source, ["menu"], warehouse), "menu"
    )
    original_version = menu.version
    procedures.raise_all_prices(menu)
    procedures.lower_dish_price(menu)

    original_prices = menu.read(original_version).withColumn("is_final", F.lit(False))
    prices = original_prices.unionByName(
        menu.read().withColumn("is_final", F.lit(True))
    )
    quantity_by_item = (
        read_table(spark, source, "order_detail")
        .filter(F.col("quantity").isNotNull())
        .groupBy("menu_item_id")
        .agg(F.sum("quantity").alias("quantity"))
    )
    is_final = F.col("is_final")
    revenue = F.col("quantity") * F.col("sale_price_usd")
    return (
        prices.filter(F.col("sale_price_usd").isNotNull())
        .join(prepare_lookup(quantity_by_item, "menu_item_id"), "menu_item_id")
        .groupBy("truck_brand_name")
        .agg(
            F.sum(F.when(is_final, F.col("quantity"))).alias("units"),
            F.sum(F.when(~is_final, revenue)).alias("sales_before"),
            F.sum(F.when(is_final, revenue)).alias("sales_after"),
        )
        .withColumn("sales_change", F.col("sales_after") - F.col("sales_before"))
    )
