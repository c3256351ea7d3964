"""Maintenance procedures for stored order, customer and menu tables.

Each procedure runs as a single commit and returns the number of affected rows. Passing a ``step``
name makes it idempotent: it is applied only once per name.
"""

from collections.abc import Callable
from datetime import datetime
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.routines import publish_routines
from tillhouse.functions.times import subtract_days, timestamp_literal
from tillhouse.operators.joins import get_distinct_keys, union_all
from tillhouse.plans.model import CLONE_DATABASE, DATABASE, raw_table_name
from tillhouse.schemas import names
from tillhouse.scratch import materialized_briefly
from tillhouse.warehouse import edits
from tillhouse.warehouse.cloning import clone_table
from tillhouse.warehouse.core import Warehouse
from tillhouse.warehouse.publishing import publish_table
from tillhouse.warehouse.table import Table

# Business defaults for order retention and price changes.
RETENTION_DAYS = 180
PRICE_STEP = Decimal(1)
DISCOUNTED_DISH = "Mango Sticky Rice"

# Columns that identify a person. Location, demographics and sign-up date are retained so that
# reports still reconcile.
PII_COLUMNS = (
    "first_name",
    "last_name",
    "postal_code",
    "birthday_date",
    "e_mail",
    "phone_number",
)


def compute_purge_cutoff(
    orders: DataFrame, keep_days: int = RETENTION_DAYS
) -> datetime | None:
    """Return the latest order timestamp minus ``keep_days``, or None if there are no timestamps."""
    return orders.agg(subtract_days(F.max("order_ts"), keep_days)).first()[0]


def purge_orders(
    orders: Table, keep_days: int = RETENTION_DAYS, step: str | None = None
) -> int:
    """Delete orders more than ``keep_days`` older than the latest, retaining null timestamps."""
    cutoff = timestamp_literal(compute_purge_cutoff(orders.read(), keep_days))
    return edits.delete(orders, F.col("order_ts") < cutoff, step)


def purge_orphaned_lines(lines: Table, orders: Table, step: str | None = None) -> int:
    """Delete order lines whose order was deleted or never existed."""
    order_ids = get_distinct_keys(orders.read(), "order_id")
    return edits.retain(
        lines, lambda df: df.join(order_ids, "order_id", "left_semi"), step
    )


def anonymize_cards(
    customers: Table, orders: DataFrame, keep_days: int = RETENTION_DAYS
) -> int:
    """Null out the PII of customers who have neither ordered nor signed up since the cutoff.

    An order with a null timestamp counts as recent activity, because a purge would retain it.
    """
    cutoff = compute_purge_cutoff(orders, keep_days)
    if cutoff is None:
        return 0
    retained_orders = orders.filter(
        F.coalesce(F.col("order_ts") >= timestamp_literal(cutoff), F.lit(True))
    )
    active_ids = get_distinct_keys(retained_orders, "customer_id").withColumn(
        "has_ordered", F.lit(True)
    )
    is_new = F.col("sign_up_date") >= timestamp_literal(cutoff).cast("date")
    is_active = F.coalesce("has_ordered", is_new, F.lit(False))
    with materialized_briefly(active_ids, "active-cards") as materialized_ids:
        flagged_df = customers.read().join(materialized_ids, "customer_id", "left")
        anonymized_df = flagged_df.withColumns(
            {name: F.when(is_active, F.col(name)) for name in PII_COLUMNS}
        )
        edits.overwrite(customers, anonymized_df.select(*names(customers.fields)))
        return flagged_df.filter(~is_active).count()


def raise_all_prices(
    menu: Table, amount: Decimal = PRICE_STEP, step: str | None = None
) -> int:
    """Increase every sale price by ``amount``."""
    new_price = F.col("sale_price_usd") + F.lit(amount)
    return edits.update(menu, {"sale_price_usd": new_price}, step=step)


def lower_dish_price(
    menu: Table,
    dish: str = DISCOUNTED_DISH,
    amount: Decimal = PRICE_STEP,
    step: str | None = None,
) -> int:
    """Decrease the sale price of every listing of ``dish`` by ``amount``, across all brands."""
    new_price = F.col("sale_price_usd") - F.lit(amount)
    return edits.update(
        menu, {"sale_price_usd": new_price}, F.col("menu_item_name") == dish, step
    )


class MaintenanceStep(NamedTuple):
    """A procedure, the raw table it modifies, and the amount column summed in its report."""

    name: str
    procedure: Callable[..., int]
    table: str
    amount: str


MAINTENANCE_STEPS = (
    MaintenanceStep("purge", purge_orders, "order_header", "order_total"),
    MaintenanceStep("increase", raise_all_prices, "menu", "sale_price_usd"),
    MaintenanceStep("decrease", lower_dish_price, "menu", "sale_price_usd"),
)


def call_procedure(warehouse: Warehouse, name: str, database: str = DATABASE) -> int:
    """Run one of the ``MAINTENANCE_STEPS`` on its table in place, so calls are cumulative."""
    (step,) = (step for step in MAINTENANCE_STEPS if step.name == name)
    return step.procedure(warehouse.table(raw_table_name(step.table, database)))


def publish_price_routines(warehouse: Warehouse, database: str, schema: str) -> None:
    """Publish a database's menu table and the price routines to a Spark catalog schema."""
    publish_table(
        warehouse.table(raw_table_name("menu", database)),
        f"{schema}.menu",
        "The menu listings",
    )
    publish_routines(warehouse.spark, schema)


def create_working_clone(
    warehouse: Warehouse,
    table: str,
    source: str = DATABASE,
    target: str = CLONE_DATABASE,
) -> Table:
    """Clone a raw table into the ``target`` database. Any existing clone is treated as dropped."""
    return clone_table(
        warehouse,
        raw_table_name(table, source),
        raw_table_name(table, target),
        replace=True,
    )


def run_maintenance(
    warehouse: Warehouse,
    run_id: str,
    source: str = DATABASE,
    target: str = CLONE_DATABASE,
    last_step: int = len(MAINTENANCE_STEPS),
) -> DataFrame:
    """Run the maintenance steps on clones through ``last_step``; return one report row per step.

    A new ``run_id`` starts from fresh clones. Reusing a ``run_id`` resumes that run: it reuses the
    clones it has already modified and skips the steps recorded as completed.
    """

    def get_or_create_clone(table_name: str) -> Table:
        if warehouse.catalog.exists(raw_table_name(table_name, target)):
            clone = warehouse.table(raw_table_name(table_name, target))
            if any(get_step_result(clone, step) for step in MAINTENANCE_STEPS):
                return clone
        return create_working_clone(warehouse, table_name, source, target)

    def get_step_result(
        table: Table, step: MaintenanceStep
    ) -> edits.CompletedStep | None:
        return edits.get_completed_step(table, f"{run_id}/{step.name}")

    reports = []
    for step_no, step in enumerate(MAINTENANCE_STEPS[:last_step], 1):
        table = get_or_create_clone(step.table)
        if not get_step_result(table, step):
            step.procedure(table, step=f"{run_id}/{step.name}")
        version, rows_affected = get_step_result(table, step)
        reports.append(
            table.read(version).agg(
                F.lit(step_no).alias("step_no"),
                F.lit(step.name).alias("step_name"),
                F.lit(rows_affected).cast("bigint").alias("rows_affected"),
                F.count("*").alias("rows_after"),
                F.sum(step.amount).alias("total_after"),
            )
        )
    return union_all(reports)
