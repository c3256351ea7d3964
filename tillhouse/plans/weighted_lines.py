"""A compact order view for aggregate reports: one row per line, weighted by its join matches.

In the full view, a lookup row that occurs n times fans out every matching line n times. Counting
the duplicates instead gives the same totals without the extra rows. It also avoids shuffling all
orders by customer, because only the few duplicated customer ids can affect a weight.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.sql_text import find_placeholders
from tillhouse.operators.joins import prepare_lookup
from tillhouse.plans.model import ENRICHED_ORDER_LINES
from tillhouse.scratch import materialize
from tillhouse.session import run_jobs_concurrently
from tillhouse.sources.tables import Source, read_tables


def build_weighted_order_lines(
    spark: SparkSession,
    source: Source,
    menu_columns: Sequence[str] = (),
    truck_columns: Sequence[str] = (),
) -> DataFrame:
    """Return ``order_id``, ``date``, ``quantity``, ``price`` and the requested order view columns.

    Each row represents ``weight`` rows of that view.
    """
    tables = read_tables(spark, source, find_placeholders(ENRICHED_ORDER_LINES))
    location_ids = tables["pos_location"].select(F.col("location_id").cast("double"))
    location_counts = _build_count_lookup(location_ids, "spots", "location_id")
    truck_counts = _build_count_lookup(
        tables["truck"], "trucks", "truck_id", "franchise_id", *truck_columns
    )
    franchise_counts = _build_count_lookup(
        tables["franchise"], "owners", "franchise_id"
    )
    customer_counts = _build_count_lookup(
        tables["customer_loyalty"], "cards", "customer_id"
    )
    menu_counts = _build_count_lookup(
        tables["menu"], "listings", "menu_item_id", *menu_columns
    )
    # These two can grow large, so materialize them to let Spark pick a join strategy by actual size.
    duplicate_customers, materialized_menu_counts = run_jobs_concurrently(
        spark,
        lambda: materialize(
            customer_counts.filter(F.col("cards") > 1), "repeated-cards"
        ),
        lambda: materialize(menu_counts, "dishes"),
    )

    match_count = (
        F.col("trucks")
        * F.col("owners")
        * F.col("spots")
        * F.coalesce("cards", F.lit(1))
    )
    orders = (
        tables["order_header"]
        .join(truck_counts, "truck_id")
        .join(franchise_counts, "franchise_id")
        .join(location_counts, "location_id")
        .join(duplicate_customers, "customer_id", "left")
        .withColumns({"date": F.col("order_ts").cast("date"), "matches": match_count})
        .select("order_id", "date", "matches", *truck_columns)
    )
    return (
        tables["order_detail"]
        .join(materialized_menu_counts, "menu_item_id")
        .join(orders, "order_id")
        .withColumn("weight", F.col("matches") * F.col("listings"))
        .select(
            "order_id",
            "date",
            "quantity",
            "price",
            "weight",
            *menu_columns,
            *truck_columns
        )
    )


def _build_count_lookup(
    df: DataFrame, count_column: str, join_key: str, *columns: str
) -> DataFrame:
    return prepare_lookup(
        df.groupBy(join_key, *columns).agg(F.count("*").alias(count_column)), join_key
    )
