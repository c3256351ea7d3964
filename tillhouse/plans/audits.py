"""Data quality audits of the raw tables, including the rows that the views drop as a result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import prepare_lookup, get_distinct_keys, union_all
from tillhouse.operators.profiling import profile_columns
from tillhouse.registry import job
from tillhouse.schemas import MONEY_TYPE, RAW_TABLES
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import Source, read_table

# The joins an order line must match. A dropped line is attributed to the first one it fails.
VIEW_MATCHES = ("order", "truck", "menu_item", "franchise", "location")


@job
def column_profile(
    spark: SparkSession, source: Source, *, tables: Sequence[str] = tuple(RAW_TABLES)
) -> DataFrame:
    """Return one row per raw table column with its null, blank and distinct counts and range.

    The tables declare no constraints, so use this profile to find out which columns are reliable.
    Each table is scanned once, and only ``approx_distinct`` is an estimate.
    """

    def profile_table(table: str) -> DataFrame:
        statistics = profile_columns(read_table(spark, source, table))
        return statistics.select(F.lit(table).alias("table_name"), "*")

    return union_all(run_concurrently(spark, profile_table, tables))


@job
def order_view_loss_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count order lines and sum their prices by the first order view join that drops them.

    Every line is counted once, as 'kept' or under a reason such as 'no_truck', so the counts add up
    to the table's row count. Every other table is aggregated to one row per join key, flagged with
    the joins its best-matching row satisfies, so duplicate keys cause no fan-out.
    """

    def read_flagged_keys(
        table: str, key: str, flag: str, key_type: str = "bigint"
    ) -> DataFrame:
        keys = read_table(spark, source, table).select(F.col(key).cast(key_type))
        return get_distinct_keys(keys, key).withColumn(flag, F.lit(True))

    # Spark estimates a semi-join as no larger than its input, so the trucks can still be broadcast.
    all_trucks = read_table(spark, source, "truck").select("truck_id", "franchise_id")
    franchised_trucks = all_trucks.join(
        read_table(spark, source, "franchise"), "franchise_id", "left_semi"
    )
    truck_flags = (
        franchised_trucks.withColumn("has_franchise", F.lit(True))
        .unionByName(all_trucks, allowMissingColumns=True)
        .groupBy("truck_id")
        .agg(
            F.lit(True).alias("has_truck"),
            F.max("has_franchise").alias("has_franchise"),
        )
    )
    location_flags = read_flagged_keys(
        "pos_location", "location_id", "has_location", "double"
    )
    order_flags = (
        read_table(spark, source, "order_header")
        .join(prepare_lookup(truck_flags, "truck_id"), "truck_id", "left")
        .join(location_flags, "location_id", "left")
        .groupBy("order_id")
        .agg(
            F.lit(True).alias("has_order"),
            F.max("has_truck").alias("has_truck"),
            F.max("has_franchise").alias("has_franchise"),
            F.max(F.col("has_franchise") & F.col("has_location")).alias("has_location"),
        )
    )
    drop_reasons = (
        F.when(F.col(f"has_{match}").isNull(), f"no_{match}") for match in VIEW_MATCHES
    )
    return (
        read_table(spark, source, "order_detail")
        .join(
            read_flagged_keys("menu", "menu_item_id", "has_menu_item"),
            "menu_item_id",
            "left",
        )
        .join(prepare_lookup(order_flags, "order_id"), "order_id", "left")
        .groupBy(F.coalesce(*drop_reasons, F.lit("kept")).alias("outcome"))
        .agg(F.count("*").alias("line_count"), F.sum("price").alias("price_total"))
    )


@job
def order_amount_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Return order headers whose amount differs from the sum of their lines, with the difference.

    A mismatch indicates missing or duplicate lines, or an incorrect header. An order without lines
    has a line total of 0, and headers with a null amount are skipped.
    """
    line_totals = (
        read_table(spark, source, "order_detail")
        .groupBy("order_id")
        .agg(F.sum("price").alias("line_total"))
    )
    return (
        read_table(spark, source, "order_header")
        .select("order_id", "order_amount")
        .join(prepare_lookup(line_totals, "order_id"), "order_id", "left")
        .withColumn("line_total", F.coalesce("line_total", F.lit(0).cast(MONEY_TYPE)))
        .filter(F.col("order_amount") != F.col("line_total"))
        .withColumn("difference", F.abs(F.col("order_amount") - F.col("line_total")))
    )


@job
def charged_price_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the order lines charged at, below or above their menu price, per brand.

    An item with several listings may be charged at any price within their range. ``difference`` is
    the amount charged minus the amount at the nearest valid price. A line is 'unpriced' if it or
    its item has no price, and miscalculated if its price is not quantity times unit price.
    """
    unit_price = F.col("unit_price")
    line_counts = (
        read_table(spark, source, "order_detail")
        .groupBy("menu_item_id", "unit_price")
        .agg(
            F.count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.count_if(F.col("price") != F.col("quantity") * unit_price).alias(
                "miscalculated"
            ),
        )
    )
    price_ranges = (
        read_table(spark, source, "menu")
        .groupBy("menu_item_id")
        .agg(
            F.min("truck_brand_name").alias("truck_brand_name"),
            F.min("sale_price_usd").alias("lowest"),
            F.max("sale_price_usd").alias("highest"),
        )
    )
    expected_price = F.when(
        F.col("lowest").isNotNull(),
        F.least(F.greatest(unit_price, "lowest"), "highest"),
    )
    price_status = (
        F.when(unit_price < expected_price, "undercharged")
        .when(unit_price > expected_price, "overcharged")
        .when(unit_price == expected_price, "as_listed")
        .otherwise("unpriced")
    )
    return (
        line_counts.join(
            prepare_lookup(price_ranges, "menu_item_id"), "menu_item_id", "left"
        )
        .groupBy("truck_brand_name", price_status.alias("verdict"))
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("miscalculated").alias("miscalculated_lines"),
            F.sum(F.col("units") * (unit_price - expected_price)).alias("difference"),
        )
    )
