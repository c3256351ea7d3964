"""Approximate reports that accept a stated error in exchange for one pass and a small shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.sketches import (
    DISTINCT_SKETCH_BITS,
    approx_median,
    find_frequent_values,
)
from tillhouse.plans.sales import count_identical_lines, with_line_profit
from tillhouse.registry import job
from tillhouse.sources.tables import Source, read_table


@job
def approx_median_profit(
    spark: SparkSession, source: Source, *, rank_error: float = 0.002
) -> DataFrame:
    """Return each item's exact line count and a profit within ``rank_error`` of the median rank.

    Identical lines are pre-aggregated before the menu join, so no task has to sort all lines of a
    best seller. Each item is then reduced to a bounded-size sketch, however many profits it has.
    """
    line_counts = count_identical_lines(read_table(spark, source, "order_detail"))
    profits = with_line_profit(line_counts, read_table(spark, source, "menu"))
    medians = approx_median(profits, "profit", ["menu_item_name"], "lines", rank_error)
    return medians.toDF("menu_item_name", "line_count", "approx_median")


@job
def approx_location_visitors(spark: SparkSession, source: Source) -> DataFrame:
    """Return each location's exact loyalty order count and approximate distinct customer count.

    Many orders from few customers indicate a location that relies on repeat business. Tasks shuffle
    one HyperLogLog sketch per location instead of every (location, customer) pair.
    """
    visitors = F.hll_sketch_estimate(
        F.hll_sketch_agg("customer_id", DISTINCT_SKETCH_BITS)
    )
    return (
        read_table(spark, source, "order_header")
        .filter(F.col("location_id").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("location_id")
        .agg(F.count("*").alias("order_count"), visitors.alias("approx_visitors"))
    )


@job
def approx_best_sellers(
    spark: SparkSession,
    source: Source,
    *,
    share: float = 0.002,
    tolerance: float = 0.001
) -> DataFrame:
    """Return the most frequently ordered menu items (heavy hitters), with estimated line counts.

    Every item on at least ``share`` of the lines is reported, and none that is ``tolerance`` below
    that threshold. The shuffle size does not grow with the number of items.
    """
    lines = read_table(spark, source, "order_detail")
    frequent_items = find_frequent_values(lines, "menu_item_id", share, tolerance)
    return frequent_items.withColumnRenamed("estimate", "approx_lines")
