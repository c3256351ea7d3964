"""Reports on sales, service time and customer trends.

All windows run over daily or monthly aggregates, so window partition size is bounded by the date
range, regardless of how many orders a truck or customer has.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.conversion import parse_timestamp_sql
from tillhouse.functions.times import truncate_to_month, seconds_between
from tillhouse.operators.ordering import exact_percentiles
from tillhouse.plans.sales import aggregate_sales_by, sales_rollup_aggregates
from tillhouse.registry import job
from tillhouse.sources.tables import Source, read_table

GEOGRAPHY_COLUMNS = ("country", "region", "primary_city")
WAIT_PERCENTILES = {"median_seconds": 50, "p90_seconds": 90, "p99_seconds": 99}


@job
def truck_sales_trend(
    spark: SparkSession, source: Source, *, days: int = 28
) -> DataFrame:
    """Compare each truck's daily sales with its average per active day over the prior ``days``.

    ``sales_index`` is 1 for an average day. A very high value suggests a file was loaded twice,
    while a high ``idle_days`` (the gap since the previous sale) suggests a missing file.
    """
    truck_window = Window.partitionBy("truck_id").orderBy(F.unix_date("date"))
    trailing_window = truck_window.rangeBetween(-days, -1)
    avg_sales = F.try_divide(F.col("recent_sales").cast("double"), "recent_days")
    return (
        aggregate_sales_by(
            spark, source, "truck_id", F.col("order_ts").cast("date").alias("date")
        )
        .filter(F.col("truck_id").isNotNull() & F.col("date").isNotNull())
        .select(
            "*",
            (F.date_diff("date", F.lag("date").over(truck_window)) - 1).alias(
                "idle_days"
            ),
            F.count("total_sales").over(trailing_window).alias("recent_days"),
            F.sum("total_sales").over(trailing_window).alias("recent_sales"),
        )
        .withColumn(
            "sales_index", F.try_divide(F.col("total_sales").cast("double"), avg_sales)
        )
    )


@job
def regional_sales_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up monthly truck counts, orders and sales by city, region, country and chain.

    Every order is counted exactly once per ``level``, so the levels reconcile with each other and
    with the order table. A truck listed under several geographies is assigned to the first in sort
    order, and an unknown truck gets null geography columns.
    """
    truck_geography = (
        read_table(spark, source, "truck")
        .groupBy("truck_id")
        .agg(F.min(F.struct(*GEOGRAPHY_COLUMNS)).alias("home"))
        .select("truck_id", "home.*")
    )
    level = (
        F.when(F.grouping("country") == 1, "chain")
        .when(F.grouping("region") == 1, "country")
        .when(F.grouping("primary_city") == 1, "region")
        .otherwise("city")
    )
    grouping_sets = [
        ["order_month", *GEOGRAPHY_COLUMNS[:depth]]
        for depth in range(len(GEOGRAPHY_COLUMNS) + 1)
    ]
    return (
        aggregate_sales_by(
            spark,
            source,
            "truck_id",
            truncate_to_month("order_ts").alias("order_month"),
        )
        .join(truck_geography, "truck_id", "left")
        .groupingSets(grouping_sets, "order_month", *GEOGRAPHY_COLUMNS)
        .agg(
            level.alias("level"),
            F.count("truck_id").alias("truck_count"),
            *sales_rollup_aggregates()
        )
    )


@job
def service_time_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return wait time percentiles by order channel and hour of day.

    The percentiles are exact, in whole seconds. Orders are included only if ``served_ts`` can be
    parsed and is not earlier than ``order_ts``.
    """
    served_at = F.expr(parse_timestamp_sql("trim(served_ts)"))
    wait_seconds = seconds_between(F.col("order_ts"), served_at)
    wait_times = (
        read_table(spark, source, "order_header")
        .filter(served_at >= F.col("order_ts"))
        .select(
            "order_channel",
            F.hour("order_ts").alias("order_hour"),
            wait_seconds.alias("wait"),
        )
    )
    percentiles = exact_percentiles(
        wait_times, "wait", ["order_channel", "order_hour"], WAIT_PERCENTILES
    )
    return percentiles.withColumnRenamed("value_count", "order_count")


@job
def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly retention of loyalty customers, in cohorts by month of first order.

    ``retention`` is the active share of the cohort, so it is 1 in month 0. Only known loyalty
    customers are included, deduplicated by id. Months with no active customers are omitted.
    """
    customer_ids = (
        read_table(spark, source, "customer_loyalty").select("customer_id").distinct()
    )
    first_month = F.min("order_month").over(Window.partitionBy("customer_id"))
    months_since = F.months_between("order_month", "cohort_month").cast("int")
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        aggregate_sales_by(
            spark,
            source,
            "customer_id",
            truncate_to_month("order_ts").alias("order_month"),
        )
        .filter(F.col("order_month").isNotNull())
        .join(customer_ids, "customer_id")
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"), *sales_rollup_aggregates())
        .withColumn("retention", F.col("active_customers") / cohort_size)
    )
