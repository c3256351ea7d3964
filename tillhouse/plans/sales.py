"""Sales reports.

Where possible, orders are pre-aggregated by join key before joining a lookup table, so skewed
truck, location, menu item or customer keys are reduced map-side instead of shuffled row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.conversion import cast_if_matches
from tillhouse.operators.joins import mask_partitioning
from tillhouse.operators.ordering import exact_median, rank_descending
from tillhouse.plans import model
from tillhouse.plans.weighted_lines import build_weighted_order_lines
from tillhouse.registry import job
from tillhouse.schemas import MONEY_TYPE
from tillhouse.scratch import materialize
from tillhouse.sources.tables import Source, read_table
from tillhouse.warehouse.core import Warehouse


def aggregate_sales_by(
    spark: SparkSession, source: Source, *keys: str | Column
) -> DataFrame:
    """Group orders by ``keys`` and compute ``order_count`` and ``total_sales``."""
    grouped_orders = read_table(spark, source, "order_header").groupBy(*keys)
    return grouped_orders.agg(
        F.count("*").alias("order_count"), F.sum("order_total").alias("total_sales")
    )


def sales_rollup_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll up the output of ``aggregate_sales_by``."""
    return [F.sum(name).alias(name) for name in ("order_count", "total_sales")]


@job
def orders_by_total(
    spark: SparkSession, source: Source, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rank orders by descending total, write them to a table and return them in rank order.

    Ties share a rank and leave a gap after it. Null totals rank first.
    """
    orders = read_table(spark, source, "order_header").select(
        "order_id", "order_ts", "order_total"
    )
    file_backed_orders = (
        orders if isinstance(source, str) else materialize(orders, "orders")
    )
    # Using the file row index as a secondary sort key spreads a skewed total across tasks.
    # Unlike a random salt, it is deterministic across task retries.
    row_index = F.col("_metadata.row_index").alias("position")
    ranked = rank_descending(
        file_backed_orders.select("*", row_index), "order_total", "total_rank"
    )
    warehouse = warehouse or Warehouse.scratch(spark)
    ranked_table = warehouse.create_table_as(
        "main.analytics.orders_by_total",
        ranked.orderBy("total_rank", "position").drop("position"),
        replace=True,
    )
    return (
        ranked_table.read()
        .select("*", row_index)
        .orderBy("total_rank", "position")
        .drop("position")
    )


@job
def location_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return the order count and total sales for each location that has orders.

    Orders store the location id as a floating-point number: 1001.0 matches location 1001, while
    1001.5 has no match.
    """
    sales_by_location = aggregate_sales_by(
        spark, source, F.col("location_id").alias("visited_id")
    )
    return (
        read_table(spark, source, "pos_location")
        .join(
            sales_by_location,
            F.col("location_id").cast("double") == F.col("visited_id"),
        )
        .groupBy("location_id", "location", "city")
        .agg(*sales_rollup_aggregates())
    )


@job
def franchise_yearly_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate active trucks, orders and sales by franchisee and year, for annual statements."""
    order_year = F.year("order_ts").alias("order_year")
    return (
        aggregate_sales_by(spark, source, "truck_id", order_year)
        .join(model.run_query(spark, model.TRUCKS_WITH_OWNERS, source), "truck_id")
        .groupBy(
            "franchise_id",
            "franchisee_first_name",
            "franchisee_last_name",
            "order_year",
        )
        .agg(
            F.count_distinct("truck_id").alias("truck_count"),
            *sales_rollup_aggregates()
        )
    )


@job
def sales_per_resident(spark: SparkSession, source: Source) -> DataFrame:
    """Return per-capita sales by city, to compare markets of different sizes.

    Orders are attributed to the truck's primary city. Population is stored as a string, and the
    largest parseable value is used. Duplicate truck or city rows do not inflate the totals.
    """
    population_sql = "translate(city_population, ', ', '')"
    cities = (
        read_table(spark, source, "country")
        .dropna(subset=["country", "city"])
        .groupBy("country", "city")
        .agg(
            F.max(
                F.expr(cast_if_matches(population_sql, "[0-9]{1,18}", "bigint"))
            ).alias("population")
        )
    )
    city_sales = (
        read_table(spark, source, "truck")
        .select("truck_id", "country", F.col("primary_city").alias("city"))
        .distinct()
        .join(aggregate_sales_by(spark, source, "truck_id"), "truck_id")
        .groupBy("country", "city")
        .agg(F.sum("total_sales").alias("total_sales"))
    )
    per_resident = F.try_divide(F.col("total_sales").cast("double"), "population")
    return (
        cities.join(city_sales, ["country", "city"], "left")
        .withColumn("total_sales", F.coalesce("total_sales", F.lit(0).cast(MONEY_TYPE)))
        .withColumn("sales_per_resident", per_resident)
    )


@job
def member_profile_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate orders and sales by membership, gender, marital status and number of children.

    Orders with no matching loyalty customer are grouped together as guest orders.
    """
    profile_columns = ("gender", "marital_status", "children_count")
    profiles = (
        read_table(spark, source, "customer_loyalty")
        .groupBy("customer_id", *profile_columns)
        .agg(F.count("*").alias("copies"))
    )
    weight = F.coalesce("copies", F.lit(1))
    return (
        aggregate_sales_by(spark, source, "customer_id")
        .join(profiles, "customer_id", "left")
        .withColumns(
            {name: F.col(name) * weight for name in ("order_count", "total_sales")}
        )
        .groupBy(F.col("copies").isNotNull().alias("is_member"), *profile_columns)
        .agg(*sales_rollup_aggregates())
    )


@job
def brand_daily_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate distinct orders, units and line sales by day and brand, matching the order view.

    Sales are summed from line prices, including refunds, as the order total repeats on every line.
    """
    return (
        build_weighted_order_lines(spark, source, menu_columns=["truck_brand_name"])
        .groupBy("date", "truck_brand_name")
        .agg(
            F.count_distinct(mask_partitioning("order_id")).alias("order_count"),
            F.sum(F.col("quantity") * F.col("weight")).alias("units"),
            F.sum(F.col("price") * F.col("weight")).alias("line_sales"),
        )
    )


@job
def top_items_per_city(
    spark: SparkSession, source: Source, *, count: int = 3
) -> DataFrame:
    """Return the top ``count`` menu items by units sold in each city, matching the order view.

    Orders are attributed to the truck's primary city. Ties are broken by item name, ascending.
    """
    city_columns = ("country", "primary_city")
    rank_window = Window.partitionBy(*city_columns).orderBy(
        F.desc("units"), "menu_item_name"
    )
    return (
        build_weighted_order_lines(
            spark, source, menu_columns=["menu_item_name"], truck_columns=city_columns
        )
        .filter(F.col("menu_item_name").isNotNull() & F.col("quantity").isNotNull())
        .groupBy(*city_columns, "menu_item_name")
        .agg(F.sum(F.col("quantity") * F.col("weight")).alias("units"))
        .withColumn("item_rank", F.row_number().over(rank_window))
        .filter(F.col("item_rank") <= count)
        .select(*city_columns, "item_rank", "menu_item_name", "units")
    )


@job
def sold_item_profit(spark: SparkSession, source: Source) -> DataFrame:
    """Return the line count and total and exact median profit per menu item, including refunds.

    Identical lines are pre-aggregated before any join or sort, which reduces a heavily skewed
    menu item to a few rows.
    """
    line_counts = count_identical_lines(read_table(spark, source, "order_detail"))
    profits = with_line_profit(line_counts, read_table(spark, source, "menu"))
    medians = exact_median(profits, "profit", ["menu_item_name"], weight="lines")
    return medians.toDF("menu_item_name", "line_count", "total_profit", "median_profit")


def count_identical_lines(order_lines: DataFrame) -> DataFrame:
    """Count order lines by menu item, quantity and price into a ``lines`` column."""
    return order_lines.groupBy("menu_item_id", "quantity", "price").agg(
        F.count("*").alias("lines")
    )


def with_line_profit(order_lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Join order lines to the menu and add ``profit``, dropping rows where it would be null."""
    costs = menu.select("menu_item_id", "menu_item_name", "cost_of_goods_usd")
    profit = F.col("price") - F.col("quantity") * F.col("cost_of_goods_usd")
    return (
        order_lines.filter(F.col("quantity").isNotNull() & F.col("price").isNotNull())
        .join(costs.filter(F.col("cost_of_goods_usd").isNotNull()), "menu_item_id")
        .withColumn("profit", profit)
    )
