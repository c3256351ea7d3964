"""Menu and pricing queries, and ad hoc access to tables by name."""

import re
from collections.abc import Mapping, Sequence
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import routines
from tillhouse.functions.text import lower_case
from tillhouse.operators.ordering import exact_median
from tillhouse.registry import job
from tillhouse.schemas import SOURCE_TABLES
from tillhouse.sources.tables import Source, read_table, register_tables


def run_sql(
    spark: SparkSession,
    source: Source,
    text: str,
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a Spark SQL query, registering only the source tables it names (case-insensitive)."""
    tokens = set(re.findall(r"\w+", text.lower()))
    tables = source if isinstance(source, Mapping) else SOURCE_TABLES
    register_tables(spark, source, tokens.intersection(tables))
    return spark.sql(text, args=dict(args or {}))


@job
def menu_sql_lookup(
    spark: SparkSession,
    source: Source,
    *,
    text: str = "SELECT * FROM MENU WHERE Menu_Id = '10007'",
) -> DataFrame:
    """Run user-supplied SQL on the source tables; by default, look up a listing by a quoted ID.

    Spark compares the quoted ID as an exact integer and pushes the predicate down to the scan.
    """
    return run_sql(spark, source, text)


@job
def table_preview(
    spark: SparkSession,
    source: Source,
    *,
    table: str = "ORDER_HEADER",
    row_count: int = 100,
) -> DataFrame:
    """Return up to ``row_count`` arbitrary rows of a table, scanning only as much as needed."""
    return read_table(spark, source, table).limit(row_count)


@job
def warm_snack_count(
    spark: SparkSession,
    source: Source,
    *,
    category: str = "Snack",
    subcategory: str = "Warm Option",
) -> DataFrame:
    """Count the listings in a category and subcategory to measure menu coverage."""
    predicate = (F.col("item_category") == category) & (
        F.col("item_subcategory") == subcategory
    )
    return (
        read_table(spark, source, "menu")
        .filter(predicate)
        .agg(F.count("*").alias("item_count"))
    )


@job
def max_price_by_subcategory(spark: SparkSession, source: Source) -> DataFrame:
    """Return the maximum sale price per subcategory, in descending order.

    Nulls sort first so that subcategories with no prices are easy to spot.
    """
    return (
        read_table(spark, source, "menu")
        .groupBy("item_subcategory")
        .agg(F.max("sale_price_usd").alias("max_sales_price"))
        .orderBy(F.desc_nulls_first("max_sales_price"), "item_subcategory")
    )


@job
def median_profit_by_item(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact median profit per menu item, in descending order.

    An item has local and seasonal listings at different prices, and the median prevents an outlier
    from determining its rank. The median is null if no listing has both a price and a cost.
    """
    listings = read_table(spark, source, "menu").withColumn("profit", _listing_profit())
    return (
        exact_median(listings, "profit", ["menu_item_name"])
        .select("menu_item_name", F.col("median").alias("profit_usd"))
        .orderBy(F.desc_nulls_first("profit_usd"), "menu_item_name")
    )


@job
def brand_menu_items(
    spark: SparkSession, source: Source, *, brand: str = "Polar Ladle"
) -> DataFrame:
    """Return the menu item name of each listing for a truck brand."""
    menu = read_table(spark, source, "menu")
    return menu.filter(F.col("truck_brand_name") == brand).select("menu_item_name")


@job
def round_profit(
    spark: SparkSession,
    source: Source,
    *,
    brand: str = "Polar Ladle",
    dish: str = "Mango Sticky Rice",
) -> DataFrame:
    """Return whole-dollar profit per listing of a brand's dish, rounding half away from zero."""
    predicate = (F.col("truck_brand_name") == brand) & (F.col("menu_item_name") == dish)
    profit = F.round(_listing_profit()).cast("decimal(38,0)")
    listings = read_table(spark, source, "menu").filter(predicate)
    return listings.select("menu_item_name", profit.alias("profit"))


@job
def menu_price_functions(
    spark: SparkSession, source: Source, *, rate: Decimal = Decimal("1.35")
) -> DataFrame:
    """Return the minimum, maximum and currency-converted maximum price using SQL routines.

    The three routines remain registered in the session. Each rounds once, to cents, and fails on a
    result of 1000 or more instead of truncating it. Spark computes all three in a single scan.
    """
    query = """SELECT min_menu_price() AS min_price, max_menu_price() AS max_price,
                      max_menu_price_converted(:rate) AS max_price_converted"""
    return _run_routine_query(spark, source, routines.PRICE_EXTREMES, query, rate=rate)


@job
def winsorize(
    spark: SparkSession,
    source: Source,
    *,
    upper: Decimal = Decimal(11),
    lower: Decimal = Decimal(4),
) -> DataFrame:
    """Return each sale price alongside its value clamped to fixed bounds to limit outliers.

    The bounds are amounts, not percentiles, and null prices stay null. The SQL routine
    ``winsorize(amount, upper_bound, lower_bound)`` remains registered in the session.
    """
    query = """SELECT winsorize(sale_price_usd, :upper, :lower) AS binned_price, sale_price_usd
               FROM menu"""
    return _run_routine_query(
        spark, source, [routines.WINSORIZE], query, upper=upper, lower=lower
    )


@job
def menu_prices_above(
    spark: SparkSession, source: Source, *, floor: Decimal = Decimal(15)
) -> DataFrame:
    """Return listings priced strictly above ``floor``, highest first, via a SQL table function."""
    query = "SELECT * FROM menu_prices_above(:bound)"
    return _run_routine_query(
        spark, source, [routines.MENU_PRICES_ABOVE], query, bound=floor
    )


@job
def menu_prices_above_matching(
    spark: SparkSession,
    source: Source,
    *,
    floor: Decimal = Decimal(15),
    pattern: str = "%chicken%",
) -> DataFrame:
    """Return listings priced above ``floor`` whose name matches a case-insensitive LIKE pattern.

    The filter is applied to the routine's result, and Spark pushes it below the routine's sort.
    """
    matches_pattern = F.like(lower_case(F.col("item")), lower_case(F.lit(pattern)))
    return menu_prices_above(spark, source, floor=floor).filter(matches_pattern)


@job
def menu_prices_below(
    spark: SparkSession, source: Source, *, ceiling: Decimal = Decimal(3)
) -> DataFrame:
    """Return listings priced strictly below ``ceiling``, highest first, via a SQL table function."""
    query = "SELECT * FROM menu_prices_below(:bound)"
    return _run_routine_query(
        spark, source, [routines.MENU_PRICES_BELOW], query, bound=ceiling
    )


def _listing_profit() -> Column:
    return F.col("sale_price_usd") - F.col("cost_of_goods_usd")


def _run_routine_query(
    spark: SparkSession,
    source: Source,
    required_routines: Sequence[str],
    query: str,
    **args: Decimal,
) -> DataFrame:
    register_tables(spark, source, ["menu"])
    routines.register_routines(spark, required_routines)
    return spark.sql(query, args=args)
