"""Jobs that read the JSON document of each menu listing.

Documents come from many kitchens and have no fixed schema. Keys are case-sensitive. A missing path
or an invalid JSON document yields null rather than an error.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.documents import (
    get_variant_column,
    extract_string_elements,
    extract_text,
    extract_text_array,
    get_variant_type,
    extract_integer,
)
from tillhouse.functions.times import truncate_to_month
from tillhouse.operators.profiling import extract_variant_paths
from tillhouse.registry import job
from tillhouse.schemas import MENU_DOCUMENT, MONEY_TYPE
from tillhouse.sources.tables import Source, read_table
from tillhouse.warehouse.core import Warehouse

ITEM_ID_PATH = "$.menu_item_id"
INGREDIENTS_PATH = "$.menu_item_health_metrics[0].ingredients"


@job
def menu_ingredients(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the item id and the ingredient list from each listing's document.

    The id comes from the document and may differ from the table's column. The list preserves order
    and duplicates; non-string elements are serialized as compact JSON.
    """
    return _read_parsed_menu(spark, source).select(
        "menu_id",
        MENU_DOCUMENT,
        extract_integer(F.col("document"), ITEM_ID_PATH).alias("menu_item_id"),
        extract_text_array(F.col("document"), INGREDIENTS_PATH).alias("ingredients"),
    )


@job
def first_ingredient(
    spark: SparkSession, source: Source, *, dish: str = "Mango Sticky Rice"
) -> DataFrame:
    """Return the first ingredient in each listing of ``dish``. Only those documents are parsed."""
    listings = read_table(spark, source, "menu").filter(F.col("menu_item_name") == dish)
    ingredient = extract_text(
        get_variant_column(listings, MENU_DOCUMENT), f"{INGREDIENTS_PATH}[0]"
    )
    return listings.select(ingredient.alias("first_ingredient"))


@job
def document_types(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct top-level types of the documents; null means missing or invalid."""
    value_types = _read_parsed_menu(spark, source).select(
        get_variant_type(F.col("document")).alias("value_type")
    )
    return value_types.distinct()


@job
def document_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Count the occurrences of each value type at every JSON path in the documents.

    Low counts reveal schema drift that path extraction would silently ignore: a key with different
    casing, a quoted id, or a single ingredient where an array is expected.
    """
    paths = extract_variant_paths(_read_parsed_menu(spark, source), "document")
    return paths.groupBy("path", "value_type").agg(F.count("*").alias("occurrences"))


@job
def cost_variant_table(
    spark: SparkSession,
    source: Source,
    *,
    factor: Decimal = Decimal("2.0"),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Store costs as VARIANT numbers and read back each value, type and value times ``factor``.

    This shows how monetary values round-trip through a dynamically typed column: no precision is
    lost, and whole amounts change from DECIMAL to INTEGER. The table is dropped afterwards.
    """
    table_name = "main.raw_pos.menu_costs"
    column = "cost_of_goods_variant"
    costs = read_table(spark, source, "menu").select(
        F.col("cost_of_goods_usd").cast("variant")
    )
    warehouse = warehouse or Warehouse.scratch(spark)
    stored_costs = warehouse.create_table_as(table_name, costs, [column]).read()
    warehouse.drop(table_name)
    cost = F.variant_get(column, "$", MONEY_TYPE)
    return stored_costs.select(
        cost.alias("cost_of_goods"),
        get_variant_type(F.col(column)).alias("value_type"),
        (cost * F.lit(factor)).cast(MONEY_TYPE).alias("doubled"),
    )


@job
def ingredient_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Count order lines and portions per month and ingredient, for purchase planning.

    A listing's ingredients are the distinct strings in its list. Refunds are subtracted from the
    portions. Sales are pre-aggregated to one row per month and item before the join fans them out
    by ingredient, and documents are parsed per listing rather than per sale.
    """
    order_months = (
        read_table(spark, source, "order_header")
        .filter(F.col("order_ts").isNotNull())
        .select("order_id", truncate_to_month("order_ts").alias("order_month"))
    )
    sales = (
        read_table(spark, source, "order_detail")
        .filter(F.col("quantity").isNotNull())
        .join(order_months, "order_id")
        .groupBy("order_month", "menu_item_id")
        .agg(F.count("*").alias("lines"), F.sum("quantity").alias("quantity"))
    )
    ingredient = F.explode(
        F.array_distinct(extract_string_elements(F.col("document"), INGREDIENTS_PATH))
    )
    item_ingredients = _read_parsed_menu(spark, source).select(
        "menu_item_id", ingredient.alias("ingredient")
    )
    return (
        sales.join(item_ingredients, "menu_item_id")
        .groupBy("order_month", "ingredient")
        .agg(F.sum("lines").alias("line_count"), F.sum("quantity").alias("portions"))
    )


def _read_parsed_menu(spark: SparkSession, source: Source) -> DataFrame:
    menu = read_table(spark, source, "menu")
    return menu.withColumn("document", get_variant_column(menu, MENU_DOCUMENT))
