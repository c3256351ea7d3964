"""Market basket analysis: menu items that are ordered together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import prepare_lookup
from tillhouse.registry import job
from tillhouse.scratch import materialize
from tillhouse.sources.tables import Source, read_table

DISHES_PER_CHUNK = 128


@job
def items_bought_together(
    spark: SparkSession, source: Source, *, min_orders: int = 2
) -> DataFrame:
    """Return item pairs that co-occur in at least ``min_orders`` orders, to suggest combos.

    An order's basket is the distinct item names of its lines with a positive quantity. ``lift`` is
    the ratio of observed co-occurrences to the number expected if the items were independent.
    """
    item_names = (
        read_table(spark, source, "menu")
        .select("menu_item_id", "menu_item_name")
        .dropna()
    )
    sold_lines = read_table(spark, source, "order_detail").filter(
        "order_id IS NOT NULL AND quantity > 0"
    )
    named_lines = sold_lines.join(
        prepare_lookup(item_names.distinct(), "menu_item_id"), "menu_item_id"
    )
    items = materialize(
        named_lines.selectExpr("order_id", "menu_item_name AS item").distinct(),
        "baskets",
    )
    item_counts = materialize(items.groupBy("item").count(), "dishes")
    basket_sizes = materialize(items.groupBy("order_id").count(), "sizes")

    pairs = (
        _generate_basket_pairs(items, basket_sizes).groupBy("item_a", "item_b").count()
    )
    pairs = pairs.withColumnRenamed("count", "pair_orders").filter(
        F.col("pair_orders") >= min_orders
    )
    for side in "ab":
        pairs = pairs.join(
            item_counts.toDF(f"item_{side}", f"orders_{side}"), f"item_{side}"
        )
    count_product = F.col("orders_a").cast("double") * F.col("orders_b")
    lift = F.col("pair_orders").cast("double") * basket_sizes.count() / count_product
    return pairs.select(
        "item_a", "item_b", "pair_orders", "orders_a", "orders_b", lift.alias("lift")
    )


def _generate_basket_pairs(items: DataFrame, basket_sizes: DataFrame) -> DataFrame:
    """Generate each basket's item pairs, salting the self-join to avoid skew from large baskets."""
    num_chunks = F.ceil(F.col("count") / DISHES_PER_CHUNK)
    items_with_size = items.join(basket_sizes.filter(F.col("count") > 1), "order_id")
    salted = items_with_size.select(
        "order_id", F.pmod(F.xxhash64("item"), num_chunks), "item"
    )
    replicated = items_with_size.select(
        "order_id", F.explode(F.sequence(F.lit(0), num_chunks - 1)), "item"
    )
    join_keys = ["order_id", "chunk"]
    pairs = salted.toDF(*join_keys, "item_a").join(
        replicated.toDF(*join_keys, "item_b"), join_keys
    )
    return pairs.filter("item_a < item_b")
