"""Prefilter the order view's large tables by the join keys in a micro-batch of order lines.

A plain stream-static join would reshuffle every order, menu item and customer for each batch.
Instead, Bloom filters built from the batch's keys are applied at scan time, regardless of the
number of keys. The few false positives are dropped by the view's joins.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import split_by_bloom_filter
from tillhouse.scratch import materialized_briefly

# Order IDs are looked up in buckets of 2^8 to keep the key set small even for a large batch.
ORDER_BUCKET_BITS = 8


@contextmanager
def tables_for_batch(
    lines: DataFrame, at_rest: Mapping[str, DataFrame]
) -> Iterator[dict[str, DataFrame]]:
    """Yield the order view's prefiltered input tables, with ``lines`` as ``order_detail``."""
    with materialized_briefly(_get_order_id_ranges(lines), "batch-ids") as buckets:
        min_id, max_id = buckets.agg(F.min("least"), F.max("greatest")).first()
        # The range predicate skips whole Parquet files; the Bloom filter prunes the remaining rows.
        orders_in_range = (
            at_rest["order_header"]
            .filter(F.col("order_id").between(F.lit(min_id), F.lit(max_id)))
            .withColumn("run", F.shiftright("order_id", ORDER_BUCKET_BITS))
        )
        orders = _prefilter_by_keys(orders_in_range, buckets, "run").drop("run")
        yield {
            **at_rest,
            "order_detail": lines,
            "order_header": orders,
            "menu": _prefilter_by_keys(at_rest["menu"], lines, "menu_item_id"),
            "customer_loyalty": _prefilter_by_keys(
                at_rest["customer_loyalty"], orders, "customer_id"
            ),
        }


def _prefilter_by_keys(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    candidates, _ = split_by_bloom_filter(df, keys_df.select(join_key))
    return candidates


def _get_order_id_ranges(lines: DataFrame) -> DataFrame:
    return lines.groupBy(F.shiftright("order_id", ORDER_BUCKET_BITS).alias("run")).agg(
        F.min("order_id").alias("least"), F.max("order_id").alias("greatest")
    )
