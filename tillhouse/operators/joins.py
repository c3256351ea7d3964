"""Helpers for skew-resistant joins and balanced unions."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The Bloom filter is capped at 2^20 64-bit words, regardless of the number of keys.
BLOOM_WORD_BITS = 20
BLOOM_BITS_PER_KEY = 4


def mask_partitioning(key: str) -> Column:
    """Wrap ``key`` in a no-op expression that hides its partitioning from the planner.

    Spark only splits a skewed join key if the join has its own shuffles. Next to an aggregate on
    the same key, it would reuse one shuffle and send all rows for that key to a single task.
    """
    return F.greatest(key, key)


def prepare_lookup(aggregated_df: DataFrame, key: str) -> DataFrame:
    """Prepare a DataFrame grouped by ``key`` for a join with data that may be skewed on it.

    This costs a shuffle of the aggregated side, whose runtime size statistics also let Spark
    broadcast it when it is small.
    """
    return aggregated_df.withColumn(key, mask_partitioning(key))


def get_distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of ``key``, prepared for a join with skewed data."""
    return prepare_lookup(df.select(key).dropna().distinct(), key)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def matching_rows(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` with ``keys_df`` on all columns of ``keys_df``, using null-safe equality."""
    matched_df = null_safe_join(df, keys_df, keys_df.columns, "left_semi")
    return matched_df.withColumns(
        {name: mask_partitioning(name) for name in keys_df.columns}
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidate matches for ``keys_df`` and non-matches, without shuffling it.

    When the keys are too many to broadcast, only the candidates need to be shuffled for the join.
    The Bloom filter has a bounded size: more keys only raise the false positive rate. Rows with
    equal keys go to the same output. Matching is null-safe, and keys are cast to the column types
    of ``df``.
    """
    key_hash = F.xxhash64(
        *(F.col(n).try_cast(df.schema[n].dataType) for n in keys_df.columns)
    )
    word_index = F.shiftrightunsigned(key_hash, 64 - BLOOM_WORD_BITS)
    bit_positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63) for n in range(BLOOM_BITS_PER_KEY)
    )
    one = F.lit(1).cast("bigint")
    key_mask = reduce(
        lambda mask, bit: mask.bitwiseOR(bit),
        (
            F.call_function("shiftleft", one, position.cast("int"))
            for position in bit_positions
        ),
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(key_mask).alias("_bits")
    )
    joined_df = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = F.col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
    return tuple(
        joined_df.filter(condition).drop(*bloom_filter.columns)
        for condition in (might_match, ~might_match)
    )


def exclude_matching_rows(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return all but the ``matching_rows``. Rows the Bloom filter rules out are never shuffled."""
    candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df)
    # Few candidates survive the anti join, so rebalance to avoid writing a tiny file per task.
    return unmatched_df.union(
        null_safe_join(candidates_df, keys_df, keys_df.columns, "anti").hint(
            "rebalance"
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name in a balanced tree to keep query planning cheap."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))
