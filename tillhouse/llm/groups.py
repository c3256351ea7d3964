"""Skew-resistant joins for data where one duplicate group holds a large share of the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import get_shuffle_partitions


def join_salted(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Inner join ``df`` to ``lookup_df``, which must have one row per ``join_key``, with salting.

    The salt is a hash of the ``spread_by`` column, and each lookup row is replicated once per salt
    its key uses. A rare key needs only one replica, while a hot key is spread across all tasks.
    """
    num_salts = get_shuffle_partitions(df.sparkSession)
    salted = df.withColumn("salt", F.pmod(F.xxhash64(spread_by), F.lit(num_salts)))
    salted_lookup = salted.select(join_key, "salt").distinct().join(lookup_df, join_key)
    return salted.join(salted_lookup, [join_key, "salt"]).drop("salt")


def row_key(doc_id: Column, content: Column) -> Column:
    """Build a non-null composite key from ``doc_id`` and a hash of ``content``."""
    return F.concat_ws(":", F.xxhash64(content).cast("string"), doc_id.cast("string"))


def to_keyed_rows(df: DataFrame, key: Column) -> DataFrame:
    """Return ``row_key`` and a ``row`` struct that nests all columns to avoid name collisions."""
    return df.select(key.alias("row_key"), F.struct("*").alias("row"))
