"""Find and resolve duplicate rows and keys.

Duplicate keys are rare, and comparing full rows requires shuffling them. Duplicate keys are
therefore found first, from the key column alone. As long as they are few enough to broadcast,
rows with unique keys are not shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import matching_rows, null_safe_join
from tillhouse.scratch import materialize


def split_unique_and_duplicates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a unique ``key`` and those with a duplicate one (null-safe)."""
    key_counts = df.groupBy(key).agg(F.count("*").alias("_rows"))
    duplicate_keys = materialize(
        key_counts.filter(F.col("_rows") > 1).select(key), "repeated-keys"
    )
    return null_safe_join(df, duplicate_keys, [key], "left_anti"), matching_rows(
        df, duplicate_keys
    )


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Return ``row_count`` and ``distinct_rows`` for each duplicated non-null ``key_value``."""
    _, duplicates_df = split_unique_and_duplicates(
        df.filter(F.col(key).isNotNull()), key
    )
    return (
        duplicates_df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows"))
    )


def without_copies(df: DataFrame, key: str) -> DataFrame:
    """Drop exact duplicates. Any ``key`` gives the same result; a nearly unique one is fastest."""
    unique_df, duplicates_df = split_unique_and_duplicates(df, key)
    return unique_df.unionByName(duplicates_df.distinct())


def deduplicate_by_mode(df: DataFrame, key: str) -> DataFrame:
    """Merge rows into one per ``key``, taking the most frequent value of each column.

    Nulls are ignored, and ties go to the smallest value compared as a string. ``source_rows``
    counts the merged rows. Frequencies are aggregated, so a key's rows are never collected.
    """
    unique_df, duplicates_df = split_unique_and_duplicates(df, key)
    column_types = {name: type_name for name, type_name in df.dtypes if name != key}
    string_values = F.array(*(F.col(name).cast("string") for name in column_types))
    sort_key = F.struct((-F.col("_votes")).alias("rank"), "_text")
    modes_df = (
        duplicates_df.select(key, F.posexplode(string_values).alias("_column", "_text"))
        .groupBy(key, "_column", "_text")
        .agg(F.count("*").alias("_votes"))
        .groupBy(key, "_column")
        .agg(
            F.min(F.when(F.col("_text").isNotNull(), sort_key))["_text"].alias("_text"),
            F.sum("_votes").alias("_rows"),
        )
    )
    merged_df = modes_df.groupBy(key).agg(
        *(
            F.max(F.when(F.col("_column") == position, F.col("_text")))
            .cast(type_name)
            .alias(name)
            for position, (name, type_name) in enumerate(column_types.items())
        ),
        F.max("_rows").alias("source_rows"),
    )
    return unique_df.withColumn("source_rows", F.lit(1)).unionByName(merged_df)
