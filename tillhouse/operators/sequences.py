"""Find gaps in a column of sequence numbers without a global sort."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import union_all

# Gaps are found within blocks of 2^22, then between those within blocks of 2^43, and finally
# across all blocks. This limits each window partition to about four million rows.
BLOCK_BITS = (22, 43)


def find_missing_ranges(df: DataFrame, column: str) -> DataFrame:
    """Return ``first_missing`` and ``last_missing`` for each gap between observed integers."""
    ranges = _compress_to_ranges(df, column)
    gap_dfs = []
    for bits in BLOCK_BITS:
        ranges = ranges.withColumn("block", F.shiftright("first", bits))
        gap_dfs.append(_find_gaps_within_blocks(ranges))
        ranges = ranges.groupBy("block").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
    return union_all(
        [*gap_dfs, _find_gaps_within_blocks(ranges.withColumn("block", F.lit(0)))]
    )


def _compress_to_ranges(df: DataFrame, column: str) -> DataFrame:
    """Return disjoint ranges from ``first`` to ``last`` that cover exactly the observed numbers.

    Numbers are shuffled as bitmaps of 64 consecutive values. A full bitmap yields a single range.
    """
    bitmaps = (
        df.select(F.col(column).cast("bigint").alias("number"))
        .dropna()
        .groupBy(F.expr("number & ~63").alias("base"))
        .agg(F.expr("bit_or(shiftleft(1L, int(number & 63)))").alias("word"))
    )
    set_bits_sql = "filter(sequence(0, 63), bit -> getbit(word, bit) = 1)"
    range_starts = bitmaps.selectExpr(
        "*", f"explode(if(word = -1, array(0), {set_bits_sql})) AS bit"
    )
    return range_starts.selectExpr(
        "base + bit AS first", "base + if(word = -1, 63, bit) AS last"
    )


def _find_gaps_within_blocks(ranges: DataFrame) -> DataFrame:
    next_start = F.lead("first").over(Window.partitionBy("block").orderBy("first"))
    return (
        ranges.select("last", (next_start - 1).alias("last_missing"))
        .filter(F.col("last") < F.col("last_missing"))
        .select((F.col("last") + 1).alias("first_missing"), "last_missing")
    )
