"""Exact medians, percentiles and ranks that never sort a whole group or table in one task.

Each needs the number of rows preceding a value. Rows are first counted per distinct value. The
values are then split into narrow range buckets: cumulative counts within buckets are computed in
parallel, and only one total per bucket goes through the group-wide window.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import null_safe_join
from tillhouse.scratch import materialize

# A bucket spans under 1% of its values' magnitude; 38 digits need fewer than 23,000 buckets.
BUCKETS_PER_LOG_UNIT = 128


def compute_cumulative_frequencies(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str] = (),
    weight: str | None = None,
    descending: bool = False,
) -> DataFrame:
    """Compute ``frequency``, ``rows_before`` and ``group_rows`` per group and distinct value.

    ``weight`` names a column holding the number of rows each row represents. Nulls sort first.
    """
    numeric_value = F.col(value_col).cast("double")
    bucket = F.floor(
        F.signum(numeric_value) * F.log1p(F.abs(numeric_value)) * BUCKETS_PER_LOG_UNIT
    )
    sort_order = F.desc_nulls_first if descending else F.asc_nulls_first

    def sum_preceding(
        column: str, partition_cols: Sequence[str], order_col: str
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(sort_order(order_col))
        return F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(column)

    # Struct fields compare null-safely, so one shuffle by bucket serves both a window and the join.
    group_key = F.struct(F.lit(True).alias("_any"), *group_cols)
    frequencies = (
        df.groupBy(*group_cols, value_col)
        .agg((F.sum(weight) if weight else F.count("*")).alias("frequency"))
        .select(
            F.struct(group_key.alias("of"), bucket.alias("no")).alias("_band"),
            value_col,
            "frequency",
        )
    )
    bucket_offsets = (
        frequencies.groupBy("_band")
        .agg(F.sum("frequency").alias("_size"))
        .select(
            "_band",
            sum_preceding("_size", ["_band.of"], "_band.no").alias("_before_band"),
            F.sum("_size").over(Window.partitionBy("_band.of")).alias("group_rows"),
        )
    )
    local_offsets = frequencies.withColumn(
        "_in_band", sum_preceding("frequency", ["_band"], value_col)
    )
    return local_offsets.join(bucket_offsets.hint("merge"), "_band").select(
        *(F.col("_band.of")[name].alias(name) for name in group_cols),
        value_col,
        "frequency",
        (F.col("_before_band") + F.col("_in_band")).alias("rows_before"),
        "group_rows",
    )


def exact_median(
    df: DataFrame, value_col: str, group_cols: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute ``value_count``, ``total`` and ``median`` of each group's non-null decimal values.

    The built-in median holds all values of a group in memory and returns a double.
    """
    # Keep nulls with zero weight so that an all-null group still produces a row.
    row_weight = F.when(F.col(value_col).isNull(), 0).otherwise(
        F.col(weight) if weight else 1
    )
    frequencies = compute_cumulative_frequencies(
        df.withColumn("_weight", row_weight), value_col, group_cols, "_weight"
    )
    twice_cumulative_count = 2 * (F.col("rows_before") + F.col("frequency"))
    lower = F.min(
        F.when(twice_cumulative_count >= F.col("group_rows"), F.col(value_col))
    )
    upper = F.min(
        F.when(twice_cumulative_count > F.col("group_rows"), F.col(value_col))
    )
    return frequencies.groupBy(*group_cols).agg(
        F.sum("frequency").alias("value_count"),
        F.sum(F.col(value_col) * F.col("frequency")).alias("total"),
        ((lower + upper) / 2).alias("median"),
    )


def exact_percentiles(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    percents: Mapping[str, int],
) -> DataFrame:
    """Compute each group's non-null ``value_count`` and one column per entry in ``percents``.

    Uses the nearest-rank method: the smallest value with at least the given percentage of values
    at or below it.
    """
    frequencies = compute_cumulative_frequencies(
        df.filter(F.col(value_col).isNotNull()), value_col, group_cols
    )
    cumulative_count = F.col("rows_before") + F.col("frequency")

    def compute_percentile(percent: int) -> Column:
        return F.min(
            F.when(
                100 * cumulative_count >= percent * F.col("group_rows"),
                F.col(value_col),
            )
        )

    return frequencies.groupBy(*group_cols).agg(
        F.sum("frequency").alias("value_count"),
        *(
            compute_percentile(percent).alias(name)
            for name, percent in percents.items()
        ),
    )


def rank_descending(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Prepend ``rank_col``: 1 plus the number of rows with a greater value. Nulls rank first."""
    ranks = compute_cumulative_frequencies(df, value_col, descending=True).select(
        value_col, (F.col("rows_before") + 1).alias(rank_col)
    )
    # Materialize the ranks, or Spark would estimate ``df`` to be the smaller side and broadcast it.
    ranked_df = null_safe_join(df, materialize(ranks, "ranks"), [value_col], "inner")
    return ranked_df.select(rank_col, *df.columns)


def top_n_with_ties(df: DataFrame, value_col: str, n: int, rank_col: str) -> DataFrame:
    """Return the rows whose descending rank by non-null ``value_col`` is at most ``n``."""
    # The window and the broadcast process at most ``n`` rows, however many tie for last place.
    top_values = df.select(value_col).dropna().orderBy(F.desc(value_col)).limit(n)
    ranks = top_values.withColumn(
        rank_col, F.rank().over(Window.orderBy(F.desc(value_col))).cast("bigint")
    )
    return df.join(F.broadcast(ranks.distinct()), value_col).select(
        rank_col, *df.columns
    )
