"""Approximate aggregations that use fixed-size sketches to avoid large shuffles."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.sql_text import identifier

MERGE_FAN_IN = 256

# 2^13 HyperLogLog registers give a standard error of about 1.2%; small sets are almost exact.
DISTINCT_SKETCH_BITS = 13

# A frequent-items sketch tracking m items over n rows has a count error of at most factor * n / m.
SKETCH_ERROR_FACTOR = 3.5

# Number of hash buckets per group, which are summarized in parallel.
MEDIAN_SHARES = 256


def find_frequent_values(
    df: DataFrame, column: str, share: float, tolerance: float
) -> DataFrame:
    """Find the heavy hitters among non-null values, with an ``estimate`` of each one's count.

    Every value with at least ``share`` of the rows is reported, and none with less than
    ``share - tolerance``. The estimation error is at most half the tolerance. One pass builds a
    sketch per task, and the sketches are merged in two levels so that no task reads them all.
    """
    if not 0 < tolerance < share <= 1:
        raise ValueError("the tolerance must lie between 0 and the share")
    max_tracked = math.ceil(2 * SKETCH_ERROR_FACTOR / tolerance)
    max_results = math.ceil(1 / (share - tolerance))
    max_tracked = max(max_tracked, max_results)
    partial_sketches = (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.floor(F.spark_partition_id() / MERGE_FAN_IN))
        .agg(
            F.expr(
                f"approx_top_k_accumulate({identifier(column)}, {max_tracked})"
            ).alias("sketch"),
            F.count("*").alias("row_count"),
        )
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {max_results})"
    # Group by a constant so empty input yields no rows; Spark fails when combining zero sketches.
    merged_df = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(top_k_sql).alias("top"), F.sum("row_count").alias("row_count")
    )
    return (
        merged_df.select("row_count", F.inline("top"))
        .filter(F.col("count") >= F.col("row_count") * (share - tolerance / 2))
        .select(F.col("item").alias(column), F.col("count").alias("estimate"))
    )


def approx_median(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    weight: str,
    rank_error: float,
) -> DataFrame:
    """Compute each group's non-null ``value_count`` and approximate weighted ``median``.

    The median is always one of the group's values. ``weight`` names a column holding the number of
    rows each row represents, which the built-in approximation does not support. Each group's values
    are hashed into buckets, and each bucket is split into quantile bins represented by their
    maximum. This shifts any value's rank by less than ``rank_error`` of the rows, and leaves at
    most about ``MEDIAN_SHARES / rank_error`` rows per group.
    """
    if rank_error <= 0:
        raise ValueError("the rank error must be above 0")

    def add_cumulative_weights(
        weighted_df: DataFrame, *partition_cols: str
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(value_col)
        cumulative, total = (
            F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, frame_end))
            for frame_end in (Window.currentRow, Window.unboundedFollowing)
        )
        return weighted_df.withColumns(
            {"_before": cumulative - F.col(weight), "_total": total}
        )

    bucketed_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.sum(weight).alias(weight))
        .withColumn("_share", F.pmod(F.xxhash64(value_col), F.lit(MEDIAN_SHARES)))
    )
    quantile_bin = F.floor(F.col("_before") / (F.col("_total") * rank_error))
    summary_df = (
        add_cumulative_weights(bucketed_df, *group_cols, "_share")
        .groupBy(*group_cols, "_share", quantile_bin.alias("_run"))
        .agg(F.max(value_col).alias(value_col), F.sum(weight).alias(weight))
    )
    in_lower_half = 2 * F.col("_before") < F.col("_total")
    return (
        add_cumulative_weights(summary_df, *group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum(weight).alias("value_count"),
            F.max(F.when(in_lower_half, F.col(value_col))).alias("median"),
        )
    )
