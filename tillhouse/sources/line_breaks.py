"""Reassemble CSV records that contain quoted line breaks, using multiple tasks per file.

A line starts a record if it is preceded by an even number of quotes in its file. Each file block
counts its record starts for both possible quote parities at the start of the block. A running sum
over the blocks then gives the actual parity and the number of preceding records.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.scratch import materialize
from tillhouse.sources.records import LINE


def join_quoted_lines(
    lines: DataFrame, file_cols: Sequence[str], block_col: str, line_end: str
) -> DataFrame:
    """Return one ``LINE`` per record, with the ``file_cols`` that identify its file.

    ``lines`` must come directly from a file scan, with each line's split offset in
    ``block_col``. An unclosed quote turns the rest of its file into one malformed record.
    """
    block_window = Window.partitionBy(*file_cols, block_col).orderBy("place")
    indexed_df = (
        lines.withColumn("place", F.monotonically_increasing_id())
        .withColumn("quotes", F.regexp_count(LINE, F.lit('"')))
        .withColumn(
            "after_odd", (F.sum("quotes").over(block_window) - F.col("quotes")) % 2
        )
        .withColumn("odd_starts", F.sum("after_odd").over(block_window))
        .withColumn("even_starts", F.sum(1 - F.col("after_odd")).over(block_window))
    )
    indexed_df = materialize(indexed_df, "lines")

    preceding_blocks = (
        Window.partitionBy(*file_cols)
        .orderBy(block_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    record_starts = F.when(F.col("in_quotes"), F.col("odd_starts")).otherwise(
        F.col("even_starts")
    )
    blocks_df = (
        indexed_df.groupBy(*file_cols, block_col)
        .agg(
            F.sum("quotes").alias("quotes"),
            F.max("odd_starts").alias("odd_starts"),
            F.max("even_starts").alias("even_starts"),
        )
        .withColumn(
            "in_quotes", F.zeroifnull(F.sum("quotes").over(preceding_blocks)) % 2 == 1
        )
        .select(
            *file_cols,
            block_col,
            "in_quotes",
            F.sum(record_starts).over(preceding_blocks).alias("records_before")
        )
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct(block_col, "place", LINE)))
    return (
        indexed_df.join(blocks_df, [*file_cols, block_col])
        .groupBy(
            *file_cols, (F.zeroifnull("records_before") + record_starts).alias("record")
        )
        .agg(F.array_join(sorted_lines[LINE], line_end).alias(LINE))
        .select(LINE, *file_cols)
    )
