"""Partition documents into byte-balanced shards with a k-d tree over metadata, in pure Spark SQL.

Each shard covers one bounding box of the metadata space, so a job that filters on language, source
or size range can skip most shards.

Each row has one sort key per dimension: the coordinate in the high bits and a tiebreaker hash in
the low bits. This lets a median split a skewed value, such as one shared by a third of all rows.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillhouse.llm.batches import as_text
from tillhouse.llm.groups import join_salted
from tillhouse.scratch import materialize
from tillhouse.session import get_shuffle_partitions

ROW_OVERHEAD_BYTES = 16

_COORDINATE_RANGE = 1 << 20
_TIEBREAKER_RANGE = 1 << 42
_HISTOGRAM_CELLS = 8192
_MIN_BINS = 16


@dataclass
class _SplitSearch:
    """Search state for the split key of the node covering shards ``first`` to ``end`` - 1.

    The key is between ``low`` and ``high`` in ``dimension``. ``before`` is the total bytes before
    that range, across all shards. When the search ends, keys below ``low`` go to the left child.
    """

    first: int
    end: int
    start_bytes: int
    before: int = 0
    dimension: int = 0
    low: int = 0
    high: int = -1

    @property
    def middle(self) -> int:
        return (self.first + self.end) // 2

    @property
    def is_open(self) -> bool:
        return self.low <= self.high


def assign_shards(
    docs: DataFrame,
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
    dimensions: Sequence[str] = ("lang", "source"),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and consecutive ``slot``.

    Pass either the number of ``shards`` or ``target_bytes`` per shard. A row's size is its text's
    UTF-8 length plus 16 bytes, and is a dimension alongside the named columns. Numeric columns are
    ordered by value, others by hash. Each node is split along its widest dimension at the exact
    weighted median (or the corresponding quantile for an odd number of shards) until the leaves
    reach the target size. The columns in ``carry`` are passed through in the ``row`` struct.

    Duplicate texts are co-located using their minimum coordinates, unless together they would fill
    over half a shard. Each boundary is within half such a group or row of its ideal position.

    A null text has zero bytes, and null or non-finite coordinates sort first. Ties are broken by
    text hash. Null ids and duplicate rows get their own slots. With few or very long texts some
    shards stay empty, and empty input gives an empty result.
    """
    if (shards is None) == (target_bytes is None) or (shards or target_bytes or 0) < 1:
        raise ValueError("give either shards or target_bytes, as a positive number")
    text = as_text("text")
    size = (F.octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size")
    dimension_cols = [size, *map(F.col, dimensions)]
    metadata_df = docs.select(
        F.col("doc_id").cast("long"),
        size,
        F.crc32(text.cast("binary")).alias("text_crc32"),
        *([F.struct(*carry).alias("row")] if carry else []),
        F.xxhash64(text).alias("text_hash"),
        F.monotonically_increasing_id().alias("serial"),
        *(column.alias(f"value_{dim}") for dim, column in enumerate(dimension_cols)),
    )
    metadata_df = materialize(metadata_df, "sizes")
    total_bytes = metadata_df.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, ceil(total_bytes / target_bytes))
    keyed_df = materialize(
        _build_sort_keys(metadata_df, len(dimension_cols), total_bytes / shards / 2),
        "points",
    )

    # Until a row reaches a leaf, its shard column holds the first shard of its current node.
    sharded_df = keyed_df.withColumn("shard", F.lit(0))
    splits = [_SplitSearch(0, shards, 0)]
    while splits := [split for split in splits if split.end - split.first > 1]:
        _choose_split_dimensions(sharded_df, splits, len(dimension_cols))
        while any(split.is_open for split in splits):
            _narrow_split_ranges(
                sharded_df,
                [split for split in splits if split.is_open],
                total_bytes,
                shards,
            )
        split = _lookup_node_split(splits)
        goes_right = F.col("keys")[split.dimension] >= split.low
        sharded_df = sharded_df.withColumn(
            "shard", F.when(goes_right, split.middle).otherwise(F.col("shard"))
        )
        splits = [child for parent in splits for child in _create_child_splits(parent)]
    assignments = _assign_slots(materialize(sharded_df.drop("keys"), "shards"))
    return assignments.select(
        "doc_id", "size", "text_crc32", "shard", "slot", *["row"] * bool(carry)
    )


def write_shards(docs: DataFrame, path: str, **options) -> None:
    """Write each shard as one Parquet file, sorted by slot, to partition ``shard=N`` of ``path``.

    Each file has a ``slot`` column and a ``row`` struct containing all the document's columns.
    """
    assignments = assign_shards(docs, carry=["*"], **options).select(
        "shard", "slot", "row"
    )
    sorted_df = assignments.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path)


def _build_sort_keys(
    metadata_df: DataFrame, num_dimensions: int, max_group_bytes: float
) -> DataFrame:
    """Replace each row's dimension values with an array of sort ``keys``."""
    value_cols = [f"value_{dim}" for dim in range(num_dimensions)]
    scaled_df = metadata_df.withColumns(
        {name: _scale_coordinate(metadata_df, name) for name in value_cols}
    )
    text_groups = scaled_df.groupBy("text_hash").agg(
        (F.sum("size") <= max_group_bytes).alias("stays_whole"),
        F.array(*map(F.min, value_cols)).alias("corner"),
    )
    joined_df = join_salted(scaled_df, text_groups, "text_hash", spread_by="serial")
    row_point = F.struct(
        F.array(*value_cols).alias("at"), F.xxhash64("serial").alias("tie")
    )
    group_point = F.struct(F.col("corner").alias("at"), F.col("text_hash").alias("tie"))
    point = F.when(F.col("stays_whole"), group_point).otherwise(row_point)
    keys = (
        point.at[dim] * _TIEBREAKER_RANGE + F.pmod(point.tie, F.lit(_TIEBREAKER_RANGE))
        for dim in range(num_dimensions)
    )
    return joined_df.withColumn("keys", F.array(*keys)).drop(
        *value_cols, "stays_whole", "corner"
    )


def _scale_coordinate(df: DataFrame, col_name: str) -> Column:
    """Min-max scale a column to integers so that all dimensions start with the same range."""
    value = F.col(col_name).cast("double")
    if not isinstance(df.schema[col_name].dataType, NumericType):
        value = F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name).cast("double"))
    value = F.when(F.abs(value) < float("inf"), value / 2)
    min_value, max_value = df.agg(F.min(value), F.max(value)).first()
    normalized = F.try_divide(
        value - F.lit(min_value), F.lit(max_value) - F.lit(min_value)
    )
    return F.coalesce(F.floor(normalized * (_COORDINATE_RANGE - 2)) + 1, F.lit(0))


def _choose_split_dimensions(
    df: DataFrame, splits: list[_SplitSearch], num_dimensions: int
) -> None:
    """Initialize each split search to the full key range of its node's widest dimension."""
    keys = [F.col("keys")[dim] for dim in range(num_dimensions)]
    ranges = F.array(*(F.array(F.min(key), F.max(key)) for key in keys))
    bounding_boxes = dict(df.groupBy("shard").agg(ranges).collect())
    for split in splits:
        split.before = split.start_bytes
        if box := bounding_boxes.get(split.first):
            widths = [
                high // _TIEBREAKER_RANGE - low // _TIEBREAKER_RANGE
                for low, high in box
            ]
            split.dimension = widths.index(max(widths))
            split.low, split.high = box[split.dimension]


def _narrow_split_ranges(
    df: DataFrame, splits: list[_SplitSearch], total_bytes: int, shards: int
) -> None:
    """Build a byte-weighted histogram of each search range and narrow it to the median's bin.

    One aggregation covers all nodes of a tree level, and only the bins are collected to the driver.
    """
    num_bins = max(_MIN_BINS, _HISTOGRAM_CELLS // len(splits))
    node_split = _lookup_node_split(splits)
    key = F.col("keys")[node_split.dimension]
    bin_index = F.floor(
        (key - node_split.low) / (node_split.high - node_split.low + 1) * num_bins
    )
    binned = df.groupBy(
        "shard", F.when(key.between(node_split.low, node_split.high), bin_index)
    )
    histograms = defaultdict(list)
    for shard, bin_index, *bin_stats in binned.agg(
        F.min(key), F.max(key), F.sum("size")
    ).collect():
        if bin_index is not None:
            histograms[shard].append(bin_stats)

    for split in splits:
        target_offset = total_bytes * split.middle // shards
        for low, high, size in sorted(histograms[split.first]):
            if split.before + size > target_offset and (
                low < high or 2 * (target_offset - split.before) < size
            ):
                split.low, split.high = low, high if low < high else -1
                break
            split.before, split.low = split.before + size, high + 1


def _lookup_node_split(splits: list[_SplitSearch]) -> Column:
    """Look up the split for a row's node, or null, in a literal of at most one entry per shard."""
    fields = "middle", "dimension", "low", "high"
    entries = [None] * (splits[-1].first + 1)
    for split in splits:
        entries[split.first] = {name: getattr(split, name) for name in fields}
    schema = "array<struct<middle: int, dimension: int, low: long, high: long>>"
    return F.get(F.from_json(F.lit(json.dumps(entries)), schema), "shard")


def _create_child_splits(split: _SplitSearch) -> tuple[_SplitSearch, _SplitSearch]:
    return _SplitSearch(split.first, split.middle, split.start_bytes), _SplitSearch(
        split.middle, split.end, split.before
    )


def _assign_slots(df: DataFrame) -> DataFrame:
    """Number each shard's rows in hash order, using stripes so no task sorts an entire shard."""
    num_stripes = get_shuffle_partitions(df.sparkSession)
    striped_df = df.withColumn(
        "stripe", F.pmod(F.xxhash64("serial"), F.lit(num_stripes))
    )
    preceding_rows = F.sum("count").over(
        Window.partitionBy("shard").orderBy("stripe")
    ) - F.col("count")
    stripe_offsets = (
        striped_df.groupBy("shard", "stripe")
        .count()
        .withColumn("first_slot", preceding_rows)
    )
    stripe_window = Window.partitionBy("shard", "stripe").orderBy(
        F.xxhash64("serial"), "serial"
    )
    slot = F.col("first_slot") + F.row_number().over(stripe_window) - 1
    return striped_df.join(stripe_offsets, ["shard", "stripe"]).withColumn("slot", slot)
