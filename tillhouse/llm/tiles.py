"""Partition pairwise comparisons within arbitrarily large groups into tasks of bounded size."""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import map_groups
from tillhouse.operators.joins import prepare_lookup


def assign_tiles(members: DataFrame, chunk_load: int) -> DataFrame:
    """Replicate each member to every ``tile`` and ``side`` needed to compare it within its group.

    ``members`` has ``group``, ``doc_id``, ``load`` and ``settled``. Each group is hash-partitioned
    into chunks of about ``chunk_load``, and a tile is one chunk or a pair. Two ``settled`` members
    need no comparison, so they are chunked separately and a mostly settled group takes linear
    work. Every other pair is compared in exactly one tile; see ``filter_tile_pairs``.
    """
    is_settled, load = F.col("settled"), F.col("load")
    group_stats = members.groupBy("group").agg(
        F.ceil(F.sum(F.when(~is_settled, load).otherwise(0)) / chunk_load).alias(
            "open_chunks"
        ),
        F.ceil(F.sum(F.when(is_settled, load).otherwise(0)) / chunk_load).alias(
            "settled_chunks"
        ),
        F.count("*").alias("members"),
    )
    pending_groups = prepare_lookup(
        group_stats.filter("open_chunks > 0 AND members > 1"), "group"
    )
    id_hash = F.xxhash64("doc_id")
    open_chunks = F.col("open_chunks")
    chunk = F.when(
        is_settled, open_chunks + F.pmod(id_hash, "settled_chunks")
    ).otherwise(F.pmod(id_hash, open_chunks))
    num_replicas = F.when(is_settled, open_chunks).otherwise(
        open_chunks + F.col("settled_chunks")
    )
    replicated_df = members.join(pending_groups, "group").select(
        *members.columns,
        chunk.alias("chunk"),
        F.explode(F.sequence(F.lit(0), num_replicas - 1)).alias("other"),
    )
    return replicated_df.select(
        *members.columns,
        (
            F.shiftleft(F.least("chunk", "other"), 32) + F.greatest("chunk", "other")
        ).alias("tile"),
        F.sign(F.col("chunk") - F.col("other")).cast("int").alias("side"),
    ).drop("load", "settled")


def map_tiles(
    tiled_df: DataFrame,
    search_fn: Callable[[pa.RecordBatch], Mapping[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Apply ``search_fn`` to each tile, with rows sorted by ``doc_id``."""
    return map_groups(tiled_df, ["group", "tile"], ["doc_id"], search_fn, schema)


def filter_tile_pairs(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep all row pairs in a single-chunk tile, or only cross-chunk pairs in a two-chunk tile."""
    sides = tile["side"].to_numpy()
    belongs_to_tile = sides[left] + sides[right] == 0
    return left[belongs_to_tile], right[belongs_to_tile]


def label_connected_components(
    num_rows: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each row with the smallest row index in its connected component."""
    roots = np.arange(num_rows)
    while (roots_differ := roots[left] != roots[right]).any():
        left = left[roots_differ]
        right = right[roots_differ]
        edge_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
