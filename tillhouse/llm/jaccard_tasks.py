"""Executor-side steps of the Jaccard join, each run on one batch of texts or one tile."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.arrays import lengths_to_bounds, make_list_array, is_run_start
from tillhouse.llm.batches import Columns
from tillhouse.llm.count_tree import CountTree
from tillhouse.llm.shingles import (
    JaccardThreshold,
    build_count_vector,
    compute_intersection_sizes,
    build_shingle_sets,
    choose_vector_width,
)
from tillhouse.llm.tiles import label_connected_components, filter_tile_pairs

# A blocking key is a shingle hash whose lowest bits are replaced with log2 of the vector width.
WIDTH_BITS = 31

PROFILE_SCHEMA = """doc_id long, n_shingles long, spare int, digest binary, vectors array<array<short>>,
    shingle long, documents long"""
POSTING_SCHEMA = "doc_id long, group long, is_common boolean"
SHINGLE_SET_SCHEMA = (
    "group long, doc_id long, copies long, n_shingles long, shingles array<long>"
)
HUB_SCHEMA = "doc_id long, hub long, links long"


@dataclass(frozen=True)
class JaccardTasks:
    shingle_words: int
    threshold: JaccardThreshold

    def profiles(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Yield a profile per document, then a document count per shingle shared in the batch."""
        shingle_sets = build_shingle_sets(batch["text"], self.shingle_words)
        widths = [self.threshold.widths(len(shingles)) for shingles in shingle_sets]
        vectors = [
            build_count_vector(shingles, width)
            for shingles, doc_widths in zip(shingle_sets, widths)
            for width in doc_widths
        ]
        yield {
            "doc_id": batch["doc_id"],
            "n_shingles": np.array(list(map(len, shingle_sets))),
            "spare": np.array(
                [self.threshold.spare(len(shingles)) for shingles in shingle_sets]
            ),
            "digest": _hash_sets(shingle_sets),
            "vectors": make_list_array(
                lengths_to_bounds(list(map(len, widths))), _to_list_array(vectors)
            ),
        }
        sorted_shingles = np.sort(np.concatenate(shingle_sets))
        shared_shingles, repeat_counts = np.unique(
            sorted_shingles[~is_run_start(sorted_shingles)], return_counts=True
        )
        yield {"shingle": shared_shingles, "documents": repeat_counts + 1}

    def postings(self, batch: pa.RecordBatch, tiers: np.ndarray) -> Iterator[Columns]:
        """Yield the blocking keys for each document's rarest shingles.

        ``tiers`` maps the low bits of a shingle hash to its frequency tier.
        """
        row_indices, log_widths, prefixes = [], [], []
        for row_idx, shingles in enumerate(
            build_shingle_sets(batch["text"], self.shingle_words)
        ):
            rarest_first = np.argsort(tiers[shingles & (len(tiers) - 1)], kind="stable")
            for width in self.threshold.widths(len(shingles)):
                row_indices.append(row_idx)
                log_widths.append(width.bit_length() - 1)
                prefixes.append(
                    shingles[
                        rarest_first[: self.threshold.prefix_length(len(shingles))]
                    ]
                )
        lengths = list(map(len, prefixes))
        shingles = np.concatenate(prefixes)
        yield {
            "doc_id": batch["doc_id"].take(np.repeat(row_indices, lengths)),
            "group": shingles & ~WIDTH_BITS | np.repeat(log_widths, lengths),
            "is_common": tiers[shingles & (len(tiers) - 1)] > 0,
        }

    def sets(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Yield the shingle sets of texts that match the ``digest`` selected for their id."""
        shingle_sets = build_shingle_sets(batch["text"], self.shingle_words)
        rows = batch.append_column(
            "shingles", _to_list_array(shingle_sets)
        ).drop_columns("text")
        rows = rows.filter(
            pc.equal(_hash_sets(shingle_sets), batch["digest"].cast(pa.binary()))
        )
        yield dict(zip(rows.column_names, rows.columns))

    def bounded_hubs(self, tile: pa.RecordBatch) -> Columns:
        """Label connected components over the candidate pairs that pass the ``counts`` filter."""
        ids = tile["doc_id"].to_numpy()
        tree = CountTree(tile["counts"].flatten().to_numpy().reshape(len(ids), -1))
        pairs = filter_tile_pairs(tile, *tree.candidates(self.threshold))
        return {"doc_id": ids, "hub": ids[label_connected_components(len(ids), *pairs)]}

    def verified_hubs(self, tile: pa.RecordBatch) -> Columns:
        """Connect rows with similar ``shingles`` and count their matches, including duplicates."""
        ids, copy_counts, sizes = (
            tile[name].to_numpy() for name in ("doc_id", "copies", "n_shingles")
        )
        shingle_sets = np.split(
            tile["shingles"].flatten().to_numpy(), np.cumsum(sizes)[:-1]
        )
        width = choose_vector_width(sizes.max())
        tree = CountTree(
            np.array([build_count_vector(shingles, width) for shingles in shingle_sets])
        )
        left, right = filter_tile_pairs(tile, *tree.candidates(self.threshold))
        is_similar = self.threshold.is_met(
            compute_intersection_sizes(shingle_sets, left, right),
            sizes[left] + sizes[right],
        )
        left, right = left[is_similar], right[is_similar]
        src = np.concatenate([left, right])
        dst = np.concatenate([right, left])
        return {
            "doc_id": ids,
            "hub": ids[label_connected_components(len(ids), left, right)],
            "links": np.bincount(src, copy_counts[dst], len(ids)),
        }


def _hash_sets(shingle_sets: list[np.ndarray]) -> pa.Array:
    return pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary())


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return make_list_array(
        lengths_to_bounds(list(map(len, arrays))), np.concatenate(arrays)
    )
