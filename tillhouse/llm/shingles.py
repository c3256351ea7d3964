"""Word shingle sets and the size, overlap and prefix bounds implied by a Jaccard threshold."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import distinct, is_run_start
from tillhouse.llm.words import TokenizedTexts, compute_window_hashes

_MIN_WIDTH = 32
_WIDTH_STEP = 4
_SHINGLES_PER_BUCKET = 4
_SHINGLES_PER_SPARE = 20
_WORDS_PER_BATCH = 1 << 18


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return sorted, distinct 64-bit shingle hashes per text. A too-short text is one shingle."""
    words = TokenizedTexts(texts)
    padding = shingle_words - 1
    padded_hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    hashes = compute_window_hashes(padded_hashes, shingle_words).view(np.int64)
    starts = words.bounds[:-1] + padding * np.arange(len(texts))
    ends = starts + np.maximum(words.counts - padding, words.counts > 0)
    return [
        distinct(hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def build_count_vector(shingles: np.ndarray, width: int) -> np.ndarray:
    """Count the shingles in each of ``width`` hash buckets. ``width`` must be a power of two."""
    return np.bincount(shingles & (width - 1), minlength=width).astype(np.int16)


def choose_vector_width(size: int) -> int:
    """Choose enough buckets for the count vectors of unrelated sets this size to differ clearly."""
    width = _MIN_WIDTH
    while width * _SHINGLES_PER_BUCKET < size:
        width *= _WIDTH_STEP
    return width


def compute_intersection_sizes(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact intersection size of each pair of sets using bitset popcounts."""
    sorted_shingles = np.sort(np.concatenate(sets))
    shared_shingles = distinct(sorted_shingles[~is_run_start(sorted_shingles)])
    counts = np.zeros(len(left), np.int64)
    if not len(left) or not len(shared_shingles):
        return counts
    bitsets = np.zeros((len(sets), len(shared_shingles) // 64 + 1), np.uint64)
    for bitset, shingles in zip(bitsets, sets):
        positions = np.searchsorted(shared_shingles[:-1], shingles)
        is_present = np.zeros(len(bitset) * 64, bool)
        is_present[positions[shared_shingles[positions] == shingles]] = True
        bitset[:] = np.packbits(is_present).view(np.uint64)
    batch_size = _WORDS_PER_BATCH // bitsets.shape[1] + 1
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(left), batch_size)
    ):
        counts[batch] = np.bitwise_count(
            bitsets[left[batch]] & bitsets[right[batch]]
        ).sum(axis=1)
    return counts


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity, with exact comparisons on scalars, arrays and columns."""

    value: Fraction

    def is_met(self, overlap, summed_sizes):
        numerator, denominator = self.value.as_integer_ratio()
        return overlap * (denominator + numerator) >= summed_sizes * numerator

    def least_partner(self, size: int) -> int:
        """Return the minimum size of a matching set, which is also the minimum overlap with one."""
        return -(-size * self.value.numerator // self.value.denominator)

    def widths(self, size: int) -> list[int]:
        """Return the vector widths a set is compared at. Each pair uses its smaller set's width."""
        widths = [choose_vector_width(self.least_partner(size))]
        while widths[-1] < choose_vector_width(size):
            widths.append(widths[-1] * _WIDTH_STEP)
        return widths

    def prefix_length(self, size: int) -> int:
        """Return the prefix length at which matching sets share more than ``spare`` shingles.

        This holds for any fixed shingle order. The minimal prefix guarantees only one shared
        shingle, which unrelated texts often have too. A longer prefix requires more overlap (Wang,
        Li and Feng, "Can We Beat the Prefix Filtering?", 2012).
        """
        return min(
            size, size - self.least_partner(size) + 1 + size // _SHINGLES_PER_SPARE
        )

    def spare(self, size: int) -> int:
        return self.least_partner(size) // _SHINGLES_PER_SPARE
