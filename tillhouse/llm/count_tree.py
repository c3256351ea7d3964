"""An R-tree over set count vectors that gives an upper bound on pairwise set overlap.

Within each group, the overlap of two sets is at most the smaller of their counts, so the sum of the
element-wise minima bounds their total overlap. The same sum over the upper corners of two bounding
boxes bounds the overlap of every pair of sets drawn from them (Zhang et al., "A
Transformation-Based Framework for KNN Set Similarity Search", 2020).
"""

from typing import NamedTuple

import numpy as np

from tillhouse.llm.shingles import JaccardThreshold

FANOUT = 8

_COORDINATES_PER_STEP = 1 << 19
_CHILD_PAIRS = np.divmod(np.arange(FANOUT**2), FANOUT)


class _Boxes(NamedTuple):
    """The bounding boxes of one tree level: each node's upper corner and min and max set size."""

    upper: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "_Boxes":
        starts = np.arange(0, len(self.upper), FANOUT)
        return _Boxes(
            np.array(
                [self.upper[start : start + FANOUT].max(axis=0) for start in starts]
            ),
            np.minimum.reduceat(self.smallest, starts),
            np.maximum.reduceat(self.largest, starts),
        )

    def may_match(
        self, left: np.ndarray, right: np.ndarray, threshold: JaccardThreshold
    ) -> np.ndarray:
        size_sums = self.smallest[left] + self.smallest[right]
        is_candidate = threshold.is_met(
            np.minimum(self.largest[left], self.largest[right]), size_sums
        )
        pairs = np.flatnonzero(is_candidate)
        batch_size = _COORDINATES_PER_STEP // self.upper.shape[1] + 1
        for batch in (
            pairs[start : start + batch_size]
            for start in range(0, len(pairs), batch_size)
        ):
            minima = np.minimum(self.upper[left[batch]], self.upper[right[batch]])
            is_candidate[batch] = threshold.is_met(
                minima.sum(axis=1, dtype=np.int64), size_sums[batch]
            )
        return is_candidate


class CountTree:
    """A packed R-tree. The children of node n start at index ``n * FANOUT`` in the level below."""

    def __init__(self, points: np.ndarray):
        sizes = points.sum(axis=1, dtype=np.int64)
        self._order = _bulk_load_order(
            np.column_stack([sizes, points]), np.arange(len(points))
        )
        self._levels = [
            _Boxes(points[self._order], sizes[self._order], sizes[self._order])
        ]
        while len(self._levels[-1].upper) > FANOUT:
            self._levels.append(self._levels[-1].parents())

    def candidates(self, threshold: JaccardThreshold) -> tuple[np.ndarray, np.ndarray]:
        """Self-join the tree to find all unique point pairs whose bound meets the threshold."""
        left = right = np.zeros(1, np.int64)
        for boxes in reversed(self._levels):
            left = np.add.outer(left * FANOUT, _CHILD_PAIRS[0]).ravel()
            right = np.add.outer(right * FANOUT, _CHILD_PAIRS[1]).ravel()
            is_ordered = left < right if boxes is self._levels[0] else left <= right
            is_valid = is_ordered & (right < len(boxes.upper))
            left, right = left[is_valid], right[is_valid]
            is_candidate = boxes.may_match(left, right, threshold)
            left = left[is_candidate]
            right = right[is_candidate]
        return self._order[left], self._order[right]


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the top-down bulk-load order: sort by the widest dimension, split into full subtrees."""
    if len(indices) <= FANOUT:
        return indices
    subtree_size = FANOUT
    while subtree_size * FANOUT < len(indices):
        subtree_size *= FANOUT
    split_dim = np.ptp(points[indices], axis=0).argmax()
    indices = indices[np.argsort(points[indices, split_dim], kind="stable")]
    subtrees = np.split(indices, range(subtree_size, len(indices), subtree_size))
    return np.concatenate([_bulk_load_order(points, subtree) for subtree in subtrees])
