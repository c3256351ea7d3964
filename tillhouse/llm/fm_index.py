"""An FM-index over a sequence of word codes (Ferragina and Manzini, 2000).

All operations are vectorized, so each step processes every phrase or occurrence at once.
"""

import numpy as np

from tillhouse.llm.arrays import lengths_to_bounds, is_run_start

SAMPLE_RATE = 16


class RankBitVector:
    """A bit vector packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros(len(bits) // 64 * 8 + 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self._words = packed.view("<u8")
        self._ones_before = lengths_to_bounds(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (self._words[positions >> 6] & self._bit(positions)) != 0

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        lower_bits = self._words[word_idx] & (self._bit(positions) - np.uint64(1))
        return self._ones_before[word_idx] + np.bitwise_count(lower_bits)

    @staticmethod
    def _bit(positions: np.ndarray) -> np.ndarray:
        return np.uint64(1) << (positions & 63).astype(np.uint64)


class WaveletTree:
    """Answers symbol rank queries using one bit-vector rank query per bit of the symbol.

    Each level is stored contiguously, with all left children before all right children (the
    "wavelet matrix" layout of Claude and Navarro, 2012), so the tree needs no pointers.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for shift in reversed(range((alphabet_size - 1).bit_length())):
            is_right = (symbols & (1 << shift)) != 0
            self._levels.append((1 << shift, RankBitVector(is_right)))
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )
        run_starts = np.flatnonzero(is_run_start(symbols))
        self._leaf_starts = np.zeros(alphabet_size, np.int64)
        self._leaf_starts[symbols[run_starts]] = run_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must be in the sequence."""
        for mask, bits in self._levels:
            positions = self._descend(bits, positions, (symbols & mask) != 0)
        return positions - self._leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        symbols = np.zeros_like(positions)
        for mask, bits in self._levels:
            is_right = bits.at(positions)
            symbols += is_right * mask
            positions = self._descend(bits, positions, is_right)
        return symbols, positions - self._leaf_starts[symbols]

    @staticmethod
    def _descend(
        bits: RankBitVector, positions: np.ndarray, is_right: np.ndarray
    ) -> np.ndarray:
        ones = bits.ones_before(positions)
        return np.where(is_right, bits.zeros + ones, positions - ones)


class FMIndex:
    """Finds phrases in a sequence of positive symbols. A "row" is a suffix array index."""

    def __init__(self, symbols: np.ndarray):
        terminated = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(terminated)
        self._first_rows = lengths_to_bounds(np.bincount(terminated))
        self._preceding = WaveletTree(
            terminated[suffix_array - 1], len(self._first_rows) - 1
        )
        is_sampled = suffix_array % SAMPLE_RATE == 0
        self._is_sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's first matching row and match count, using backward search.

        Phrase i is the ``lengths[i]`` > 0 symbols starting at ``starts[i]``. Symbol 0 represents
        any out-of-vocabulary symbol.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._first_rows[-1])
        active_idx = np.arange(len(starts))
        for match_len in range(1, lengths.max(initial=0) + 1):
            symbol = symbols[starts[active_idx] + lengths[active_idx] - match_len]
            for bound in (low, high):
                row = self._first_rows[symbol] + self._preceding.rank(
                    symbol, bound[active_idx]
                )
                bound[active_idx] = np.where(symbol > 0, row, 0)
            is_active = (low[active_idx] < high[active_idx]) & (
                lengths[active_idx] > match_len
            )
            active_idx = active_idx[is_active]
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's position in the sequence by LF-mapping back to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending_idx = np.arange(len(rows))
        for steps in range(SAMPLE_RATE):
            is_sampled = self._is_sampled.at(rows)
            sampled_positions = self._samples[
                self._is_sampled.ones_before(rows[is_sampled])
            ]
            positions[pending_idx[is_sampled]] = sampled_positions + steps
            pending_idx = pending_idx[~is_sampled]
            symbols, ranks = self._preceding.symbol_and_rank(rows[~is_sampled])
            rows = self._first_rows[symbols] + ranks
        return positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The sequence must end in a unique 0 sentinel.

    Each pass doubles the prefix length and sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    keys = symbols.astype(np.int64) << 32 | np.roll(symbols, -1)
    prefix_len = 2
    while len(rows):
        sort_order = np.argsort(keys)
        suffix_array[rows] = suffixes = suffixes[sort_order]
        is_group_start = is_run_start(keys[sort_order])
        ranks[suffixes] = np.maximum.accumulate(rows * is_group_start)
        tied_idx = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        rows = rows[tied_idx]
        suffixes = suffixes[tied_idx]
        keys = ranks[suffixes] << 32 | ranks[suffixes + prefix_len]
        prefix_len *= 2
    return suffix_array
