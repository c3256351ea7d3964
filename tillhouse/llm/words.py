"""Vectorized word tokenization for batches of texts."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash

from tillhouse.llm.arrays import make_binary_array, get_parent_indices

SPACE = ord(" ")
WHITESPACE = b" \t\n\v\f\r"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Utf8Buffer:
    """Non-null texts stored as a contiguous byte array (``data``) with offsets (``bounds``)."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        self.data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        self.bounds = bounds - bounds[0]

    def code_points_before(
        self, byte_offsets: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within their respective texts."""
        continuation_offsets = np.flatnonzero((self.data & 0xC0) == 0x80)
        text_starts = self.bounds - np.searchsorted(continuation_offsets, self.bounds)
        return (
            byte_offsets
            - np.searchsorted(continuation_offsets, byte_offsets)
            - text_starts[text_indices]
        )


class TokenizedTexts:
    """The words of a batch of texts, in order, split on ASCII ``separators`` with A-Z lowercased.

    Word i is ``vocabulary[codes[i]]``, spans bytes ``starts[i]`` to ``ends[i]`` of ``utf8.data``
    and belongs to text ``owners[i]``. Text t has ``counts[t]`` words, starting at index
    ``bounds[t]``. A space is always a separator.
    """

    def __init__(self, texts: pa.Array, separators: Iterable[int] = WHITESPACE):
        self.utf8 = Utf8Buffer(texts)
        translation_table = bytearray(bytes(range(256)).lower())
        for separator in separators:
            translation_table[separator] = SPACE
        normalized = np.frombuffer(
            self.utf8.data.tobytes().translate(translation_table), np.uint8
        )

        # Insert a space before each text and after the last so that word starts and ends alternate.
        padded = np.insert(normalized, self.utf8.bounds, SPACE)
        word_boundaries = np.flatnonzero(np.diff(padded != SPACE)) + 1
        starts = word_boundaries[::2]
        ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(
            starts, self.utf8.bounds + np.arange(len(texts) + 1)
        )
        self.counts = np.diff(self.bounds)
        self.owners = get_parent_indices(self.counts)
        self.starts, self.ends = starts - self.owners - 1, ends - self.owners - 1

        words_and_gaps = make_binary_array(
            np.append(word_boundaries, len(padded)), padded
        )
        encoded = words_and_gaps.take(
            np.arange(0, len(word_boundaries), 2)
        ).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        unique_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, unique_words), np.uint64)[
            self.codes
        ]


def compute_window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the sliding window starting at each position, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(window_size - 1, np.uint64)])
    window_hashes = np.zeros(len(hashes), np.uint64)
    for offset in range(window_size):
        window_hashes += padded[offset : offset + len(hashes)]
        window_hashes *= _HASH_MULTIPLIER
        window_hashes ^= window_hashes >> np.uint64(32)
    return window_hashes
