"""Encode texts into token ids and offsets using a ``tokenizers`` JSON definition."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain, compress, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.arrays import (
    lengths_to_bounds,
    make_binary_array,
    get_parent_indices,
    concat_ranges,
)
from tillhouse.llm.words import Utf8Buffer
from tillhouse.sources.files import FileStore

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

MAX_CACHED_WORDS = 600_000
MAX_CACHED_TOKENS = 8_000_000
_WORDS_PER_CALL = 128


@dataclass(frozen=True)
class Tokens:
    """Concatenated token ids for a batch of texts. Text t is ``ids[bounds[t]:bounds[t + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray


class Encoder:
    """Produces the same ids as tokenizing each full text without adding special tokens.

    A plain byte-level BPE never merges across word boundaries, so texts are split into words and
    previously seen words are read from a cache, which is several times faster than encoding them.
    Other tokenizers encode each text without splitting.
    """

    def __init__(self, definition: str, literal_specials: bool = False):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = literal_specials
        self._by_word = _is_plain_byte_level(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._slots: dict[bytes, int] = {}
        self._cached_ids = np.zeros(0, np.uint32)
        self._cached_bounds = np.zeros(1, np.int64)
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> Tokens:
        if not self._by_word:
            return self._encode_whole(texts)[0]
        utf8 = Utf8Buffer(texts)
        word_bounds = _find_word_boundaries(utf8)
        words = make_binary_array(word_bounds, utf8.data).dictionary_encode()
        slots = self._slots_of(words.dictionary)
        starts = self._cached_bounds[slots]
        ends = self._cached_bounds[slots + 1]
        word_indices = words.indices.to_numpy()
        token_counts = (ends - starts)[word_indices]
        ids = self._cached_ids[concat_ranges(starts[word_indices], token_counts)]
        return Tokens(
            ids,
            lengths_to_bounds(token_counts)[np.searchsorted(word_bounds, utf8.bounds)],
        )

    def encode_with_offsets(
        self, texts: pa.Array
    ) -> tuple[Tokens, np.ndarray, np.ndarray]:
        """Return the tokens and their start and end offsets within each text, in code points.

        When a character's bytes are split across tokens, each token spans the whole character.
        """
        if not self._by_word:
            return self._encode_whole(texts)
        tokens = self.encode(texts)
        utf8 = Utf8Buffer(texts)
        byte_offsets = lengths_to_bounds(self._token_bytes[tokens.ids])
        char_offsets = lengths_to_bounds((utf8.data & 0xC0) != 0x80)
        text_starts = char_offsets[utf8.bounds][
            get_parent_indices(np.diff(tokens.bounds))
        ]
        starts = char_offsets[byte_offsets[:-1] + 1] - 1
        return (
            tokens,
            starts - text_starts,
            char_offsets[byte_offsets[1:]] - text_starts,
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[Tokens, np.ndarray, np.ndarray]:
        ids, offsets = [], []
        for text in texts.to_pylist():
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            ids.append(np.array(encoding.ids, np.uint32))
            offsets.append(np.array(encoding.offsets, np.int64).reshape(-1, 2))
        starts, ends = np.concatenate(offsets).T
        return (
            Tokens(np.concatenate(ids), lengths_to_bounds(list(map(len, ids)))),
            starts,
            ends,
        )

    def _slots_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache slot of each distinct word, encoding and caching any misses."""
        if (
            len(self._slots) > MAX_CACHED_WORDS
            or len(self._cached_ids) > MAX_CACHED_TOKENS
        ):
            self._forget_rare_words()
        cache_keys = words.to_numpy(zero_copy_only=False)
        slots = np.fromiter(
            map(self._slots.get, cache_keys, repeat(-1)), np.int64, len(cache_keys)
        )
        misses = np.flatnonzero(slots < 0)
        slots[misses] = np.arange(len(misses)) + len(self._slots)
        self._slots.update(zip(cache_keys[misses], count(len(self._slots))))
        self._cache(self._encode_words(Utf8Buffer(words.take(misses))))
        self._uses[slots] += 1
        return slots

    def _encode_words(self, words: Utf8Buffer) -> Tokens:
        """Encode words in chunks, concatenating them only where the join is a word boundary."""
        split_mask = ~_is_word_boundary(words.data)[words.bounds]
        split_mask[::_WORDS_PER_CALL] = True
        chunks = (
            make_binary_array(words.bounds[split_mask], words.data)
            .view(pa.large_string())
            .to_pylist()
        )
        encode = self._tokenizer.encode_batch_fast
        encoded = (encode([chunk], add_special_tokens=False)[0].ids for chunk in chunks)
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        return Tokens(
            ids,
            np.searchsorted(lengths_to_bounds(self._token_bytes[ids]), words.bounds),
        )

    def _cache(self, words: Tokens) -> None:
        ends = words.bounds[1:] + len(self._cached_ids)
        self._cached_bounds = np.concatenate([self._cached_bounds, ends])
        self._cached_ids = np.concatenate([self._cached_ids, words.ids])
        self._uses = np.pad(self._uses, (0, len(ends)))

    def _forget_rare_words(self) -> None:
        """Evict the least frequently used words until the cache is within half of each limit."""
        lengths = np.diff(self._cached_bounds)
        keep_mask = np.zeros(len(self._uses), bool)
        most_used = np.argsort(-self._uses)[: MAX_CACHED_WORDS // 2]
        keep_mask[
            most_used[np.cumsum(lengths[most_used]) <= MAX_CACHED_TOKENS // 2]
        ] = True
        self._slots = dict(zip(compress(self._slots, keep_mask.tolist()), count()))
        self._cached_ids = self._cached_ids[
            concat_ranges(self._cached_bounds[:-1][keep_mask], lengths[keep_mask])
        ]
        self._cached_bounds, self._uses = (
            lengths_to_bounds(lengths[keep_mask]),
            self._uses[keep_mask],
        )


def broadcast_encoder(
    spark: SparkSession, path: str | None = None, literal_specials: bool = False
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file and return a function that tasks call to get the worker's encoder.

    ``path`` is a local path or a URL, by default the byte-level BPE in ``$TOKENIZER_DIR``. With
    ``literal_specials``, special token strings in the input are encoded as ordinary text.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    folder, _, name = (
        path if ":/" in path else f"file:{os.path.abspath(path)}"
    ).rpartition("/")
    broadcast = spark.sparkContext.broadcast(
        {"definition": FileStore(spark, folder).read_text(name)}
    )

    def get_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        if "encoder" not in broadcast.value:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            broadcast.value["encoder"] = Encoder(
                broadcast.value["definition"], literal_specials
            )
        return broadcast.value["encoder"]

    return get_encoder


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    unsupported_keys = (
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "dropout",
        "unk_token",
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not definition.get("post_processor")
        and not any(map(model.get, unsupported_keys))
        and all(map(_is_plain_added_token, definition.get("added_tokens", [])))
    )


def _is_plain_added_token(token: dict) -> bool:
    context_dependent = token["lstrip"] or token["rstrip"] or token["single_word"]
    return not context_dependent and all(
        "!" <= character <= "~" for character in token["content"]
    )


def _find_word_boundaries(utf8: Utf8Buffer) -> np.ndarray:
    is_boundary = _is_word_boundary(utf8.data)
    is_boundary[utf8.bounds] = True
    return np.flatnonzero(is_boundary)


def _is_word_boundary(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions where a space or line feed follows a known printable character."""
    is_printable = (data > 0x20) & (data < 0x7F)
    # Two-byte characters at or above U+00C0 are never whitespace.
    is_printable[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_printable[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    return is_boundary
