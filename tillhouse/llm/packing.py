"""Pack tokenised examples into training sequences under multiple capacity constraints."""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    lengths_to_bounds,
    make_binary_array,
    make_list_array,
    get_parent_indices,
    concat_ranges,
)
from tillhouse.llm.batches import Columns, as_text, map_groups, map_texts
from tillhouse.llm.encoding import Encoder, broadcast_encoder
from tillhouse.llm.words import Utf8Buffer
from tillhouse.scratch import materialize

POOL_PIECES = 4096

_ID_BYTES = 4
_PIECE_SCHEMA = "doc_id long, start long, length long, loss_tokens long, doc_tokens long, ids binary"


@dataclass(frozen=True)
class SequenceLimits:
    """Per-sequence limits on ``tokens``, ``segments`` (pieces) and ``loss_tokens``."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("every limit of a sequence must be at least 1")


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    *,
    end_id: int,
    prompt: str | None = None,
    tokenizer: str | None = None,
    literal_specials: bool = False,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Tokenise examples, split oversized ones into pieces, and assign each piece to a sequence.

    An example consists of the tokens of the optional ``prompt`` column, which are masked from the
    loss, followed by those of ``text`` and ``end_id``, which are not. Returns one row per piece
    with ``doc_id``, ``start`` (token offset within the example), ``length``, ``loss_tokens`` (number
    of trailing tokens that count towards the loss), ``doc_tokens``, ``ids`` (little-endian 32-bit),
    ``ids_crc32``, ``sequence_id`` and ``offset``.

    Pieces are hash-partitioned into pools of about ``pool_pieces``, and ``place`` packs each pool
    using only the piece sizes. Sequence ids are unique but not consecutive.

    A null or empty text yields only the end token, and long texts are split, never truncated. Rows
    with a null id and duplicate rows are treated as normal examples. Pieces of equal size are
    packed in id order. Empty input gives an empty result.
    """
    get_encoder = broadcast_encoder(examples.sparkSession, tokenizer, literal_specials)
    prompt_text = as_text(prompt) if prompt else F.lit("")
    # Concatenate prompt and text so that the batch size limit applies to their combined size.
    texts = examples.select(
        F.col("doc_id").cast("long"),
        F.octet_length(prompt_text).alias("prompt_bytes"),
        F.concat(prompt_text, as_text("text")).alias("text"),
    )
    raw_pieces = map_texts(
        texts,
        lambda batch: _split_examples(batch, get_encoder(), limits, end_id),
        _PIECE_SCHEMA,
    )
    pieces = materialize(
        raw_pieces.withColumns(
            {"ids_crc32": F.crc32("ids"), "piece": F.monotonically_increasing_id()}
        ),
        "pieces",
    )

    def pack_pool(pool: pa.RecordBatch) -> Columns:
        sequence_ids, offsets = place(
            pool["length"].to_numpy(), pool["loss_tokens"].to_numpy(), limits
        )
        return {
            "piece": pool["piece"].to_numpy(),
            "sequence_id": sequence_ids * num_pools + pool["pool"].to_numpy(),
            "offset": offsets,
        }

    num_pools = max(1, ceil(pieces.count() / pool_pieces))
    pool_id = F.pmod(F.xxhash64("piece"), F.lit(num_pools)).alias("pool")
    sizes = pieces.select(pool_id, "piece", "doc_id", "length", "loss_tokens")
    assignments = map_groups(
        sizes,
        ["pool"],
        ["doc_id", "piece"],
        pack_pool,
        "piece long, sequence_id long, offset long",
    )
    return pieces.join(assignments, "piece").drop("piece")


def place(
    lengths: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each piece a sequence and offset using dot-product vector bin packing.

    Sequences are filled one at a time. Among the pieces that still fit in every dimension, pick the
    one whose demand has the largest dot product with the remaining capacity (Panigrahy et al.,
    "Heuristics for Vector Bin Packing", 2011). Both vectors are normalized by the limits, and each
    dimension is weighted by its mean demand so that the most constrained one dominates.
    """
    capacity = np.array(astuple(limits))
    demands = np.stack([lengths, np.ones_like(lengths), loss_tokens])
    weights = demands.mean(axis=1) / capacity**3.0
    shapes, piece_shapes, pending_counts = np.unique(
        demands, axis=1, return_inverse=True, return_counts=True
    )
    by_shape = np.argsort(piece_shapes, kind="stable")
    shape_ends = np.cumsum(pending_counts)
    weighted_shapes = shapes * weights[:, None]

    sequence_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    sequence_id, free_capacity = 0, capacity
    for _ in range(len(lengths)):
        fits = (pending_counts > 0) & (shapes <= free_capacity[:, None]).all(axis=0)
        if not fits.any():
            sequence_id = sequence_id + 1
            free_capacity = capacity
            fits = pending_counts > 0
        shape_idx = np.argmax((free_capacity @ weighted_shapes) * fits)
        piece_idx = by_shape[shape_ends[shape_idx] - pending_counts[shape_idx]]
        sequence_ids[piece_idx], offsets[piece_idx] = (
            sequence_id,
            limits.tokens - free_capacity[0],
        )
        pending_counts[shape_idx] -= 1
        free_capacity = free_capacity - shapes[:, shape_idx]
    return sequence_ids, offsets


def assemble_sequences(
    pieces: DataFrame, limits: SequenceLimits = SequenceLimits(), *, pad_id: int
) -> DataFrame:
    """Return ``sequence_id``, ``input_ids``, ``segment_ids`` and ``loss_mask`` for each sequence.

    Segment ids start at 1, with 0 reserved for padding. Each sequence is padded to the token limit
    unless its length is already a power of two.
    """
    parts = F.array_sort(
        F.collect_list(F.struct("offset", "length", "loss_tokens", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("length")
    )
    pad_length = F.when(F.bit_count("length") == 1, 0).otherwise(
        limits.tokens - F.col("length")
    )

    def repeat_value(value, count: Column) -> Column:
        return F.array_repeat(F.lit(value), count.cast("int"))

    def build_loss_mask(part: Column) -> Column:
        prompt_mask = repeat_value(False, part.length - part.loss_tokens)
        return F.concat(prompt_mask, repeat_value(True, part.loss_tokens))

    packed_ids = F.aggregate(
        "parts", F.lit(b""), lambda acc, part: F.concat(acc, part.ids)
    )
    input_ids = F.arrow_udf(_unpack_token_ids, "array<int>")(packed_ids)
    segment_ids = F.flatten(
        F.transform("parts", lambda part, i: repeat_value(i + 1, part.length))
    )
    loss_mask = F.flatten(F.transform("parts", build_loss_mask))
    return sequences.select(
        "sequence_id",
        F.concat(input_ids, repeat_value(pad_id, pad_length)).alias("input_ids"),
        F.concat(segment_ids, repeat_value(0, pad_length)).alias("segment_ids"),
        F.concat(loss_mask, repeat_value(False, pad_length)).alias("loss_mask"),
    )


def _unpack_token_ids(packed: pa.Array) -> pa.Array:
    buffer = Utf8Buffer(packed)
    return make_list_array(buffer.bounds // _ID_BYTES, buffer.data.view("<i4"))


def _split_examples(
    batch: pa.RecordBatch, encoder: Encoder, limits: SequenceLimits, end_id: int
) -> Iterator[Columns]:
    """Tokenise each example and split it whenever a piece reaches the token or loss-token limit."""
    utf8 = Utf8Buffer(batch["text"])
    byte_offsets = np.repeat(utf8.bounds, 2)[:-1]
    byte_offsets[1::2] += batch["prompt_bytes"].to_numpy()
    tokens = encoder.encode(
        make_binary_array(byte_offsets, utf8.data).view(pa.large_string())
    )
    ids = np.insert(tokens.ids, tokens.bounds[2::2], end_id).astype("<u4", copy=False)
    doc_lengths = np.diff(tokens.bounds[::2]) + 1
    prompt_lengths = np.diff(tokens.bounds)[::2]

    # The head is any prompt-only pieces plus the piece where the loss begins. The tail is loss-only.
    stride = min(limits.tokens, limits.loss_tokens)
    head_counts = prompt_lengths // limits.tokens + 1
    tail_starts = np.minimum(head_counts * limits.tokens, prompt_lengths + stride)
    piece_counts = (
        head_counts + np.maximum(doc_lengths - tail_starts + stride - 1, 0) // stride
    )
    doc_idx = get_parent_indices(piece_counts)
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    tail_idx = piece_idx - head_counts[doc_idx]
    starts = np.where(
        tail_idx < 0,
        piece_idx * limits.tokens,
        tail_starts[doc_idx] + tail_idx * stride,
    )
    bounds = np.append(lengths_to_bounds(doc_lengths)[doc_idx] + starts, len(ids))
    lengths = np.diff(bounds)
    yield {
        "doc_id": batch["doc_id"].take(doc_idx),
        "start": starts,
        "length": lengths,
        "loss_tokens": np.clip(starts + lengths - prompt_lengths[doc_idx], 0, lengths),
        "doc_tokens": doc_lengths[doc_idx],
        "ids": make_binary_array(bounds * _ID_BYTES, ids),
    }
