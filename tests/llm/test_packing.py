from collections import defaultdict
from itertools import accumulate
from random import Random
from zlib import crc32

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    load_reference_tokenizer,
    generate_text,
)
from tillhouse.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_examples,
    place,
)

END, PAD = 1, 0
PROMPT_SCHEMA = "doc_id long, question string, text string"


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = load_reference_tokenizer()
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def group_pieces(pieces, group_key: str, sort_key: str) -> dict:
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[sort_key]):
        groups[piece[group_key]].append(piece)
    return groups


def assert_within_limits(limits: SequenceLimits, pieces) -> None:
    for sequence in group_pieces(pieces, "sequence_id", "offset").values():
        *offsets, total = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets
        assert total <= limits.tokens and len(sequence) <= limits.segments
        assert sum(piece.loss_tokens for piece in sequence) <= limits.loss_tokens


def test_every_token_is_packed_once_within_all_limits(spark, ids_of):
    rng = Random(5)
    limits = SequenceLimits(tokens=64, segments=3, loss_tokens=40)
    rows = [
        (n, generate_text(rng, rng.randint(0, 70)), generate_text(rng, n % 50))
        for n in range(200)
    ]
    rows += [(-1, None, None), (-2, "é😀", ""), (-3, "", generate_text(rng, 20_000))]
    examples = documents(spark, rows, PROMPT_SCHEMA)
    pieces = pack_examples(
        examples, limits, end_id=END, prompt="question", pool_pieces=200
    ).collect()

    assert_within_limits(limits, pieces)
    pieces_by_doc = group_pieces(pieces, "doc_id", "start")
    for doc_id, question, text in rows:
        doc_pieces, expected = pieces_by_doc[doc_id], [
            *ids_of(question),
            *ids_of(text),
            END,
        ]
        assert (
            list(np.frombuffer(b"".join(piece.ids for piece in doc_pieces), "<u4"))
            == expected
        )
        assert [piece.start + piece.length for piece in doc_pieces] == [
            p.start for p in doc_pieces[1:]
        ] + [len(expected)]
        assert sum(piece.loss_tokens for piece in doc_pieces) == len(ids_of(text)) + 1
        assert {piece.doc_tokens for piece in doc_pieces} == {len(expected)}
    assert all(
        0 < 4 * p.length == len(p.ids) and p.ids_crc32 == crc32(p.ids) for p in pieces
    )


def test_packing_keeps_padding_below_two_percent(spark):
    rng = Random(6)
    rows = [
        (doc_id, generate_text(rng, int(rng.lognormvariate(5, 1))))
        for doc_id in range(600)
    ]
    pieces = pack_examples(documents(spark, rows), end_id=END).drop("ids").collect()
    assert_within_limits(SequenceLimits(), pieces)
    capacity = 2048 * len({piece.sequence_id for piece in pieces})
    assert sum(piece.length for piece in pieces) > 0.98 * capacity


def test_dot_product_heuristic_pairs_loss_heavy_with_prompt_heavy_pieces():
    lengths = np.full(8, 50)
    loss_tokens = np.array([45, 45, 45, 45, 5, 5, 5, 5])
    sequence_ids, offsets = place(
        lengths, loss_tokens, SequenceLimits(tokens=100, segments=8, loss_tokens=50)
    )
    assert list(sequence_ids) == [0, 1, 2, 3, 0, 1, 2, 3]
    assert list(offsets) == [0] * 4 + [50] * 4


@pytest.mark.parametrize("text, padding", [(" b c", 0), (" b c d", 3)])
def test_sequences_are_padded_to_power_of_two_length(spark, ids_of, text, padding):
    limits = SequenceLimits(tokens=8)
    examples = documents(spark, [(1, "a", text)], PROMPT_SCHEMA)
    pieces = pack_examples(examples, limits, end_id=END, prompt="question")
    (sequence,) = assemble_sequences(pieces, limits, pad_id=PAD).collect()
    ids = [*ids_of("a"), *ids_of(text), END]
    assert sequence.input_ids == ids + [PAD] * padding
    assert sequence.segment_ids == [1] * len(ids) + [0] * padding
    assert sequence.loss_mask == [False] + [True] * (len(ids) - 1) + [False] * padding


def test_packing_handles_nulls_duplicates_and_empty_input(spark):
    docs = documents(spark, [(None, "a"), (None, None), (1, "a"), (1, "a")])
    pieces = (
        pack_examples(docs, end_id=END).select("doc_id", "length", "offset").collect()
    )
    assert to_sorted_tuples(pieces) == [
        (1, 2, 2),
        (1, 2, 4),
        (None, 1, 6),
        (None, 2, 0),
    ]
    assert pack_examples(documents(spark, []), end_id=END).collect() == []
