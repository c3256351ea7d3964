from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import load_reference_tokenizer, get_tokenizer_path
from tillhouse.llm import encoding
from tillhouse.llm.encoding import Encoder

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    " ",
    "\x85",
    "\x1c",
    "'s",
    "'",
    "a",
    "The",
    "é",
]
TEXT_FRAGMENTS += ["ß", "7", ".", "日本", "😀", "\0", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
    min_size=1,
)


@pytest.fixture(
    scope="module",
    params=[
        ("byte_bpe_50k.json", False),
        ("byte_bpe_50k.json", True),
        ("word_bpe_49k.json", False),
    ],
    ids=["by word", "literal specials", "whole texts"],
)
def encoders(request):
    name, literal_specials = request.param
    reference_tokenizer = load_reference_tokenizer(name)
    reference_tokenizer.encode_special_tokens = literal_specials
    return (
        Encoder(Path(get_tokenizer_path(name)).read_text(), literal_specials),
        reference_tokenizer,
    )


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_ids_and_offsets_match_reference_tokenizer(encoders, texts):
    encoder, reference_tokenizer = encoders
    tokens, starts, ends = encoder.encode_with_offsets(pa.array(texts))
    for text, (lo, hi) in zip(texts, pairwise(tokens.bounds), strict=True):
        expected = reference_tokenizer.encode(text, add_special_tokens=False)
        assert list(tokens.ids[lo:hi]) == expected.ids
        assert list(zip(starts[lo:hi], ends[lo:hi])) == expected.offsets


def test_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    encoder, reference_tokenizer = encoders
    monkeypatch.setattr(encoding, "MAX_CACHED_WORDS", 4)
    for text in ("one two three four", "four five one", "six one two") * 3:
        expected = reference_tokenizer.encode(text, add_special_tokens=False).ids
        assert list(encoder.encode(pa.array([text])).ids) == expected
