import re
from collections import Counter
from math import log2
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import documents, to_sorted_tuples, generate_text
from tillhouse.llm.secret_scan import scan_secrets, iter_window_entropies

# All credentials in this file are fake test values.
ACCESS_KEY = "AKIA" + "Q7W2E9R4T1Y6U3I8"
HEX_KEY = "9f3c71b0e5a2d48c6b1f07e3a95d"
RANDOM_KEY = "q8Zr3Kx1Vb7Nm2Lp9Ws4Ty6Hd0Fg5Jc"

REFERENCE_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)"""
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def plain_matches(text: str, whole: bool = False) -> list[tuple]:
    matches = [
        (match.start(0 if whole else group), priority, kind, match.end(group))
        for priority, (kind, pattern, group, min_length) in enumerate(
            REFERENCE_PATTERNS
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def scan_texts(spark, texts, **options) -> list:
    return sorted(scan_secrets(documents(spark, enumerate(texts)), **options).collect())


def test_pattern_detection_matches_reference_regexes(spark):
    rng = Random(2)
    parts = [
        "token",
        "API_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "abc",
        "\n",
        ACCESS_KEY,
        HEX_KEY,
    ]
    texts = ["".join(rng.choices([*parts, "AKIA", "0" * 12], k=14)) for _ in range(400)]
    actual = [
        [tuple(s) for s in row.secrets if s.kind != "entropy"]
        for row in scan_texts(spark, texts)
    ]
    assert actual == list(map(plain_matches, texts))
    assert {kind for spans in actual for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_entropy_scan_detects_keys_missed_by_patterns(spark):
    texts = [f"é😀 {RANDOM_KEY}.", HEX_KEY.upper(), f"token={HEX_KEY} {RANDOM_KEY}"]
    assert [(row.secrets, row.redacted_text) for row in scan_texts(spark, texts)] == [
        ([("entropy", 3, 34)], "é😀 [SECRET]."),
        ([("entropy", 0, 28)], "[SECRET]"),
        (
            [("assign", 6, 34), ("hex", 6, 34), ("entropy", 35, 66)],
            "token=[SECRET] [SECRET]",
        ),
    ]


def test_sliding_window_detects_key_in_low_entropy_string(spark):
    ((span,),) = (
        row.secrets for row in scan_texts(spark, ["x" * 500 + RANDOM_KEY + "x" * 500])
    )
    assert 490 < span.start <= 500 and 531 <= span.end < 541


def test_allow_list_suppresses_only_entropy_matches(spark):
    benign_texts = [
        "123e4567-e89b-42d3-a456-426614174fc0",
        "https://example.org/docs/quick-brown/fox-jumps/v12/page-98765",
        "TheQuickBrownFoxJumpsOverLazyDogs",
        f"sha384-{RANDOM_KEY}",
        generate_text(Random(3), 5000),
    ]
    assert not any(row.secrets for row in scan_texts(spark, benign_texts))
    assert (
        sum(bool(row.secrets) for row in scan_texts(spark, benign_texts, allow_list=[]))
        >= 3
    )
    (row,) = scan_texts(spark, [f"{ACCESS_KEY} {RANDOM_KEY}"], allow_list=["."])
    assert [span.kind for span in row.secrets] == ["access"]


def test_scan_handles_null_empty_duplicate_and_long_inputs(spark):
    long_text = "word " * 1_000_000
    rows = [
        (1, None),
        (2, ""),
        (None, HEX_KEY),
        (None, HEX_KEY),
        (3, long_text + ACCESS_KEY),
    ]
    actual = (
        scan_secrets(documents(spark, rows))
        .selectExpr("doc_id", "secrets.start")
        .collect()
    )
    assert to_sorted_tuples(actual) == [
        (1, []),
        (2, []),
        (3, [len(long_text)]),
        (None, [0]),
        (None, [0]),
    ]
    assert scan_texts(spark, []) == []


@given(st.text("abcdef01", max_size=60), st.integers(1, 24))
def test_incremental_entropy_matches_full_recomputation(text, window_size):
    window_counts = (
        Counter(text[start : start + window_size])
        for start in range(len(text) - window_size + 1)
    )
    expected = [
        -sum(n / window_size * log2(n / window_size) for n in counts.values())
        for counts in window_counts
    ]
    assert list(iter_window_entropies(text, window_size)) == pytest.approx(
        expected, abs=1e-9
    )
