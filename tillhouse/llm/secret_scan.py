"""Detect credentials in text using known patterns and entropy thresholds."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log2

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import select_id_and_text, make_text_udf
from tillhouse.llm.spans import replace_spans

Span = tuple[int, int]


@dataclass(frozen=True)
class Pattern:
    """A known secret format, captured by ``group`` and at least ``min_length`` characters long.

    The regular expression must be valid in both Python and RE2.
    """

    kind: str
    expression: str
    min_length: int = 1
    group: int = 0

    def spans(self, text: str, whole_matches: bool = False) -> Iterator[Span]:
        for match in re.finditer(self.expression, text, re.ASCII):
            start, end = match.span(self.group)
            if end - start >= self.min_length:
                yield match.span() if whole_matches else (start, end)


@dataclass(frozen=True)
class CharacterClass:
    """A key alphabet. A ``window`` with at least ``min_bits`` entropy per character is flagged."""

    characters: str
    window: int
    min_bits: float

    @property
    def expression(self) -> str:
        return f"[{self.characters}]{{{self.window},}}"


PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    Pattern("access", "AKIA[A-Z0-9]{16,}"),
    Pattern("hex", "[0-9a-f]{24,}"),
)

# Hexadecimal, upper-case and Base64 keys. Each threshold is two to three standard deviations
# below the mean entropy of a random window of its alphabet.
CHARACTER_CLASSES = (
    CharacterClass("0-9A-Fa-f", window=24, min_bits=3.0),
    CharacterClass("0-9A-Z", window=20, min_bits=3.4),
    CharacterClass("0-9A-Za-z+/_-", window=20, min_bits=3.7),
)

# High-entropy strings that are not secrets.
ALLOW_LIST = (
    r"^\D*$",  # words and identifiers
    r"^[^A-Za-z]*$",  # numbers
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # UUIDs
    r"^(?:(?>[A-Z]?[a-z]+|[A-Z]+)?+\d*+(?:[+/_-]|$))++$",  # paths and slugs
    r"^sha(1|256|384|512)-",  # integrity hashes
    r"(?i)example|placeholder|abcdefgh|01234567",  # placeholders and sequential characters
)

ENTROPY_KIND = "entropy"


def scan_secrets(
    docs: DataFrame,
    *,
    patterns: Sequence[Pattern] = PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    mask: str = "[SECRET]",
    whole_matches: bool = False,
) -> DataFrame:
    """Return ``doc_id``, detected ``secrets`` (kind, start, end) and ``redacted_text`` per row.

    Every leftmost, non-overlapping pattern match is reported as a secret. A sliding window also
    scans every run of each character class, and high-entropy windows are merged into spans of kind
    ``entropy``, unless the allow-list matches their run or a pattern match already covers them.
    The allow-list never suppresses a pattern match. Spans are sorted by start, then pattern order.
    A pattern's span is its capture group, or the full match if ``whole_matches`` is set (including,
    for example, the variable name of an assignment).

    Each row is scanned independently and in full, without a shuffle, so null ids and duplicate rows
    pass through. A null or empty text has no secrets, and empty input gives an empty result.
    """
    kinds = [*(pattern.kind for pattern in patterns), ENTROPY_KIND]

    def scan_batch(texts: pa.Array) -> pa.Array:
        pattern_spans = [[] for _ in range(len(texts))]
        entropy_spans = [[] for _ in range(len(texts))]
        for rank, pattern in enumerate(patterns):
            for row_index, text in _filter_matching_texts(texts, pattern.expression):
                matches = pattern.spans(text, whole_matches)
                pattern_spans[row_index] += [
                    (start, rank, end) for start, end in matches
                ]
        for char_class in classes:
            for row_index, text in _filter_matching_texts(texts, char_class.expression):
                entropy_spans[row_index] += _merge_spans(
                    _find_high_entropy_spans(text, char_class, allow_list)
                )
        return pa.array(
            [
                [
                    {"kind": kinds[rank], "start": start, "end": end}
                    for start, rank, end in spans
                ]
                for spans in (
                    _combine_ranked_spans(*row_spans, len(patterns))
                    for row_spans in zip(pattern_spans, entropy_spans)
                )
            ]
        )

    scan_udf = make_text_udf(
        scan_batch, "array<struct<kind: string, start: long, end: long>>"
    )
    scanned = select_id_and_text(docs).withColumn("secrets", scan_udf("text"))
    redacted = replace_spans(F.col("text"), F.col("secrets"), mask)
    return scanned.select("doc_id", "secrets", redacted.alias("redacted_text"))


def iter_window_entropies(text: str, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy in bits of each sliding window, in constant time per step.

    The entropy is log2(w) - sum(c log2 c) / w over the character counts c. Each step changes two
    counts, so only two terms of the sum need updating.
    """
    terms = [count * log2(count) if count else 0.0 for count in range(window_size + 1)]
    counts, total = Counter(), 0.0
    for position, char_in in enumerate(text):
        total += terms[counts[char_in] + 1] - terms[counts[char_in]]
        counts[char_in] += 1
        if position + 1 >= window_size:
            yield log2(window_size) - total / window_size
            char_out = text[position + 1 - window_size]
            total += terms[counts[char_out] - 1] - terms[counts[char_out]]
            counts[char_out] -= 1


def _filter_matching_texts(texts: pa.Array, regex: str) -> Iterator[tuple[int, str]]:
    """Return (row index, text) for matching texts, using RE2 as it is much faster than ``re``."""
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, regex))
    return zip(row_indices.to_pylist(), texts.take(row_indices).to_pylist())


def _find_high_entropy_spans(
    text: str, char_class: CharacterClass, allow_list: Sequence[str]
) -> Iterator[Span]:
    for match in re.finditer(char_class.expression, text):
        if not any(re.search(regex, match[0]) for regex in allow_list):
            for start, entropy in enumerate(
                iter_window_entropies(match[0], char_class.window), match.start()
            ):
                if entropy >= char_class.min_bits:
                    yield start, start + char_class.window


def _merge_spans(sorted_spans) -> list[Span]:
    merged = []
    for start, end in sorted_spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _combine_ranked_spans(
    pattern_spans: list, entropy_spans: list[Span], entropy_rank: int
) -> Iterator[tuple[int, int, int]]:
    """Yield sorted (start, rank, end) spans, dropping entropy spans contained in a pattern span."""
    ranked_entropy_spans = [
        (start, entropy_rank, end) for start, end in _merge_spans(sorted(entropy_spans))
    ]
    max_end = 0
    for start, rank, end in sorted(pattern_spans + ranked_entropy_spans):
        if rank != entropy_rank or end > max_end:
            yield start, rank, end
        max_end = max(max_end, end)
