from random import Random

from pyspark.sql import functions as F

from tillhouse.llm.spans import BLOCK_CHARACTERS, replace_spans, extract_span_texts
from tillhouse.sources.tables import create_literal_df

CASE_SCHEMA = "number int, text string, spans array<struct<start: long, end: long>>"


def extract_and_mask(spark, cases) -> list[tuple[list[str], str]]:
    df = create_literal_df(
        spark, [(index, *case) for index, case in enumerate(cases)], CASE_SCHEMA
    )
    text, spans = F.col("text"), F.col("spans")
    result_df = df.select(
        "number", extract_span_texts(text, spans), replace_spans(text, spans, "#")
    )
    return [(extracted, masked) for _, extracted, masked in sorted(result_df.collect())]


def reference_extract_and_mask(
    text: str, spans: list[tuple[int, int]]
) -> tuple[list[str], str]:
    unmasked_parts, cursor = [], 0
    for start, end in sorted(spans):
        if start >= cursor:
            unmasked_parts.append(text[cursor:start])
        cursor = max(cursor, end)
    return [text[start:end] for start, end in spans], "#".join(
        [*unmasked_parts, text[cursor:]]
    )


def test_handles_overlapping_adjacent_and_cross_block_spans(spark):
    rng, cases = Random(31), []
    for length in [
        1,
        2,
        9,
        BLOCK_CHARACTERS,
        BLOCK_CHARACTERS + 1,
        4 * BLOCK_CHARACTERS,
    ] * 20:
        text = "".join(rng.choices("aé😀\n\r \0", k=length))
        random_offsets = rng.choices(range(length), k=5)
        boundaries = sorted(
            {*range(0, length, BLOCK_CHARACTERS), length, *random_offsets}
        )
        spans = [
            tuple(sorted(rng.sample(boundaries, 2))) for _ in range(rng.randint(0, 4))
        ]
        cases.append((text, spans))
    assert extract_and_mask(spark, cases) == [
        reference_extract_and_mask(*case) for case in cases
    ]


def test_texts_without_spans_are_unchanged(spark):
    cases = [("", []), (None, []), ("text", None)]
    assert extract_and_mask(spark, cases) == [([], ""), ([], None), (None, "text")]


def test_handles_long_text_with_many_spans(spark):
    text = "kept é, cut 😀. " * 200_000
    spans = [(start + 8, start + 13) for start in range(0, len(text), 15)]
    expected = ["cut 😀"] * 200_000, "kept é, #. " * 200_000
    assert extract_and_mask(spark, [(text, spans)]) == [expected]
