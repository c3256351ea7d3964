from itertools import accumulate, pairwise
from random import Random

import pytest

from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    load_reference_tokenizer,
    generate_text,
    get_tokenizer_path,
)
from tillhouse.llm.token_counts import (
    count_section_tokens,
    build_field_sections,
    in_proportion,
    split_sentence_sections,
    to_first_section,
    to_largest_overlap,
)

FIELDS = ("title", "lead", "body", "note")


def one_hot_weights(selected_index: int, overlaps: list[int]) -> list[float]:
    return [float(index == selected_index) for index in range(len(overlaps))]


REFERENCE_RULES = {
    to_first_section: lambda overlaps: one_hot_weights(
        [n > 0 for n in overlaps].index(True), overlaps
    ),
    to_largest_overlap: lambda overlaps: one_hot_weights(
        overlaps.index(max(overlaps)), overlaps
    ),
    in_proportion: lambda overlaps: [n / sum(overlaps) for n in overlaps],
}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("rule", REFERENCE_RULES)
def test_token_counts_match_brute_force_reference(spark, rule, name):
    rng = Random(7)
    tokenizer = load_reference_tokenizer(name)
    rows = []
    expected = []
    for doc_id in range(60):
        text = "information 😀日本 " + generate_text(rng, doc_id % 6, "bb")
        boundaries = [
            0,
            *sorted(rng.choices(range(len(text) + 1), k=len(FIELDS) - 1)),
            len(text),
        ]
        rows.append(
            (doc_id, *(text[start:end] or None for start, end in pairwise(boundaries)))
        )
        token_overlaps = [
            [
                max(0, min(end, field_end) - max(start, field_start))
                for field_start, field_end in pairwise(boundaries)
            ]
            for start, end in tokenizer.encode(text, add_special_tokens=False).offsets
        ]
        for index, field in enumerate(FIELDS):
            tokens = pytest.approx(
                sum(
                    REFERENCE_RULES[rule](overlaps)[index]
                    for overlaps in token_overlaps
                )
            )
            crossing_tokens = sum(
                0 < overlaps[index] < sum(overlaps) for overlaps in token_overlaps
            )
            span = boundaries[index : index + 2]
            expected.append(
                (
                    doc_id,
                    index,
                    field,
                    *span,
                    tokens,
                    crossing_tokens,
                    len(token_overlaps),
                )
            )

    docs = documents(
        spark, rows, "doc_id long, " + ", ".join(f"{n} string" for n in FIELDS)
    )
    sections = build_field_sections({field: field for field in FIELDS}, separator="")
    counts = count_section_tokens(
        docs, sections, rule=rule, tokenizer=get_tokenizer_path(name)
    )
    assert sorted(map(tuple, counts.collect())) == expected


def test_sentence_sections_cover_entire_text(spark):
    section_texts = ["\n", "It costs 3.50!? ", "A heading\n\n", "Yes.\n", "no end"]
    counts = count_section_tokens(
        documents(spark, [(1, "".join(section_texts))]), split_sentence_sections("text")
    )
    rows = sorted(counts.collect())
    assert [(row.start, row.end) for row in rows] == list(
        pairwise(accumulate(map(len, section_texts), initial=0))
    )
    assert [row.name == "sentence" for row in rows] == [False, True, False, True, False]
    assert [row.crossing_tokens for row in rows] == [0, 1, 1, 0, 0]


def test_token_counts_handle_null_empty_duplicate_and_long_inputs(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a b"),
        (None, "a b"),
        (3, "a" + " a.b" * 800_000),
    ]
    counts = count_section_tokens(
        documents(spark, rows), split_sentence_sections("text")
    )
    assert to_sorted_tuples(counts.select("doc_id", "name", "tokens").collect()) == [
        (1, None, 0),
        (2, None, 0),
        (3, "fragment", 2_400_001),
        *[(None, "fragment", 2)] * 2,
    ]
    assert (
        count_section_tokens(
            documents(spark, []), split_sentence_sections("text")
        ).collect()
        == []
    )
