import re
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import documents, lowercase_ascii, to_sorted_tuples
from tillhouse.llm.decontamination import find_contamination, without_contaminated
from tillhouse.llm.fm_index import FMIndex, build_suffix_array

SEQUENCES = st.lists(st.integers(1, 4), min_size=1, max_size=200)


def benchmark(spark, rows):
    return documents(spark, rows, "item_id long, text string")


def reference_split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def brute_force_contamination(
    text: str | None, items: list[tuple], window_words: int
) -> tuple:
    words = reference_split_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = reference_split_words(item)
        size = min(window_words, len(item))
        windows = [
            item[start : start + size] for start in range(len(item) - size + 1) if item
        ]
        for start in range(len(words)):
            if words[start : start + size] in windows:
                hit_positions.update(range(start, start + size))
                item_ids.add("" if item_id is None else str(item_id))
    return len(words), len(hit_positions), sorted(item_ids)


@pytest.mark.parametrize("limits", [{}, {"shard_bytes": 300, "block_bytes": 150}])
def test_contamination_matches_brute_force(spark, limits):
    rng = Random(4)

    def random_text(num_words: int) -> str:
        words = rng.choices(["a", "A", "b", "é", "É", "7"], k=num_words)
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    items = [(item_id, random_text(rng.randint(3, 7))) for item_id in range(8, 20)]
    items += [
        items[0],
        (30, items[1][1]),
        (None, random_text(5)),
        (31, None),
        (32, "..."),
        (33, "unseen"),
    ]
    rows = [(doc_id, random_text(rng.randint(0, 60))) for doc_id in range(80)]
    rows += [rows[5], (None, random_text(200)), (90, None), (91, ""), (92, "?!")]
    actual = find_contamination(
        documents(spark, rows), benchmark(spark, items), window_words=4, **limits
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, 4)) for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        actual.drop("spans", "clean_text").collect()
    ) == to_sorted_tuples(expected)


def test_overlapping_hits_are_removed_as_one_span(spark):
    items = benchmark(spark, [(1, "one two three four"), (2, "öl")])
    docs = documents(
        spark, [(1, "😀 ONE, two three-four! Keep öl"), (2, "one two"), (3, "three x")]
    )
    contaminated_row, *clean_rows = sorted(
        find_contamination(docs.coalesce(1), items, window_words=3).collect()
    )
    assert list(map(tuple, contaminated_row.spans)) == [(1, 5, 2, 21), (6, 7, 28, 30)]
    assert contaminated_row.clean_text == "😀 ! Keep "
    assert [row.clean_text for row in clean_rows] == ["one two", "three x"]


def test_drops_long_document_with_hit_at_end(spark):
    long_text = "again and " * 400_000
    docs = documents(
        spark, [(1, long_text + "the answer"), (2, long_text), (None, None)]
    )
    clean_docs = without_contaminated(docs, benchmark(spark, [(1, "The answer")]))
    assert clean_docs.columns == docs.columns
    assert to_sorted_tuples(clean_docs.select("doc_id").collect()) == [(2,), (None,)]


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    (row,) = find_contamination(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.clean_text) == (2, 0, [], "a b")


@given(SEQUENCES)
def test_suffix_array_is_lexicographically_sorted(symbols):
    symbols = [*symbols, 0]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert list(build_suffix_array(np.array(symbols))) == expected


@given(SEQUENCES, st.data())
def test_fm_index_locates_all_occurrences(symbols, data):
    pattern = data.draw(
        st.lists(st.sampled_from([0, *symbols]), min_size=1, max_size=4)
    )
    index = FMIndex(np.array(symbols))
    (range_start,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(range_start, range_start + count))) == expected
