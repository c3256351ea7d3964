import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    apply_random_edits,
    lowercase_ascii,
    to_sorted_tuples,
    words,
)
from tillhouse.llm.count_tree import CountTree
from tillhouse.llm.jaccard_join import JaccardJoin
from tillhouse.llm.shingles import (
    JaccardThreshold,
    compute_intersection_sizes,
    build_shingle_sets,
    choose_vector_width,
)
from tillhouse.llm.tiles import assign_tiles, label_connected_components
from tillhouse.sources.tables import create_literal_df


def reference_shingles(text: str | None, shingle_words: int) -> set[tuple]:
    tokens = re.findall(r"[^ \t-\r]+", lowercase_ascii(text))
    starts = range(max(len(tokens) - shingle_words + 1, bool(tokens)))
    return {tuple(tokens[start : start + shingle_words]) for start in starts}


def brute_force_components(
    texts: dict, shingle_words: int, similarity: Fraction
) -> list[tuple]:
    shingle_sets = {
        doc_id: reference_shingles(text, shingle_words)
        for doc_id, text in texts.items()
    }
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    link_counts = Counter()
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if overlap and overlap >= similarity * (len(left) + len(right) - overlap):
            link_counts.update([a, b])
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        (n, len(shingle_sets[n]), min(components[n]), link_counts[n])
        for n in shingle_sets
    )


@pytest.fixture(scope="module")
def corpus() -> dict:
    rng = Random(1)
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "one two",
        "one\ttwo ",
        "É",
        "é",
        "a a a a",
        "a a a a a a",
    ]
    for size in (12, 40, 125, 140, 520, 3000):
        base_words = words(rng, size)
        texts += [
            apply_random_edits(rng, base_words, edits * size // 240)
            for edits in (0, 0, 1, 2, 3, 4, 6, 9, 14)
        ]
        texts += [
            " ".join(base_words[: size * percent // 100])
            for percent in (80, 89, 90, 91)
        ]
    chain_words = words(rng, 400)
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 200, 8)]
    boilerplate = words(rng, 150)
    texts += [
        " ".join(boilerplate + words(rng, suffix_len)) for suffix_len in range(1, 60, 2)
    ]
    hot_cluster_words = words(rng, 160)
    texts += [
        apply_random_edits(rng, hot_cluster_words, edits % 4) for edits in range(70)
    ]
    texts += [" ".join(words(rng, 60_000))] * 2
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(3, 0.9), JaccardJoin(5, 0.8, chunk_documents=8, chunk_shingles=4096)],
    ids=["whole groups", "small tiles"],
)
def test_components_and_link_counts_match_brute_force(spark, corpus, join):
    duplicate_and_null_id_rows = [
        *list(corpus.items())[20:40],
        (None, corpus[max(corpus)]),
        (None, None),
    ]
    actual = join.components(
        documents(spark, [*corpus.items(), *duplicate_and_null_id_rows])
    ).collect()
    expected = brute_force_components(
        corpus, join.shingle_words, Fraction(str(join.similarity))
    )
    assert sorted(map(tuple, actual)) == expected


def test_keeps_one_row_per_component_and_preserves_columns(spark, corpus):
    null_id_rows = [(None, "one"), (None, "one"), (None, None)]
    docs = documents(
        spark, [*corpus.items(), *list(corpus.items())[:30], *null_id_rows]
    )
    join = JaccardJoin(3, 0.9, chunk_documents=8, chunk_shingles=4096)
    deduped_docs = join.without_near_copies(docs)
    component_ids = {
        component
        for _, _, component, _ in brute_force_components(corpus, 3, Fraction(9, 10))
    }
    assert deduped_docs.columns == docs.columns
    assert to_sorted_tuples(
        deduped_docs.select("doc_id", "text").collect()
    ) == to_sorted_tuples(
        [
            (None, "one"),
            (None, None),
            *((doc_id, corpus[doc_id]) for doc_id in component_ids),
        ]
    )


def test_keeps_all_distinct_texts_for_retained_id(spark):
    expected = [(1, "one two"), (1, "three four"), (2, "five six"), (None, "five six")]
    docs = documents(spark, [*expected, *expected, (3, "five six"), (3, "five six")])
    deduped_docs = JaccardJoin().without_near_copies(docs)
    assert to_sorted_tuples(
        deduped_docs.select("doc_id", "text").collect()
    ) == to_sorted_tuples(expected)


def test_empty_input_has_no_components(spark):
    assert JaccardJoin().components(documents(spark, [])).collect() == []


def test_splits_large_group_into_small_tiles_covering_each_unresolved_pair_once(spark):
    rows = [(7, doc_id, 10, doc_id >= 60) for doc_id in range(300)]
    members = create_literal_df(
        spark, rows, "group long, doc_id long, load long, settled boolean"
    )
    tiles = {}
    for row in assign_tiles(members, chunk_load=200).collect():
        tiles.setdefault(row.tile, []).append(row)
    pair_counts = Counter(
        tuple(sorted((a.doc_id, b.doc_id)))
        for tile in tiles.values()
        for a, b in combinations(tile, 2)
        if a.side + b.side == 0
    )
    assert pair_counts == Counter(
        pair for pair in combinations(range(300), 2) if pair[0] < 60
    )
    assert max(map(len, tiles.values())) < 70


@given(
    st.lists(st.text("aAbé\0 \n\x1c\xa0", max_size=20), min_size=1), st.integers(1, 5)
)
def test_hashed_shingle_set_sizes_and_overlaps_match_reference(texts, shingle_words):
    hashed_sets = build_shingle_sets(pa.array(texts), shingle_words)
    reference_sets = [reference_shingles(text, shingle_words) for text in texts]
    left, right = np.triu_indices(len(texts), 1)
    assert list(map(len, hashed_sets)) == list(map(len, reference_sets))
    assert list(compute_intersection_sizes(hashed_sets, left, right)) == [
        len(reference_sets[a] & reference_sets[b]) for a, b in zip(left, right)
    ]


@pytest.mark.parametrize("count", [1, 2, 8, 9, 65, 300])
def test_count_tree_candidates_match_brute_force(count):
    rng = np.random.default_rng(count)
    points = rng.poisson(3, (12, 16))[rng.integers(12, size=count)]
    points += rng.poisson(0.2, points.shape)
    threshold = JaccardThreshold(Fraction(9, 10))
    expected = [
        (a, b)
        for a, b in combinations(range(count), 2)
        if threshold.is_met(
            np.minimum(points[a], points[b]).sum(), points[[a, b]].sum()
        )
    ]
    actual = zip(*CountTree(points).candidates(threshold))
    assert sorted(tuple(sorted(pair)) for pair in actual) == expected


@given(
    st.integers(1, 3000),
    st.integers(0, 300),
    st.integers(0, 300),
    st.fractions("1/10", 1),
)
def test_prefix_filter_keeps_similar_sets_when_differences_sort_first(
    overlap, left_only, right_only, similarity
):
    threshold = JaccardThreshold(similarity)
    sizes = (overlap + left_only, overlap + right_only)
    if threshold.is_met(overlap, sum(sizes)):
        prefix_overlap = min(
            threshold.prefix_length(size) - (size - overlap) for size in sizes
        )
        assert prefix_overlap > max(map(threshold.spare, sizes))
        assert all(
            choose_vector_width(min(sizes)) in threshold.widths(size) for size in sizes
        )


def test_labels_connected_components_with_min_row_index():
    left = np.array([5, 4, 1, 3])
    right = np.array([4, 6, 6, 2])
    assert list(label_connected_components(7, left, right)) == [0, 1, 2, 2, 1, 1, 1]
