"""Test each operator against a pure Python reference implementation on edge-case data."""

import json
import math
import random
import statistics
from collections import Counter
from decimal import Decimal
from itertools import pairwise

import pytest

from tests.support import assert_same_rows
from tillhouse.functions.documents import parse_json_document
from tillhouse.operators import components
from tillhouse.operators.duplicates import deduplicate_by_mode, without_copies
from tillhouse.operators.ordering import (
    exact_median,
    exact_percentiles,
    rank_descending,
    top_n_with_ties,
)
from tillhouse.operators.profiling import extract_variant_paths
from tillhouse.operators.sequences import find_missing_ranges
from tillhouse.operators.sketches import find_frequent_values
from tillhouse.sources.tables import create_literal_df


def generate_amounts(rng: random.Random, count: int) -> list:
    """Generate amounts with nulls, one frequent value and near-equal values across magnitudes."""

    def sample_amount():
        magnitude = rng.choice([0, 1, 1, 50, 10**9, 12345678901234567])
        return rng.choice([-1, 1]) * (magnitude + Decimal(rng.randrange(300)) / 10**4)

    return [
        rng.choice([None, Decimal("2.5"), sample_amount(), sample_amount()])
        for _ in range(count)
    ]


def test_weighted_medians_are_exact(spark):
    rng = random.Random(3)
    groups = [None, *range(40)]
    rows = [
        (rng.choice(groups), value, rng.randint(1, 3))
        for value in generate_amounts(rng, 600)
    ]
    rows.append((99, None, 1))
    expected = []
    for group in {row[0] for row in rows}:
        values = [
            v
            for g, v, weight in rows
            if g == group and v is not None
            for _ in range(weight)
        ]
        summary = (sum(values), statistics.median(values)) if values else (None, None)
        expected.append((group, len(values), *summary))
    df = create_literal_df(spark, rows, "g int, v decimal(38,4), w int")
    assert_same_rows(exact_median(df, "v", ["g"], "w"), expected)


def test_rank_and_top_n_handle_ties_and_nulls(spark):
    amounts = generate_amounts(random.Random(4), 500)
    non_null = [value for value in amounts if value is not None]
    num_greater = {
        value: sum(other > value for other in non_null) for value in non_null
    }
    num_nulls = len(amounts) - len(non_null)
    df = create_literal_df(spark, [[value] for value in amounts], "v decimal(38,4)")

    expected_ranks = [
        (1 if value is None else 1 + num_nulls + num_greater[value], value)
        for value in amounts
    ]
    assert_same_rows(rank_descending(df, "v", "rank"), expected_ranks)
    for n in (1, 10, num_greater[Decimal("2.5")] + 1):
        expected_top_n = [
            (1 + num_greater[value], value)
            for value in non_null
            if num_greater[value] < n
        ]
        assert_same_rows(top_n_with_ties(df, "v", n, "rank"), expected_top_n)


def test_percentiles_use_nearest_rank_method(spark):
    rng = random.Random(6)
    rows = [
        (rng.choice([None, 1, 2]), value) for value in generate_amounts(rng, 400)
    ] + [(3, None)]
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    expected = []
    for group in (None, 1, 2):
        values = sorted(value for g, value in rows if g == group and value is not None)
        ranks = (
            math.ceil(percentile * len(values) / 100)
            for percentile in percentiles.values()
        )
        expected.append((group, len(values), *(values[rank - 1] for rank in ranks)))
    df = create_literal_df(spark, rows, "g int, v decimal(38,4)")
    assert_same_rows(exact_percentiles(df, "v", ["g"], percentiles), expected)


def test_finds_gaps_across_block_boundaries_and_at_bigint_limits(spark):
    rng = random.Random(7)
    boundaries = [0, 64, 2**22, -(2**22), 5 * 2**22, 2**43, -(2**43), 2**62]
    numbers = {
        boundary + offset for boundary in boundaries for offset in range(-200, 200)
    }
    numbers -= {2**22, 2**43 - 1, *rng.sample(sorted(numbers), 20)}
    numbers |= {-(2**63), 2**63 - 1, 2**63 - 3}
    df = create_literal_df(
        spark, [[number] for number in [*numbers, None, 1, 1]], "n bigint"
    )
    expected = [(a + 1, b - 1) for a, b in pairwise(sorted({*numbers, 1})) if b - a > 1]
    assert_same_rows(find_missing_ranges(df, "n"), expected)


def test_deduplicates_by_exact_match_and_by_column_mode(spark):
    rows = [(1, "a", 7), (1, "b", None), (1, "b", None), (2, "z", None), (2, "y", None)]
    rows += [(3, None, 1), (None, "n", 2), (None, "n", 2)]
    df = create_literal_df(spark, rows, "id bigint, name string, size int")
    assert_same_rows(without_copies(df, "id"), set(rows))
    assert_same_rows(
        deduplicate_by_mode(df, "id"),
        [(1, "b", 7, 3), (2, "y", None, 2), (3, None, 1, 1), (None, "n", 2, 2)],
    )


def test_extracts_variant_paths_at_all_nesting_levels(spark):
    type_names = {
        dict: "OBJECT",
        list: "ARRAY",
        str: "VARCHAR",
        int: "INTEGER",
        float: "DECIMAL",
    }

    def walk(path, value):
        yield path, type_names.get(type(value), "NULL_VALUE")
        if isinstance(value, dict):
            for key, child in value.items():
                yield from walk(f"{path}.{key}", child)
        elif isinstance(value, list):
            for element in value:
                yield from walk(f"{path}[]", element)

    documents = [{"a": [[[{"": [None, 1.5]}]], {}], "A": "x"}, [], 3, None]
    json_df = create_literal_df(
        spark, [[None], *([json.dumps(doc)] for doc in documents)], "t string"
    )
    paths_df = extract_variant_paths(
        json_df.withColumn("t", parse_json_document("t")), "t"
    )
    assert_same_rows(paths_df, [pair for doc in documents for pair in walk("$", doc)])


def find_components(spark, pairs):
    edges = {(max(pair), min(pair)) for pair in pairs if pair[0] != pair[1]}
    return components.connected_components(
        create_literal_df(spark, edges, "high bigint, low bigint")
    )


@pytest.mark.parametrize("seed", range(2))
def test_connected_components_match_set_union_reference(spark, seed):
    rng = random.Random(seed)
    pairs = [(rng.randint(-200, 200), rng.randint(-200, 200)) for _ in range(220)]
    groups = {node: {node} for pair in pairs for node in pair}
    for a, b in pairs:
        groups.update(dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b]))
    expected = [
        (node, min(group)) for node, group in groups.items() if node != min(group)
    ]
    assert_same_rows(find_components(spark, pairs), expected)


@pytest.mark.parametrize("shuffled", [False, True])
def test_long_chain_converges_in_few_iterations(spark, monkeypatch, shuffled):
    nodes = list(range(3000))
    if shuffled:
        random.Random(5).shuffle(nodes)
    calls = []
    materialize = components.materialize
    monkeypatch.setattr(
        components, "materialize", lambda *args: calls.append(1) or materialize(*args)
    )
    components_df = find_components(spark, list(zip(nodes, nodes[1:])))
    assert_same_rows(components_df, [(node, 0) for node in range(1, 3000)])
    assert len(calls) <= 16


def test_hub_leaf_nodes_are_excluded_from_iterations(spark, monkeypatch):
    chain_edges = list(pairwise(range(20)))
    star_edges = [(19, leaf) for leaf in range(100, 5000)]
    edge_counts = []
    large_star = components._large_star

    def large_star_spy(edges_df):
        edge_counts.append(edges_df.count())
        return large_star(edges_df)

    monkeypatch.setattr(components, "_large_star", large_star_spy)
    components_df = find_components(spark, chain_edges + star_edges)
    assert_same_rows(components_df, [(node, 0) for _, node in chain_edges + star_edges])
    assert max(edge_counts) <= len(chain_edges)


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    num_rows = 600_000
    case_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 300 = 1 THEN -2 WHEN id % 1500 = 2 THEN -3"
    df = spark.range(0, num_rows, 1, 300).selectExpr(f"{case_expr} ELSE id END AS v")
    estimates = Counter(
        dict(find_frequent_values(df, "v", share=0.002, tolerance=0.001).collect())
    )
    assert set(estimates) == {-1, -2}
    assert abs(estimates[-1] - num_rows / 3) <= num_rows * 0.0005
    assert abs(estimates[-2] - num_rows / 300) <= num_rows * 0.0005
