"""Tests that approximate aggregations and fitted models meet their documented accuracy."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, query, write_tables
from tillhouse.operators.sketches import approx_median
from tillhouse.plans import audits, estimates, learning, sales
from tillhouse.plans.audits_sql import EXACT_COLUMN_PROFILE
from tillhouse.plans.estimates_sql import EXACT_ITEM_LINES, EXACT_LOCATION_VISITORS
from tillhouse.plans.learning_sql import CUSTOMER_FEATURES, SHIFT_SALES
from tillhouse.plans.sales_sql import LINE_PROFITS


@pytest.fixture(params=["larger_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_median_profit_is_within_rank_error(spark, any_dir):
    profits = defaultdict(list)
    for name, profit in query(any_dir, LINE_PROFITS):
        profits[name].append(profit)
    actual = estimates.approx_median_profit(spark, any_dir).collect()
    assert_same_rows(
        [row[:2] for row in actual], [(n, len(p)) for n, p in profits.items()]
    )
    for name, count, median in actual:
        assert sum(profit < median for profit in profits[name]) <= 0.51 * count
        assert sum(profit > median for profit in profits[name]) <= 0.51 * count


def test_identical_order_lines_are_aggregated_before_menu_join(
    spark, tmp_path, monkeypatch
):
    def record_join_input_count(lines, menu):
        join_input_counts.append(lines.count())
        return sales.with_line_profit(lines, menu)

    join_input_counts = []
    monkeypatch.setattr(estimates, "with_line_profit", record_join_input_count)
    lines = [
        {"menu_item_id": 1, "quantity": 1, "price": price}
        for price in [3] * 5000 + [8, 9]
    ]
    menu = [{"menu_item_id": 1, "cost_of_goods_usd": 1}] * 2
    data_dir = write_tables(tmp_path, order_detail=lines, menu=menu)
    assert_same_rows(
        estimates.approx_median_profit(spark, data_dir), [(None, 10_004, 2)]
    )
    assert join_input_counts == [3]


@pytest.mark.parametrize("rank_error", [0.002, 0.05])
def test_high_cardinality_weighted_median_is_within_rank_error(spark, rank_error):
    weights = 1 + np.arange(300_000) // 1000
    df = spark.range(len(weights)).selectExpr(
        "'all' AS kind", "id", "1 + id DIV 1000 AS copies"
    )
    ((_, count, median),) = approx_median(
        df, "id", ["kind"], "copies", rank_error
    ).collect()
    assert count == weights.sum()
    assert (
        max(weights[:median].sum(), weights[median + 1 :].sum())
        <= (0.5 + rank_error) * count
    )


def test_approx_visitor_counts_are_within_tolerance(spark, any_dir):
    exact = {row[:2]: row[2] for row in query(any_dir, EXACT_LOCATION_VISITORS)}
    rows = estimates.approx_location_visitors(spark, any_dir).collect()
    actual = {row[:2]: row[2] for row in rows}
    assert actual.keys() == exact.keys()
    assert all(
        abs(actual[key] - expected) <= max(2, 0.05 * expected)
        for key, expected in exact.items()
    )


def test_approx_best_sellers_are_complete_and_within_tolerance(spark, any_dir):
    exact = dict(query(any_dir, EXACT_ITEM_LINES))
    total = sum(exact.values())
    actual = dict(estimates.approx_best_sellers(spark, any_dir).collect())
    assert {
        item for item, count in exact.items() if count >= 0.002 * total
    } <= actual.keys()
    assert all(exact[item] >= 0.001 * total for item in actual)
    assert all(
        abs(count - exact[item]) <= 0.001 * total for item, count in actual.items()
    )


def test_column_profile_is_exact_except_for_distinct_counts(spark, any_dir):
    exact = {row[:-1]: row[-1] for row in query(any_dir, EXACT_COLUMN_PROFILE)}
    actual = {
        row[:-1]: row[-1] for row in audits.column_profile(spark, any_dir).collect()
    }
    assert_same_rows(actual, exact)
    assert all(
        abs(actual[column] - expected) <= 0.05 * expected
        for column, expected in exact.items()
    )


def split_shifts(data_dir):
    shifts = query(data_dir, SHIFT_SALES)
    cutoff = shifts and max(shift[1] for shift in shifts) - timedelta(days=90)
    return [s for s in shifts if s[1] <= cutoff], [s for s in shifts if s[1] > cutoff]


def test_every_holdout_shift_has_finite_non_negative_forecast(spark, any_dir):
    actual = learning.shift_sales_forecast(spark, any_dir).collect()
    assert_same_rows([row[:-1] for row in actual], split_shifts(any_dir)[1])
    assert all(0 <= row.predicted_sales < float("inf") for row in actual)


def test_forecast_beats_mean_baseline_without_data_leakage(spark, larger_dir, tmp_path):
    train, holdout = split_shifts(larger_dir)
    predictions = {
        r[:3]: r[4] for r in learning.shift_sales_forecast(spark, larger_dir).collect()
    }
    train_mean = np.mean([float(shift[3]) for shift in train])
    error = sum(abs(predictions[shift[:3]] - float(shift[3])) for shift in holdout)
    assert error <= 0.7 * sum(abs(train_mean - float(shift[3])) for shift in holdout)

    tables = {
        name: pq.read_table(f"{larger_dir}/{name}.parquet").to_pylist()
        for name in ("order_header", "truck")
    }
    train_end_date = max(shift[1] for shift in train)
    for order in tables["order_header"]:
        if (
            order["order_ts"]
            and order["order_total"]
            and order["order_ts"].date() > train_end_date
        ):
            order["order_total"] *= 7
    rerun_rows = learning.shift_sales_forecast(
        spark, write_tables(tmp_path, **tables)
    ).collect()
    assert {row[:3]: row[4] for row in rerun_rows} == pytest.approx(predictions)


def test_every_customer_with_orders_is_assigned_a_segment(spark, any_dir):
    actual = learning.customer_segments(spark, any_dir).collect()
    assert_same_rows([row[:-1] for row in actual], query(any_dir, CUSTOMER_FEATURES))
    assert {row.segment for row in actual} <= set(range(5))


@pytest.mark.parametrize("tables", ["data_dir", "larger_dir"])
def test_segments_have_low_within_cluster_variance(spark, request, tables):
    rows = learning.customer_segments(spark, request.getfixturevalue(tables)).collect()
    features = np.log1p(np.array([row[1:4] for row in rows], dtype=float).clip(0))
    features = (features - features.mean(0)) / features.std(0)
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.25 * (features**2).sum()


def test_customers_with_identical_features_share_a_segment(spark, tmp_path):
    customers = [{"customer_id": customer_id} for customer_id in range(3)]
    data_dir = write_tables(
        tmp_path, customer_loyalty=customers, order_header=customers
    )
    assert {
        row.segment for row in learning.customer_segments(spark, data_dir).collect()
    } == {0}
