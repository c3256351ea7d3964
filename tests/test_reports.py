"""Test reports on small synthetic datasets against hand-computed results."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, values, write_tables
from tillhouse.errors import HistoryUnavailableError
from tillhouse.plans import (
    audits,
    baskets,
    documents,
    key_audits,
    learning,
    loyalty,
    maintenance,
    menu,
    time_travel,
    trends,
)
from tillhouse.schemas import MENU_DOCUMENT, SOURCE_TABLES, TRUCK, fields_to_ddl
from tillhouse.sources.tables import create_literal_df

NOON = datetime(2026, 1, 5, 12)
JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)


def after(**offset) -> datetime:
    return NOON + timedelta(**offset)


def rows(columns: str, *records: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in records]


def make_stage_lines(file_path: str, staged_at: datetime, *lines: str) -> list[dict]:
    numbered = (
        (f"raw_pos/{file_path}", staged_at, *line) for line in enumerate(lines, 1)
    )
    return rows("file_path staged_at line_no line_text", *numbered)


def make_order_csv_line(order_id: str, order_ts: datetime = NOON) -> str:
    return f"{order_id},,,,,,,,,{order_ts},,,,,,"


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given tables, leaving all other source tables empty."""

    def run_job(job, options=None, **tables):
        data_dir = write_tables(
            tmp_path / "tables", **dict.fromkeys(SOURCE_TABLES, []) | tables
        )
        return job(spark, data_dir, **options or {})

    return run_job


def test_charged_price_audit(run):
    menu_items = rows(
        "menu_item_id truck_brand_name sale_price_usd", (1, "B", 4), (1, "B", 6)
    )
    sales = [(1, 5, 2, 10), (1, 3, 2, 6), (1, 3, 1, 99), (1, 8, 3, 24), (2, 1, 1, 1)]
    lines = rows("menu_item_id unit_price quantity price", *sales)
    assert_same_rows(
        run(audits.charged_price_audit, menu=menu_items, order_detail=lines),
        [
            ("B", "as_listed", 1, 0, 0),
            ("B", "undercharged", 2, 1, -3),
            ("B", "overcharged", 1, 0, 6),
            (None, "unpriced", 1, 0, None),
        ],
    )


def test_dangling_and_hot_key_audits(run):
    tables = {
        "truck": rows("franchise_id", (1,), (1,), (None,), (8,), (8,), (8,), (9,)),
        "franchise": rows("franchise_id", (1,), (1,), (2,)),
    }
    is_truck_table = F.col("table_name") == "truck"
    assert_same_rows(
        run(key_audits.dangling_key_audit, **tables).filter(is_truck_table),
        [("truck", "franchise_id", 7, 1, 4, 2)],
    )
    assert_same_rows(
        run(key_audits.hot_key_audit, {"count": 2}, **tables),
        [
            ("truck", "franchise_id", "1", 2, 2, 4),
            ("truck", "franchise_id", "8", 3, 0, 3),
        ],
    )


def test_order_commit_impact(run):
    orders = rows("order_id order_total", (1, 10), (1, 10), (2, 5))
    changes = rows(
        "change_id committed_at op order_id order_total",
        (1, NOON, "UPDATE", 1, 99),
        (2, NOON, "UPDATE", 1, 12),
        (3, after(days=1), "DELETE", 2, None),
        (4, after(days=1), "DELETE", 7, None),
    )
    assert_same_rows(
        run(
            time_travel.order_commit_impact, order_header=orders, order_changes=changes
        ),
        [(NOON, 1, 2, -8), (after(days=1), 0, 1, -5)],
    )


def test_customer_spend_deciles(run):
    order_totals = [(1, 40), (1, 10), (2, 20), (3, 20), (4, 10), (5, None), (99, 1000)]
    customers = rows("customer_id", (1,), (1,), (2,), (3,), (4,), (5,))
    orders = rows("customer_id order_total", *order_totals)
    assert_same_rows(
        run(
            loyalty.customer_spend_deciles,
            order_header=orders,
            customer_loyalty=customers,
        ),
        [(1, 1, 50, 50, 50, 0.5), (3, 2, 20, 20, 40, 0.4), (8, 1, 10, 10, 10, 0.1)],
    )


def test_anonymized_clone_retains_no_history_of_removed_pii(run, warehouse):
    old_sign_up_date = date(2020, 1, 1)
    customers = rows(
        "customer_id first_name city sign_up_date",
        (1, "Active", "Ulm", old_sign_up_date),
        (2, "Lapsed", "Rom", old_sign_up_date),
        (3, "New", "Pau", NOON.date()),
    )
    orders = rows("customer_id order_ts", (1, NOON), (2, after(days=-181)))
    job = maintenance.anonymize_lapsed_customers
    tables = {"customer_loyalty": customers}
    clone_df = run(job, {"warehouse": warehouse}, order_header=orders, **tables)
    assert_same_rows(
        clone_df.select("first_name", "city"),
        [("Active", "Ulm"), (None, "Rom"), ("New", "Pau")],
    )
    with pytest.raises(HistoryUnavailableError):
        warehouse.table("main_clone.raw_customer.customer_loyalty").read(0)


def test_truck_sales_trend(run):
    sales = [
        (1, after(days=days), total)
        for days, total in [(0, 4), (0, 6), (3, 30), (29, 15)]
    ]
    assert_same_rows(
        run(
            trends.truck_sales_trend,
            order_header=rows("truck_id order_ts order_total", *sales),
        ),
        [
            (1, date(2026, 1, 5), 2, 10, None, 0, None, None),
            (1, date(2026, 1, 8), 1, 30, 2, 1, 10, 3.0),
            (1, date(2026, 2, 3), 1, 15, 25, 1, 30, 0.5),
        ],
    )


def test_regional_sales_rollup(run):
    truck_locations = [(1, "C", "R", "Ulm"), (1, "C", "R", "Zug"), (2, "C", "R", "Pau")]
    trucks = rows("truck_id country region primary_city", *truck_locations)
    orders = rows(
        "truck_id order_ts order_total", (1, NOON, 1), (1, NOON, 2), (2, NOON, 4)
    )
    assert_same_rows(
        run(trends.regional_sales_rollup, truck=trucks, order_header=orders),
        [
            (JANUARY, "C", "R", "Ulm", "city", 1, 2, 3),
            (JANUARY, "C", "R", "Pau", "city", 1, 1, 4),
            (JANUARY, "C", "R", None, "region", 2, 3, 7),
            (JANUARY, "C", None, None, "country", 2, 3, 7),
            (JANUARY, None, None, None, "chain", 2, 3, 7),
        ],
    )


def test_service_times_exclude_subsecond_negative_durations(run):
    order_times = [after(seconds=seconds) for seconds in (0.5, -10.9, -20, -300)]
    orders = rows(
        "order_ts served_ts", *((ts, str(NOON)) for ts in order_times), (NOON, "n/a")
    )
    assert_same_rows(
        run(trends.service_time_percentiles, order_header=orders),
        [(None, 11, 3, 20, 300, 300)],
    )


def test_customer_cohort_retention(run):
    visits = [(1, 0), (1, 1), (2, 0), (1, 60), (3, 30), (99, 0)]
    orders = rows(
        "customer_id order_ts order_total", *((n, after(days=d), 5) for n, d in visits)
    )
    customers = rows("customer_id", (1,), (1,), (2,), (3,))
    assert_same_rows(
        run(
            trends.customer_cohort_retention,
            order_header=orders,
            customer_loyalty=customers,
        ),
        [
            (JANUARY, 0, 2, 3, 15, 1.0),
            (JANUARY, 2, 1, 1, 5, 0.5),
            (FEBRUARY, 0, 1, 1, 5, 1.0),
        ],
    )


def test_items_bought_together(run, monkeypatch):
    monkeypatch.setattr(baskets, "DISHES_PER_CHUNK", 1)
    items = rows(
        "menu_item_id menu_item_name", (1, "Tea"), (2, "Bun"), (3, "Tea"), (4, "Soup")
    )
    data = [
        (1, 1, 1),
        (1, 3, 1),
        (1, 2, 1),
        (1, 4, 1),
        (2, 3, 2),
        (2, 2, 1),
        (2, 4, -1),
        (3, 1, 1),
    ]
    lines = rows(
        "order_id menu_item_id quantity", *data, (4, 4, 1), (5, 9, 1), (None, 1, 1)
    )
    assert_same_rows(
        run(baskets.items_bought_together, menu=items, order_detail=lines),
        [("Bun", "Tea", 2, 2, 3, 4 / 3)],
    )


def test_document_paths_quote_special_keys_and_handle_deep_nesting(run):
    json_docs = [
        '{"a.b": 1, "a": {"b": 2, "[]": "x", "\\"": null}}',
        "[" * 40 + "true" + "]" * 40,
    ]
    assert_same_rows(
        run(documents.document_paths, menu=[{MENU_DOCUMENT: doc} for doc in json_docs]),
        [
            *[("$", "OBJECT", 1), ('$."a.b"', "INTEGER", 1), ("$.a", "OBJECT", 1)],
            *[
                ("$.a.b", "INTEGER", 1),
                ('$.a."[]"', "VARCHAR", 1),
                ('$.a.""""', "NULL_VALUE", 1),
            ],
            *(("$" + "[]" * depth, "ARRAY", 1) for depth in range(40)),
            ("$" + "[]" * 40, "BOOLEAN", 1),
        ],
    )


def test_case_conversion_is_independent_of_jvm_locale(spark, run):
    locale_class = spark._jvm.java.util.Locale
    customers = rows("customer_id city", (1, "Zürich"), (2, " ZÜRICH"), (3, "Gießen"))
    menu_items = rows("menu_item_name sale_price_usd", ("CHICKEN PÂTÉ", 20))
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr"))
    try:
        members = run(loyalty.members_by_city, customer_loyalty=customers).collect()
        match_count = run(menu.menu_prices_above_matching, menu=menu_items).count()
    finally:
        locale_class.setDefault(original_locale)
    assert_same_rows(members, [(None, "ZÜRICH", 2), (None, "GIESSEN", 1)])
    assert match_count == 1


def test_shifts_starting_in_same_hour_get_distinct_predictions(spark):
    sales = {"08:00:00": 100.0, "08:45:00": 900.0}
    data = [
        (1, after(days=day).date(), *shift)
        for day in range(200)
        for shift in sales.items()
    ]
    schema = "truck_id long, date date, shift_start_time string, actual_sales double"
    shifts_df = create_literal_df(spark, data, schema)
    trucks_df = create_literal_df(spark, [], fields_to_ddl(TRUCK))
    predictions_df = learning.predict_shift_sales(
        shifts_df, create_literal_df(spark, data[:2], schema), trucks_df
    )
    assert values(predictions_df, "predicted_sales") == pytest.approx(
        [100, 900], rel=0.1
    )
