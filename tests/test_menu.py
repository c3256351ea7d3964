"""Test JSON parsing, SQL price functions and published views. The malformed JSON is synthetic."""

from decimal import Decimal

import pytest

from tests.support import (
    assert_same_rows,
    to_multiset,
    settings,
    values,
    write_single_sale_tables,
    write_rows,
    write_tables,
)
from tillhouse.functions.documents import parse_json_document, get_variant_type
from tillhouse.functions.routines import register_routines
from tillhouse.plans import documents, loyalty, maintenance, menu, sales, views
from tillhouse.sources.tables import create_literal_df, read_table, register_tables

JSON_SAMPLES_BY_TYPE = {
    "OBJECT": [' {"a": [1]}\n', "{}"],
    "ARRAY": ['[1, "a"]'],
    "VARCHAR": ['"1"'],
    "BOOLEAN": ["true"],
    "NULL_VALUE": ["null"],
    "INTEGER": ["-0", "100.0", "9" * 38],
    "DECIMAL": ["0.50"],
    "DOUBLE": ["1e2", "9" * 39],
    None: [
        *("", "NaN", "01", "[1,]", "{'a':1}", '{"a":1,"a":1}'),
        *("{} x", "[1]]", "{}}", "1,2", '1,"a":2'),
    ],
}


def write_menu_prices(base_dir, *prices):
    menu_rows = [{"sale_price_usd": price and Decimal(price)} for price in prices]
    return write_tables(base_dir, menu=menu_rows)


def test_json_document_requires_exactly_one_valid_value(spark):
    expected = [
        (text, type_name)
        for type_name, samples in JSON_SAMPLES_BY_TYPE.items()
        for text in samples
    ]
    df = create_literal_df(spark, expected, "text string, kind string")
    assert_same_rows(
        df.select("text", get_variant_type(parse_json_document("text"))), expected
    )


def test_stored_variants_preserve_decimal_precision(spark, tmp_path):
    costs = [
        Decimal("1" * 33 + ".0001"),
        Decimal(100),
        Decimal("0.0001"),
        Decimal(10**18),
    ]
    data_dir = write_tables(
        tmp_path, menu=[{"cost_of_goods_usd": cost} for cost in costs]
    )
    assert values(
        documents.cost_variant_table(spark, data_dir), "cost_of_goods"
    ) == sorted(costs)


def test_converted_price_is_rounded_only_once(spark, tmp_path):
    result_df = menu.menu_price_functions(
        spark, write_menu_prices(tmp_path, "-1.005", "1.0049", None)
    )
    assert_same_rows(result_df, [(Decimal("-1.01"), Decimal("1.00"), Decimal("1.36"))])
    assert spark.sql("SELECT max_menu_price_converted(1.0000995)").first()[
        0
    ] == Decimal("1.00")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_four_digit_converted_price_raises_out_of_range(spark, tmp_path, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(Exception, match="out of range"):
            menu.menu_price_functions(
                spark, write_menu_prices(tmp_path, "800")
            ).collect()


def test_sql_functions_use_current_menu_and_exclusive_bounds(spark, tmp_path):
    register_tables(spark, write_menu_prices(tmp_path / "old", "1"), ["menu"])
    register_routines(spark)
    register_tables(spark, write_menu_prices(tmp_path / "new", "2", "3"), ["menu"])
    assert spark.sql("SELECT max_menu_price()").first()[0] == 3
    cases = {
        "above(2)": [3],
        "above(1.99999)": [2, 3],
        "below(3)": [2],
        "below(3.00001)": [2, 3],
    }
    for call, expected_prices in cases.items():
        assert values(spark.sql(f"FROM menu_prices_{call}"), "price") == expected_prices


def test_winsorize_with_null_and_reversed_bounds(spark, empty_dir):
    menu.winsorize(spark, empty_dir)
    calls = "winsorize(NULL, 9, 1), winsorize(10, NULL, 1), winsorize(5, 1, 9), winsorize(0, 1, 9)"
    assert_same_rows(spark.sql(f"SELECT {calls}"), [(None, 10, 1, 9)])


def test_quoted_bigint_id_is_compared_without_precision_loss(spark, tmp_path):
    data_dir = write_tables(tmp_path, menu=[{"menu_id": 2**60}, {"menu_id": 2**60 + 1}])
    result_df = menu.run_sql(
        spark, data_dir, f"select MENU_ID from Menu where menu_id = '{2**60}'"
    )
    assert_same_rows(result_df, [(2**60,)])


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
def test_preview_returns_subset_of_table(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    preview_rows = to_multiset(menu.table_preview(spark, data_dir))
    all_rows = to_multiset(read_table(spark, data_dir, "order_header"))
    assert preview_rows.total() == min(100, all_rows.total())
    assert preview_rows <= all_rows


def test_sql_functions_read_externally_added_files(spark, tmp_path):
    data_dir = write_single_sale_tables(tmp_path)
    assert menu.menu_price_functions(spark, data_dir).first().max_price == 5
    views.publish_menu_routines(spark, data_dir, "prices")
    menu_rows = [{"sale_price_usd": price} for price in (2, 9)]
    write_rows(tmp_path / "menu.parquet/more.parquet", "menu", menu_rows)
    sql_template = "SELECT {0}min_menu_price(), {0}max_menu_price(), {0}max_menu_price_converted(2)"
    assert_same_rows(spark.sql(sql_template.format("")), [(2, 9, 18)])
    assert_same_rows(
        spark.newSession().sql(sql_template.format("prices.")), [(2, 9, 18)]
    )


def test_published_views_have_comments_and_read_externally_added_files(spark, tmp_path):
    base_dir = tmp_path / "it's `here` {a,b}"
    data_dir = write_single_sale_tables(base_dir)
    assert views.analytics_orders(spark, data_dir).count() == 1
    assert values(views.loyalty_metrics(spark, data_dir), "total_sales") == [5]

    orders_dir = base_dir / "order_header.parquet"
    (orders_dir / "again.parquet").write_bytes(
        (orders_dir / "first.parquet").read_bytes()
    )
    for session, layer in [
        (spark, "harmonized"),
        (spark, "analytics"),
        (spark.newSession(), "analytics"),
    ]:
        assert session.table(f"{layer}.orders_v").count() == 2
        assert values(
            session.table(f"{layer}.customer_loyalty_metrics_v"), "total_sales"
        ) == [10]
    for view in ("orders_v", "customer_loyalty_metrics_v"):
        assert "customer" in spark.catalog.getTable(f"analytics.{view}").description


def test_purge_cutoff_is_available_to_later_queries(spark, awkward_dir):
    preview_df = maintenance.purge_cutoff_preview(spark, awkward_dir)
    assert_same_rows(
        spark.sql("SELECT max_ts, cutoff_ts"), preview_df.select("max_ts", "cutoff_ts")
    )


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (menu.max_price_by_subcategory, "max_sales_price"),
        (menu.median_profit_by_item, "profit_usd"),
        (menu.menu_prices_above, "price"),
        (menu.menu_prices_below, "price"),
        (sales.orders_by_total, "order_total"),
        (loyalty.top_loyalty_customers, "total_sales"),
    ],
)
def test_reports_are_sorted_descending_nulls_first(spark, larger_dir, job, column):
    actual = [row[column] for row in job(spark, larger_dir).collect()]
    assert actual == sorted(
        actual, key=lambda value: (value is None, value), reverse=True
    )
