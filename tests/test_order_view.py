"""Test that the order view enriches each line with the correct menu item, amounts and customer."""

from decimal import Decimal
from itertools import product

from pyspark.sql import functions as F

from tests.support import (
    SINGLE_SALE_VALUES,
    assert_matches_sql,
    values,
    write_single_sale_tables,
    write_rows,
)
from tillhouse.plans import model, views, views_sql
from tillhouse.schemas import RAW_TABLES
from tillhouse.sources.tables import read_tables

LABEL_COLUMNS = ("truck_brand_name", "menu_type", "menu_item_name")
CUSTOMER_DETAIL_COLUMNS = "children_count gender marital_status phone_number first_name last_name e_mail".split()


def add_sold_menu_items(base_dir, file_stem: str, items: list[tuple]) -> None:
    """Add each (item ID, brand, type, name) tuple to the menu and as a line of order 1."""
    rows = [
        dict(zip(("order_id", "menu_item_id", *LABEL_COLUMNS), (1, *item)))
        for item in items
    ]
    for table in ("menu", "order_detail"):
        write_rows(base_dir / f"{table}.parquet/{file_stem}.parquet", table, rows)


def test_order_lines_preserve_rare_long_and_null_labels(spark, tmp_path):
    data_dir = write_single_sale_tables(tmp_path)
    unique_items = [
        (10 + n, "brand", "type", f"dish {n}")
        for n in range(model.MAX_COMMON_LABELS + 100)
    ]
    texts = (None, "", "pie", "Pie ", "é" * model.MAX_COMMON_LABEL_BYTES)
    edge_case_items = [
        (n % 9 or None, *label) for n, label in enumerate(product(texts, repeat=3))
    ]
    add_sold_menu_items(tmp_path, "more", unique_items + edge_case_items * 2)
    order_lines_df = views.harmonized_orders(spark, data_dir)
    assert_matches_sql(order_lines_df, data_dir, views_sql.HARMONIZED_ORDERS)


def test_published_view_reencodes_labels_when_menu_changes(spark, tmp_path):
    data_dir = write_single_sale_tables(tmp_path)
    add_sold_menu_items(tmp_path, "early", [(2, "brand", "type", "soup")])
    view = views.publish_layer_view(spark, data_dir, model.HARMONIZED_ORDERS)
    assert values(spark.table(view), "menu_item_name") == [None, "soup"]
    add_sold_menu_items(tmp_path, "late", [(3, "brand", "type", "pie")])
    names_by_id = dict(
        spark.table(view).select("menu_item_id", "menu_item_name").collect()
    )
    assert names_by_id == {1: None, 2: "soup", 3: "pie"}


def add_sales(base_dir, sales: list[dict]) -> None:
    """Write each sale as a separate order with one order line and a customer loyalty record."""
    rows = [
        SINGLE_SALE_VALUES | {"order_id": n, "customer_id": n} | sale
        for n, sale in enumerate(sales, 2)
    ]
    for table in ("order_header", "order_detail", "customer_loyalty"):
        write_rows(base_dir / f"{table}.parquet/more.parquet", table, rows)


def test_order_lines_preserve_numeric_boundary_values(spark, tmp_path):
    data_dir = write_single_sale_tables(tmp_path)
    magnitudes = (
        "0",
        "0.0001",
        "12.3456",
        "99999.9999",
        "100000",
        "214748.3648",
        "9" * 34 + ".9999",
    )
    amounts = [
        None,
        *(Decimal(sign + magnitude) for sign in "+-" for magnitude in magnitudes),
    ]
    integers = (
        None,
        0,
        1,
        -1,
        2**31 - 1,
        2**31,
        -(2**31),
        -(2**31) - 1,
        2**63 - 1,
        -(2**63),
    )
    sales = [{"line_number": a, "quantity": b} for a, b in product(integers, repeat=2)]
    sales += [
        {"unit_price": a, "price": b, "order_amount": b, "order_total": a}
        for a, b in product(amounts, repeat=2)
    ]
    add_sales(tmp_path, sales)
    order_lines_df = views.harmonized_orders(spark, data_dir)
    assert order_lines_df.count() == len(sales) + 1
    assert_matches_sql(order_lines_df, data_dir, views_sql.HARMONIZED_ORDERS)


def test_order_lines_preserve_arbitrary_strings_in_customer_details(spark, tmp_path):
    data_dir = write_single_sale_tables(tmp_path)
    # The corrupt strings are synthetic test data.
    texts = (None, "", " ", "Zoë", "ルメカ" * 999, "\x00", "\x1e", "\x1f", "a\x1fb\x1e")
    defaults = {name: name for name in CUSTOMER_DETAIL_COLUMNS}
    sales = [
        defaults | {name: text}
        for name, text in product(CUSTOMER_DETAIL_COLUMNS, texts)
    ]
    sales += [
        dict(zip(CUSTOMER_DETAIL_COLUMNS, pair * 4))
        for pair in product(texts, repeat=2)
    ]
    add_sales(tmp_path, sales)
    order_lines_df = views.harmonized_orders(spark, data_dir)
    assert order_lines_df.count() == len(sales) + 1
    assert_matches_sql(order_lines_df, data_dir, views_sql.HARMONIZED_ORDERS)


def test_order_lines_preserve_invalid_utf8_bytes_in_customer_details(spark, tmp_path):
    tables = read_tables(spark, write_single_sale_tables(tmp_path), RAW_TABLES)
    # Synthetic data: each name holds one byte of a two-byte UTF-8 character.
    hex_by_column = {"first_name": "C3", "last_name": "A9"}
    invalid_cols = {
        name: F.unhex(F.lit(hex_byte)).cast("string")
        for name, hex_byte in hex_by_column.items()
    }
    tables["customer_loyalty"] = tables["customer_loyalty"].withColumns(invalid_cols)
    order_lines_df = model.run_query(spark, model.ENRICHED_ORDER_LINES, tables)
    assert order_lines_df.select(*map(F.hex, hex_by_column)).collect() == [
        tuple(hex_by_column.values())
    ]
