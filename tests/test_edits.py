"""Tests that inserts, updates and deletes are atomic and that named steps are idempotent."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, values
from tillhouse.errors import ValueConversionError
from tillhouse.plans import procedures
from tillhouse.plans.model import raw_table_name
from tillhouse.plans.raw_layer import prepare_warehouse
from tillhouse.schemas import MONEY_TYPE, Field
from tillhouse.sources.tables import create_literal_df, read_table
from tillhouse.warehouse import edits
from tillhouse.warehouse.folders import partition_by_month

TABLE_NAME = "shop.raw.things"
FIELDS = (Field("id", "bigint", max_digits=3), Field("code", max_length=2))


@pytest.fixture
def table(warehouse):
    table = warehouse.create_table(TABLE_NAME, FIELDS)
    edits.insert_values(table, [(1, "a"), (2, None), (None, "c")])
    return table


def test_literals_are_cast_to_column_types(warehouse):
    types = [
        "decimal(38,0)",
        "string",
        "boolean",
        "date",
        MONEY_TYPE,
        "timestamp_ntz",
        "variant",
    ]
    table = warehouse.create_table(
        TABLE_NAME, [Field(f"c{i}", dtype) for i, dtype in enumerate(types)]
    )
    timestamp = datetime(2026, 3, 8, 2, 30)
    edits.insert_values(
        table, [(20, "it's", True, "2026-04-01", 1e-3, timestamp, {"a": [1]})]
    )
    assert_same_rows(
        table.read().withColumn("c6", F.to_json("c6")),
        [
            (
                20,
                "it's",
                True,
                date(2026, 4, 1),
                Decimal("0.001"),
                timestamp,
                '{"a":[1]}',
            )
        ],
    )


@pytest.mark.parametrize("row", [("x", "a"), (1.5, "a"), (1000, "a"), (1, "abc"), (1,)])
def test_invalid_row_aborts_entire_insert(table, row):
    with pytest.raises(ValueConversionError):
        edits.insert_values(table, [(9, "ok"), row])
    assert values(table.read()) == [None, 1, 2]


def test_insert_resolves_columns_by_position_and_rejects_lossy_casts(spark, table):
    edits.insert(
        table, spark.sql("SELECT 7.0 AS code, 'z' AS id UNION ALL SELECT 7.0, 'z'")
    )
    assert values(table.read()) == [None, 1, 2, 7, 7]
    for invalid_values in ("7.5, 'z'", "7000, 'z'", "7, 123"):
        with pytest.raises(ValueConversionError):
            edits.insert(table, spark.sql(f"SELECT {invalid_values}"))


def test_update_uses_original_values_and_skips_null_conditions(table):
    assignments = {"ID": F.col("id") + 10, "code": F.col("id").cast("string")}
    assert edits.update(table, assignments, F.col("id") < 5) == 2
    assert_same_rows(table.read(), [(11, "1"), (12, "2"), (None, "c")])


def test_update_overflow_leaves_table_unchanged(table):
    with pytest.raises(ValueConversionError, match="column id"):
        edits.update(table, {"id": F.col("id") * 500})
    assert values(table.read()) == [None, 1, 2]


def test_delete_keeps_rows_whose_condition_is_null(table):
    assert edits.delete(table, F.col("id") > 1) == 1
    assert edits.delete(table, F.col("id") > 1) == 0
    assert values(table.read()) == [None, 1]


def test_named_step_is_idempotent_across_sessions(warehouse, table):
    for session in (warehouse, warehouse.reopen()):
        assert (
            edits.update(
                session.table(TABLE_NAME), {"id": F.col("id") + 1}, step="bump"
            )
            == 3
        )
    assert values(table.read()) == [None, 2, 3]


def test_purge_rewrites_only_cutoff_month_partition(spark, warehouse):
    cutoff = datetime(2025, 7, 4, 12)
    retained = [None, cutoff, datetime(2025, 12, 31, 12)]
    expired = [datetime(2024, 1, 1), datetime(2025, 7, 4, 11, 59, 59, 999999)]
    df = create_literal_df(
        spark,
        [[timestamp] for timestamp in retained + expired],
        "order_ts timestamp_ntz",
    )
    orders = warehouse.create_table_as(
        TABLE_NAME, df, slice_by=partition_by_month("order_ts")
    )

    original_files = set(orders.read().inputFiles())
    assert procedures.purge_orders(orders) == 2
    assert values(orders.read(), "order_ts") == retained
    assert all(
        "=202507/" in file for file in set(orders.read().inputFiles()) - original_files
    )
    assert procedures.purge_orders(orders) == 0


def test_single_row_delete_or_update_rewrites_one_file(spark, warehouse):
    table = warehouse.create_table_as(TABLE_NAME, spark.range(0, 80, 1, 8))
    original_files = set(table.read().inputFiles())
    assert edits.delete(table, F.col("id") == 5) == 1
    assert len(original_files & set(table.read().inputFiles())) == 7
    assert edits.update(table, {"id": F.lit(5)}, F.col("id") == 79) == 1
    assert len(original_files & set(table.read().inputFiles())) == 6
    assert values(warehouse.reopen().read(TABLE_NAME)) == list(range(79))
    assert values(table.read(0)) == list(range(80))


def test_purge_orphaned_lines_is_idempotent(spark, awkward_dir):
    warehouse = prepare_warehouse(spark, awkward_dir, ["order_header", "order_detail"])
    lines, orders = warehouse.tables().values()
    initial_count = lines.read().count()
    deleted_count = procedures.purge_orphaned_lines(lines, orders)
    assert deleted_count == initial_count - lines.read().count() > 0
    assert procedures.purge_orphaned_lines(lines, orders) == 0


@pytest.mark.parametrize("stop_after", [1, 3])
def test_resumed_maintenance_matches_uninterrupted_run(spark, awkward_dir, stop_after):
    warehouse = prepare_warehouse(spark, awkward_dir, ["order_header", "menu"])
    expected = procedures.run_maintenance(warehouse, "night", target="other")
    procedures.run_maintenance(warehouse, "night", last_step=stop_after)
    assert_same_rows(procedures.run_maintenance(warehouse.reopen(), "night"), expected)
    for name in ("order_header", "menu"):
        assert_same_rows(
            warehouse.read(raw_table_name(name)), read_table(spark, awkward_dir, name)
        )


def test_new_maintenance_run_starts_from_source_tables(spark, awkward_dir):
    warehouse = prepare_warehouse(spark, awkward_dir, ["order_header", "menu"])
    first_result = procedures.run_maintenance(warehouse, "monday")
    assert_same_rows(procedures.run_maintenance(warehouse, "tuesday"), first_result)
