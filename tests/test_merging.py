"""Test that change feeds preserve commits and timestamps, and mixed DML preserves table history."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, assert_same_rows, values, write_tables
from tillhouse.errors import ConcurrentModificationError, NotFound
from tillhouse.plans import procedures, time_travel
from tillhouse.plans.raw_layer import get_or_create_raw_table, prepare_warehouse
from tillhouse.plans.time_travel import ORDER_TABLE
from tillhouse.plans.time_travel_sql import CURRENT_ORDERS
from tillhouse.schemas import Field, fields_to_ddl
from tillhouse.sources.tables import create_literal_df, read_table
from tillhouse.warehouse import edits, merging, storage
from tillhouse.warehouse.folders import partition_by_month

FIELDS = (Field("id", "bigint"), Field("amount", "bigint"))
DATED_FIELDS = (*FIELDS, Field("day", "date"))
CHANGE_FEED_SCHEMA = (
    "change_id bigint, statement_id string, committed_at timestamp_ntz, op string"
)
STATEMENT_TYPES = [
    "insert",
    "insert",
    "delete",
    "update",
    "compact",
    "swap",
    *["merge"] * 3,
]
JANUARY, FEBRUARY, APRIL = (datetime(2026, month, 1) for month in (1, 2, 4))


class SimulatedFailure(Exception):
    pass


def write_order_tables(base_dir, changes: list[tuple], order_ids=(1, 2)) -> str:
    """Write orders with a total of 10 each, plus their change feed.

    Each change is a (committed_at, statement_id, op, order_id, order_total) tuple.
    """
    columns = ("committed_at", "statement_id", "op", "order_id", "order_total")
    return write_tables(
        base_dir,
        order_header=[{"order_id": key, "order_total": 10} for key in order_ids],
        order_changes=[
            dict(zip(columns, row), change_id=n) for n, row in enumerate(changes)
        ],
    )


def totals(orders_df):
    return orders_df.select("order_id", "order_total")


def test_interrupted_feed_resumes_from_first_unapplied_commit(
    spark, warehouse, awkward_dir, monkeypatch
):
    orders = prepare_warehouse(spark, awkward_dir, ["order_header"], warehouse).table(
        ORDER_TABLE
    )
    feed_df = read_table(spark, awkward_dir, "order_changes")

    def fail_after_two_commits():
        if orders.version == 2:
            raise SimulatedFailure

    with pytest.raises(SimulatedFailure):
        merging.apply_feed(orders, feed_df, fail_after_two_commits)
    reopened_table = warehouse.reopen().table(ORDER_TABLE)
    monkeypatch.setattr(merging, "COMMITS_PER_PASS", 3)
    assert merging.apply_feed(reopened_table, feed_df) == 4
    assert merging.apply_feed(reopened_table, feed_df) == 0
    assert_matches_sql(reopened_table.read(), awkward_dir, CURRENT_ORDERS)
    assert_same_rows(
        reopened_table.read(0), read_table(spark, awkward_dir, "order_header")
    )


def test_unchanged_orders_are_not_joined_with_changes(
    spark, warehouse, tmp_path, monkeypatch
):
    def track_input_counts(join_func):
        def wrapper(df, *args):
            input_counts.append(df.count())
            return join_func(df, *args)

        return wrapper

    input_counts = []
    for name in ("matching_rows", "row_lifetimes"):
        monkeypatch.setattr(merging, name, track_input_counts(getattr(merging, name)))
    changes = [(JANUARY, "fix", "UPDATE", 0, 20), (FEBRUARY, "void", "DELETE", 1, None)]
    data_dir = write_order_tables(tmp_path, changes, order_ids=[None, 0, *range(2000)])
    orders = prepare_warehouse(spark, data_dir, ["order_header"], warehouse).table(
        ORDER_TABLE
    )
    merging.apply_feed(orders, read_table(spark, data_dir, "order_changes"))
    merging.replace_keys(
        orders, spark.range(2, 3).toDF("order_id"), orders.read().limit(0)
    )
    unchanged_rows = [(key, 10) for key in (None, *range(3, 2000))]
    assert_same_rows(totals(orders.read()), [(0, 20), *unchanged_rows])
    assert input_counts == [3, 3, 1]


def test_feed_fails_on_concurrent_compaction(spark, warehouse, tmp_path):
    changes = [(FEBRUARY, "s1", "UPDATE", 1, 20), (APRIL, "s2", "UPDATE", 1, 30)]
    data_dir = write_order_tables(tmp_path, changes)
    orders = prepare_warehouse(spark, data_dir, ["order_header"], warehouse).table(
        ORDER_TABLE
    )
    feed_df = read_table(spark, data_dir, "order_changes")
    with pytest.raises(ConcurrentModificationError):
        merging.apply_feed(orders, feed_df, lambda: storage.compact(orders))
    assert merging.apply_feed(orders, feed_df) == 1
    assert_same_rows(totals(orders.read()), [(1, 30), (2, 10)])


def test_time_travel_uses_feed_commit_time_instead_of_write_time(
    spark, warehouse, tmp_path, clock
):
    clock.advance(days=300)
    changes = [(FEBRUARY, "s1", "UPDATE", 1, 20), (APRIL, "s2", "UPDATE", 1, 30)]
    data_dir = write_order_tables(tmp_path, changes)
    orders = get_or_create_raw_table(warehouse, "order_header")
    for key in (1, 2):
        edits.insert(
            orders,
            read_table(spark, data_dir, "order_header").filter(f"order_id = {key}"),
        )
    assert storage.compact(orders)
    orders.recorded_read()

    for job in (time_travel.orders_as_of_timestamp, time_travel.clone_at_offset):
        assert_same_rows(
            totals(job(spark, data_dir, warehouse=warehouse)), [(1, 20), (2, 10)]
        )
    diff_df = time_travel.order_version_diff(spark, data_dir, warehouse=warehouse)
    assert_same_rows(diff_df, [(1, "updated", 1, 1, 20, 30)])
    assert_same_rows(
        totals(orders.read(orders.version_as_of(JANUARY))), [(1, 10), (2, 10)]
    )
    assert values(orders.versions(), "committed_at") == [
        None,
        None,
        None,
        FEBRUARY,
        APRIL,
    ]


def test_commit_order_is_preserved_in_session_timezone_dst_gap(spark, warehouse):
    timestamps = [datetime(2026, 3, 8, 2, 30, 0, 1), datetime(2026, 3, 8, 3, 10)]
    rows = [(i, f"s{i}", ts, "UPDATE", 1, i) for i, ts in enumerate(timestamps)]
    table = warehouse.create_table("shop.raw.old", FIELDS, key=["id"])
    merging.apply_feed(
        table,
        create_literal_df(
            spark, rows, f"{CHANGE_FEED_SCHEMA}, {fields_to_ddl(FIELDS)}"
        ),
    )
    assert values(table.versions(), "committed_at") == [None, *timestamps]
    assert_same_rows(table.read(), [(1, 1)])


def test_undo_preserves_changes_from_other_statements(spark, warehouse, tmp_path):
    changes = [
        (JANUARY, "first", "UPDATE", 2, 15),
        (FEBRUARY, "beside", "UPDATE", 5, 50),
        *((FEBRUARY, "wrong", "UPDATE", key, 99) for key in (2, 3, 4, 5)),
        (FEBRUARY, "wrong", "DELETE", 1, None),
        (APRIL, "later", "UPDATE", 3, 30),
    ]
    data_dir = write_order_tables(tmp_path, changes, order_ids=(1, 1, 2, 3, None))
    report_df = time_travel.undo_statement(
        spark, data_dir, statement_id="wrong", warehouse=warehouse
    )
    assert_same_rows(
        report_df,
        [
            (1, "restored", 0, 2, None, 20),
            (2, "restored", 1, 1, 99, 15),
            (3, "superseded", 1, 1, 30, 30),
            (4, "restored", 1, 0, 99, None),
            (5, "restored", 1, 1, 99, 50),
        ],
    )
    assert values(warehouse.table(ORDER_TABLE).read(3), "order_total") == [
        10,
        30,
        99,
        99,
        99,
    ]

    time_travel.undo_statement(
        spark, data_dir, statement_id="wrong", warehouse=warehouse
    )
    assert values(warehouse.read(ORDER_TABLE), "order_total") == [
        10,
        10,
        10,
        15,
        30,
        50,
    ]
    with pytest.raises(NotFound):
        time_travel.undo_statement(
            spark, data_dir, statement_id="WRONG", warehouse=warehouse
        )


def test_purge_after_merge_does_not_rewrite_newer_partitions(
    spark, warehouse, tmp_path
):
    order_rows = [
        {"order_id": n, "order_ts": datetime(2025, n // 2, 1 + n % 2 * 20)}
        for n in range(2, 26)
    ]
    change = {
        "change_id": 1,
        "statement_id": "s",
        "committed_at": APRIL,
        "op": "UPDATE",
        **order_rows[-3],
    }
    data_dir = write_tables(tmp_path, order_header=order_rows, order_changes=[change])
    prepare_warehouse(spark, data_dir, ["order_header"], warehouse, by_month=True)
    orders = warehouse.table(ORDER_TABLE)
    file_snapshots = [set(orders.read().inputFiles())]
    merging.apply_feed(orders, read_table(spark, data_dir, "order_changes"))
    file_snapshots.append(set(orders.read().inputFiles()))
    assert procedures.purge_orders(orders, keep_days=190) == 11
    file_snapshots.append(set(orders.read().inputFiles()))

    def get_partition_months(paths: set[str]) -> list[int]:
        return sorted(int(path.split("=")[-1][4:6]) for path in paths)

    assert get_partition_months(file_snapshots[0] - file_snapshots[1]) == [11]
    assert get_partition_months(file_snapshots[1] - file_snapshots[2]) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    assert get_partition_months(file_snapshots[2] - file_snapshots[1]) == [6]
    assert [df.count() for df in merging.differing_rows(orders, 0, 1)] == [1, 1]


def apply_random_statement(
    rng: random.Random, table, rows: list[tuple], step: int
) -> list[tuple]:
    """Apply a random statement to an (id, amount, day) table and return the expected rows."""
    ids = rng.sample([None, 1, 2, 3, 4], 2)
    new_rows = [(key, step, date(2026, rng.randint(1, 2), 1)) for key in ids]
    unmatched_rows = [row for row in rows if row[0] not in ids]

    def create_df(data: list[tuple], schema_prefix: str = ""):
        return create_literal_df(
            table.spark, data, schema_prefix + fields_to_ddl(DATED_FIELDS)
        )

    match rng.choice(STATEMENT_TYPES):
        case "insert":
            edits.insert(table, create_df(new_rows))
            return rows + new_rows
        case "delete":
            edits.delete(table, F.col("id") == 2)
            return [row for row in rows if row[0] != 2]
        case "update":
            edits.update(table, {"amount": -F.col("amount")}, F.col("id") == 3)
            return [
                (key, -amount if key == 3 else amount, day) for key, amount, day in rows
            ]
        case "swap":
            merging.replace_keys(
                table, create_df(new_rows).select("id"), create_df(new_rows[:1] * 2)
            )
            return unmatched_rows + new_rows[:1] * 2
        case "merge":
            commit = "s", JANUARY + timedelta(step)
            changes = [
                (1, *commit, "UPDATE", *new_rows[0]),
                (2, *commit, "DELETE", *new_rows[1]),
            ]
            merging.apply_feed(table, create_df(changes, f"{CHANGE_FEED_SCHEMA}, "))
            return unmatched_rows + new_rows[:1]
    storage.compact(table)
    return rows


def test_version_diff_compares_all_rows_after_rewrite(warehouse):
    table = warehouse.create_table("shop.raw.things", FIELDS)
    edits.insert_values(table, [(1, 5), (2, 5), (2, 5), (3, None), (None, 1)])
    edits.delete(table, F.col("amount").isNull() | F.col("id").isNull())
    edits.insert_values(table, [(2, 5), (4, 1)])
    expected_insert_diff = [
        (2, "updated", 2, 3, 10, 15),
        (4, "inserted", 0, 1, None, 1),
    ]
    assert_same_rows(
        merging.diff_versions(table, 2, 3, "id", "amount"), expected_insert_diff
    )
    assert_same_rows(
        merging.diff_versions(table, 1, 3, "id", "amount"),
        [*expected_insert_diff, (3, "deleted", 1, 0, None, None)],
    )
