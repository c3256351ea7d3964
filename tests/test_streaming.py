"""Test that streams match batch results regardless of arrival order, batching and failures.

Failures and malformed lines are simulated.
"""

import os
import random
from datetime import datetime
from itertools import chain

import pytest
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    settings,
    values,
    write_files,
    write_single_sale_tables,
    write_rows,
    write_tables,
)
from tests.test_scale import LARGE_SCALE_CONF, get_shuffled_columns
from tillhouse.plans import model
from tillhouse.plans.incremental import get_or_create_metrics_table
from tillhouse.schemas import RAW_TABLES, Field
from tillhouse.sources.stage import Stage
from tillhouse.sources.tables import read_tables, stream_table
from tillhouse.streaming import feeds, jobs, jobs_sql
from tillhouse.streaming.lookups import tables_for_batch
from tillhouse.warehouse import storage
from tillhouse.warehouse.loading import copy_into, read_rejected_records

SOURCE_ORDER_FIELDS = [
    Field(field.name, field.type) for field in RAW_TABLES["order_header"]
]


@pytest.fixture
def at_rest(spark, awkward_dir):
    return read_tables(spark, awkward_dir, RAW_TABLES)


@pytest.mark.parametrize(("chosen", "codec"), [(None, "zstd"), ("snappy", "snappy")])
def test_order_lines_use_zstd_unless_codec_is_configured(
    spark, tmp_path, chosen, codec
):
    session = spark.newSession()
    codec_key = "spark.sql.parquet.compression.codec"
    session.conf.unset(codec_key)
    if chosen:
        session.conf.set(codec_key, chosen)
    result_df = jobs.stream_order_lines(session, write_single_sale_tables(tmp_path))
    assert {path.split(".")[-2] for path in result_df.inputFiles()} == {codec}


def test_lookup_tables_are_prefiltered_for_small_batch(spark, data_dir):
    tables = read_tables(spark, data_dir, RAW_TABLES)
    batch_df = tables["order_detail"].dropna(subset="order_id")
    batch_df = batch_df.orderBy("order_id", *batch_df.columns).limit(20)
    expected_df = model.run_query(
        spark, model.ANALYTICS_ORDER_LINES, {**tables, "order_detail": batch_df}
    )
    with tables_for_batch(batch_df, tables) as filtered:
        for name in ("order_header", "menu", "customer_loyalty"):
            assert 0 < filtered[name].count() < tables[name].count()
        assert_same_rows(
            model.run_query(spark, model.ANALYTICS_ORDER_LINES, filtered), expected_df
        )


def test_prefiltering_for_large_batch_does_not_shuffle_lookup_tables(spark, tmp_path):
    tables = read_tables(spark, write_single_sale_tables(tmp_path), RAW_TABLES)
    with settings(spark, LARGE_SCALE_CONF), tables_for_batch(
        tables["order_detail"], tables
    ) as filtered:
        for name in ("order_header", "menu", "customer_loyalty"):
            assert set(tables[name].columns).isdisjoint(
                chain(*get_shuffled_columns(filtered[name]))
            )
            assert_same_rows(filtered[name], tables[name])


def test_daily_sales_include_orders_with_sentinel_timestamps(spark, tmp_path):
    orders = [{"truck_id": 1, "order_ts": ts} for ts in (datetime.min, datetime.max)]
    data_dir = write_tables(tmp_path, order_header=orders)
    totals_df = jobs.stream_daily_truck_sales(spark, data_dir)
    assert_matches_sql(totals_df, data_dir, jobs_sql.DAILY_TRUCK_SALES)


@pytest.mark.parametrize("in_between", [storage.compact])
def test_stale_changes_are_ignored_after_table_maintenance(
    spark, warehouse, tmp_path, in_between
):
    def apply_changes(day: int, *changes: tuple[int, str]):
        commit = {
            "statement_id": "s",
            "committed_at": datetime(2026, 1, day),
            "truck_id": day,
        }
        rows = [
            {**commit, "change_id": key, "order_id": key, "op": op}
            for key, op in changes
        ]
        write_rows(
            tmp_path / f"order_changes.parquet/{day}.parquet", "order_changes", rows
        )
        return jobs.stream_order_changes(spark, data_dir, warehouse=warehouse)

    data_dir = write_tables(
        tmp_path, order_header=[{"order_id": key} for key in (1, 2, 3)]
    )
    apply_changes(9, (1, "UPDATE"), (2, "DELETE"))
    in_between(warehouse.table(model.raw_table_name("order_header")))
    orders_df = apply_changes(5, (1, "DELETE"), (2, "UPDATE"), (3, "UPDATE"))
    assert_same_rows(orders_df.select("order_id", "truck_id"), [(1, 9), (3, 5)])


def test_running_stream_skips_files_already_ingested_by_batch_load(
    spark, warehouse, tmp_path
):
    stage = Stage(spark, str(tmp_path / "stage"))
    table = warehouse.create_table("main.raw.things", [Field("id", "bigint")])
    write_files(tmp_path, {"stage/a.csv": "1\n"})
    copy_into(table, stage)
    write_files(tmp_path, {"stage/b.csv": "2\n"})
    query = feeds.start_stage_load(table, stage, every="100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(table.read()) == [1, 2]


def test_stateful_micro_batch_is_computed_once(spark, warehouse, awkward_dir, at_rest):
    orders_df = stream_table(spark, awkward_dir, "order_header")
    customers_df = at_rest["customer_loyalty"]
    query = feeds.start_loyalty_metrics(
        get_or_create_metrics_table(warehouse), orders_df, customers_df
    )
    query.awaitTermination()
    customer_count = (
        at_rest["order_header"].select("customer_id").dropna().distinct().count()
    )
    assert query.lastProgress.stateOperators[0].numRowsUpdated == customer_count
