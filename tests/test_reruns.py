"""Test that job results are consistent across input sources, reruns and task retries."""

from pathlib import Path

import pytest
from pyspark import TaskContext

from tests.awkward import generate_edge_case_tables
from tests.expected import EXPECTED_SQL_BY_JOB
from tests.support import assert_matches_sql, assert_same_rows, write_tables
from tillhouse.errors import NotFound
from tillhouse.functions.documents import serialize_variant_columns
from tillhouse.plans import (
    cleaning,
    documents,
    key_audits,
    loads,
    loyalty,
    maintenance,
    refreshes,
    sales,
    time_travel,
)
from tillhouse.plans.raw_layer import read_raw_tables
from tillhouse.schemas import SOURCE_TABLES
from tillhouse.scratch import materialize, materialize_result
from tillhouse.sources.tables import read_tables
from tillhouse.streaming import jobs
from tillhouse.warehouse.core import Warehouse


def parametrize_jobs(*job_funcs):
    return pytest.mark.parametrize("job", job_funcs, ids=lambda job: job.__name__)


@parametrize_jobs(
    loads.order_header_load,
    loads.rejected_record_replay,
    maintenance.increase_prices,
    maintenance.purge_orphan_lines,
    time_travel.orders_before_statement,
    refreshes.daily_sales_refresh,
    jobs.stream_stage_load,
    jobs.stream_order_lines,
)
def test_rerun_on_same_warehouse_is_idempotent(spark, awkward_dir, warehouse, job):
    job(spark, awkward_dir, warehouse=warehouse)
    rerun_df = job(spark, awkward_dir, warehouse=warehouse.reopen())
    assert_matches_sql(rerun_df, awkward_dir, EXPECTED_SQL_BY_JOB[job])


@parametrize_jobs(
    loads.order_header_load,
    maintenance.purge_old_orders,
    time_travel.order_changes_merge,
    cleaning.customer_golden_records,
    sales.orders_by_total,
    loyalty.top_loyalty_customers,
)
def test_task_retries_do_not_lose_or_duplicate_rows(spark, awkward_dir, job):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("loss of an executor, made up for the test")

    tables = read_tables(spark, awkward_dir, SOURCE_TABLES)
    flaky_tables = {
        name: df.mapInArrow(fail_once, df.schema) for name, df in tables.items()
    }
    assert_matches_sql(job(spark, flaky_tables), awkward_dir, EXPECTED_SQL_BY_JOB[job])


def test_jobs_accept_warehouse_tables_with_variant_columns(spark, data_dir, warehouse):
    loads.warehouse_build(spark, data_dir, warehouse=warehouse)
    raw_tables = read_raw_tables(warehouse.reopen())
    serialized_tables = {
        **raw_tables,
        "menu": serialize_variant_columns(raw_tables["menu"]),
    }
    for job in (documents.ingredient_demand, key_audits.repeated_key_audit):
        actual_rows = job(spark, raw_tables).collect()
        assert actual_rows
        assert_same_rows(actual_rows, job(spark, serialized_tables))
    with pytest.raises(NotFound, match="order_changes"):
        time_travel.order_row_history(spark, raw_tables)


@parametrize_jobs(sales.location_sales, jobs.stream_order_changes)
def test_data_dir_is_not_treated_as_glob_pattern(spark, awkward_dir, tmp_path, job):
    data_dir = write_tables(
        tmp_path / "tables [old] {a,b}", **generate_edge_case_tables()
    )
    assert_matches_sql(job(spark, data_dir), awkward_dir, EXPECTED_SQL_BY_JOB[job])


def test_stage_and_warehouse_support_non_default_file_system(spark, awkward_dir):
    warehouse = Warehouse(spark, "viewfs://cluster/data/ware house")
    stage_url = "viewfs://cluster/data/stage [100%]"
    result_df = loads.warehouse_build(
        spark, awkward_dir, stage_url=stage_url, warehouse=warehouse
    )
    assert_matches_sql(
        result_df, awkward_dir, EXPECTED_SQL_BY_JOB[loads.warehouse_build]
    )


def test_scratch_data_is_written_to_session_checkpoint_dir(spark, awkward_dir):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files = maintenance.increase_prices(spark, awkward_dir).inputFiles()
    assert files
    assert all(checkpoint_dir in file for file in files)


def test_materialize_result_cleans_up_intermediate_data(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))

    def quadruple_ids():
        inner_df = materialize_result(
            lambda: materialize(spark.range(3), "step"), "inner"
        )
        return inner_df.selectExpr("4 * id AS id")

    before = set(checkpoint_dir.iterdir())
    assert_same_rows(materialize_result(quadruple_ids, "outer"), [(0,), (4,), (8,)])
    assert [
        path.name.split("-")[1] for path in set(checkpoint_dir.iterdir()) - before
    ] == ["outer"]
