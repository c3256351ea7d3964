"""Test that loads ingest each file once and account for every line. Corrupt lines are synthetic."""

import json
from dataclasses import replace
from datetime import datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    query,
    settings,
    values,
    write_files,
    write_single_sale_tables,
    write_rows,
)
from tillhouse.errors import ConcurrentModificationError, LoadAbortedError, NotFound
from tillhouse.plans import build, catch_up, loads, loads_sql
from tillhouse.plans.model import raw_table_name
from tillhouse.schemas import FILE_PATH, LOAD_RUN, Field
from tillhouse.sources.records import CsvFormat, format_records
from tillhouse.sources.stage import Stage
from tillhouse.sources.tables import create_literal_df
from tillhouse.warehouse import loading, merging, stages
from tillhouse.warehouse.folders import partition_by_month
from tillhouse.warehouse.loading import OnError, begin_load, copy_into
from tillhouse.warehouse.storage import list_unreferenced_files

TABLE_NAME = "shop.raw.things"
FIELDS = (Field("id", "bigint"), Field("note"))
STAGED_AT = datetime(2026, 1, 5)


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "the stage [é]"


@pytest.fixture
def stage(spark, folder):
    return Stage(spark, str(folder))


@pytest.fixture
def table(warehouse):
    return warehouse.create_table(TABLE_NAME, (*FIELDS, FILE_PATH, LOAD_RUN))


def make_stage_lines(file_path: str, *lines: str) -> list[dict]:
    metadata = {"file_path": file_path, "staged_at": STAGED_AT}
    return [
        {**metadata, "line_no": i, "line_text": line} for i, line in enumerate(lines, 1)
    ]


def get_load_log(table):
    return loading.read_load_log(table).select(
        "file_name", "rows_loaded", "error_count", "status"
    )


def test_loads_valid_records_and_rejects_invalid_records(table, stage, folder):
    write_files(
        folder,
        {"good.csv": "1,a\n1,a\n", "mixed 1.csv": "2,b\nx,c\n", "bad.csv": "3\n"},
    )
    copy_into(table, stage, OnError.CONTINUE)
    copy_into(table, stage, OnError.CONTINUE)

    assert values(table.read()) == [1, 1, 2]
    assert_same_rows(
        loading.read_rejected_records(table),
        [
            ("mixed 1.csv", "bad_value", "id", "x,c"),
            ("bad.csv", "malformed", None, "3"),
        ],
    )
    assert_same_rows(
        get_load_log(table),
        [
            ("good.csv", 2, 0, "Loaded"),
            ("mixed 1.csv", 1, 1, "Partially loaded"),
            ("bad.csv", 0, 1, "Load failed"),
        ],
    )


def test_incremental_load_ingests_only_new_and_modified_files(
    table, stage, folder, monkeypatch
):
    monkeypatch.setattr(loading, "FILES_PER_SCAN", 2)
    write_files(folder, {"a.csv": "1,\n", "b.csv": "2,\n"})
    copy_into(table, stage)
    write_files(folder, {"b.csv": "22,\n", "c[1].csv": "1,\n", "d/e.csv": "4,\n"})
    copy_into(table, stage)
    assert loading.compact_load_log(table) and not loading.compact_load_log(table)
    copy_into(table, stage)
    assert_same_rows(
        table.read().drop("note"),
        [
            (1, "a.csv", 1),
            (2, "b.csv", 1),
            (22, "b.csv", 2),
            (1, "c[1].csv", 2),
            (4, "d/e.csv", 2),
        ],
    )
    copy_into(table, stage, force=True)
    assert values(table.read().filter("load_run = 4")) == [1, 1, 4, 22]
    assert values(loading.read_load_log(table), "load_run") == [
        1,
        1,
        2,
        2,
        2,
        4,
        4,
        4,
        4,
    ]


def test_aborted_load_writes_no_rows_and_can_be_retried(
    warehouse, table, stage, folder
):
    write_files(folder, {"good.csv": "1,\n", "bad.csv": "x,\n"})
    with pytest.raises(LoadAbortedError):
        copy_into(table, stage)
    assert table.read().isEmpty()
    assert list_unreferenced_files(warehouse).isEmpty()
    assert_same_rows(
        get_load_log(table),
        [("good.csv", 0, 0, "Load failed"), ("bad.csv", 0, 1, "Load failed")],
    )
    write_files(folder, {"bad.csv": "2,\n"})
    copy_into(table, stage)
    assert values(table.read()) == [1, 2]


def test_uncommitted_load_is_not_visible_and_restart_loads_once(
    warehouse, table, stage, folder
):
    write_files(folder, {"a.csv": "1,\n1,\n"})
    begin_load(table, stage)
    reopened_warehouse = warehouse.reopen()
    assert reopened_warehouse.read(TABLE_NAME).isEmpty()

    copy_into(reopened_warehouse.table(TABLE_NAME), stage)
    assert values(table.read()) == [1, 1]
    assert get_load_log(table).count() == 1
    assert list_unreferenced_files(reopened_warehouse).count() == 1


def test_only_one_concurrent_load_commits(warehouse, table, stage, folder):
    write_files(folder, {"a.csv": "1,\n"})
    pending_load = begin_load(table, stage)
    copy_into(warehouse.reopen().table(TABLE_NAME), stage)
    with pytest.raises(ConcurrentModificationError):
        pending_load.finish()
    assert values(table.read()) == [1]


def test_files_skipped_by_spark_are_listed_and_logged_once(table, stage, folder):
    skipped = {
        "_a.csv": "2,\n",
        "in/.b.csv": "3,\n",
        "_old/c.csv": "4,\n",
        "empty.csv": "",
    }
    write_files(folder, {"good.csv": "1,\n", **skipped})
    for _ in range(2):
        copy_into(table, stage)
    files_df = stage.list_files().select("file_path", "skipped")
    assert_same_rows(
        files_df, [("good.csv", False), *((name, True) for name in skipped)]
    )
    assert_same_rows(
        get_load_log(table),
        [
            ("good.csv", 1, 0, "Loaded"),
            *((name, None, None, "Skipped") for name in skipped),
        ],
    )


def test_multiline_mode_loads_quoted_newlines_across_file_splits(
    spark, table, stage, folder
):
    rng = Random(3)
    tokens = ["\n", "\n\n", "\r\n", '"', ",", "\\N", "é", "a long stretch of text"]
    rows = [(n, "".join(rng.choices(tokens, k=n % 20))) for n in range(300)] + [
        (None, None)
    ] * 2
    records_df = format_records(create_literal_df(spark, rows, "id long, note string"))
    records_df.coalesce(1).write.text(str(folder))
    write_files(folder, {"broken.csv": '7,"a"\n8,"never closed\n9,b\n'})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        copy_into(
            table,
            replace(stage, file_format=CsvFormat(multi_line=True)),
            OnError.CONTINUE,
        )
    assert_same_rows(table.read().select("id", "note"), [*rows, (7, "a")])
    assert values(loading.read_rejected_records(table), "line_text") == [
        '8,"never closed\n9,b'
    ]
    assert values(loading.read_load_log(table).filter("settled"), "rows_parsed") == [
        2,
        302,
    ]


def test_replay_updates_load_log_only_for_files_with_recovered_records(
    table, stage, folder
):
    write_files(folder, {"short.csv": "1,a\n2\n", "mixed.csv": "3,c\n4;d\n"})
    copy_into(table, stage, OnError.CONTINUE)
    loading.replay_rejects(table, replace(stage, file_format=CsvFormat(";")))
    assert_same_rows(
        get_load_log(table),
        [("short.csv", 1, 1, "Partially loaded"), ("mixed.csv", 2, 0, "Loaded")],
    )
    assert values(loading.read_load_log(table), "rows_parsed") == [2, 2]


def test_interrupted_catch_up_resumes_without_duplicates(
    spark, warehouse, tmp_path, monkeypatch
):
    data_dir = write_single_sale_tables(tmp_path)
    template = "{},1,1,1" + "," * 12 + "7"
    lines = make_stage_lines("raw_pos/order_header/done.csv", template.format(2))
    lines += make_stage_lines(
        "raw_pos/order_header/new.csv", template.format(3), template.format(4), "bad"
    )
    log_entry = {
        "file_name": lines[0]["file_path"],
        "status": "Loaded",
        "last_load_time": STAGED_AT,
    }
    change = {
        "change_id": 1,
        "statement_id": "s",
        "committed_at": STAGED_AT,
        "op": "DELETE",
    }
    rows_by_table = {
        "stage_lines": lines,
        "copy_history": [log_entry],
        "order_changes": [change | {"order_id": 4}],
    }
    for name, rows in rows_by_table.items():
        write_rows(tmp_path / f"{name}.parquet/first.parquet", name, rows)

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(merging, "apply_feed", None)
        catch_up.warehouse_catch_up(spark, data_dir, warehouse=warehouse)
    report_df = catch_up.warehouse_catch_up(
        spark, data_dir, warehouse=warehouse.reopen()
    )
    assert_same_rows(
        report_df.filter("table_name = 'order_header'"),
        [("order_header", 2, 0, 3, 0, 0, 2, 12)],
    )
    metrics_df = warehouse.read("main.analytics.customer_loyalty_metrics_v")
    assert values(metrics_df, "total_sales") == [12]


def test_replay_recovers_malformed_records_exactly_once(table, stage, folder):
    write_files(folder, {"till.csv": "1,a\n2;b\nx;c\ny,d\n"})
    with pytest.raises(LoadAbortedError):
        copy_into(table, stage)
    semicolon_stage = replace(stage, file_format=CsvFormat(";"))
    loading.replay_rejects(table, semicolon_stage)
    assert table.read().isEmpty()

    copy_into(table, stage, OnError.CONTINUE)
    for _ in range(2):
        loading.replay_rejects(table, semicolon_stage)
    copy_into(table, stage)
    assert_same_rows(
        table.read().drop("load_run"), [(1, "a", "till.csv"), (2, "b", "till.csv")]
    )
    assert sum(values(get_load_log(table), "rows_loaded")) == 2
    aborted_rejects = ["2;b", "x;c", "y,d"]
    remaining_rejects = ["x;c", "y,d"]
    assert values(loading.read_rejected_records(table), "line_text") == sorted(
        aborted_rejects + remaining_rejects
    )


def test_named_stage_persists_format_and_drop_preserves_files(warehouse, table, folder):
    write_files(folder, {"in/a.csv": "1;a,b\n", "out/b.csv": "2;c\n"})
    stages.create_file_format(warehouse, "shop.public.tills", CsvFormat(";"))
    stages.create_stage(
        warehouse, "shop.public.inbox", str(folder), "shop.public.tills"
    )
    copy_into(table, stages.open_stage(warehouse.reopen(), "@SHOP.public.inbox/in"))
    assert_same_rows(table.read(), [(1, "a,b", "in/a.csv", 1)])

    warehouse.drop("shop.public.inbox")
    assert (folder / "in/a.csv").exists()
    for name in ("@shop.public.inbox", "@shop.public.tills"):
        with pytest.raises(NotFound):
            stages.open_stage(warehouse, name)


def test_loaded_variants_can_be_queried_by_json_path(warehouse, stage, folder):
    write_files(
        folder, {"a.csv": '"{""a"":[1,2]}"\nnull\n\\N\n"{} x"\n"{""a"":1,""a"":1}"\n'}
    )
    table = warehouse.create_table(TABLE_NAME, [Field("doc", "variant")])
    copy_into(table, stage, OnError.CONTINUE)
    result_df = table.read().select(
        F.to_json("doc"), F.variant_get("doc", "$.a[1]", "int")
    )
    assert_same_rows(result_df, [('{"a":[1,2]}', 2), ("null", None), (None, None)])


def test_aborted_table_load_does_not_affect_other_tables(warehouse, stage, folder):
    write_files(
        folder, {"raw_pos/country/a.csv": "1,,,,,,\n", "raw_pos/truck/a.csv": "oops\n"}
    )
    with pytest.raises(LoadAbortedError, match="truck"):
        build.build_database(warehouse, stage, on_error=OnError.ABORT)
    assert values(warehouse.read(raw_table_name("country")), "country_id") == [1]


def test_rebuild_drops_tables_and_resets_load_history(warehouse, stage, folder):
    write_files(folder, {"raw_pos/country/a.csv": "1,,,,,,\n"})
    build.build_database(warehouse, stage)
    warehouse.create_table("main.extra.notes", FIELDS)
    report_df = build.build_database(warehouse, stage)
    assert values(report_df, "status") == ["Loaded"]
    assert values(warehouse.read(raw_table_name("country")), "country_id") == [1]
    assert not warehouse.catalog.exists("main.extra.notes")


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_menu_stage_load_preserves_json_values(spark, request, tables):
    def normalize_json(rows):
        for *fields, text in rows:
            yield *fields, text and json.dumps(
                json.loads(text, parse_int=float), sort_keys=True
            )

    data_dir = request.getfixturevalue(tables)
    loaded_rows = loads.menu_stage_load(spark, data_dir).collect()
    assert_same_rows(
        normalize_json(loaded_rows),
        normalize_json(query(data_dir, loads_sql.STAGED_MENU)),
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
def test_file_log_accounts_for_every_line(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    log_df = loads.load_file_log(spark, data_dir).dropna(subset="last_load_time")
    assert_matches_sql(
        log_df.drop("last_load_time"), data_dir, loads_sql.FILE_LOG_WITHOUT_TIMES
    )
