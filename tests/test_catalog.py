"""Tests for catalog names, clones, views, drops and restores within and across sessions."""

from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import values
from tillhouse.errors import HistoryUnavailableError, ObjectAlreadyExistsError, NotFound
from tillhouse.warehouse import edits
from tillhouse.warehouse.materialized import create_materialized_view, refresh

TABLE_NAME = "shop.raw.things"
COPY_TABLE_NAME = "shop.raw.copy"
DOUBLED_IDS_SQL = f"SELECT id * 2 AS id FROM {{{TABLE_NAME}}}"


@pytest.fixture
def table(spark, warehouse):
    return warehouse.create_table_as(TABLE_NAME, spark.range(1, 3))


def test_names_are_case_insensitive_and_overwrite_requires_replace(
    spark, warehouse, table
):
    with pytest.raises(ObjectAlreadyExistsError):
        warehouse.create_table_as(TABLE_NAME.upper(), spark.range(1))
    warehouse.create_table_as(TABLE_NAME, spark.range(1), ["other"], replace=True)
    assert warehouse.read(TABLE_NAME.upper()).columns == ["other"]


@pytest.mark.parametrize("name", ["things", "a.b.c.d", "a.b.c__d", "a.b.../c", "a..c"])
def test_rejects_malformed_names(spark, warehouse, name):
    with pytest.raises(ValueError):
        warehouse.create_table_as(name, spark.range(1))


def test_time_travel_bounds(table, clock):
    created_at = clock.now
    _, read_record = table.recorded_read()
    deleted_at = clock.advance(seconds=6)
    edits.delete(table, F.col("id") == 1)

    assert values(table.read(table.version_at(deleted_at))) == [2]
    assert values(
        table.read(table.version_at(deleted_at - timedelta(microseconds=1)))
    ) == [1, 2]
    for statement_id in (
        read_record.statement_id,
        *max(table.versions().collect()).statement_ids,
    ):
        assert table.version_before(statement_id) == 0
    with pytest.raises(HistoryUnavailableError):
        table.version_at(created_at - timedelta(seconds=1))
    with pytest.raises(NotFound):
        table.version_before("unknown")


@pytest.mark.parametrize("name", [TABLE_NAME, "shop.raw", "shop"])
def test_drop_and_restore(warehouse, table, name):
    warehouse.drop(name)
    with pytest.raises(NotFound):
        warehouse.read(TABLE_NAME)
    warehouse.reopen().restore(name)
    assert values(warehouse.sql(f"FROM {{{TABLE_NAME}}}")) == [1, 2]


def test_restore_requires_unused_name_and_existing_parent(spark, warehouse, table):
    warehouse.drop(TABLE_NAME)
    warehouse.create_table_as(TABLE_NAME, spark.range(9, 10))
    with pytest.raises(ObjectAlreadyExistsError):
        warehouse.restore(TABLE_NAME)
    warehouse.drop(TABLE_NAME)
    warehouse.drop("shop.raw")
    with pytest.raises(NotFound):
        warehouse.restore(TABLE_NAME)
    warehouse.restore("shop.raw")
    assert warehouse.tables() == {}
    warehouse.restore(TABLE_NAME)
    assert values(warehouse.read(TABLE_NAME)) == [9]


def test_nested_views_return_current_rows_across_sessions(warehouse, table):
    warehouse.create_view("shop.views.doubled", DOUBLED_IDS_SQL)
    warehouse.create_view(
        "shop.views.fourfold", "SELECT id * 2 AS id FROM {shop.views.doubled}"
    )
    edits.insert_values(table, [[3]])
    assert values(warehouse.read("shop.views.fourfold")) == [4, 8, 12]

    edits.insert_values(warehouse.reopen().table(TABLE_NAME), [[4]])
    filtered_df = warehouse.sql(
        "SELECT * FROM {SHOP.views.fourfold} WHERE id > :n", {"n": 8}
    )
    assert values(filtered_df) == [12, 16]
    with pytest.raises(ValueError):
        warehouse.create_view(
            "shop.views.doubled", "FROM {shop.views.fourfold}", replace=True
        )


@pytest.mark.parametrize("statement", ["INSERT INTO", "INSERT OVERWRITE"])
def test_sql_cannot_write_to_directories_shared_by_versions_and_clones(
    warehouse, table, statement
):
    with pytest.raises(AnalysisException):
        warehouse.sql(f"{statement} {{{TABLE_NAME}}} VALUES (9)")
    assert values(table.read()) == [1, 2]


def test_view_on_dropped_table_is_unreadable_until_restore(warehouse, table):
    warehouse.create_view("shop.views.doubled", DOUBLED_IDS_SQL)
    warehouse.drop(TABLE_NAME)
    with pytest.raises(NotFound):
        warehouse.read("shop.views.doubled")
    with pytest.raises(NotFound, match=TABLE_NAME):
        warehouse.sql(DOUBLED_IDS_SQL)
    warehouse.restore(TABLE_NAME)
    assert values(warehouse.read("shop.views.doubled")) == [2, 4]


def test_materialized_view_updates_only_on_refresh(warehouse, table):
    name = "reports.public.doubled"
    view = create_materialized_view(warehouse, name, DOUBLED_IDS_SQL)
    assert not refresh(warehouse, name)
    edits.insert_values(table, [[3]])
    pre_refresh_df = view.read()

    assert refresh(warehouse.reopen(), name)
    assert (values(pre_refresh_df), values(view.read())) == ([2, 4], [2, 4, 6])
    warehouse.drop(name)
    assert values(table.read()) == [1, 2, 3]


def test_failed_refresh_preserves_materialized_rows(warehouse, table):
    view = create_materialized_view(warehouse, COPY_TABLE_NAME, DOUBLED_IDS_SQL)
    edits.insert_values(table, [[2**62]])
    with pytest.raises(Exception, match="OVERFLOW"):
        refresh(warehouse, COPY_TABLE_NAME)
    assert values(view.read()) == [2, 4]


def test_commit_io_does_not_grow_with_history_length(warehouse, table, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(warehouse.files, "read_text", None)
        patch.setattr(warehouse.files, "children", None)
        for batch_id in range(500):
            table.commit("insert", progress={"batch": batch_id})
    sizes = [size for _, size, _ in sorted(warehouse.files.walk("logs"))]
    assert len(sizes) == 501 and sizes[-1] < sizes[1] + 10
    assert warehouse.reopen().table(TABLE_NAME).history.progress == {"batch": 499}
    assert table.versions().count() == 501
