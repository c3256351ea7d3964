"""Test expiration at retention boundaries, file cleanup and storage accounting."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import values
from tillhouse.errors import HistoryUnavailableError, NotFound
from tillhouse.warehouse import edits, retention, storage
from tillhouse.warehouse.merging import replace_keys

TABLE_NAME = "shop.raw.things"


@pytest.fixture
def table(spark, warehouse):
    df = spark.range(1, 3, 1, 1).withColumn("note", F.concat(F.lit("note "), "id"))
    return warehouse.create_table_as(TABLE_NAME, df, key=["id"], retention_days=90)


def list_data_files(warehouse) -> list[Path]:
    return list(
        Path(warehouse.files.root.removeprefix("file:"), "data").rglob("*.parquet")
    )


def test_version_superseded_exactly_at_cutoff_is_retained(warehouse, table, clock):
    clock.advance(days=1)
    edits.delete(table, F.col("id") == 1)
    retention.expire_history(table, clock.advance(days=90))
    assert values(table.read(0)) == [1, 2]
    assert storage.remove_unreferenced_run_files(warehouse) == []

    retention.expire_history(table, clock.advance(microseconds=1))
    assert len(storage.remove_unreferenced_run_files(warehouse)) == 1
    assert values(table.read()) == [2]
    with pytest.raises(HistoryUnavailableError):
        table.read(0)


def test_row_deleted_by_key_is_purged_after_retention_period(
    spark, warehouse, table, clock
):
    replace_keys(table, spark.range(1, 2), table.read().limit(0))
    retention.expire_history(table, clock.advance(days=91))
    storage.remove_unreferenced_run_files(warehouse)
    files = sorted(map(str, list_data_files(warehouse)))
    assert values(spark.read.schema("note string").parquet(*files), "note") == [
        "note 2"
    ]

    retention.expire_history(table, clock.now)
    assert sorted(map(str, list_data_files(warehouse))) == files


def test_unreferenced_files_from_previous_run_are_listed_but_not_removed(
    warehouse, table, clock
):
    files = list_data_files(warehouse)
    reopened = warehouse.reopen()
    edits.delete(reopened.table(TABLE_NAME), F.lit(True))
    retention.expire_history(reopened.table(TABLE_NAME), clock.advance(days=91))

    assert storage.remove_unreferenced_run_files(reopened) == []
    (unreferenced,) = storage.list_unreferenced_files(reopened).collect()
    assert unreferenced.file == f"file:{files[0]}"
    assert unreferenced.bytes == sum(file.stat().st_size for file in files)


def test_dropped_table_can_be_restored_until_it_expires(warehouse, table, clock):
    warehouse.drop(TABLE_NAME)
    assert retention.expire_dropped(warehouse, now=clock.advance(days=90)) == []
    assert retention.expire_dropped(warehouse, "other", clock.advance(days=1)) == []
    assert retention.expire_dropped(warehouse) == [TABLE_NAME]
    storage.remove_unreferenced_run_files(warehouse)
    assert list_data_files(warehouse) == []
    with pytest.raises(NotFound):
        warehouse.restore(TABLE_NAME)
