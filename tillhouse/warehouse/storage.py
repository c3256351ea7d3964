"""Report table storage usage, compact small files, and find unreferenced files."""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.tables import create_literal_df
from tillhouse.warehouse.core import Warehouse
from tillhouse.warehouse.folders import FILE_PATH_SQL, FOLDER_PATH_SQL, DataFolders
from tillhouse.warehouse.history import Content, Part
from tillhouse.warehouse.table import Table, log_folder

SMALL_FILE_BYTES = 8 * 2**20

TABLES_SCHEMA = (
    "table_id string, table_catalog string, table_schema string, table_name string, "
    "lifetime string, retention_days int, retained_versions int, dropped_at timestamp_ntz"
)
FILES_SCHEMA = "file string, folder string, bytes bigint, written_at timestamp"


def compact(table: Table, small_file_bytes: int = SMALL_FILE_BYTES) -> bool:
    """Compact a table's small files. Return True if any were merged.

    The data is unchanged, so this does not create a version or change any commit timestamp.
    """
    files_df = _list_stored_files(
        table.folders, (p.path for p in table.history.parts(Content.ROWS))
    )
    small_files = (
        files_df.filter(F.col("bytes") < small_file_bytes).select("file").collect()
    )
    small_parts = [Part(Content.ROWS, row.file) for row in small_files]
    partition_expr = table.definition.slice_by
    if len(small_parts) <= len({part.slice.partition("_")[0] for part in small_parts}):
        return False
    df = table.read_parts(small_parts).withColumn(
        "_slice", F.expr(partition_expr or "0")
    )
    table.record(
        "compact",
        table.write_rows(df.hint("rebalance", "_slice").drop("_slice")),
        small_parts,
    )
    return True


def remove_unreferenced_run_files(warehouse: Warehouse) -> list[str]:
    """Remove files written by this run that no retained version of a table or clone references."""
    tables = _list_all_tables(warehouse)
    retained_parts = {
        part for table in tables for part in table.history.retained_parts()
    }
    expired_parts = {
        part for table in tables for part in table.history.given_up_parts()
    }
    files = warehouse.folders.files_of(expired_parts - retained_parts)
    unreferenced_files = (
        file for file in files if not {file, file.folder} & retained_parts
    )
    return sorted(file.path for file in warehouse.folders.discard(unreferenced_files))


def list_unreferenced_files(warehouse: Warehouse) -> DataFrame:
    """List files that no retained version references: expired data and orphans from aborted jobs.

    The library never removes files written by earlier runs; the storage owner can use this list
    to clean them up. When doing so, skip files younger than the longest-running job.
    """
    retained_paths = [
        [p.path]
        for table in _list_all_tables(warehouse)
        for p in table.history.retained_parts()
    ]
    unreferenced_df = _list_stored_files(
        warehouse.folders, filter(warehouse.files.exists, ["data"])
    )
    for join_key in ("file", "folder"):
        unreferenced_df = unreferenced_df.join(
            create_literal_df(warehouse.spark, retained_paths, f"{join_key} string"),
            join_key,
            "anti",
        )
    url = F.concat(F.lit(f"{warehouse.files.root}/"), "file")
    return unreferenced_df.select(url.alias("file"), "bytes", "written_at")


def get_storage_metrics(
    warehouse: Warehouse, database: str = "", table_names: Collection[str] = ()
) -> DataFrame:
    """Return storage usage per live or restorable table, optionally filtered by database and name.

    ``active_bytes`` covers current rows, ``time_travel_bytes`` data used only by earlier versions,
    and ``load_audit_bytes`` load logs and rejects. ``shared_bytes`` is the portion of all three that
    a clone reads from another table's files rather than storing its own copy.
    """
    live_tables = [
        (name, table.id, None) for name, table in warehouse.tables(database).items()
    ]
    requested_names = {name.lower() for name in table_names}
    table_rows, usage_rows = [], []
    for name, table_id, dropped_at in live_tables + warehouse.catalog.dropped_tables(
        database
    ):
        if requested_names and name.rpartition(".")[2] not in requested_names:
            continue
        history = warehouse.table_by_id(table_id).history
        retention = (
            history.definition.lifetime.value,
            history.definition.retention_days,
        )
        version_count = history.version - history.oldest_version + 1
        table_rows.append(
            (table_id, *name.split("."), *retention, version_count, dropped_at)
        )
        active_parts = set() if dropped_at else set(history.parts(Content.ROWS))
        usage_rows += [
            (table_id, part.path, _get_storage_category(part, active_parts))
            for part in history.retained_parts()
        ]

    folder_paths = {Part(Content.ROWS, path).folder.path for _, path, _ in usage_rows}
    files_df = _list_stored_files(warehouse.folders, folder_paths)
    # A file that is both active and in a replaced folder counts as active.
    file_usage_df = (
        create_literal_df(
            warehouse.spark, usage_rows, "table_id string, path string, use string"
        )
        .join(files_df.withColumn("path", F.explode(F.array("file", "folder"))), "path")
        .groupBy("table_id", "file", "bytes")
        .agg(F.min("use").alias("use"))
    )
    tables_df = create_literal_df(warehouse.spark, table_rows, TABLES_SCHEMA)
    return (
        tables_df.join(file_usage_df, "table_id", "left")
        .groupBy(*tables_df.columns)
        .agg(
            _total("1", "use = 'active'").alias("active_files"),
            _total("bytes", "use = 'active'").alias("active_bytes"),
            _total("bytes", "use = 'time_travel'").alias("time_travel_bytes"),
            _total("bytes", "use = 'load_audit'").alias("load_audit_bytes"),
            _total("bytes", "split_part(file, '/', 2) != table_id").alias(
                "shared_bytes"
            ),
        )
        .drop("table_id")
    )


def _list_stored_files(folders: DataFolders, paths: Iterable[str]) -> DataFrame:
    """Recursively list the files at or under ``paths`` without opening them."""
    urls = sorted(map(folders.files.literal_url, paths))
    if not urls:
        return create_literal_df(folders.spark, [], FILES_SCHEMA)
    files_df = folders.spark.read.load(urls, "binaryFile", recursiveFileLookup=True)
    metadata_df = files_df.selectExpr(
        FILE_PATH_SQL, FOLDER_PATH_SQL, "length", "modificationTime"
    )
    return metadata_df.toDF("file", "folder", "bytes", "written_at")


def _total(value_expr: str, condition: str) -> Column:
    return F.expr(f"coalesce(sum({value_expr}) FILTER (WHERE {condition}), 0)")


def _get_storage_category(part: Part, active_parts: set[Part]) -> str:
    if part.content is not Content.ROWS:
        return "load_audit"
    return "active" if part in active_parts else "time_travel"


def _list_all_tables(warehouse: Warehouse) -> list[Table]:
    """List tables from their logs, not the catalog, to include other sessions' temporary clones."""
    return list(map(warehouse.table_by_id, warehouse.files.children(log_folder())))
