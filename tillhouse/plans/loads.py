"""Jobs that load staged CSV files into typed tables.

Each job first restores the files it needs from the source's line archive. To load an existing
folder of files, use ``plans.build`` or ``warehouse.loading.copy_into`` directly.
"""

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import LoadAbortedError
from tillhouse.functions.documents import serialize_variant_columns
from tillhouse.operators.joins import union_all
from tillhouse.plans import build
from tillhouse.plans.model import (
    ANALYTICS_LOYALTY,
    ANALYTICS_ORDERS,
    DATABASE,
    MAIN_FOLDERS,
    SUBSET_FOLDERS,
    raw_table_name,
)
from tillhouse.plans.raw_layer import get_or_create_raw_table
from tillhouse.plans.staging import (
    log_stage_listing,
    restore_files,
    prepare_stage_upload,
    create_table_stage,
)
from tillhouse.registry import job
from tillhouse.schemas import FILE_PATH, LOAD_RUN, MENU, RAW_TABLES, TRUCK
from tillhouse.sources.records import STANDARD_CSV, CsvFormat
from tillhouse.sources.tables import Source
from tillhouse.warehouse import stages
from tillhouse.warehouse.core import Warehouse
from tillhouse.warehouse.loading import (
    LOAD_FAILED,
    LOADED,
    OnError,
    begin_load,
    copy_into,
    replay_rejects,
)

log = logging.getLogger(__name__)


@job
def warehouse_build(
    spark: SparkSession,
    source: Source,
    *,
    stage_url: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build the full database from the stage and return its analytics order view.

    Files are staged at ``stage_url``. The eight typed raw tables and the harmonized and analytics
    views are created first, then all tables are loaded concurrently. Invalid records are
    quarantined, every file is recorded in the load log, and the ten latest loads are reported.
    """
    stage = prepare_stage_upload(
        spark, source, MAIN_FOLDERS.values(), stage_url
    ).deliver()
    log_stage_listing(stage)
    warehouse = warehouse or Warehouse.scratch(spark)
    latest_loads_df = build.build_database(warehouse, stage)
    for load in latest_loads_df.collect():
        log.info("%s: %d errors, %s at %s", *load)
    return warehouse.read(f"{DATABASE}.{ANALYTICS_ORDERS.name}")


@job
def warehouse_rebuild_subset(
    spark: SparkSession, source: Source, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run a full build, rebuild from the subset order export, and return the loyalty view.

    The rebuild replaces the database, including its tables, views and load history. As a result,
    the six tables with unchanged files are reloaded and no orders carry over from the full build.
    """
    stage = prepare_stage_upload(
        spark, source, [*MAIN_FOLDERS.values(), *SUBSET_FOLDERS.values()]
    ).deliver()
    warehouse = warehouse or Warehouse.scratch(spark)
    for folders in (MAIN_FOLDERS, SUBSET_FOLDERS):
        build.recreate_database(warehouse)
        build.load_database(warehouse, stage, folders=folders)
    return warehouse.read(f"{DATABASE}.{ANALYTICS_LOYALTY.name}")


@job
def menu_stage_load(
    spark: SparkSession, source: Source, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replace the menu table with the staged menu items, parsing each JSON document once.

    Documents are stored as VARIANT, so later queries can read their keys without parsing. Records
    with invalid JSON are quarantined. The result contains the documents as JSON strings.
    """
    stage = create_table_stage(spark, source, "menu")
    log_stage_listing(stage)
    warehouse = warehouse or Warehouse.scratch(spark)
    menu = warehouse.create_table(raw_table_name("menu"), MENU, replace=True)
    copy_into(menu, stage, OnError.CONTINUE)
    return serialize_variant_columns(menu.read())


@job
def truck_stage_load(
    spark: SparkSession, source: Source, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load trucks into a separate database in strict mode, using a named stage and file format.

    A partial truck table would silently drop orders from joins, so one invalid record aborts the
    load and leaves the table empty. The cause is recorded in the table's rejected records.
    """
    folder_url = restore_files(spark, source, [MAIN_FOLDERS["truck"]]).files.url(
        MAIN_FOLDERS["truck"]
    )
    warehouse = warehouse or Warehouse.scratch(spark)
    file_format = "ingestion.public.plain_csv"
    stages.create_file_format(warehouse, file_format, STANDARD_CSV, replace=True)
    stage = stages.create_stage(
        warehouse,
        "ingestion.public.fleet",
        folder_url,
        file_format,
        escaped_names=True,
        replace=True,
    )
    log_stage_listing(stage)
    trucks = warehouse.create_table("ingestion.public.truck", TRUCK, replace=True)
    try:
        copy_into(trucks, stage, OnError.ABORT)
    except LoadAbortedError as error:
        log.warning("no truck was loaded: %s", error)
    return trucks.read()


@job
def order_header_load(
    spark: SparkSession, source: Source, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load valid order headers and quarantine invalid ones with their source file and reason.

    Unexpected CSV header rows, invalid times and overlong currency values do not block the load.
    In the table's load log, loaded and rejected counts sum to the lines read for each file.
    """
    orders = get_or_create_raw_table(
        warehouse or Warehouse.scratch(spark), "order_header"
    )
    copy_into(
        orders, create_table_stage(spark, source, "order_header"), OnError.CONTINUE
    )
    return orders.read()


@job
def order_detail_incremental_load(
    spark: SparkSession,
    source: Source,
    *,
    first_delivery_before: datetime = datetime(2026, 1, 15),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load order lines incrementally, appending only newly arrived files on each run.

    A load runs after each of two file batches, followed by a third that is a no-op. Each run uses
    the load log to skip files already loaded. Every row records its source file and load run.
    """
    folder = MAIN_FOLDERS["order_detail"]
    upload = prepare_stage_upload(spark, source, [folder])
    warehouse = warehouse or Warehouse.scratch(spark)
    order_lines = get_or_create_raw_table(
        warehouse, "order_detail", extra=(FILE_PATH, LOAD_RUN)
    )
    copy_into(
        order_lines,
        upload.deliver(first_delivery_before).under(folder),
        OnError.CONTINUE,
    )
    copy_into(order_lines, upload.deliver().under(folder), OnError.CONTINUE)
    copy_into(order_lines, upload.stage.under(folder), OnError.CONTINUE)
    return order_lines.read()


@job
def rejected_record_replay(
    spark: SparkSession,
    source: Source,
    *,
    delimiter: str = ";",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load order lines, then replay rejected records with an alternative delimiter.

    Some POS terminals export with semicolons, so all their lines are rejected as malformed. Only
    those rejects are reparsed. Returns the stored table, including each row's source file.
    """
    stage = create_table_stage(spark, source, "order_detail")
    warehouse = warehouse or Warehouse.scratch(spark)
    order_lines = get_or_create_raw_table(warehouse, "order_detail", extra=(FILE_PATH,))
    copy_into(order_lines, stage, OnError.CONTINUE)
    replay_rejects(order_lines, replace(stage, file_format=CsvFormat(delimiter)))
    return order_lines.read()


@job
def customer_load_restart(spark: SparkSession, source: Source) -> DataFrame:
    """Simulate a customer load that fails before commit, then recover from a new session.

    The first run writes its rows but never commits their files, so readers cannot see them. The
    second uses only persisted state and produces exactly the same rows as an uninterrupted load.
    """
    stage = create_table_stage(spark, source, "customer_loyalty")
    interrupted_warehouse = Warehouse.scratch(spark)
    begin_load(
        get_or_create_raw_table(interrupted_warehouse, "customer_loyalty"), stage
    )

    customers = interrupted_warehouse.reopen().table(raw_table_name("customer_loyalty"))
    copy_into(customers, stage, OnError.CONTINUE)
    return customers.read()


@job
def load_all_or_nothing(
    spark: SparkSession, source: Source, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the database in strict mode and report file, record, error and row counts per table.

    A table with any invalid record stays empty, and its files can be reloaded once they are
    fixed. The other tables still load.
    """
    stage = prepare_stage_upload(spark, source, MAIN_FOLDERS.values()).deliver()
    warehouse = warehouse or Warehouse.scratch(spark)
    build.recreate_database(warehouse)
    try:
        build.load_database(warehouse, stage, on_error=OnError.ABORT)
    except LoadAbortedError as error:
        log.warning("%s", error)

    row_counts_df = union_all(
        warehouse.read(raw_table_name(name)).agg(
            F.lit(name).alias("table_name"), F.count("*").alias("rows_loaded")
        )
        for name in RAW_TABLES
    )
    load_stats_df = (
        build.read_load_history(warehouse)
        .groupBy("table_name")
        .agg(
            F.count("*").alias("file_count"),
            F.sum("rows_parsed").alias("record_count"),
            F.sum("error_count").alias("error_count"),
        )
    )
    status = F.when(F.col("error_count") == 0, LOADED).otherwise(LOAD_FAILED)
    outcomes_df = row_counts_df.join(load_stats_df, "table_name", "left").fillna(0)
    return outcomes_df.select(
        *load_stats_df.columns, "rows_loaded", status.alias("status")
    )


@job
def load_file_log(
    spark: SparkSession, source: Source, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load valid records into all raw tables and return the per-file load history.

    A file is 'Loaded' if it has no invalid records, 'Load failed' if it has no valid records, and
    'Partially loaded' otherwise. Later runs load only new files and append to the same history.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    build.load_database(
        warehouse, prepare_stage_upload(spark, source, MAIN_FOLDERS.values()).deliver()
    )
    count_cols = ("rows_parsed", "rows_loaded", "error_count")
    history_df = build.read_load_history(warehouse)
    return history_df.select(
        "file_name", "table_name", *count_cols, "status", "last_load_time"
    )
