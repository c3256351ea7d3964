"""Incrementally update a warehouse: load pending files, then apply the order change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import union_all
from tillhouse.plans.build import create_missing_views
from tillhouse.plans.model import DATABASE, MAIN_FOLDERS, raw_table_name
from tillhouse.plans.raw_layer import prepare_warehouse
from tillhouse.plans.staging import prepare_stage_upload
from tillhouse.registry import job
from tillhouse.schemas import MONEY_TYPE, RAW_TABLES
from tillhouse.session import run_concurrently
from tillhouse.sources.stage import Stage
from tillhouse.sources.tables import Source, read_table
from tillhouse.warehouse import loading, merging
from tillhouse.warehouse.core import Warehouse

# The amount column used to reconcile each table that has one.
AMOUNT_COLUMNS = {
    "order_header": "order_total",
    "order_detail": "price",
    "menu": "sale_price_usd",
}

COUNT_COLUMNS = (
    "files_skipped",
    "files_read",
    "rows_before",
    "rows_loaded",
    "rows_rejected",
    "rows_after",
)


@job
def warehouse_catch_up(
    spark: SparkSession, source: Source, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Bring tables populated by another loader up to date in one run.

    ``copy_history`` is imported as their load log, so files it shows as loaded since their last
    upload are skipped. Returns one row per raw table with its file, record and row counts.
    """
    warehouse = prepare_warehouse(spark, source, RAW_TABLES, warehouse)
    copy_history = read_table(spark, source, "copy_history")

    def import_table_history(name: str) -> None:
        table_history = copy_history.filter(
            F.col("file_name").startswith(f"{MAIN_FOLDERS[name]}/")
        )
        loading.import_load_history(
            warehouse.table(raw_table_name(name)), table_history
        )

    run_concurrently(spark, import_table_history, RAW_TABLES)
    create_missing_views(warehouse)
    stage = prepare_stage_upload(spark, source, MAIN_FOLDERS.values()).deliver()
    return catch_up(warehouse, stage, read_table(spark, source, "order_changes"))


def catch_up(
    warehouse: Warehouse, stage: Stage, change_feed: DataFrame, database: str = DATABASE
) -> DataFrame:
    """Load pending files into all raw tables, apply the order change feed, and return a report.

    Every load and every change feed commit is recorded along with its rows, so rerunning after an
    interruption processes and reports only the remaining work.
    """
    tables = {
        name: warehouse.table(raw_table_name(name, database)) for name in RAW_TABLES
    }
    initial_snapshots = {name: table.read() for name, table in tables.items()}
    folders = {name: stage.under(MAIN_FOLDERS[name]) for name in tables}

    def load_table(name: str) -> None:
        on_error = loading.OnError.CONTINUE
        loading.copy_into(tables[name], folders[name], on_error, rules=RAW_TABLES[name])

    def build_table_report(name: str) -> DataFrame:
        table = tables[name]
        run_log = loading.read_load_log(table).filter(
            F.col("load_run") == loading.get_last_load_run(table)
        )
        amount = (
            F.col(AMOUNT_COLUMNS[name])
            if name in AMOUNT_COLUMNS
            else F.lit(None).cast(MONEY_TYPE)
        )
        staged_file_count = folders[name].list_files().agg(F.count("*"))
        return (
            table.read()
            .agg(F.count("*").alias("rows_after"), F.sum(amount).alias("total_after"))
            .withColumns(
                {
                    "table_name": F.lit(name),
                    "rows_before": initial_snapshots[name].agg(F.count("*")).scalar(),
                    "files_read": run_log.agg(F.count("rows_parsed")).scalar(),
                    "rows_loaded": F.zeroifnull(
                        run_log.agg(F.sum("rows_loaded")).scalar()
                    ),
                    "rows_rejected": F.zeroifnull(
                        run_log.agg(F.sum("error_count")).scalar()
                    ),
                }
            )
            .withColumn(
                "files_skipped", staged_file_count.scalar() - F.col("files_read")
            )
            .select("table_name", *COUNT_COLUMNS, "total_after")
        )

    run_concurrently(warehouse.spark, load_table, tables)
    merging.apply_feed(tables["order_header"], change_feed)
    return union_all(run_concurrently(warehouse.spark, build_table_report, tables))
