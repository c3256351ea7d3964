"""Build the point-of-sale database from a stage, load it incrementally, and audit the loads."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import LoadAbortedError
from tillhouse.operators.joins import union_all
from tillhouse.plans.model import DATABASE, LAYER_VIEWS, MAIN_FOLDERS, raw_table_name
from tillhouse.plans.raw_layer import get_or_create_raw_table
from tillhouse.schemas import RAW_TABLES
from tillhouse.session import run_concurrently
from tillhouse.sources.stage import Stage
from tillhouse.warehouse.core import Warehouse
from tillhouse.warehouse.loading import OnError, copy_into, read_load_log


def build_database(
    warehouse: Warehouse,
    stage: Stage,
    database: str = DATABASE,
    folders: Mapping[str, str] = MAIN_FOLDERS,
    on_error: OnError = OnError.CONTINUE,
) -> DataFrame:
    """Replace the database, load each table from its folder, and report the ten latest loads."""
    recreate_database(warehouse, database)
    load_database(warehouse, stage, database, folders, on_error)
    return get_latest_loads(read_load_history(warehouse, database))


def recreate_database(warehouse: Warehouse, database: str = DATABASE) -> None:
    """Recreate the database with eight empty typed tables, no load history, and the four views."""
    warehouse.create_namespace(database, replace=True)
    run_concurrently(
        warehouse.spark,
        lambda table: get_or_create_raw_table(warehouse, table, database),
        RAW_TABLES,
    )
    create_missing_views(warehouse, database)


def create_missing_views(warehouse: Warehouse, database: str = DATABASE) -> None:
    """Create any harmonized and analytics views that do not exist yet."""
    names = {table: raw_table_name(table, database) for table in RAW_TABLES}
    names |= {
        placeholder: f"{database}.{view.name}"
        for placeholder, view in LAYER_VIEWS.items()
    }
    substitutions = {placeholder: f"{{{name}}}" for placeholder, name in names.items()}
    for placeholder, view in LAYER_VIEWS.items():
        if not warehouse.catalog.exists(names[placeholder]):
            warehouse.create_view(
                names[placeholder], view.query.format_map(substitutions), view.comment
            )


def load_database(
    warehouse: Warehouse,
    stage: Stage,
    database: str = DATABASE,
    folders: Mapping[str, str] = MAIN_FOLDERS,
    on_error: OnError = OnError.CONTINUE,
) -> None:
    """Load new files into all tables concurrently.

    A strict load that fails for one table does not block the others; ``LoadAbortedError`` is raised
    once they finish, and lists the tables that were left unchanged.
    """

    def try_load_table(name: str) -> str | None:
        table = get_or_create_raw_table(warehouse, name, database)
        try:
            copy_into(table, stage.under(folders[name]), on_error)
        except LoadAbortedError:
            return name
        return None

    if failed_tables := list(
        filter(None, run_concurrently(warehouse.spark, try_load_table, folders))
    ):
        raise LoadAbortedError(
            f"bad records stopped the load of {', '.join(failed_tables)}"
        )


def read_load_history(warehouse: Warehouse, database: str = DATABASE) -> DataFrame:
    """Return the load logs of all tables in a database, with a ``table_name`` column added."""
    warehouse.catalog.entry(database)
    return union_all(
        read_load_log(table).withColumn("table_name", F.lit(name.rpartition(".")[2]))
        for name, table in warehouse.tables(database).items()
    )


def get_latest_loads(history: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest load attempts, newest first, with deterministic tie-breaking."""
    attempts = history.select("file_name", "error_count", "status", "last_load_time")
    return attempts.orderBy(
        F.desc("last_load_time"), "file_name", "status", F.asc_nulls_last("error_count")
    ).limit(limit)
