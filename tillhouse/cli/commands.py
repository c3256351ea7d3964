"""Warehouse CLI commands. Each handler returns a DataFrame to show or a message to print."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.cli.options import add_command, assignment
from tillhouse.errors import NotFound
from tillhouse.functions.routines import register_routines
from tillhouse.plans import model, procedures
from tillhouse.plans.build import (
    build_database,
    load_database,
    read_load_history,
    get_latest_loads,
)
from tillhouse.plans.catch_up import catch_up
from tillhouse.schemas import ORDER_CHANGES, fields_to_ddl, fields_from_ddl
from tillhouse.sources.records import CsvFormat
from tillhouse.sources.stage import Stage
from tillhouse.streaming.feeds import start_stage_load
from tillhouse.warehouse import (
    cloning,
    edits,
    loading,
    materialized,
    retention,
    stages,
    storage,
)
from tillhouse.warehouse.catalog import Kind
from tillhouse.warehouse.core import Warehouse
from tillhouse.warehouse.history import Lifetime
from tillhouse.warehouse.loading import OnError

Handler = Callable[[Warehouse, Namespace], DataFrame | str]
Argument = tuple[str, dict[str, Any]]

_commands: list[tuple[str, Handler, tuple[Argument, ...]]] = []


def argument(flag: str, description: str, **kwargs: Any) -> Argument:
    return flag, {"help": description, **kwargs}


def command(name: str, *arguments: Argument) -> Callable[[Handler], Handler]:
    """Register a function as a subcommand, using its docstring as the help text."""

    def register(handler: Handler) -> Handler:
        _commands.append((name, handler, arguments))
        return handler

    return register


def add_parsers(subparsers) -> None:
    for name, handler, arguments in _commands:
        parser = add_command(subparsers, name, handler)
        parser.set_defaults(action=_run_handler, handler=handler)
        parser.add_argument(
            "--warehouse", required=True, help="root folder of the warehouse"
        )
        for flag, kwargs in arguments:
            parser.add_argument(flag, **kwargs)


def _run_handler(spark: SparkSession, options: Namespace) -> DataFrame | str:
    return options.handler(Warehouse(spark, options.warehouse), options)


NAME_ARG = argument("name", "a full name, such as main.raw_pos.menu")
QUERY_ARG = argument("query", "a Spark SQL query with full names in braces")
DATABASE_ARG = argument("--database", "default: %(default)s", default=model.DATABASE)
REPLACE_ARG = argument(
    "--replace", "replace an object of that name", action="store_true"
)
STAGE_ARG = argument(
    "--stage", "a folder of CSV files, or @stage_name[/folder]", required=True
)
ON_ERROR_ARG = argument(
    "--on-error",
    "default: %(default)s",
    type=OnError,
    choices=OnError,
    default=OnError.CONTINUE,
)
SUBSET_ARG = argument(
    "--subset",
    "take the smaller order export",
    dest="folders",
    action="store_const",
    const=model.SUBSET_FOLDERS,
    default=model.MAIN_FOLDERS,
)
TIME_TRAVEL_ARGS = (
    argument("--at", "the state at this UTC time", type=datetime.fromisoformat),
    argument(
        "--offset", "the state so many seconds from now or --at; negative", type=float
    ),
    argument(
        "--as-of",
        "the state by the commit times of a feed",
        type=datetime.fromisoformat,
    ),
    argument("--before", "the state just before the statement with this id"),
)


@command("build", STAGE_ARG, DATABASE_ARG, SUBSET_ARG, ON_ERROR_ARG)
def _build(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Create or replace a database and load it from a stage."""
    stage = _require_stage(warehouse, options)
    return build_database(
        warehouse, stage, options.database, options.folders, options.on_error
    )


@command("load", STAGE_ARG, DATABASE_ARG, SUBSET_ARG, ON_ERROR_ARG)
def _load(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Incrementally load new files into all raw tables."""
    stage = _require_stage(warehouse, options)
    load_database(warehouse, stage, options.database, options.folders, options.on_error)
    return get_latest_loads(read_load_history(warehouse, options.database))


@command(
    "catch-up",
    STAGE_ARG,
    DATABASE_ARG,
    argument("--changes", "the feed as Parquet", required=True),
)
def _catch_up(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Load all pending files, apply new order changes, and report on every raw table."""
    changes_df = warehouse.spark.read.schema(fields_to_ddl(ORDER_CHANGES)).parquet(
        options.changes
    )
    return catch_up(
        warehouse, _require_stage(warehouse, options), changes_df, options.database
    )


@command(
    "copy",
    NAME_ARG,
    STAGE_ARG,
    ON_ERROR_ARG,
    argument("--force", "also take files that were loaded before", action="store_true"),
)
def _copy(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Load new files from a folder into a table."""
    table = warehouse.table(options.name)
    stage = _require_stage(warehouse, options)
    loading.copy_into(table, stage, options.on_error, options.force)
    return get_latest_loads(loading.read_load_log(table))


@command(
    "follow",
    NAME_ARG,
    STAGE_ARG,
    argument("--every", "keep looking, such as '1 minute'"),
)
def _follow(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Stream files from a folder into a table as they arrive."""
    table = warehouse.table(options.name)
    stage = stages.open_stage(warehouse, options.stage)
    start_stage_load(table, stage, options.every).awaitTermination()
    return get_latest_loads(loading.read_load_log(table))


@command(
    "files",
    STAGE_ARG,
    argument("--pending-for", "only the files that this table lacks"),
)
def _files(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """List the files in a stage."""
    stage = stages.open_stage(warehouse, options.stage)
    if options.pending_for:
        return loading.get_pending_files(warehouse.table(options.pending_for), stage)
    return stage.list_files()


@command("loads", DATABASE_ARG)
def _loads(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Show the per-file load history, latest first."""
    return read_load_history(warehouse, options.database).orderBy(
        F.desc("last_load_time"), "file_name"
    )


@command("rejects", NAME_ARG)
def _rejects(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Show the records rejected while loading a table."""
    return loading.read_rejected_records(warehouse.table(options.name))


@command(
    "replay",
    NAME_ARG,
    STAGE_ARG,
    argument("--delimiter", "the one that was used", required=True),
)
def _replay(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Retry loading a table's malformed records with a different delimiter."""
    table = warehouse.table(options.name)
    stage = stages.open_stage(warehouse, options.stage)
    file_format = replace(stage.file_format, delimiter=options.delimiter)
    loading.replay_rejects(table, replace(stage, file_format=file_format))
    return get_latest_loads(loading.read_load_log(table))


@command("sql", QUERY_ARG, DATABASE_ARG)
def _sql(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Run a query. The price routines are available and read the menu table in --database."""
    menu_table_name = model.raw_table_name("menu", options.database)
    if warehouse.catalog.exists(menu_table_name):
        warehouse.sql(f"SELECT * FROM {{{menu_table_name}}}").createOrReplaceTempView(
            "menu"
        )
        register_routines(warehouse.spark)
    return warehouse.sql(options.query)


@command("show", NAME_ARG, *TIME_TRAVEL_ARGS)
def _show(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Show the rows of a view or table. Tables support time travel."""
    version = _resolve_version(warehouse, options)
    if version is None:
        return warehouse.read(options.name)
    return warehouse.table(options.name).read(version)


@command(
    "list", argument("--under", "a database or schema; by default all", default="")
)
def _list(warehouse: Warehouse, options: Namespace) -> str:
    """List the objects in the catalog."""
    return "\n".join(warehouse.catalog.entries(options.under))


@command("history", NAME_ARG)
def _history(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """List the retained versions of a table, with their timestamps and statement IDs."""
    return warehouse.table(options.name).versions().orderBy("version")


@command(
    "create-namespace", argument("name", "database or database.schema"), REPLACE_ARG
)
def _create_namespace(warehouse: Warehouse, options: Namespace) -> str:
    """Create an empty database or schema. Creating an object also creates its namespace."""
    warehouse.create_namespace(options.name, options.replace)
    return f"created {options.name}"


@command(
    "create-table",
    NAME_ARG,
    argument("columns", "such as 'id bigint, code varchar(3)'"),
    REPLACE_ARG,
)
def _create_table(warehouse: Warehouse, options: Namespace) -> str:
    """Create an empty table with an explicit schema."""
    warehouse.create_table(
        options.name, fields_from_ddl(options.columns), replace=options.replace
    )
    return f"created {options.name}"


@command(
    "create-table-as",
    NAME_ARG,
    QUERY_ARG,
    REPLACE_ARG,
    argument("--columns", "new names", nargs="+"),
)
def _create_table_as(warehouse: Warehouse, options: Namespace) -> str:
    """Create a table from the result of a query."""
    result_df = warehouse.sql(options.query)
    warehouse.create_table_as(
        options.name, result_df, options.columns, replace=options.replace
    )
    return f"created {options.name}"


@command(
    "create-view",
    NAME_ARG,
    QUERY_ARG,
    REPLACE_ARG,
    argument("--comment", "what the view is for", default=""),
    argument(
        "--materialized", "store the rows until the next refresh", action="store_true"
    ),
)
def _create_view(warehouse: Warehouse, options: Namespace) -> str:
    """Create a view or materialized view from a query."""
    view_args = (options.name, options.query, options.comment, options.replace)
    if options.materialized:
        materialized.create_materialized_view(warehouse, *view_args)
    else:
        # Analyze the query without executing it, so invalid SQL fails before the view is created.
        warehouse.sql(options.query)
        warehouse.create_view(*view_args)
    return f"created {options.name}"


@command(
    "create-stage",
    NAME_ARG,
    argument("url", "the folder of the files"),
    REPLACE_ARG,
    argument("--delimiter", "default: a comma", default=","),
    argument("--multi-line", "allow line breaks in quoted fields", action="store_true"),
)
def _create_stage(warehouse: Warehouse, options: Namespace) -> str:
    """Register a folder of CSV files as a stage that other commands can reference as @name."""
    file_format = CsvFormat(options.delimiter, multi_line=options.multi_line)
    stages.create_stage(
        warehouse, options.name, options.url, file_format, replace=options.replace
    )
    return f"created {options.name}"


@command("refresh", NAME_ARG)
def _refresh(warehouse: Warehouse, options: Namespace) -> str:
    """Refresh a materialized view from its source tables."""
    return (
        "refreshed"
        if materialized.refresh(warehouse, options.name)
        else "already current"
    )


@command("insert", NAME_ARG, QUERY_ARG)
def _insert(warehouse: Warehouse, options: Namespace) -> str:
    """Append rows from a query or VALUES list, matching columns by position."""
    edits.insert(warehouse.table(options.name), warehouse.sql(options.query))
    return f"inserted into {options.name}"


@command(
    "update",
    NAME_ARG,
    argument(
        "--set", "column=expression", type=assignment, action="append", required=True
    ),
    argument("--where", "a SQL condition; by default all rows"),
)
def _update(warehouse: Warehouse, options: Namespace) -> str:
    """Update columns using SQL expressions."""
    assignments = {column: F.expr(value) for column, value in options.set}
    condition = F.expr(options.where) if options.where else None
    return f"updated {edits.update(warehouse.table(options.name), assignments, condition)} rows"


@command("delete", NAME_ARG, argument("--where", "a SQL condition", required=True))
def _delete(warehouse: Warehouse, options: Namespace) -> str:
    """Delete the rows that match a condition."""
    return f"deleted {edits.delete(warehouse.table(options.name), F.expr(options.where))} rows"


@command(
    "clone",
    NAME_ARG,
    argument("target", "the name of the clone"),
    REPLACE_ARG,
    argument("--transient", "keep no history of a cloned table", action="store_true"),
    *TIME_TRAVEL_ARGS,
)
def _clone(warehouse: Warehouse, options: Namespace) -> str:
    """Clone a schema, database or table. Tables support time travel."""
    names = (options.name, options.target)
    version = _resolve_version(warehouse, options)
    if warehouse.catalog.entry(options.name).kind == Kind.NAMESPACE:
        cloning.clone_namespace(warehouse, *names, options.replace)
    else:
        lifetime = Lifetime.TRANSIENT if options.transient else Lifetime.PERMANENT
        cloning.clone_table(
            warehouse,
            *names,
            version=version,
            lifetime=lifetime,
            replace=options.replace,
        )
    return f"cloned {options.name} as {options.target}"


@command("drop", NAME_ARG)
def _drop(warehouse: Warehouse, options: Namespace) -> str:
    """Drop an object, a schema or a database. It can be restored until it expires."""
    warehouse.drop(options.name)
    return f"dropped {options.name}"


@command("restore", NAME_ARG)
def _restore(warehouse: Warehouse, options: Namespace) -> str:
    """Restore the most recently dropped object with the given name."""
    warehouse.restore(options.name)
    return f"restored {options.name}"


@command(
    "maintain",
    DATABASE_ARG,
    argument("--run-id", "repeat it to finish a run", required=True),
)
def _maintain(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Purge old orders and update prices on cloned tables in <database>_clone."""
    clone_database = f"{options.database}_clone"
    return procedures.run_maintenance(
        warehouse, options.run_id, options.database, clone_database
    )


@command(
    "call",
    argument(
        "procedure",
        "what to do",
        choices=[step.name for step in procedures.MAINTENANCE_STEPS],
    ),
    DATABASE_ARG,
)
def _call(warehouse: Warehouse, options: Namespace) -> str:
    """Run a procedure in place: purge old orders, increase all prices or decrease one price."""
    return f"{procedures.call_procedure(warehouse, options.procedure, options.database)} rows"


@command("publish-routines", DATABASE_ARG)
def _publish_routines(warehouse: Warehouse, options: Namespace) -> str:
    """Persist the price routines in the Spark catalog, in a schema named after the database."""
    procedures.publish_price_routines(warehouse, options.database, options.database)
    return f"published the routines of {options.database}"


@command("compact", NAME_ARG)
def _compact(warehouse: Warehouse, options: Namespace) -> str:
    """Compact the small files in a table and its load log."""
    table = warehouse.table(options.name)
    compacted = [storage.compact(table), loading.compact_load_log(table)]
    return "compacted" if any(compacted) else "already compact"


@command("retain", NAME_ARG, argument("days", "0 keeps no history", type=int))
def _retain(warehouse: Warehouse, options: Namespace) -> str:
    """Set a table's history retention period in days."""
    retention.set_retention(warehouse.table(options.name), options.days)
    return f"{options.name} keeps its history for {options.days} days"


@command("expire", DATABASE_ARG)
def _expire(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Apply a database's retention settings and list unreferenced files."""
    for table in warehouse.tables(options.database).values():
        retention.expire_history(table)
    retention.expire_dropped(warehouse, options.database)
    return storage.list_unreferenced_files(warehouse)


@command(
    "storage",
    DATABASE_ARG,
    argument("--tables", "only these names", nargs="+", default=()),
)
def _storage(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Show the current, historical and shared bytes of a database's tables."""
    return storage.get_storage_metrics(warehouse, options.database, options.tables)


def _require_stage(warehouse: Warehouse, options: Namespace) -> Stage:
    """Open a stage, raising if it is missing so a mistyped path is not treated as empty."""
    stage = stages.open_stage(warehouse, options.stage)
    if not stage.exists():
        raise NotFound(f"there is no folder {stage.files.url(stage.prefix)}")
    return stage


def _resolve_version(warehouse: Warehouse, options: Namespace) -> int | None:
    has_time_option = options.at is not None or options.offset is not None
    if has_time_option + bool(options.before) + bool(options.as_of) > 1:
        raise ValueError("choose one of --before, --as-of, and --at or --offset")
    if options.before:
        return warehouse.table(options.name).version_before(options.before)
    if options.as_of:
        return warehouse.table(options.name).version_as_of(options.as_of)
    if has_time_option:
        timestamp = (options.at or warehouse.clock()) + timedelta(
            seconds=options.offset or 0
        )
        return warehouse.table(options.name).version_at(timestamp)
    return None
