"""Jobs that clone, drop and restore stored tables. All three operations are metadata-only."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import NotFound
from tillhouse.operators.joins import union_all
from tillhouse.plans.model import CLONE_DATABASE, DATABASE, raw_table_name
from tillhouse.plans.raw_layer import prepare_warehouse
from tillhouse.registry import job
from tillhouse.schemas import RAW_TABLES
from tillhouse.sources.tables import Source
from tillhouse.warehouse import cloning, edits, retention
from tillhouse.warehouse.core import Warehouse
from tillhouse.warehouse.history import Content, Lifetime

TRUCK_TABLE = raw_table_name("truck")


@job
def clone_and_append(
    spark: SparkSession, source: Source, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Clone the truck table, append the original's rows to the clone, and return the rows of both.

    The clone shares the original's files and appends to its own directory, so the original is not
    affected. Columns are matched by position, and rows are not deduplicated.
    """
    warehouse = prepare_warehouse(spark, source, ["truck"], warehouse)
    clone = cloning.clone_table(
        warehouse, TRUCK_TABLE, raw_table_name("truck_clone"), replace=True
    )
    edits.insert(clone, warehouse.read(TRUCK_TABLE))
    return _union_with_table_name(warehouse, ["truck", "truck_clone"])


@job
def clone_scratch(
    spark: SparkSession,
    source: Source,
    *,
    retentions: Sequence[int] = (90, 0),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Create a transient and a temporary clone of the truck table, and return the rows of both.

    The transient clone persists until dropped; the temporary one is session-scoped. The periods in
    ``retentions`` are applied to each in order. With 0 days, changes incur no history storage cost.
    """
    warehouse = prepare_warehouse(spark, source, ["truck"], warehouse)
    clones = {
        "truck_transient": Lifetime.TRANSIENT,
        "truck_temporary": Lifetime.TEMPORARY,
    }
    for name, lifetime in clones.items():
        target = raw_table_name(name)
        clone = cloning.clone_table(
            warehouse, TRUCK_TABLE, target, lifetime=lifetime, replace=True
        )
        for days in retentions:
            retention.set_retention(clone, days)
        retention.expire_history(clone)
    return _union_with_table_name(warehouse, list(clones))


@job
def clone_namespace(spark: SparkSession, source: Source) -> DataFrame:
    """Run a backup drill: clone a schema and a database, and show that the clones are independent.

    After both clones are created, guest orders are deleted from the original. Returns the size of
    every table in both databases; only the original ``order_header`` loses rows.
    """
    warehouse = prepare_warehouse(spark, source, RAW_TABLES)
    schema = f"{DATABASE}.raw_pos"
    cloning.clone_namespace(warehouse, schema, f"{schema}_clone", replace=True)
    cloning.clone_namespace(warehouse, DATABASE, CLONE_DATABASE, replace=True)
    edits.delete(
        warehouse.table(raw_table_name("order_header")), F.col("customer_id").isNull()
    )
    return get_table_sizes(warehouse)


def get_table_sizes(warehouse: Warehouse, namespace: str = "") -> DataFrame:
    """Return row and column counts per table. Clones that share all data files are scanned once."""
    tables = warehouse.tables(namespace)
    names_by_storage = defaultdict(list)
    for name, table in tables.items():
        names_by_storage[table.fields, *table.history.parts(Content.ROWS)].append(name)

    def compute_size(names: list[str]) -> DataFrame:
        table = tables[names[0]]
        return table.read().agg(
            F.lit(names).alias("names"),
            F.count("*").alias("row_count"),
            F.lit(len(table.fields)).alias("column_count"),
        )

    sizes = union_all(map(compute_size, names_by_storage.values())).withColumn(
        "name", F.explode("names")
    )
    name_parts = F.split("name", r"\.")
    return sizes.select(
        name_parts[0].alias("database_name"),
        name_parts[1].alias("schema_name"),
        name_parts[2].alias("table_name"),
        "row_count",
        "column_count",
    )


@job
def restore_dropped(spark: SparkSession, source: Source) -> DataFrame:
    """Run a recovery drill: drop a table, a schema and a database, and restore each with its data.

    After each of the six steps, all three stored tables are read by name and counted. A table is
    not ``readable`` while it, its schema or its database is dropped.
    """
    tables = ("order_header", "order_detail", "customer_loyalty")
    warehouse = prepare_warehouse(spark, source, tables)
    steps = [
        (action, name)
        for name in (raw_table_name("order_header"), f"{DATABASE}.raw_pos", DATABASE)
        for action in (warehouse.drop, warehouse.restore)
    ]

    def check_readability(step_no: int, table: str) -> DataFrame:
        try:
            count_df = warehouse.read(raw_table_name(table)).agg(
                F.count("*").alias("row_count")
            )
        except NotFound:
            count_df = spark.sql("SELECT CAST(NULL AS BIGINT) AS row_count")
        return count_df.select(
            F.lit(step_no).alias("step_no"),
            F.lit(table).alias("table_name"),
            F.col("row_count").isNotNull().alias("readable"),
            "row_count",
        )

    reports = []
    for step_no, (action, name) in enumerate(steps, 1):
        action(name)
        reports += [check_readability(step_no, table) for table in tables]
    return union_all(reports)


def _union_with_table_name(warehouse: Warehouse, tables: Sequence[str]) -> DataFrame:
    return union_all(
        warehouse.read(raw_table_name(name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in tables
    )
