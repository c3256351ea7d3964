"""Jobs that audit the join keys of the raw tables, which enforce no key constraints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.documents import serialize_variant_columns
from tillhouse.operators.duplicates import repeated_keys
from tillhouse.operators.joins import union_all
from tillhouse.operators.sequences import find_missing_ranges
from tillhouse.plans.model import MAIN_FOLDERS
from tillhouse.plans.staging import read_archived_lines
from tillhouse.registry import job
from tillhouse.schemas import RAW_TABLES
from tillhouse.session import run_concurrently
from tillhouse.sources.records import LINE, good_records
from tillhouse.sources.tables import Source, read_table

# The intended primary key of each table.
ID_COLUMNS = {
    "order_detail": "order_detail_id",
    "order_header": "order_id",
    "truck": "truck_id",
    "menu": "menu_item_id",
    "franchise": "franchise_id",
    "pos_location": "location_id",
    "customer_loyalty": "customer_id",
}

# Foreign key relationships as (child table, parent table) pairs.
FOREIGN_KEYS = (
    ("order_detail", "order_header"),
    ("order_detail", "menu"),
    ("order_header", "truck"),
    ("order_header", "pos_location"),
    ("order_header", "customer_loyalty"),
    ("truck", "franchise"),
)


@job
def repeated_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate primary keys, which cause join fan-out in the views.

    A key with one distinct row has exact duplicates, which are safe to remove. A key with several
    distinct rows is a conflict that must be resolved manually.
    """

    def audit_table(table: str) -> DataFrame:
        df = serialize_variant_columns(read_table(spark, source, table))
        return repeated_keys(df, ID_COLUMNS[table]).select(
            F.lit(table).alias("table_name"), "*"
        )

    return union_all(run_concurrently(spark, audit_table, ID_COLUMNS))


@job
def dangling_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the null and orphaned references for each foreign key in the raw tables.

    Many rows sharing a few orphaned keys suggest an incompletely loaded lookup table.
    """

    def audit_foreign_key(child: str, parent: str) -> DataFrame:
        is_orphaned = F.col("id").isNotNull() & (F.col("matches") == 0)
        return _count_key_references(spark, source, child, parent).agg(
            F.lit(child).alias("table_name"),
            F.lit(ID_COLUMNS[parent]).alias("column_name"),
            F.zeroifnull(F.sum("uses")).alias("row_count"),
            F.zeroifnull(F.sum(F.when(F.col("id").isNull(), F.col("uses")))).alias(
                "null_rows"
            ),
            F.zeroifnull(F.sum(F.when(is_orphaned, F.col("uses")))).alias(
                "dangling_rows"
            ),
            F.count_if(is_orphaned).alias("dangling_ids"),
        )

    return union_all(audit_foreign_key(child, parent) for child, parent in FOREIGN_KEYS)


@job
def hot_key_audit(spark: SparkSession, source: Source, *, count: int = 5) -> DataFrame:
    """Find the values of each foreign key that produce the most rows in a left join.

    These hot keys determine join skew and the fan-out that a duplicate lookup row causes in a view.
    Sizes are derived from per-key counts without running the full join. Null is treated as a key.
    """

    def audit_foreign_key(child: str, parent: str) -> DataFrame:
        joined_rows = F.col("uses") * F.greatest("matches", F.lit(1))
        hot_keys_df = (
            _count_key_references(spark, source, child, parent)
            .withColumn("joined_rows", joined_rows)
            .orderBy(F.desc("joined_rows"), F.asc_nulls_first("id"))
            .limit(count)
        )
        return hot_keys_df.select(
            F.lit(child).alias("table_name"),
            F.lit(ID_COLUMNS[parent]).alias("column_name"),
            F.col("id").cast("string").alias("key_value"),
            F.col("uses").alias("row_count"),
            "matches",
            "joined_rows",
        )

    return union_all(audit_foreign_key(child, parent) for child, parent in FOREIGN_KEYS)


@job
def order_id_gaps(
    spark: SparkSession, source: Source, *, origins: Sequence[str] = ("table", "stage")
) -> DataFrame:
    """Find missing ID ranges in loaded or staged order headers and order lines.

    POS terminals assign both IDs sequentially, so a gap indicates records that were lost in
    transit, arrived without an ID, or would be rejected. No other audit detects missing rows.
    """

    def read_staged(table: str) -> DataFrame:
        lines_df = read_archived_lines(spark, source, [MAIN_FOLDERS[table]])
        return good_records(
            lines_df.select(F.col("line_text").alias(LINE)), RAW_TABLES[table]
        )

    readers = {
        "table": lambda table: read_table(spark, source, table),
        "stage": read_staged,
    }
    if not origins or not readers.keys() >= set(origins):
        raise ValueError(f"choose the origins from: {', '.join(readers)}")
    return union_all(
        find_missing_ranges(readers[origin](table), ID_COLUMNS[table]).select(
            F.lit(table).alias("table_name"), F.lit(origin).alias("origin"), "*"
        )
        for table in ("order_header", "order_detail")
        for origin in origins
    )


def _count_key_references(
    spark: SparkSession, source: Source, child: str, parent: str
) -> DataFrame:
    """Count child rows (``uses``) and parent rows (``matches``) per foreign key value (``id``)."""
    join_key = F.col(ID_COLUMNS[parent])
    child_counts_df = (
        read_table(spark, source, child)
        .groupBy(join_key.alias("id"))
        .agg(F.count("*").alias("uses"))
    )
    parent_counts_df = (
        read_table(spark, source, parent)
        .groupBy(join_key.cast(child_counts_df.schema["id"].dataType).alias("id"))
        .agg(F.count("*").alias("matches"))
    )
    return child_counts_df.join(parent_counts_df, "id", "left").fillna({"matches": 0})
