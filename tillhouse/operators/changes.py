"""Change data capture (CDC) operators and diffs between table snapshots.

A change record is a full row plus ``SEQUENCE_COLUMNS``, which order the changes for a key, and a
``DELETED`` flag. The latest change for a key replaces or deletes all rows with that key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.sql_text import identifier
from tillhouse.functions.times import to_epoch_micros
from tillhouse.operators.joins import null_safe_join
from tillhouse.schemas import Field

COMMIT = "_commit"
POSITION = "_position"
SEQUENCE_COLUMNS = (COMMIT, POSITION)
DELETED = "_deleted"
CHANGE_FIELDS = (
    Field(COMMIT, "bigint"),
    Field(POSITION, "bigint"),
    Field(DELETED, "boolean"),
)


def normalize_change_feed(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert a feed of ``committed_at``, ``change_id``, ``op`` and table columns to changes."""
    return feed.select(
        *columns,
        to_epoch_micros(F.col("committed_at")).alias(COMMIT),
        F.col("change_id").alias(POSITION),
        (F.col("op") == "DELETE").alias(DELETED),
    )


def get_latest_changes(changes: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the latest change for each key, including deletes.

    Spark also applies the rank limit before the shuffle, so each task emits one row per key.
    """
    newest_first = Window.partitionBy(*key_cols).orderBy(*map(F.desc, SEQUENCE_COLUMNS))
    ranked_df = changes.withColumn("_age", F.row_number().over(newest_first))
    return ranked_df.filter(F.col("_age") == 1).drop("_age")


def drop_superseded_changes(
    changes: DataFrame, known_changes: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Drop changes whose key has a later entry in ``known_changes``, by ``SEQUENCE_COLUMNS``."""
    incoming_df = changes.alias("ours")
    known_df = known_changes.alias("theirs")
    key_conditions = [
        F.col(f"ours.{name}").eqNullSafe(F.col(f"theirs.{name}")) for name in key_cols
    ]
    incoming_seq, known_seq = (
        F.struct(*(f"{side}.{name}" for name in SEQUENCE_COLUMNS))
        for side in ("ours", "theirs")
    )
    return incoming_df.join(
        known_df, [*key_conditions, incoming_seq < known_seq], "left_anti"
    )


def get_upserted_rows(changes: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the latest row for each key unless it is a delete, regardless of storage order."""
    return (
        get_latest_changes(changes, key_cols)
        .filter(~F.col(DELETED))
        .drop(*SEQUENCE_COLUMNS, DELETED)
    )


def row_lifetimes(
    base_df: DataFrame, changes: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return every row version that was ever visible, with the commits that wrote and ended it.

    ``written_in`` is null for base rows and ``ended_in`` is null for current rows. Each key's
    window holds one row per commit, regardless of how many changes or duplicates the key has.
    """
    next_commit = F.lead(COMMIT).over(Window.partitionBy(*key_cols).orderBy(COMMIT))
    upserted_versions = (
        get_latest_changes(changes, (COMMIT, *key_cols))
        .withColumn("ended_in", next_commit)
        .filter(~F.col(DELETED))
        .select(*base_df.columns, F.col(COMMIT).alias("written_in"), "ended_in")
    )
    first_changes = changes.groupBy(*key_cols).agg(F.min(COMMIT).alias("ended_in"))
    base_versions = null_safe_join(base_df, first_changes, key_cols, "left")
    return upserted_versions.unionByName(base_versions, allowMissingColumns=True)


def fingerprint(df: DataFrame) -> Column:
    """Build an order-independent checksum aggregate over all rows, including duplicates."""
    return F.concat_ws("/", F.count("*"), F.sum(_row_hash(df))).alias("fingerprint")


def find_changed_values(
    before_df: DataFrame, after_df: DataFrame, column: str
) -> DataFrame:
    """Return the distinct values of ``column`` whose rows differ between two snapshots."""
    negated_hashes = before_df.select(column, (-_row_hash(before_df)).alias("hash"))
    hash_deltas = (
        negated_hashes.union(after_df.select(column, _row_hash(after_df)))
        .groupBy(column)
        .agg(F.sum("hash"))
    )
    return hash_deltas.filter(hash_deltas[1] != 0).select(column)


def diff_by_key(
    before_df: DataFrame, after_df: DataFrame, key: str, amount_col: str
) -> DataFrame:
    """Return one row per non-null key whose row count or content differs between two snapshots.

    Identical rows are counted rather than joined, so heavily duplicated keys stay cheap.
    """
    combined_df = before_df.withColumn("_is_after", F.lit(False)).unionByName(
        after_df.withColumn("_is_after", F.lit(True))
    )
    row_counts = (
        combined_df.filter(F.col(key).isNotNull())
        .groupBy(*before_df.columns)
        .agg(
            F.count_if(~F.col("_is_after")).alias("_before"),
            F.count_if("_is_after").alias("_after"),
        )
    )
    key_stats = row_counts.groupBy(key).agg(
        F.bool_or(F.col("_before") != F.col("_after")).alias("_differs"),
        F.sum("_before").alias("rows_before"),
        F.sum("_after").alias("rows_after"),
        F.sum(F.col(amount_col) * F.nullifzero("_before")).alias("total_before"),
        F.sum(F.col(amount_col) * F.nullifzero("_after")).alias("total_after"),
    )
    change_type = (
        F.when(F.col("rows_before") == 0, "inserted")
        .when(F.col("rows_after") == 0, "deleted")
        .otherwise("updated")
    )
    return key_stats.filter("_differs").select(
        key,
        change_type.alias("change_type"),
        "rows_before",
        "rows_after",
        "total_before",
        "total_after",
    )


def _row_hash(df: DataFrame) -> Column:
    """Build a summable row hash. ``xxhash64`` skips nulls, so null flags are hashed too."""
    columns = [F.col(identifier(name)) for name in df.columns]
    values = (
        F.to_json(c) if dtype == "variant" else c
        for c, (_, dtype) in zip(columns, df.dtypes)
    )
    return F.xxhash64(*values, *map(F.isnull, columns)).cast("decimal(19,0)")
