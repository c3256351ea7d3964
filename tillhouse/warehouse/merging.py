"""Copy-on-write upserts and deletes that rewrite the files containing a changed key."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import datetime
from itertools import batched
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.errors import LateCommitError
from tillhouse.functions.times import EPOCH, MICROSECOND, timestamp_literal
from tillhouse.operators.changes import (
    CHANGE_FIELDS,
    diff_by_key,
    find_changed_values,
    normalize_change_feed,
    get_latest_changes,
    row_lifetimes,
    get_upserted_rows,
)
from tillhouse.operators.conforming import conform_to_schema, refusing_misfits
from tillhouse.operators.joins import (
    matching_rows,
    null_safe_join,
    exclude_matching_rows,
    split_by_bloom_filter,
)
from tillhouse.schemas import names
from tillhouse.scratch import materialize
from tillhouse.warehouse.folders import DEFAULT_PARTITION
from tillhouse.warehouse.history import Content, Part
from tillhouse.warehouse.table import Table

COMMITS_PER_PASS = 16

_LAST_COMMIT = "last_commit"
_COMMIT_IDENTITY = ["committed_at", "change_count", "change_checksum"]
_OPEN_END_COMMIT = "x"


def apply_feed(
    table: Table, feed_df: DataFrame, after_commit: Callable[[], object] | None = None
) -> int:
    """Apply a change feed, one version per distinct ``committed_at``. Return the new version count.

    The feed has ``change_id``, ``statement_id``, ``committed_at``, ``op`` and the table's columns.
    The log records each commit's timestamp, statements, change count and checksum, so a rerun
    applies only the missing commits. If one of those is not newer than all applied commits, because
    it arrived late or gained changes, ``LateCommitError`` is raised before the table is modified.
    """
    if not table.definition.key:
        raise ValueError("a change feed needs a table that was created with a key")
    start_version = table.version
    for commits in batched(_iter_unapplied_commits(table, feed_df), COMMITS_PER_PASS):
        bounds = (
            timestamp_literal(commit.committed_at)
            for commit in (commits[0], commits[-1])
        )
        parts = _write_by_commit_range(
            table, feed_df.filter(F.col("committed_at").between(*bounds))
        )
        for commit in commits:
            commit_micros = str((commit.committed_at - EPOCH) // MICROSECOND)
            table.commit(
                "merge",
                [
                    part
                    for part, (written_in, _) in parts.items()
                    if written_in == commit_micros
                ],
                [
                    part
                    for part, (_, ended_in) in parts.items()
                    if ended_in == commit_micros
                ],
                progress={_LAST_COMMIT: commit.committed_at},
                **commit.asDict(),
            )
            if after_commit:
                after_commit()
    return table.version - start_version


def get_last_commit_time(table: Table) -> datetime | None:
    """Return the latest ``committed_at`` applied to the table, or None if there is none."""
    timestamp = table.history.progress.get(_LAST_COMMIT)
    return timestamp and datetime.fromisoformat(timestamp)


def replace_keys(
    table: Table,
    keys_df: DataFrame,
    rows: DataFrame,
    progress: Mapping[str, Any] | None = None,
    operation: str = "replace",
) -> None:
    """Atomically delete the rows that match ``keys_df`` on its columns and insert ``rows``.

    ``keys_df`` is evaluated several times, so materialize it first if it is expensive to compute.
    """
    touched_files = _find_files_with_keys(table, keys_df)
    rows = conform_to_schema(rows, table.fields)
    if touched_files:
        rows = rows.union(
            exclude_matching_rows(table.read_parts(touched_files), keys_df)
        )
    table.commit(operation, table.write_rows(rows), touched_files, progress=progress)


def undo(table: Table, feed_df: DataFrame, statement_id: str) -> DataFrame:
    """Revert a statement from an applied feed in one commit. Return an ``outcome`` for each key.

    A key last changed by the statement is 'restored': its rows revert to the version before the
    statement, with subsequent changes from other statements reapplied.
    """
    key = list(table.definition.key)
    is_target = F.col("statement_id") == statement_id
    before_df = table.read(table.version_before(statement_id))
    started_at = feed_df.filter(is_target).agg(F.min("committed_at")).scalar()
    recent_feed_df = matching_rows(
        feed_df.filter(F.col("committed_at") >= started_at),
        feed_df.filter(is_target).select(key),
    )
    changes_df = materialize(
        normalize_change_feed(recent_feed_df, [*before_df.columns, "statement_id"]),
        "changes",
    )
    outcome = F.when(is_target, "restored").otherwise("superseded").alias("outcome")
    outcomes_df = materialize(
        get_latest_changes(changes_df, key).select(*key, outcome), "outcomes"
    )

    restored_keys_df = outcomes_df.filter(F.col("outcome") == "restored").select(key)
    replay_df = matching_rows(changes_df.filter(~is_target), restored_keys_df).drop(
        "statement_id"
    )
    reverted_df = null_safe_join(
        matching_rows(before_df, restored_keys_df),
        replay_df.select(key),
        key,
        "left_anti",
    )
    replace_keys(
        table,
        restored_keys_df,
        reverted_df.union(get_upserted_rows(replay_df, key)),
        operation="undo",
    )
    return outcomes_df


def differing_rows(
    table: Table, from_version: int, to_version: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of each version, excluding files common to both."""
    before, after = (
        set(table.history.parts(Content.ROWS, version=v))
        for v in (from_version, to_version)
    )
    before, after = map(table.folders.files_of, (before - after, after - before))
    return table.read_parts(sorted(before - after)), table.read_parts(
        sorted(after - before)
    )


def changed_values(
    table: Table, from_version: int, to_version: int, column: str
) -> DataFrame:
    """Return a column's values from the rows added or removed between two versions."""
    return find_changed_values(*differing_rows(table, from_version, to_version), column)


def diff_versions(
    table: Table, from_version: int, to_version: int, key: str, amount: str
) -> DataFrame:
    """Run ``diff_by_key`` on two versions. Only rows with changed keys are shuffled in full."""
    keys_df = materialize(changed_values(table, from_version, to_version, key), "keys")
    snapshots = (
        matching_rows(table.read(v), keys_df) for v in (from_version, to_version)
    )
    return diff_by_key(*snapshots, key, amount)


def _iter_unapplied_commits(table: Table, feed_df: DataFrame) -> Iterator[Row]:
    commits_df = feed_df.groupBy("committed_at").agg(
        F.count("*").alias("change_count"),
        F.bit_xor(F.xxhash64("change_id")).alias("change_checksum"),
        F.sort_array(F.collect_set("statement_id")).alias("statement_ids"),
    )
    unapplied_df = commits_df.join(table.inherited_log(), _COMMIT_IDENTITY, "left_anti")
    last_commit_time = get_last_commit_time(table)
    for commit in unapplied_df.orderBy("committed_at").toLocalIterator():
        if last_commit_time and commit.committed_at <= last_commit_time:
            raise LateCommitError(
                f"the feed has other changes at {commit.committed_at} than the table, which is at "
                f"{last_commit_time} already; replace the table by its clone from before then, and run again"
            )
        yield commit


def _find_files_with_keys(table: Table, keys_df: DataFrame) -> dict[Part, int]:
    """Return exactly the files containing a key in ``keys_df``, prefiltering with a Bloom filter."""
    return table.files_with(
        lambda df: matching_rows(split_by_bloom_filter(df, keys_df)[0], keys_df)
    )


def _write_by_commit_range(
    table: Table, feed_df: DataFrame
) -> dict[Part, Sequence[str]]:
    """Rewrite the touched files once for a batch of commits. Return each part's commit range.

    Rows are partitioned by the commits that add and remove them. Each commit then only adds and
    removes whole parts, which contain exactly the rows it changes. Rows that the Bloom filter of
    changed keys rules out are copied without a shuffle.
    """
    definition = table.definition
    fields = (*table.fields, *CHANGE_FIELDS)
    changes_df = conform_to_schema(
        normalize_change_feed(feed_df, names(table.fields)), fields
    )
    keys_df = changes_df.select(*definition.key)
    with refusing_misfits():
        touched_files = _find_files_with_keys(table, keys_df)
        candidates_df, unmatched_df = split_by_bloom_filter(
            table.read_parts(touched_files), keys_df
        )
        lifetimes_df = row_lifetimes(candidates_df, changes_df, definition.key)
        lifetimes_df = lifetimes_df.unionByName(unmatched_df, allowMissingColumns=True)
        is_unchanged = F.col("written_in").isNull() & F.col("ended_in").isNull()
        base_partition = F.expr(definition.slice_by or f"'{DEFAULT_PARTITION}'").cast(
            "string"
        )
        commit_bounds = (
            F.coalesce(F.col(c).cast("string"), F.lit(_OPEN_END_COMMIT))
            for c in lifetimes_df.columns[-2:]
        )
        partition_expr = F.concat_ws(
            "_",
            F.when(is_unchanged, base_partition).otherwise(DEFAULT_PARTITION),
            *commit_bounds,
        )
        written_parts = table.folders.write(
            table.id, lifetimes_df, Content.ROWS, partition_expr
        )
    commit_ranges = {part: part.slice.split("_")[1:] for part in written_parts}
    carryover_parts = [
        part
        for part, (written_in, _) in commit_ranges.items()
        if written_in == _OPEN_END_COMMIT
    ]
    table.record("regroup", carryover_parts, touched_files)
    return commit_ranges
