"""Load staged CSV files into a table, each file exactly once.

A load parses its files in one pass without a shuffle, writing both valid rows and rejected
records. Per-file log counts are then computed from that output. Rows, rejects and log entries
are committed atomically, so an interrupted load leaves the table unchanged.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum
from itertools import batched
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import ConcurrentModificationError, LoadAbortedError
from tillhouse.functions.times import from_epoch_micros, timestamp_literal
from tillhouse.schemas import FILE_PATH, LOAD_RUN, Field, names
from tillhouse.sources.records import BAD_COLUMN, LINE, MALFORMED, REASON, parse_records
from tillhouse.sources.stage import (
    ENCODED_PATH,
    FILE_MICROS,
    FILE_SIZE,
    LISTING_COLUMNS,
    Stage,
)
from tillhouse.warehouse.folders import DEFAULT_PARTITION
from tillhouse.warehouse.history import Content, Part
from tillhouse.warehouse.table import Table

LOADED = "Loaded"
PARTIALLY_LOADED = "Partially loaded"
LOAD_FAILED = "Load failed"
SKIPPED = "Skipped"

FILES_PER_SCAN = 20_000
REJECTED_FILE = "_rejected_file"
FILE_IDENTITY = ["file_name", "size_bytes", "last_modified"]

FILE_FIELDS = (
    Field(ENCODED_PATH),
    Field(FILE_SIZE, "bigint"),
    Field(FILE_MICROS, "bigint"),
)
REJECT_FIELDS = (Field(REJECTED_FILE), Field(REASON), Field(BAD_COLUMN), Field(LINE))
LOG_FIELDS = (
    Field("file_name"),
    Field("size_bytes", "bigint"),
    Field("last_modified", "timestamp_ntz"),
    Field("load_run", "int"),
    Field("rows_parsed", "bigint"),
    Field("rows_loaded", "bigint"),
    Field("error_count", "bigint"),
    Field("status"),
    Field("last_load_time", "timestamp_ntz"),
    Field("settled", "boolean"),
    Field("stream"),
)


class OnError(StrEnum):
    """How to handle invalid records: abort the whole load, or reject them and continue."""

    ABORT = "abort"
    CONTINUE = "continue"


@dataclass(frozen=True)
class UncommittedLoad:
    """Rows and rejects that have been written to storage but are not yet visible to readers."""

    table: Table
    stage: Stage
    run: int
    parts: list[Part]

    def finish(
        self,
        on_error: OnError = OnError.ABORT,
        progress: Mapping[str, Any] | None = None,
        stream: str | None = None,
    ) -> None:
        """Log the files and commit. An aborted load commits its rejects and log, then raises."""
        if self.run != _get_next_load_run(self.table):
            raise ConcurrentModificationError(
                "another load of the table has finished since this one began"
            )
        reject_parts = [part for part in self.parts if part.content is Content.REJECTS]
        aborted = OnError(on_error) is OnError.ABORT and bool(reject_parts)
        log_parts = self._log_files(aborted, stream)
        aborted_reject_parts = [
            part._replace(content=Content.REFUSALS) for part in reject_parts
        ]
        progress = {LOAD_RUN.name: self.run, **(progress or {})}
        self.table.commit(
            "load",
            [*(aborted_reject_parts if aborted else self.parts), *log_parts],
            progress=progress,
        )
        if aborted:
            self.table.folders.discard(
                part for part in self.parts if part not in reject_parts
            )
            raise LoadAbortedError(
                f"bad records under {self.stage.files.url(self.stage.prefix)}"
            )

    def counts_per_file(self) -> DataFrame:
        return (
            self.table.folders.read(self.parts, (*FILE_FIELDS, Field(REASON)))
            .groupBy(ENCODED_PATH, FILE_SIZE, FILE_MICROS)
            .agg(
                F.count("*").alias("rows_parsed"), F.count(REASON).alias("error_count")
            )
            .select(
                self.stage.decode_path(F.col(ENCODED_PATH)).alias("file_name"),
                F.col(FILE_SIZE).alias("size_bytes"),
                from_epoch_micros(F.col(FILE_MICROS)).alias("last_modified"),
                "rows_parsed",
                "error_count",
            )
        )

    def _log_files(self, aborted: bool, stream: str | None) -> list[Part]:
        """Write a log entry for each file read and each skipped file not already logged."""
        skipped_df = self.stage.skipped_files()
        if not self.parts and skipped_df is None:
            return []
        rows_loaded = (
            F.lit(0) if aborted else F.col("rows_parsed") - F.col("error_count")
        )
        files_df = self.counts_per_file().withColumn("rows_loaded", rows_loaded)
        files_df = files_df.withColumns(
            {"status": _build_status_column(), "settled": F.lit(not aborted)}
        )
        if skipped_df is not None:
            unlogged_df = skipped_df.toDF(*FILE_IDENTITY).join(
                read_load_log(self.table), FILE_IDENTITY, "anti"
            )
            unlogged_df = unlogged_df.withColumns(
                {"status": F.lit(SKIPPED), "settled": F.lit(False)}
            )
            files_df = files_df.unionByName(unlogged_df, allowMissingColumns=True)
        entries_df = _with_next_run_metadata(self.table, files_df).withColumn(
            "stream", F.lit(stream)
        )
        return _write_log(self.table, entries_df)


def copy_into(
    table: Table,
    stage: Stage,
    on_error: OnError = OnError.ABORT,
    force: bool = False,
    rules: Sequence[Field] | None = None,
) -> None:
    """Append staged files that have not been loaded yet, or all staged files with ``force``.

    Records are validated against the table schema, or the stricter fields in ``rules`` if given.
    """
    begin_load(table, stage, force, rules).finish(on_error)


def begin_load(
    table: Table,
    stage: Stage,
    force: bool = False,
    rules: Sequence[Field] | None = None,
) -> UncommittedLoad:
    """Parse and write the next load. Previously loaded files are only opened with ``force``."""
    run = _get_next_load_run(table)
    parts = [
        part
        for lines_df in _iter_line_batches(table, stage, force)
        for part in begin_load_from_lines(
            table, stage, stage.whole_records(lines_df), rules
        ).parts
    ]
    return UncommittedLoad(table, stage, run, parts)


def begin_load_from_lines(
    table: Table, stage: Stage, lines: DataFrame, rules: Sequence[Field] | None = None
) -> UncommittedLoad:
    """Parse and write complete records that the caller has read from the stage."""
    definition = table.definition
    run = _get_next_load_run(table)
    file_path = stage.decode_path(F.col(ENCODED_PATH))
    load_metadata = {FILE_PATH.name: file_path, LOAD_RUN.name: F.lit(run)}
    rules = rules or [field for field in definition.fields if not field.set_by_load]
    # A column validated as a variant can still be stored as a JSON string.
    json_string_columns = {f.name for f in rules if f.type == "variant"} & {
        field.name for field in definition.fields if field.type == "string"
    }
    is_rejected = F.col(REASON).isNotNull()
    records_df = parse_records(lines, rules, stage.file_format).withColumns(
        {
            **{
                f.name: load_metadata[f.name]
                for f in definition.fields
                if f.set_by_load
            },
            **{name: F.to_json(name) for name in json_string_columns},
            LINE: F.when(is_rejected, F.col(LINE)),
            REJECTED_FILE: F.when(is_rejected, file_path),
        }
    )
    row_partition = F.expr(definition.slice_by or f"'{DEFAULT_PARTITION}'").cast(
        "string"
    )
    partition_expr = F.when(is_rejected, Content.REJECTS.value).otherwise(row_partition)
    parts = [
        (
            part._replace(content=Content.REJECTS)
            if part.slice == Content.REJECTS
            else part
        )
        for part in table.folders.write(
            table.id, records_df, Content.ROWS, partition_expr
        )
    ]
    return UncommittedLoad(table, stage, run, parts)


def replay_rejects(table: Table, stage: Stage) -> None:
    """Reparse malformed records from earlier loads using the file format of ``stage``.

    This recovers files written with a different delimiter, without reading the stage or modifying
    loaded rows. Valid records are loaded and removed from the rejects in the same commit, and their
    file's log entry is replaced with cumulative totals. Entries for other files are unchanged.
    """
    old_reject_parts = table.history.parts(Content.REJECTS)
    old_log_parts = table.history.parts(Content.LOAD_LOG)
    rejects_df = table.folders.read(old_reject_parts, (*FILE_FIELDS, *REJECT_FIELDS))
    is_malformed = F.col(REASON) == MALFORMED
    load = begin_load_from_lines(
        table, stage, rejects_df.filter(is_malformed).select(LINE, *names(FILE_FIELDS))
    )
    retained_reject_parts = table.folders.write(
        table.id, rejects_df.filter(~is_malformed), Content.REJECTS
    )

    recovered_counts_df = load.counts_per_file().selectExpr(
        *FILE_IDENTITY,
        "true AS settled",
        "nullif(rows_parsed - error_count, 0) AS rescued",
    )
    entries_df = read_load_log(table).join(
        recovered_counts_df, [*FILE_IDENTITY, "settled"], "left"
    )
    totals_df = (
        entries_df.filter("rescued IS NOT NULL")
        .groupBy(*FILE_IDENTITY, "settled", "rescued")
        .agg(
            F.sum("rows_parsed").alias("rows_parsed"),
            (F.sum("rows_loaded") + F.col("rescued")).alias("rows_loaded"),
            (F.sum("error_count") - F.col("rescued")).alias("error_count"),
        )
    )
    updated_df = _with_next_run_metadata(
        table, totals_df.withColumn("status", _build_status_column())
    )
    log_df = entries_df.filter("rescued IS NULL").unionByName(
        updated_df, allowMissingColumns=True
    )
    added_parts = [*load.parts, *retained_reject_parts, *_write_log(table, log_df)]
    table.commit(
        "load",
        added_parts,
        [*old_reject_parts, *old_log_parts],
        progress={LOAD_RUN.name: _get_next_load_run(table)},
    )


def import_load_history(table: Table, attempts: DataFrame) -> None:
    """Initialize a table's load log from another loader's attempts, unless a log already exists.

    ``attempts`` has ``file_name``, ``last_load_time``, ``status`` and ``error_count``. With no size
    or modification time recorded, a successfully loaded file is skipped unless modified since.
    """
    if not table.history.parts(Content.LOAD_LOG):
        is_loaded = F.col("status").isin(LOADED, PARTIALLY_LOADED)
        table.record(
            "adopt", _write_log(table, attempts.withColumn("settled", is_loaded))
        )


def compact_load_log(table: Table) -> bool:
    """Compact the load log, which every load reads. Return whether it had multiple parts."""
    log_parts = table.history.parts(Content.LOAD_LOG)
    if len(log_parts) > 1:
        table.record(
            "compact",
            _write_log(table, read_load_log(table).hint("rebalance")),
            log_parts,
        )
    return len(log_parts) > 1


def get_pending_files(table: Table, stage: Stage) -> DataFrame:
    """Return staged files that are new, changed in size or mtime, or whose load was aborted."""
    return _filter_pending_files(stage.loadable_files(), read_load_log(table)).select(
        *LISTING_COLUMNS
    )


def filter_pending_lines(
    table: Table, stage: Stage, lines: DataFrame, stream: str
) -> DataFrame:
    """Filter out lines from files already processed by a batch load or another stream."""
    identity_columns = {
        "file_path": stage.decode_path(F.col(ENCODED_PATH)),
        "size_bytes": F.col(FILE_SIZE),
        "last_modified": from_epoch_micros(F.col(FILE_MICROS)),
    }
    other_loads_df = read_load_log(table).filter(~F.col("stream").eqNullSafe(stream))
    return _filter_pending_files(
        lines.withColumns(identity_columns), other_loads_df
    ).select(*lines.columns)


def read_load_log(table: Table) -> DataFrame:
    """Return one row per file and load. Unchanged files marked ``settled`` are not reloaded."""
    return table.folders.read(table.history.parts(Content.LOAD_LOG), LOG_FIELDS)


def read_rejected_records(table: Table) -> DataFrame:
    """Return all rejected records with their source file and rejection reason."""
    parts = table.history.parts(Content.REJECTS, Content.REFUSALS)
    rejects_df = table.folders.read(parts, REJECT_FIELDS)
    return rejects_df.toDF("file_name", "reason", "column_name", "line_text")


def get_last_load_run(table: Table) -> int:
    """Return the table's latest ``load_run``, or 0 if no load has run."""
    return table.history.progress.get(LOAD_RUN.name, 0)


def _get_next_load_run(table: Table) -> int:
    return get_last_load_run(table) + 1


def _with_next_run_metadata(table: Table, files: DataFrame) -> DataFrame:
    run = F.lit(_get_next_load_run(table))
    now = timestamp_literal(table.clock())
    return files.withColumns({"load_run": run, "last_load_time": now})


def _build_status_column() -> Column:
    is_failed = F.col("rows_loaded") == 0
    has_errors = F.col("error_count") > 0
    return (
        F.when(is_failed, LOAD_FAILED)
        .when(has_errors, PARTIALLY_LOADED)
        .otherwise(LOADED)
    )


def _write_log(table: Table, entries: DataFrame) -> list[Part]:
    """Write load log entries, filling missing columns with nulls."""
    log_df = table.folders.read([], LOG_FIELDS).unionByName(
        entries, allowMissingColumns=True
    )
    return table.folders.write(
        table.id, log_df.select(*names(LOG_FIELDS)), Content.LOAD_LOG
    )


def _filter_pending_files(files: DataFrame, log: DataFrame) -> DataFrame:
    processed_df = log.filter("settled").select(
        "file_name", F.struct("*").alias("seen")
    )
    unchanged_condition = """if(
        seen.size_bytes IS NULL,
        last_modified <= seen.last_load_time,
        size_bytes = seen.size_bytes AND last_modified = seen.last_modified
    )"""
    return files.join(
        processed_df,
        F.expr(f"file_path = file_name AND {unchanged_condition}"),
        "left_anti",
    )


def _iter_line_batches(table: Table, stage: Stage, force: bool) -> Iterator[DataFrame]:
    if not stage.exists():
        return
    if force or not table.history.parts(Content.LOAD_LOG):
        yield stage.read_lines()
        return
    # A scan needs explicit file paths, so fetch them to the driver and scan in bounded batches.
    pending_df = _filter_pending_files(
        stage.loadable_files(), read_load_log(table)
    ).select("location")
    for files in batched(
        pending_df.hint("rebalance").toLocalIterator(), FILES_PER_SCAN
    ):
        yield stage.read_lines([file.location for file in files])
