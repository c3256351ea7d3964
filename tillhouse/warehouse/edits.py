"""Insert, update and delete. Each statement is one commit and rewrites only the affected files.

Updates and deletes accept an optional ``step`` name as an idempotency key. It is recorded in the
same commit as the change, and completed steps are skipped, so a restarted job applies each
exactly once.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conversion import cast_to_field_sql
from tillhouse.functions.documents import serialize_variant_columns
from tillhouse.operators.conforming import conform_to_schema, create_string_dataframe
from tillhouse.schemas import Field
from tillhouse.session import run_jobs_concurrently
from tillhouse.warehouse.history import Content, Part
from tillhouse.warehouse.table import Table


class CompletedStep(NamedTuple):
    """The table version committed by a named step and the number of rows it affected."""

    version: int
    rows_affected: int


def insert(
    table: Table, df: DataFrame, progress: Mapping[str, Any] | None = None
) -> None:
    """Append ``df``, matching columns by position and keeping duplicates."""
    table.commit(
        "insert",
        table.write_rows(conform_to_schema(df, table.fields)),
        progress=progress,
    )


def insert_values(table: Table, rows: Iterable[Sequence[Any]]) -> None:
    """Append literal rows. The whole insert fails if any value is invalid for its column."""
    insert(table, create_string_dataframe(table.spark, rows, table.fields).coalesce(1))


def overwrite(
    table: Table, df: DataFrame, progress: Mapping[str, Any] | None = None
) -> None:
    """Atomically replace all rows. Readers see the previous version until the commit."""
    parts = table.write_rows(conform_to_schema(df, table.fields))
    table.commit(
        "overwrite", parts, table.history.parts(Content.ROWS), progress=progress
    )


def synchronize(
    table: Table, df: DataFrame, progress: Mapping[str, Any] | None = None
) -> None:
    """Make the table match ``df``. Append the difference if rows were only added, else overwrite."""
    target_df = serialize_variant_columns(table.read())
    source_df = serialize_variant_columns(df)
    if target_df.exceptAll(source_df).isEmpty():
        insert(table, source_df.exceptAll(target_df), progress)
    else:
        overwrite(table, df, progress)


def update(
    table: Table,
    assignments: Mapping[str, Column],
    condition: Column | None = None,
    step: str | None = None,
) -> int:
    """Update rows matching ``condition`` (all rows by default) and return the number matched."""
    if completed_step := get_completed_step(table, step):
        return completed_step.rows_affected
    fields = {field.name.lower(): field for field in table.fields}
    field_assignments = {
        fields[name.lower()]: value for name, value in assignments.items()
    }
    predicate = F.lit(True) if condition is None else condition
    matches_per_file = table.files_with(lambda df: df.filter(predicate))
    updated_df = _apply_assignments(
        table.read_parts(matches_per_file), field_assignments, predicate
    )
    added = table.write_rows(updated_df) if matches_per_file else []
    return _commit(
        table, "update", added, matches_per_file, sum(matches_per_file.values()), step
    )


def delete(table: Table, condition: Column, step: str | None = None) -> int:
    """Delete rows where ``condition`` is true (not null) and return the number deleted.

    Files in which every row matches are dropped without being read in full.
    """
    if completed_step := get_completed_step(table, step):
        return completed_step.rows_affected
    matches_per_file = table.files_with(lambda df: df.filter(condition))
    rows_per_file = table.count_per_file(list(matches_per_file))
    files_to_rewrite = [
        file for file, count in matches_per_file.items() if count < rows_per_file[file]
    ]
    retained_df = table.read_parts(files_to_rewrite).filter(~condition.eqNullSafe(True))
    added = table.write_rows(retained_df) if files_to_rewrite else []
    return _commit(
        table, "delete", added, matches_per_file, sum(matches_per_file.values()), step
    )


def retain(
    table: Table, filter_fn: Callable[[DataFrame], DataFrame], step: str | None = None
) -> int:
    """Keep only the rows selected by ``filter_fn`` and return the number deleted.

    Use this for deletes that require a join or aggregation. It rewrites the whole table.
    """
    if completed_step := get_completed_step(table, step):
        return completed_step.rows_affected
    removed = table.history.parts(Content.ROWS)
    df = table.read()
    added = table.write_rows(filter_fn(df).select(*df.columns))
    count_before, count_after = run_jobs_concurrently(
        table.spark, df.count, table.read_parts(added).count
    )
    if count_before == count_after:
        table.folders.discard(added)
        added, removed = [], []
    return _commit(table, "delete", added, removed, count_before - count_after, step)


def get_completed_step(table: Table, step: str | None) -> CompletedStep | None:
    """Return a named step's recorded result, or None if it has not been committed to this table."""
    recorded = table.history.progress.get(f"step:{step}") if step else None
    return CompletedStep(*recorded) if recorded else None


def _apply_assignments(
    df: DataFrame, assignments: Mapping[Field, Column], predicate: Column
) -> DataFrame:
    """Evaluate all assignments against the original row, validating only the new values."""
    temp_columns = {
        field: f"_new{position}" for position, field in enumerate(assignments)
    }
    staged_df = df.withColumns(
        {
            temp_columns[field]: F.when(predicate, assignments[field])
            for field in temp_columns
        }
    )
    types = dict(staged_df.dtypes)

    def build_updated_column(field: Field) -> Column:
        cast_value = F.expr(
            cast_to_field_sql(temp_columns[field], types[temp_columns[field]], field)
        )
        return F.when(predicate, cast_value).otherwise(F.col(field.name))

    return staged_df.withColumns(
        {field.name: build_updated_column(field) for field in temp_columns}
    ).drop(*temp_columns.values())


def _commit(
    table: Table,
    operation: str,
    added: Iterable[Part],
    removed: Iterable[Part],
    rows_affected: int,
    step: str | None,
) -> int:
    progress = (
        {f"step:{step}": CompletedStep(table.version + 1, rows_affected)}
        if step
        else None
    )
    table.commit(operation, added, removed, progress=progress)
    return rows_affected
