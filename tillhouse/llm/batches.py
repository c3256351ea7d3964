"""Run vectorised Python functions on executors in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tillhouse.llm.arrays import is_run_start

Columns = Mapping[str, np.ndarray | pa.Array]

BATCH_BYTES = 2 * 2**20
BATCH_ROWS = 4096


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with columns operators add."""
    return docs.select(F.col("doc_id").cast("long"), as_text("text").alias("text"))


def as_text(column: Column | str) -> Column:
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("string"), F.lit(""))


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, batch_bytes: int = BATCH_BYTES
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that takes a text column and any additional columns."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[row_slice] for column in columns)).cast(arrow_type)
            for row_slice in _iter_bounded_slices(columns[0], batch_bytes)
        )
        return pa.concat_arrays([pa.array([], arrow_type), *results])

    udf = F.arrow_udf(apply, spark_type)
    return lambda text, *extra_columns: udf(as_text(text), *extra_columns)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Flat-map ``func`` over size-bounded batches of a DataFrame with a ``text`` column."""
    build_batch = _make_batch_builder(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _iter_bounded_slices(batch["text"], batch_bytes):
                yield from map(build_batch, func(batch[row_slice]))

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[pa.RecordBatch], Mapping[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the sorted rows of each group. The caller must limit the group size.

    Unlike ``applyInArrow``, this transfers many small groups to and from Python in one batch.
    """
    build_batch = _make_batch_builder(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in _iter_complete_groups(batches, group_keys):
            if results := [func(group) for group in groups]:
                yield build_batch(
                    {
                        name: np.concatenate([result[name] for result in results])
                        for name in results[0]
                    }
                )

    return (
        df.repartition(*group_keys)
        .sortWithinPartitions(*group_keys, *order_by)
        .mapInArrow(apply, schema)
    )


def _iter_bounded_slices(texts: pa.Array, batch_bytes: int) -> Iterator[slice]:
    """Yield row slices with at most ``batch_bytes`` of text. An oversized row gets its own slice."""
    cumulative_bytes = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        limit = batch_bytes + (cumulative_bytes[start - 1] if start else 0)
        end = int(
            np.clip(
                np.searchsorted(cumulative_bytes, limit, "right"),
                start + 1,
                start + BATCH_ROWS,
            )
        )
        yield slice(start, end)
        start = end


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch], group_keys: Sequence[str]
) -> Iterator[list[pa.RecordBatch]]:
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        is_group_start = np.logical_or.reduce(
            [is_run_start(rows[key].to_numpy()) for key in group_keys]
        )
        groups = [
            rows[start:end]
            for start, end in pairwise([*np.flatnonzero(is_group_start), len(rows)])
        ]
        yield groups[:-1]
        pending = groups[-1:]
    yield pending


def _make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that builds batches with ``schema``, filling missing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(columns: Columns) -> pa.RecordBatch:
        nulls = pa.nulls(len(next(iter(columns.values()))))
        all_columns = {name: columns.get(name, nulls) for name in arrow_schema.names}
        return pa.record_batch(all_columns).cast(arrow_schema)

    return build_batch
