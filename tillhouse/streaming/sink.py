"""Streaming sink that writes each micro-batch to a warehouse table exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.scratch import materialized_briefly
from tillhouse.warehouse.folders import new_id
from tillhouse.warehouse.table import Table


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. Every commit that writes its data must include its ``progress``."""

    rows: DataFrame
    number: int
    stream: str

    @property
    def progress(self) -> dict[str, int]:
        return {self.stream: self.number}

    def is_in(self, table: Table) -> bool:
        """Return whether this batch was already committed to the table before a restart."""
        return table.history.progress.get(self.stream, -1) >= self.number


def start_table_sink(
    table: Table,
    stream: DataFrame,
    name: str,
    write_batch: Callable[[MicroBatch], None],
    *,
    stateful: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` for each batch not yet committed to ``table``.

    Spark replays the last batch on restart, and the batch ID in the table's log shows whether it
    was already committed. The checkpoint path includes the table ID and the stream's ``name``, so
    it cannot be reused for another table. Batches are processed in the table's session, where
    adaptive query execution is enabled. A ``stateful`` stream emits only updated groups.
    """
    stream_key = f"streams/{table.id}/{name}"

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        # Spark saves state during evaluation, so fully evaluate the batch once, even if skipped.
        batch_context = (
            materialized_briefly(rows, "batch") if stateful else nullcontext(rows)
        )
        with batch_context as batch_df, _share_with_session(
            table.spark, batch_df
        ) as shared_df:
            batch = MicroBatch(shared_df, batch_id, stream_key)
            if not batch.is_in(table):
                write_batch(batch)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode("update" if stateful else "append")
        .option("checkpointLocation", table.folders.files.url(stream_key))
        .trigger(**trigger)
        .start()
    )


@contextmanager
def _share_with_session(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Expose ``rows`` to ``spark`` via a global temp view, as a stream runs in its own session."""
    view_name = f"batch_{new_id()}"
    rows.createGlobalTempView(view_name)
    try:
        yield spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
