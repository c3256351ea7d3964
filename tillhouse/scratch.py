"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import FileStore, escape_glob

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions fall back to a temp folder."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared temporary folder that is deleted when the application exits."""
    store = FileStore(spark, get_checkpoint_folder(spark))
    folder = store.make_temporary_folder(f"tillhouse-{label}-")
    if cleanup := _cleanup_stack.get():
        cleanup.callback(store.discard, folder)
    return store.url(folder)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared storage and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    the actual size of the result, so that a later join broadcasts it only if it is small.
    """
    return _materialize_to_parquet(
        rows, create_scratch_folder(rows.sparkSession, label)
    )


def materialize_result(compute: Callable[[], DataFrame], label: str) -> DataFrame:
    """Materialize the result of ``compute``, then delete its intermediate scratch folders."""
    with ExitStack() as cleanup:
        token = _cleanup_stack.set(cleanup)
        try:
            result_df = compute()
        finally:
            _cleanup_stack.reset(token)
        return materialize(result_df, label)


@contextmanager
def materialized_briefly(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` and clean up on exit, so a stream does not leak a folder per batch."""
    store = FileStore(rows.sparkSession, get_checkpoint_folder(rows.sparkSession))
    folder = store.make_temporary_folder(f"tillhouse-{label}-")
    try:
        yield _materialize_to_parquet(rows, store.url(folder))
    finally:
        store.discard(folder)


def _materialize_to_parquet(rows: DataFrame, folder_url: str) -> DataFrame:
    path = f"{folder_url}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))
