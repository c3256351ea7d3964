"""Spark session configuration and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# These must be set before Spark starts. Jobs are also correct on a default session.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site costs milliseconds for every column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Refreshes and streams run the same plans repeatedly, so let them reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Defaults that apply only if neither the cluster nor the user has set them.
QUERY_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Output is a third smaller than with the default codec, and as fast to write.
    "spark.sql.parquet.compression.codec": "zstd",
    # Split skewed join partitions even if that requires an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when all partitions of one side are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def build_session(
    app_name: str = "tillhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the defaults above, overridden by ``settings``."""
    settings = settings or {}
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list({**STARTUP_SETTINGS, **settings}.items()))
    )
    if master:
        conf.setMaster(master)
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    current_settings = spark.conf.getAll
    for key, value in QUERY_SETTINGS.items():
        if key not in current_settings:
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. Pass it to a repartition to prevent AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the session's Parquet codec, or the ``build_session`` default if none is set."""
    key = "spark.sql.parquet.compression.codec"
    return spark.conf.get(key, QUERY_SETTINGS[key])


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call ``job`` for each item in a thread pool, so small jobs can use idle executors.

    The threads inherit the caller's job group and scheduler pool. All jobs run to completion
    before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def run_jobs_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent zero-argument callables with ``run_concurrently``."""
    return run_concurrently(spark, lambda job: job(), jobs)
