"""Test session configuration and concurrent job execution."""

import pytest

from tillhouse.session import QUERY_SETTINGS, run_concurrently


def test_explicit_settings_override_defaults(spark):
    codec_key = "spark.sql.parquet.compression.codec"
    assert spark.conf.get(codec_key) == QUERY_SETTINGS[codec_key]
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"


def test_failed_job_does_not_cancel_concurrent_jobs(spark):
    completed_counts = []

    def count_rows(size: int) -> None:
        if not size:
            raise ValueError("failure made up for the test")
        completed_counts.append(spark.range(size).count())

    with pytest.raises(ValueError, match="made up"):
        run_concurrently(spark, count_rows, range(4))
    assert sorted(completed_counts) == [1, 2, 3]


def test_concurrent_jobs_inherit_caller_scheduler_pool(spark):
    sc = spark.sparkContext
    pool_key = "spark.scheduler.pool"
    sc.setLocalProperty(pool_key, "nightly")
    try:
        assert (
            run_concurrently(spark, sc.getLocalProperty, [pool_key] * 2)
            == ["nightly"] * 2
        )
    finally:
        sc.setLocalProperty(pool_key, None)
