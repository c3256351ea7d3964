"""Helpers for restoring a source's stage from its line archive, the ``stage_lines`` table."""

import logging
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.model import MAIN_FOLDERS
from tillhouse.scratch import create_scratch_folder
from tillhouse.sources.archive import StageUpload, write_whole_files
from tillhouse.sources.stage import Stage
from tillhouse.sources.tables import Source, read_table

log = logging.getLogger(__name__)


def read_archived_lines(
    spark: SparkSession, source: Source, folders: Iterable[str] | None = None
) -> DataFrame:
    """Read the archived lines for the given stage folders, or for all folders by default."""
    lines = read_table(spark, source, "stage_lines")
    if folders is None:
        return lines
    prefixes = sorted({f"{folder}/" for folder in folders})
    return lines.filter(reduce(or_, map(F.col("file_path").startswith, prefixes)))


def prepare_stage_upload(
    spark: SparkSession,
    source: Source,
    folders: Iterable[str] | None = None,
    stage_url: str | None = None,
) -> StageUpload:
    """Prepare archived folders for upload to ``stage_url``, or to a new scratch stage."""
    return StageUpload(
        read_archived_lines(spark, source, folders),
        stage_url or create_scratch_folder(spark, "stage"),
    )


def restore_files(
    spark: SparkSession,
    source: Source,
    folders: Iterable[str] | None = None,
    stage_url: str | None = None,
) -> Stage:
    """Write archived folders as plain, unsplit files to ``stage_url`` or a new scratch stage."""
    stage = Stage(
        spark, stage_url or create_scratch_folder(spark, "stage"), escaped_names=True
    )
    return write_whole_files(read_archived_lines(spark, source, folders), stage)


def create_table_stage(spark: SparkSession, source: Source, table: str) -> Stage:
    """Create a scratch stage with one raw table's files, scoped to that table's folder."""
    folder = MAIN_FOLDERS[table]
    return prepare_stage_upload(spark, source, [folder]).deliver().under(folder)


def log_stage_listing(stage: Stage) -> None:
    """Log a stage's file count and size, to surface an empty or wrong folder before loading."""
    file_count, total_bytes = (
        stage.list_files().agg(F.count("*"), F.sum("size_bytes")).first()
    )
    log.info(
        "%s holds %d files of %d bytes",
        stage.files.url(stage.prefix),
        file_count,
        total_bytes or 0,
    )
