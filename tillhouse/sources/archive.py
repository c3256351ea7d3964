"""Restore staged files from a line archive, which has one row per line of each file."""

import re
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import (
    EPOCH,
    MICROSECOND,
    to_epoch_micros,
    timestamp_literal,
)
from tillhouse.scratch import materialize
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.stage import Stage

# Characters that Spark percent-encodes in partition folder names.
_ESCAPED_BY_SPARK = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def summarize_archived_files(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per file with its latest ``staged_at`` timestamp and its line count."""
    return lines.groupBy("file_path").agg(
        F.max("staged_at").alias("file_time"),
        F.count("*").alias("line_count"),
        *extra_aggs,
    )


@dataclass(frozen=True)
class PartitionedStage(Stage):
    """A stage that stores each file as a folder of part files, for parallel writes and reads.

    The parts of ``a/b.csv`` are stored in ``folder=<a/>/file=b.csv,<size>,<time>``, so every line
    can be traced to its source file. Line order is not preserved, which is safe for single-line
    records.
    """

    escaped_names: bool = True

    def exists(self) -> bool:
        return any(
            name.startswith(self._folder_stem()) for name in self.files.children("")
        )

    def loadable_files(self) -> DataFrame:
        return super().loadable_files().distinct()

    def skipped_files(self) -> None:
        return None

    def _folder_stem(self) -> str:
        folder = f"/{self.prefix}/" if self.prefix else "/"
        return "folder=" + _ESCAPED_BY_SPARK.sub(
            lambda match: f"%{ord(match[0]):02X}", folder
        )

    def _folder_url(self) -> str:
        return self.files.literal_url(self._folder_stem()) + "*"

    def _prepare_for_stream(self) -> None:
        self.files.make_folder()

    def _location(self) -> Column:
        return F.substring_index(super()._location(), "/", 2)

    def _file_identity(self) -> tuple[Column, Column, Column]:
        location = self._location()
        path = F.regexp_replace(location, r"\Afolder=%252F|/file=|,\d+,-?\d+\z", "")
        size, micros = (
            F.split_part(location, F.lit(","), F.lit(n)).cast("long") for n in (-2, -1)
        )
        return path, size, micros


class StageUpload:
    """An incremental upload of archived files to a new stage at ``url``."""

    def __init__(self, lines: DataFrame, url: str):
        self.stage = PartitionedStage(lines.sparkSession, url)
        if self.stage.exists():
            raise FileExistsError(f"{url} holds a stage already")
        size = F.sum(F.octet_length("line_text") + 1).alias("size")
        self._lines = lines
        self._waiting = materialize(summarize_archived_files(lines, size), "files")

    def deliver(self, before: datetime | None = None) -> Stage:
        """Write all pending files to the stage, or only those older than ``before`` if given.

        Lines are range-partitioned evenly, so a large file is split across many tasks.
        """
        is_due = (
            F.lit(True)
            if before is None
            else F.col("file_time") < timestamp_literal(before)
        )
        name = F.substring_index("file_path", "/", -1)
        files_df = self._waiting.filter(is_due).select(
            "file_path",
            F.concat(F.lit("/"), F.regexp_replace("file_path", r"[^/]+\z", "")).alias(
                "folder"
            ),
            F.concat_ws(",", name, "size", to_epoch_micros(F.col("file_time"))).alias(
                "file"
            ),
        )
        lines = self._lines.join(files_df, "file_path")
        num_partitions = get_shuffle_partitions(self.stage.spark)
        partitioned_df = lines.repartitionByRange(
            num_partitions, "file_path", "line_no"
        )
        writer = partitioned_df.select("folder", "file", "line_text").write.partitionBy(
            "folder", "file"
        )
        writer.mode("append").text(
            self.stage.files.url(), compression="none", lineSep="\n"
        )
        self._waiting = self._waiting.filter(~is_due)
        return self.stage


def write_whole_files(lines: DataFrame, stage: Stage) -> Stage:
    """Restore each file byte for byte, with its original name and modification time.

    Use this for tools that need the exact files. Each file must be written by a single task and
    then renamed, so ``StageUpload`` is faster for loads.
    """
    store = stage.files
    temp_folder = stage.files.new_folder_name("_unnamed-")
    keyed_df = lines.withColumn("file", F.md5("file_path"))
    partitioned_df = keyed_df.repartition(get_shuffle_partitions(stage.spark), "file")
    sorted_df = partitioned_df.sortWithinPartitions("file", "line_no").select(
        "file", "line_text"
    )
    try:
        sorted_df.write.partitionBy("file").option("maxRecordsPerFile", 0).text(
            store.url(temp_folder),
            compression="none",
            lineSep=stage.file_format.line_end,
        )
        for file in (
            summarize_archived_files(lines)
            .withColumn("key", F.md5("file_path"))
            .toLocalIterator()
        ):
            target = stage.stored_name(file.file_path)
            if {"", ".", ".."} & set(target.split("/")):
                raise ValueError(f"not a path inside the stage: {file.file_path!r}")
            (part_name,) = store.children(f"{temp_folder}/file={file.key}")
            part_path = f"{temp_folder}/file={file.key}/{part_name}"
            store.set_modified(
                part_path, (file.file_time - EPOCH) // (1000 * MICROSECOND)
            )
            store.move(part_path, target)
    finally:
        store.discard(temp_folder)
    return stage
