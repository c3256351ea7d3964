"""Read and write the warehouse's Parquet files. Each Spark job writes to its own folder."""

from collections.abc import Iterable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.functions.sql_text import identifier
from tillhouse.schemas import Field, fields_to_ddl
from tillhouse.session import get_parquet_codec
from tillhouse.sources.files import FileStore
from tillhouse.warehouse.history import Content, Part

PARTITION_COLUMN = "slice"
DEFAULT_PARTITION = "all"

# SQL expressions for a scanned file's path and folder, in the format used by the transaction log.
FILE_PATH_SQL = "substring_index(_metadata.file_path, '/', -5)"
FOLDER_PATH_SQL = f"substring_index({FILE_PATH_SQL}, '/', 4)"

# A folder is complete once a transaction log references it, so no _SUCCESS marker is needed.
WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def new_id() -> str:
    return uuid4().hex[:16]


def partition_by_month(column: str) -> str:
    """Return a yyyyMM partition expression for ``slice_by``. Null dates map to 0."""
    return (
        f"coalesce(year({identifier(column)}) * 100 + month({identifier(column)}), 0)"
    )


def partition_by_day(column: str) -> str:
    """Return a yyyyMMdd partition expression for ``slice_by``. Null dates map to 0."""
    return (
        f"{partition_by_month(column)} * 100 + coalesce(day({identifier(column)}), 0)"
    )


class DataFolders:
    def __init__(self, spark: SparkSession, files: FileStore):
        self.spark = spark
        self.files = files

    def write(
        self,
        table_id: str,
        df: DataFrame,
        content: Content,
        partition_expr: Column | None = None,
    ) -> list[Part]:
        """Write ``df`` to new, uncommitted folders, one per value of ``partition_expr``."""
        folder = self.files.new_folder_name(f"data/{table_id}/{content}-")
        options = {**WRITE_OPTIONS, "compression": get_parquet_codec(self.spark)}
        if partition_expr is None:
            df.write.options(**options).parquet(
                self.files.url(f"{folder}/{PARTITION_COLUMN}={DEFAULT_PARTITION}")
            )
        else:
            writer = df.withColumn(PARTITION_COLUMN, partition_expr).write.options(
                **options
            )
            writer.partitionBy(PARTITION_COLUMN).parquet(self.files.url(folder))
        return [
            Part(content, f"{folder}/{name}") for name in self.files.children(folder)
        ]

    def read(self, parts: Iterable[Part], fields: Sequence[Field]) -> DataFrame:
        urls = [self.files.literal_url(part.path) for part in parts]
        return self.spark.read.schema(fields_to_ddl(fields)).parquet(*urls)

    def files_of(self, parts: Iterable[Part]) -> set[Part]:
        """Expand any folders in ``parts`` into their individual files."""
        file_parts = set()
        for part in parts:
            if part == part.folder:
                names = self.files.children(part.path)
                file_parts.update(
                    part._replace(path=f"{part.path}/{name}") for name in names
                )
            else:
                file_parts.add(part)
        return file_parts

    def discard(self, parts: Iterable[Part]) -> list[Part]:
        """Delete any of ``parts`` written by the current run and return those deleted.

        Parts written by earlier runs are kept; see ``storage.list_unreferenced_files``.
        """
        return [
            p for p in parts if self.files.is_own(p.path) and self.files.discard(p.path)
        ]
