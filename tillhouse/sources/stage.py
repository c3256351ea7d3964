"""List and read stages: folders of files to be loaded, together with their file format."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import from_epoch_micros
from tillhouse.schemas import FILE_PATH, Field, fields_to_ddl, names
from tillhouse.sources.files import FileStore
from tillhouse.sources.line_breaks import join_quoted_lines
from tillhouse.sources.records import LINE, STANDARD_CSV, CsvFormat, good_records
from tillhouse.sources.tables import (
    UNLIMITED_FILE_AGE,
    MAX_BATCH_BYTES,
    create_literal_df,
)

ENCODED_PATH = "_encoded_path"
FILE_SIZE = "_file_size"
FILE_MICROS = "_file_micros"
BLOCK = "_block"
LISTING_COLUMNS = ("file_path", "size_bytes", "last_modified")
LISTING_SCHEMA = "file_path string, size_bytes bigint, last_modified timestamp_ntz"

# Path characters that prevent Spark from reading a file as plain text: a colon, the leading
# character of a hidden name, or the dot before a compression or partial-upload suffix.
NEEDS_ESCAPING = re.compile(
    r"[%:]|(?<![^/])[_.]|\.(?=(?:gz|gzip|bz2|deflate|lz4|snappy|zstd?|_COPYING_)(?:/|$))",
    re.IGNORECASE,
)

# File and folder names that Spark ignores as markers or incomplete uploads.
HIDDEN_NAME = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)


@dataclass(frozen=True)
class Stage:
    """The files at any depth under ``url``, optionally restricted to the subfolder ``prefix``.

    File paths are relative to ``url``, and compression is detected by file extension. Spark does
    not read files whose names start with ``_`` or ``.``; see ``skipped_files``. With
    ``escaped_names`` such characters are percent-encoded on disk, so that a file can have any name.
    """

    spark: SparkSession
    url: str
    file_format: CsvFormat = STANDARD_CSV
    prefix: str = ""
    escaped_names: bool = False

    @cached_property
    def files(self) -> FileStore:
        return FileStore(self.spark, self.url)

    def under(self, folder: str) -> Stage:
        """Return a copy of this stage scoped to a subfolder."""
        return replace(self, prefix=f"{self.prefix}/{folder.strip('/')}".strip("/"))

    def exists(self) -> bool:
        return self.files.exists(self.stored_name(self.prefix))

    def list_files(self) -> DataFrame:
        """List each file's path, size and UTC modification time, and whether loads skip it."""
        listing = self.loadable_files().select(
            *LISTING_COLUMNS, F.lit(False).alias("skipped")
        )
        skipped = self.skipped_files()
        return (
            listing
            if skipped is None
            else listing.union(skipped.withColumn("_", F.lit(True)))
        )

    def loadable_files(self) -> DataFrame:
        """List the files that a load reads, with their ``location``, without opening them."""
        if not self.exists():
            return create_literal_df(
                self.spark, [], f"{LISTING_SCHEMA}, location string"
            )
        files_df = self.spark.read.load(
            self._folder_url(), "binaryFile", recursiveFileLookup=True
        )
        path, size, micros = self._file_identity()
        return files_df.select(
            self.decode_path(path).alias("file_path"),
            size.alias("size_bytes"),
            from_epoch_micros(micros).alias("last_modified"),
            percent_decode(self._location()).alias("location"),
        )

    def skipped_files(self) -> DataFrame | None:
        """List the empty and hidden files that Spark skips, or return None if there are none."""
        folder = self.stored_name(self.prefix)
        decode_name = unquote if self.escaped_names else str
        skipped = [
            (decode_name(f"{folder}/{path}".lstrip("/")), size, modified)
            for path, size, modified in self.files.walk(folder)
            if not size or any(map(HIDDEN_NAME.fullmatch, path.split("/")))
        ]
        return (
            create_literal_df(self.spark, skipped, LISTING_SCHEMA) if skipped else None
        )

    def read_records(self, fields: Sequence[Field]) -> DataFrame:
        """Read all valid records as typed rows with their ``file_path``, without storing them."""
        if not self.exists():
            return self.spark.read.schema(fields_to_ddl((*fields, FILE_PATH))).parquet()
        records = good_records(
            self.whole_records(self.read_lines()), fields, self.file_format
        )
        file_path = self.decode_path(F.col(ENCODED_PATH))
        return records.select(*names(fields), file_path.alias(FILE_PATH.name))

    def read_lines(self, locations: Sequence[str] | None = None) -> DataFrame:
        """Read each ``LINE`` with its file metadata from ``locations`` (default: all files)."""
        urls = (
            [self._folder_url()]
            if locations is None
            else map(self.files.literal_url, locations)
        )
        return self._lines(
            self.spark.read.options(**self._text_options()).text(list(urls))
        )

    def stream_lines(self, max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
        """Stream the rows of ``read_lines``, reading each file once on arrival regardless of age."""
        self._prepare_for_stream()
        reader = self.spark.readStream.options(
            **self._text_options(),
            maxFileAge=UNLIMITED_FILE_AGE,
            maxBytesPerTrigger=max_batch_bytes,
        )
        return self._lines(reader.text(self._folder_url()))

    def whole_records(self, lines: DataFrame) -> DataFrame:
        """Convert lines directly from a scan to one ``LINE`` per record."""
        if not self.file_format.multi_line:
            return lines.drop(BLOCK)
        file_cols = [ENCODED_PATH, FILE_SIZE, FILE_MICROS]
        return join_quoted_lines(lines, file_cols, BLOCK, self.file_format.line_end)

    def stored_name(self, file_path: str) -> str:
        """Return a file's on-disk path relative to ``url``."""
        if not self.escaped_names:
            return file_path
        return NEEDS_ESCAPING.sub(lambda match: f"%{ord(match[0]):02X}", file_path)

    def decode_path(self, encoded_path: Column) -> Column:
        """Decode an ``ENCODED_PATH``. This is a separate step so that it can run once per file."""
        path = percent_decode(encoded_path)
        return percent_decode(path) if self.escaped_names else path

    def _folder_url(self) -> str:
        return self.files.literal_url(self.stored_name(self.prefix))

    def _prepare_for_stream(self) -> None:
        self.files.make_folder(self.stored_name(self.prefix))

    def _location(self) -> Column:
        return F.substr(
            F.col("_metadata.file_path"), F.lit(len(self.files.encoded_root()) + 2)
        )

    def _file_identity(self) -> tuple[Column, Column, Column]:
        """Return the ``ENCODED_PATH``, ``FILE_SIZE`` and ``FILE_MICROS`` of a scanned row."""
        modified = F.unix_micros("_metadata.file_modification_time")
        return self._location(), F.col("_metadata.file_size"), modified

    def _text_options(self) -> dict:
        return {"recursiveFileLookup": True, "lineSep": self.file_format.line_end}

    def _lines(self, text_df: DataFrame) -> DataFrame:
        lines = text_df.select(
            "value", *self._file_identity(), "_metadata.file_block_start"
        )
        return lines.toDF(LINE, ENCODED_PATH, FILE_SIZE, FILE_MICROS, BLOCK)


def percent_decode(text: Column) -> Column:
    # Escape plus signs first: url_decode assumes form encoding and would turn them into spaces.
    decoded = F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.when(text.contains("%"), decoded).otherwise(text)
