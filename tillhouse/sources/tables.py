"""Read the input tables of a job.

A source is either a data folder, which stores each table as Parquet at ``<name>.parquet``, or a
mapping from table names to arbitrary DataFrames.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.errors import NotFound
from tillhouse.functions.sql_text import identifier
from tillhouse.schemas import SOURCE_TABLES, fields_to_ddl
from tillhouse.sources.files import FileStore, escape_glob

Source = str | Mapping[str, DataFrame]

MAX_BATCH_BYTES = 256 * 2**30

# By default, a file stream ignores files that are more than a week older than the newest one.
UNLIMITED_FILE_AGE = "36500d"


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table by case-insensitive name. The declared schema avoids scanning file footers."""
    if isinstance(source, Mapping):
        return source[_validate_table_name(name, source)]
    name = _validate_table_name(name, SOURCE_TABLES)
    reader = spark.read.schema(fields_to_ddl(SOURCE_TABLES[name]))
    return reader.parquet(escape_glob(f"{source}/{name}.parquet"))


def read_tables(
    spark: SparkSession, source: Source, names: Iterable[str]
) -> dict[str, DataFrame]:
    return {name: read_table(spark, source, name) for name in names}


def build_file_scan_sql(spark: SparkSession, data_dir: str, name: str) -> str:
    """Build SQL that scans a table in a data folder, listing its files on every execution.

    A DataFrame or an external table would cache the initial file listing.
    """
    name = _validate_table_name(name, SOURCE_TABLES)
    columns = (
        f"CAST({field.name} AS {field.type}) AS {field.name}"
        for field in SOURCE_TABLES[name]
    )
    url = FileStore(spark, data_dir).literal_url(f"{name}.parquet")
    return f"SELECT {', '.join(columns)} FROM parquet.{identifier(url)}"


def register_tables(spark: SparkSession, source: Source, names: Iterable[str]) -> None:
    """Register tables as same-named temp views. Views over a data folder reflect file changes."""
    for name in names:
        if isinstance(source, Mapping):
            read_table(spark, source, name).createOrReplaceTempView(name)
        else:
            spark.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {build_file_scan_sql(spark, source, name)}"
            )


def stream_table(
    spark: SparkSession,
    source: Source,
    name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream a table's files in place, limiting the number of bytes per micro-batch.

    If ``source`` is a mapping, its entry for ``name`` must be a streaming DataFrame.
    """
    if isinstance(source, Mapping):
        df = read_table(spark, source, name)
        if not df.isStreaming:
            raise ValueError(
                f"the source holds {name} as a table at rest, not as a stream"
            )
        return df
    name = _validate_table_name(name, SOURCE_TABLES)
    reader = spark.readStream.schema(fields_to_ddl(SOURCE_TABLES[name]))
    reader = reader.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge=UNLIMITED_FILE_AGE
    )
    # A file stream rejects a single-file path, but a glob can match either a file or a folder.
    return reader.parquet(escape_glob(f"{source}/") + f"{{{name}.parquet}}")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame inlined in the query plan. Using Arrow avoids a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _validate_table_name(name: str, tables: Mapping[str, Any]) -> str:
    if name.lower() not in tables:
        raise NotFound(f"no table {name}; there are {', '.join(tables)}")
    return name.lower()
