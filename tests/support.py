"""Helpers for building small test tables and comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import RAW_TABLES, SOURCE_TABLES

DUCKDB_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "DOUBLE[]": "array<double>",
    "VARCHAR[]": "array<string>",
}

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(38,4)": pa.decimal128(38, 4),
}

JOIN_KEYS = (
    "order_id",
    "menu_item_id",
    "truck_id",
    "franchise_id",
    "location_id",
    "customer_id",
)
SINGLE_SALE_VALUES = {
    **dict.fromkeys(JOIN_KEYS, 1),
    "order_total": 5,
    "sale_price_usd": 5,
}


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file using the table's schema. Missing columns are null."""
    schema = pa.schema(
        (field.name, ARROW_TYPES[field.type]) for field in SOURCE_TABLES[table_name]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    for name, rows in tables.items():
        write_rows(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


def write_single_sale_tables(output_dir: Path) -> str:
    """Write appendable table directories with one single-line order. All amounts are 5."""
    for name in SOURCE_TABLES:
        rows = [SINGLE_SALE_VALUES] if name in RAW_TABLES else []
        write_rows(output_dir / f"{name}.parquet/first.parquet", name, rows)
    return str(output_dir)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_explain_output(df: DataFrame, mode: str = "simple") -> str:
    """Return the ``explain`` output via the JVM, since capturing stdout is not thread-safe."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), mode)


def write_files(output_dir: Path, files: Mapping[str, str]) -> None:
    for name, text in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_text(text)


def values(df: DataFrame, column: str = "id") -> list:
    """Collect a column into a sorted list, nulls first."""
    return sorted(
        (row[column] for row in df.collect()), key=lambda v: (v is not None, v)
    )


def query(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of normalized tuples."""
    return Counter(
        map(_normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        spark_types = [
            DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types))
        assert (
            result_df.dtypes == expected_dtypes
        ), f"{result_df.dtypes} is not {expected_dtypes}"
        assert_same_rows(result_df, expected.fetchall())


def _normalize_value(value):
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return "NaN" if value != value else float(f"{value:.15g}")
    return value
