"""Conform rows to a declared schema by position, rejecting values that cannot be converted."""

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from decimal import Decimal
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import ValueConversionError
from tillhouse.functions.conversion import CONVERSION_ERROR_MESSAGE, cast_to_field_sql
from tillhouse.functions.sql_text import identifier
from tillhouse.schemas import Field, fields_to_ddl, names
from tillhouse.sources.tables import create_literal_df


def conform_to_schema(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Rename and cast columns to ``fields`` by position. A conversion error fails the job."""
    _check_column_count(len(df.columns), fields)
    renamed_df = df.toDF(*names(fields))
    return renamed_df.selectExpr(
        *(
            f"{cast_to_field_sql(identifier(name), type_name, field)} AS {identifier(name)}"
            for (name, type_name), field in zip(renamed_df.dtypes, fields)
        )
    )


def create_string_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], fields: Sequence[Field]
) -> DataFrame:
    """Format literal rows as strings so they follow the same conversion rules as file input."""
    string_rows = [[_format_literal(value) for value in row] for row in rows]
    for row in string_rows:
        _check_column_count(len(row), fields)
    return create_literal_df(
        spark, string_rows, fields_to_ddl(Field(name) for name in names(fields))
    )


@contextmanager
def refusing_misfits() -> Iterator[None]:
    """Re-raise job failures caused by a failed conversion as ``ValueConversionError``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if match := re.search(
            rf"USER_RAISED_EXCEPTION\] ({CONVERSION_ERROR_MESSAGE} \S+)", str(error)
        ):
            raise ValueConversionError(match[1]) from error
        raise


def _check_column_count(num_columns: int, fields: Sequence[Field]) -> None:
    if num_columns != len(fields):
        raise ValueConversionError(f"{num_columns} values for {len(fields)} columns")


def _format_literal(value: Any) -> str | None:
    if value is None:
        return None
    if isinstance(value, dict | list):
        return json.dumps(value)
    if isinstance(value, float | Decimal):
        return format(Decimal(str(value)), "f")
    return str(value)
