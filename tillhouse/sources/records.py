"""Parse CSV lines against a declared schema, and report why each invalid record is rejected.

Spark's CSV reader repairs invalid quoting, cannot distinguish a quoted ``"\\N"`` from the null
marker, and ignores wrong field counts once columns are pruned. Lines are therefore read as text
and split with built-in expressions, in one pass and without a shuffle.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.functions.conversion import parse_field_sql
from tillhouse.functions.sql_text import identifier, string_literal
from tillhouse.schemas import Field

LINE = "_line"
REASON = "_reason"
BAD_COLUMN = "_bad_column"

MALFORMED = "malformed"
BAD_VALUE = "bad_value"

_BYTE_ORDER_MARK = "'\N{ZERO WIDTH NO-BREAK SPACE}'"
_LINE_WITHOUT_BOM = f"if(startswith({LINE}, {_BYTE_ORDER_MARK}), ltrim({_BYTE_ORDER_MARK}, {LINE}), {LINE})"


@dataclass(frozen=True)
class CsvFormat:
    """Headerless UTF-8 CSV with one record per line.

    A field may be enclosed in double quotes, with embedded quotes doubled. An unquoted empty field
    or null marker is null, ``""`` is the empty string, and whitespace is not trimmed. A leading
    byte-order mark is stripped from each record. With ``multi_line``, quoted fields may contain
    line breaks; this costs two shuffles, and one unbalanced quote invalidates the rest of its file.
    """

    delimiter: str = ","
    null_marker: str = "\\N"
    line_end: str = "\n"
    multi_line: bool = False

    def __post_init__(self):
        if len(self.delimiter) != 1 or self.delimiter == '"':
            raise ValueError("the delimiter must be one character other than the quote")


STANDARD_CSV = CsvFormat()


def parse_records(
    lines: DataFrame, fields: Sequence[Field], file_format: CsvFormat = STANDARD_CSV
) -> DataFrame:
    """Parse each ``LINE``, adding its typed fields and validation result as columns.

    ``REASON`` is null for a valid record, 'malformed' for invalid quoting or a wrong field count,
    and 'bad_value' if a field violates its type or constraints. For a bad value, ``BAD_COLUMN``
    names the first invalid field.
    """
    input_cols = [identifier(name) for name in lines.columns]
    typed_cols = [identifier(field.name) for field in fields]
    raw_values = [f"get(_texts, {position})" for position in range(len(fields))]
    bad_value_cases = " ".join(
        f"WHEN {column} IS NULL AND {raw} IS NOT NULL THEN {string_literal(field.name)}"
        for column, raw, field in zip(typed_cols, raw_values, fields)
    )
    return (
        lines.selectExpr("*", f"{_LINE_WITHOUT_BOM} AS _record")
        .selectExpr(
            "*",
            f"{_unquote_fields_sql(_split_fields_sql(file_format), file_format)} AS _texts",
        )
        .selectExpr(
            "*",
            f"_texts IS NULL OR size(_texts) != {len(fields)} AS _malformed",
            *(
                f"{parse_field_sql(raw, field)} AS {column}"
                for raw, field, column in zip(raw_values, fields, typed_cols)
            ),
        )
        .selectExpr(
            "*", f"CASE WHEN _malformed THEN NULL {bad_value_cases} END AS {BAD_COLUMN}"
        )
        .selectExpr(
            *input_cols,
            *typed_cols,
            f"""CASE WHEN _malformed THEN '{MALFORMED}'
                     WHEN {BAD_COLUMN} IS NOT NULL THEN '{BAD_VALUE}' END AS {REASON}""",
            BAD_COLUMN,
        )
    )


def good_records(
    lines: DataFrame, fields: Sequence[Field], file_format: CsvFormat = STANDARD_CSV
) -> DataFrame:
    """Return the lines that pass load validation, with their typed fields added."""
    values_struct = f"struct({', '.join(identifier(field.name) for field in fields)})"
    return _filter_and_enrich_records(
        lines,
        parse_records(lines, fields, file_format),
        f"{REASON} IS NULL",
        values_struct,
    )


def bad_records(
    lines: DataFrame, fields: Sequence[Field], file_format: CsvFormat = STANDARD_CSV
) -> DataFrame:
    """Return the lines that fail load validation, with ``reason`` and ``column_name`` added."""
    error_struct = f"struct({REASON} AS reason, {BAD_COLUMN} AS column_name)"
    records = parse_records(lines, fields, file_format)
    return _filter_and_enrich_records(
        lines, records, f"{REASON} IS NOT NULL", error_struct
    )


def format_records(df: DataFrame, file_format: CsvFormat = STANDARD_CSV) -> DataFrame:
    """Serialize each row to a ``LINE`` that ``parse_records`` can read back. Quotes all strings."""
    fields = (
        (
            f"""'"' || replace({name}, '"', '""') || '"'"""
            if dtype == "string"
            else f"string({name})"
        )
        for name, dtype in ((identifier(name), dtype) for name, dtype in df.dtypes)
    )
    delimiter, null_marker = map(
        string_literal, (file_format.delimiter, file_format.null_marker)
    )
    return df.selectExpr(
        f"array_join(array({', '.join(fields)}), {delimiter}, {null_marker}) AS {LINE}"
    )


def _filter_and_enrich_records(
    lines: DataFrame, records: DataFrame, predicate: str, struct_sql: str
) -> DataFrame:
    """Return records matching ``predicate``, with the columns of ``lines`` and ``struct_sql``.

    A filter would be pushed down below the parsing steps, splitting each line once per field
    reference. A generator that emits no rows for non-matching records avoids that pushdown.
    """
    generator = f"inline(if({predicate}, array({struct_sql}), NULL))"
    return records.selectExpr(*map(identifier, lines.columns), generator)


def _split_fields_sql(file_format: CsvFormat) -> str:
    """Build SQL that splits a line into still-quoted fields, or yields null on invalid quoting."""
    delimiter = re.escape(file_format.delimiter)
    field_pattern = f'(?:(?:"[^"]*+")++|[^"{delimiter}]*+)'
    record_pattern = string_literal(
        rf"\A{field_pattern}(?:{delimiter}{field_pattern})*+\z"
    )
    terminated = f"concat(_record, {string_literal(file_format.delimiter)})"
    return f"""CASE
        WHEN NOT contains(_record, '"') THEN split(_record, {string_literal(delimiter)})
        WHEN _record RLIKE {record_pattern}
            THEN regexp_extract_all({terminated}, {string_literal(f"({field_pattern}){delimiter}")})
    END"""


def _unquote_fields_sql(fields: str, file_format: CsvFormat) -> str:
    """Build SQL that unquotes fields and maps unquoted empty fields and null markers to null.

    This uses a single lambda because one expression per column makes the generated method for a
    wide table too large for the JVM to compile, which makes the load three times slower.
    """
    return f"""transform({fields}, field -> CASE
        WHEN startswith(field, '"')
            THEN replace(substring(field, 2, char_length(field) - 2), '""', '"')
        WHEN field NOT IN ('', {string_literal(file_format.null_marker)}) THEN field
    END)"""
