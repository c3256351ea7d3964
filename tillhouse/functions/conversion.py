"""Strict conversion of strings and other values to a column's declared type.

Spark's casts are lenient: they trim whitespace and accept ``1e3``, ``2026-1`` or ``NaN``. Loads
must reject ambiguous input, so strings are validated against a per-type regex before casting.

The expressions are SQL fragments. A table needs several per column, and one ``selectExpr`` of
fragments is much faster to plan than thousands of ``Column`` calls.
"""

import re

from tillhouse.functions.documents import parse_json_document_sql
from tillhouse.functions.sql_text import string_literal
from tillhouse.schemas import Field

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
FRACTION_PATTERN = r"(?:\.[0-9]{1,9})?"

CONVERSION_ERROR_MESSAGE = "value does not fit column"
INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
MAX_DOUBLE_DIGITS = 34


def build_number_pattern(max_integer_digits: int) -> str:
    """Build a regex for a decimal number with no exponent and no leading or trailing point."""
    return rf"[+-]?[0-9]{{1,{max_integer_digits}}}(?:\.[0-9]+)?"


def cast_if_matches(expr: str, pattern: str, type_name: str) -> str:
    """Build SQL that casts ``expr`` if it fully matches ``pattern`` and returns null otherwise."""
    return (
        rf"if({expr} RLIKE r'\A(?:{pattern})\z', try_cast({expr} AS {type_name}), NULL)"
    )


def parse_timestamp_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` as ``yyyy-MM-dd HH:mm:ss``, returning null if invalid."""
    return cast_if_matches(expr, f"{DATE_PATTERN} {TIME_PATTERN}", "timestamp_ntz")


def parse_field_sql(expr: str, field: Field) -> str:
    """Build SQL that parses the string ``expr``, returning null if it is invalid for ``field``.

    Decimals round half away from zero, and timestamps are truncated to microseconds.
    """
    if field.type == "variant":
        return parse_json_document_sql(expr)
    if field.type == "string" and not field.time_of_day:
        if field.max_length is None:
            return expr
        return f"if(char_length({expr}) <= {field.max_length}, {expr}, NULL)"
    return cast_if_matches(expr, _get_field_pattern(field), field.type)


def cast_to_field_sql(expr: str, source_type: str, field: Field) -> str:
    """Build SQL that casts ``expr`` to ``field``'s type and fails the job on an invalid value."""
    if source_type == "void":
        return f"CAST(NULL AS {field.type})"
    if source_type == "string":
        cast_sql = parse_field_sql(expr, field)
    elif field.type == "string":
        cast_sql = parse_field_sql(f"CAST({expr} AS STRING)", field)
    else:
        cast_sql = (
            expr if source_type == field.type else f"try_cast({expr} AS {field.type})"
        )
        if field.type in INTEGER_TYPES and source_type.startswith(
            ("dec", "double", "float")
        ):
            cast_sql = f"if({cast_sql} = {expr}, {cast_sql}, NULL)"
        if field.max_digits:
            max_value = 10**field.max_digits - 1
            cast_sql = (
                f"if({cast_sql} BETWEEN -{max_value} AND {max_value}, {cast_sql}, NULL)"
            )
    if cast_sql == expr:
        return expr
    error_sql = (
        f"raise_error({string_literal(f'{CONVERSION_ERROR_MESSAGE} {field.name}')})"
    )
    return f"if({expr} IS NULL, NULL, coalesce({cast_sql}, {error_sql}))"


def _get_field_pattern(field: Field) -> str:
    if field.time_of_day:
        return TIME_PATTERN + FRACTION_PATTERN
    if field.type in INTEGER_TYPES:
        return (
            rf"[+-]?0*[0-9]{{1,{field.max_digits}}}"
            if field.max_digits
            else r"[+-]?[0-9]+"
        )
    if decimal_match := re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", field.type):
        return build_number_pattern(
            max(int(decimal_match[1]) - int(decimal_match[2]), 1)
        )
    patterns = {
        "double": build_number_pattern(MAX_DOUBLE_DIGITS),
        "boolean": "(?i:true|false)",
        "date": DATE_PATTERN,
        "timestamp_ntz": f"{DATE_PATTERN} {TIME_PATTERN}{FRACTION_PATTERN}",
    }
    if field.type not in patterns:
        raise ValueError(
            f"column {field.name}: type {field.type} cannot be read from text"
        )
    return patterns[field.type]
