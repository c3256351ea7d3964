"""DuckDB SQL that parses staged records directly from the line archive."""

from collections.abc import Mapping

from tillhouse.plans.model import MAIN_FOLDERS
from tillhouse.schemas import RAW_TABLES, Field, names

_NUMBER_PATTERN = r"[+-]?\d{1,34}(\.\d+)?"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?"


def _value(text: str, field: Field) -> str:
    if field.type == "bigint":
        value = f"try_cast({text} AS BIGINT)"
        limit = 10 ** (field.max_digits or 20)
        is_valid = rf"{text} SIMILAR TO '[+-]?\d+' AND abs({value}::HUGEINT) < {limit}"
    elif field.type in ("date", "timestamp_ntz"):
        pattern, sql_type = (
            (_DATE_PATTERN, "DATE")
            if field.type == "date"
            else (f"{_DATE_PATTERN} {_TIME_PATTERN}", "TIMESTAMP")
        )
        value = f"try_cast({text}[:26] AS {sql_type})"
        is_valid = f"{text} SIMILAR TO '{pattern}' AND {text}[:4] > '0000'"
    elif field.type == "variant":
        value, is_valid = text, f"json_valid({text})"
    elif field.type != "string":
        value = f"try_cast({text} AS {field.type})"
        is_valid = f"{text} SIMILAR TO '{_NUMBER_PATTERN}'"
    elif field.time_of_day:
        value = text
        is_valid = f"{text} SIMILAR TO '{_TIME_PATTERN}'"
    else:
        value = text
        is_valid = (
            f"length({text}) <= {field.max_length}" if field.max_length else "true"
        )
    return f"CASE WHEN {is_valid} THEN {value} END"


def build_parsed_records_sql(
    table: str, folders: Mapping[str, str] = MAIN_FOLDERS, sep: str = ","
) -> str:
    """Build a query that parses each line in a table's folder and flags invalid records."""
    fields = list(enumerate(RAW_TABLES[table], 1))
    typed_columns = ", ".join(
        f'{_value(f"texts[{i}]", field)} AS "{field.name}"' for i, field in fields
    )
    invalid_column_cases = " ".join(
        f"""WHEN texts[{i}] IS NOT NULL AND "{field.name}" IS NULL THEN '{field.name}'"""
        for i, field in fields
    )
    field_pattern = f'("(?:[^"]|"")*"|[^"{sep}]*){sep}'
    return rf"""
        SELECT *, '{table}' AS table_name,
               CASE WHEN malformed THEN NULL {invalid_column_cases} END AS column_name,
               malformed OR column_name IS NOT NULL AS bad
        FROM (
            SELECT *, {typed_columns}, len(texts) != {len(fields)}
                   OR NOT (line_text || '{sep}') SIMILAR TO '({field_pattern})*' AS malformed
            FROM (
                SELECT *, max(staged_at) OVER (PARTITION BY file_path) AS file_time,
                       [CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"')
                             WHEN f NOT IN ('', '\N') THEN f END
                        FOR f IN regexp_extract_all(line_text || '{sep}', '{field_pattern}', 1)
                       ] AS texts
                FROM stage_lines WHERE starts_with(file_path, '{folders[table]}/')))"""


def build_column_list_sql(table: str) -> str:
    return ", ".join(f'"{name}"' for name in names(RAW_TABLES[table]))


def build_valid_records_sql(
    table: str, extra_columns: str = "", folders: Mapping[str, str] = MAIN_FOLDERS
) -> str:
    return f"SELECT {build_column_list_sql(table)}{extra_columns} FROM ({build_parsed_records_sql(table, folders)}) WHERE NOT bad"


VALIDATION_RESULTS = " UNION ALL ".join(
    "SELECT file_path, line_no, line_text, table_name, malformed, column_name, bad "
    f"FROM ({build_parsed_records_sql(table)})"
    for table in MAIN_FOLDERS
)
