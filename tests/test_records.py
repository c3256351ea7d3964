"""CSV lines are bound to their columns strictly. All damaged lines are made up for the tests."""

import random
import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import get_explain_output
from tillhouse.schemas import MONEY_TYPE, RAW_TABLES, Field
from tillhouse.sources.records import (
    BAD_COLUMN,
    LINE,
    REASON,
    CsvFormat,
    bad_records,
    good_records,
    parse_records,
)
from tillhouse.sources.tables import create_literal_df

INVALID = object()

PARSE_CASES = {
    Field("whole", "bigint"): {
        "+7": 7,
        '"007"': 7,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            ["9223372036854775808", "1.0", " 1", "1\r", "1e3", '""', "٣", "-"], INVALID
        ),
    },
    Field("five_digits", "bigint", max_digits=5): {"-99999": -99999, "100000": INVALID},
    Field("money", MONEY_TYPE): {
        "1.00005": Decimal("1.0001"),
        "-1.00005": Decimal("-1.0001"),
        "0." + "4" * 60: Decimal("0.4444"),
        "9" * 34: Decimal("9" * 34),
        **dict.fromkeys(["1" * 35, ".5", "5.", "1e2", "7.5.0", "$1"], INVALID),
    },
    Field("real", "double"): {
        "1001.5": 1001.5,
        "NaN": INVALID,
        "1d": INVALID,
        "Infinity": INVALID,
    },
    Field("day", "date"): {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            ["2025-02-29", "2025-1-01", "0000-01-01", "2025-01-01 00:00:00"], INVALID
        ),
    },
    Field("moment", "timestamp_ntz"): {
        "2025-03-09 02:30:00.123456999": datetime(2025, 3, 9, 2, 30, 0, 123456),
        "2025-01-01 00:00:00.1234567891": INVALID,
        **dict.fromkeys(
            ["2025-01-01T00:00:00", "2025-01-01 23:59:60", "2025-01-01"], INVALID
        ),
    },
    Field("time", time_of_day=True): {
        "08:00:00.5": "08:00:00.5",
        "24:00:00": INVALID,
        "8:00:00": INVALID,
    },
    Field("code", max_length=3): {"€😀é": "€😀é", '""': "", "USD ": INVALID},
    Field("flag", "boolean"): {"TRUE": True, "false": False, "maybe": INVALID},
    Field("text"): {
        "": None,
        "\\N": None,
        '"\\N"': "\\N",
        "NULL": "NULL",
        '"a\\"': "a\\",
    },
}


def parse(spark, lines, fields, *file_format):
    df = create_literal_df(
        spark, [[line] for line in lines], f"{LINE} string"
    ).repartition(2)
    return {row[LINE]: row for row in parse_records(df, fields, *file_format).collect()}


@pytest.mark.parametrize("field", PARSE_CASES, ids=lambda field: field.name)
def test_field_values_are_parsed_strictly(spark, field):
    parsed = parse(spark, PARSE_CASES[field], [field])
    actual = {
        line: INVALID if row[REASON] else row[field.name]
        for line, row in parsed.items()
    }
    assert actual == PARSE_CASES[field]


def test_reports_first_invalid_column_of_well_formed_line(spark):
    fields = [Field("a", "bigint"), Field("b", "bigint"), Field("c", "date")]
    parsed = parse(spark, ["1,x,y", "x,y", "1,2,", '1,"2,'], fields)
    assert {line: (row[REASON], row[BAD_COLUMN]) for line, row in parsed.items()} == {
        "1,x,y": ("bad_value", "b"),
        "x,y": ("malformed", None),
        "1,2,": (None, None),
        '1,"2,': ("malformed", None),
    }


def reference_split_line(line: str) -> list | None:
    fields, text, state = [], "", "start"
    for char in line + ",":
        if state == "inside":
            text, state = (text, "closed") if char == '"' else (text + char, state)
        elif char == ",":
            fields.append(
                text if state == "closed" or text not in ("", "\\N") else None
            )
            text, state = "", "start"
        elif char == '"' and state != "bare":
            text = text + '"' * (state == "closed")
            state = "inside"
        elif char == '"' or state == "closed":
            return None
        else:
            text, state = text + char, "bare"
    return fields if state == "start" else None


def test_field_splitting_matches_reference_parser(spark):
    rng = random.Random(1)
    tokens = [",", ",", '"', '""', '"x,"', "\\N", "\\", "é", " ", "\r"]
    lines = {"".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(8000)}
    parsed = parse(spark, lines, [Field("a"), Field("b")])
    for line in lines:
        fields = reference_split_line(line)
        actual = None if parsed[line][REASON] else [parsed[line].a, parsed[line].b]
        assert actual == (fields if fields and len(fields) == 2 else None), line


def test_large_field_with_escaped_quotes_is_not_truncated(spark):
    text = 'say "hi", ' * 100_000
    line = '1,"' + text.replace('"', '""') + '"'
    assert parse(spark, [line], [Field("a", "bigint"), Field("b")])[line].b == text


@pytest.mark.parametrize("delimiter", [";", "|", "\t", "^"])
def test_custom_delimiters_and_null_markers(spark, delimiter):
    lines = [f"nil{delimiter}1,5", f'"a{delimiter}b"{delimiter}\\N']
    parsed = parse(spark, lines, [Field("a"), Field("b")], CsvFormat(delimiter, "nil"))
    actual = [(parsed[line].a, parsed[line].b) for line in lines]
    assert actual == [(None, "1,5"), (f"a{delimiter}b", "\\N")]


@pytest.mark.parametrize("table", RAW_TABLES)
@pytest.mark.parametrize("read", [parse_records, good_records, bad_records])
def test_lines_are_split_once_and_codegen_stays_under_jit_limit(spark, table, read):
    parsed_df = read(
        spark.range(1).selectExpr(f"string(id) AS {LINE}"), RAW_TABLES[table]
    )
    assert get_explain_output(parsed_df).count("regexp_extract_all") == 1
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_explain_output(parsed_df, "codegen")
    )
    assert max(map(int, method_sizes)) < 8000
