"""Small edge-case tables with frequent nulls, duplicate rows, duplicate keys and boundary values.

All names, addresses, phone numbers and malformed lines are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tillhouse.plans.model import MAIN_FOLDERS, SUBSET_FOLDERS
from tillhouse.schemas import RAW_TABLES, SOURCE_TABLES, Field

LATEST_ORDER_TS = datetime(2025, 9, 5, 2, 30)
CUTOFF = LATEST_ORDER_TS - timedelta(days=180)
ONE_MICROSECOND = timedelta(microseconds=1)

JSON_DOCUMENTS = [
    '{"menu_item_health_metrics":[{"ingredients":["Rice","Lime","Rice"]}],"menu_item_id":1}',
    '{"menu_item_id":"12","menu_item_health_metrics":[{"ingredients":[null,"rice",7,{"a":1}]}]}',
    '{"menu_item_health_metrics":[{"ingredients":["Hot \\"Red\\", \\u00e9"]},'
    '{"ingredients":["B"]}]}',
    '{"menu_item_health_metrics":[{"ingredients":[]}],"menu_item_id":1.5}',
    '{"menu_item_health_metrics":[{"Ingredients":["Rice"]}],"menu_item_id":true}',
    '{"menu_item_health_metrics":[{"ingredients":"Rice"}],"menu_item_id":9223372036854775808}',
    '{"menu_item_health_metrics":{"ingredients":["Rice"]},"menu_item_id":" 3"}',
    '{"menu_item_id":4} trailing',
    '{"menu_item_id":',
    *("null", "[1]", '"text"', "false", "3", "3.0", "3.5", "1e2", ""),
]

AMOUNT_STRINGS = [
    "1.5",
    " 0.80 ",
    "-0.00005",
    "+7",
    "1,25",
    "10%",
    "1e2",
    ".5",
    "5.",
    "",
    "  ",
    "٣",
]
CITIES = ["Dunquay", "dunquay ", "Straße", "STRASSE", "Tolvérin"]
MENU_ITEM_NAMES = [
    "Mango Sticky Rice",
    "Mango Sticky Rice ",
    "CHICKENpie",
    "Éclair",
    "😀",
    "～",
]
SERVING_TIMES = [
    "2025-03-09 02:30:00",
    " 2025-01-01 00:00:00 ",
    "2025-02-30 12:00:00",
    "soon",
    "",
]

VALUES_BY_NAME = {
    "order_id": range(1, 40),
    "order_detail_id": range(1, 150),
    "customer_id": range(1, 25),
    "menu_id": [10006, 10007, 10008],
    "menu_item_id": range(1, 25),
    "quantity": [-2, 0, 1, 1, 3],
    "first_name": ["Ilvane", "Ilvane", "ilvane", 'Jo "J", Jr\\'],
    "last_name": ["Dorquist", "Dorquist", "Dorquist ", "NULL", "\\N"],
    "make": ["Tavrelo", "tavrelo", "Zendrik"],
    "city": CITIES,
    "primary_city": CITIES,
    "country": ["Quenland", "Île Brumée"],
    "city_population": ["1,000", "25 000", "0", "unknown", "-5", "1" * 19],
    "iso_country": ["XA"],
    "iso_currency": ["XQA"],
    "order_currency": ["USD", "USD", "€€€", "DOLLAR"],
    "truck_brand_name": ["Polar Ladle", "Polar Ladle", "polar ladle"],
    "menu_item_name": MENU_ITEM_NAMES,
    "item_category": ["Snack", "snack"],
    "item_subcategory": ["Warm Option", "Cold Option"],
    "menu_item_health_metrics_obj": JSON_DOCUMENTS,
    "e_mail": [
        " ",
        "",
        "same",
        *(f"{c}@mail.example{' ' * c.isupper()}" for c in "aAbBcdefghijk"),
    ],
    "phone_number": ["", "", "same", *(f"+999-{n}" for n in range(60))],
    "shift_start_time": ["08:00:00", "08:00:00", "16:00:00.123456789", "24:00:00"],
    "shift_end_time": ["15:00:00"],
    "order_ts": [
        LATEST_ORDER_TS,
        CUTOFF,
        CUTOFF - ONE_MICROSECOND,
        datetime(2024, 12, 31, 23, 59, 59, 999999),
    ],
    "served_ts": SERVING_TIMES,
    "order_tax_amount": AMOUNT_STRINGS,
    "order_discount_amount": AMOUNT_STRINGS,
}
VALUES_BY_TYPE = {
    "string": ["a", "A", ""],
    "bigint": range(1, 7),
    "double": [1.0, 2.0, 3.0, 3.5, 4.0, 9.0],
    "date": [date(2024, 2, 29), date(1500, 1, 1)],
    "decimal(38,4)": [
        Decimal(n) for n in "-2.5 0 0.0001 3 4.5 11 15 15.0001 20.005".split()
    ],
}
ROW_COUNTS = {
    "order_header": 70,
    "order_detail": 150,
    "menu": 70,
    "customer_loyalty": 25,
}

MALFORMED_ORDER_LINES = [
    "",
    "1;2;3;;1;1;1.0;1.0;",
    "1,2,3,,1,1,1.0,1.0",
    "1,2,3,,1,1,1.0,1.0,,",
    '1,2,3,"open,1,1,1.0,1.0,',
    '1,2,3,"closed"early,1,1,1.0,1.0,',
    '"",2,3,,1,1,1.0,1.0,',
    " 1,2,3,,1,1,1.0,1.0,",
    "9223372036854775808,2,3,,1,1,1.0,1.0,",
    "1,2,3,,1,100000,1.0,7.5.0,",
    "1,2,3,,1,1,1e3,1.0,",
    '+1,"2",3,"\\N",1,-99999,1.00005,-1.00005,ends in a return\r',
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {name: _rows(rng, name, ROW_COUNTS.get(name, 10)) for name in RAW_TABLES}
    tables["order_changes"] = _generate_changes(rng)
    tables["stage_lines"] = _generate_stage_lines(rng)
    tables["copy_history"] = _generate_load_history(rng, tables["stage_lines"])
    return tables


def to_csv_line(row: dict) -> str:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        needs_quotes = value in ("", "\\N") or "," in text or '"' in text
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return ",".join(map(format_field, row.values()))


def _value(rng: random.Random, field: Field):
    choices = VALUES_BY_NAME.get(field.name) or VALUES_BY_TYPE[field.type]
    return None if rng.random() < 0.12 else rng.choice(choices)


def _rows(rng: random.Random, table: str, count: int) -> list[dict]:
    fields = SOURCE_TABLES[table]
    rows = [{field.name: _value(rng, field) for field in fields} for _ in range(count)]
    return rows + rng.choices(rows, k=count // 5) + [dict.fromkeys(rows[0])]


def _generate_changes(rng: random.Random) -> list[dict]:
    last_commit_ts = datetime(2026, 6, 1)
    commits = [
        ("stmt-1", datetime(2026, 2, 2, 2)),
        ("stmt-2", datetime(2026, 3, 2, 2)),
        ("stmt-3", datetime(2026, 3, 2, 2) + ONE_MICROSECOND),
        ("stmt-4", last_commit_ts - timedelta(days=90)),
        ("stmt-5", last_commit_ts - timedelta(days=90)),
        ("stmt-5", last_commit_ts - timedelta(seconds=6)),
        ("stmt-6", last_commit_ts),
    ]
    rows = _rows(rng, "order_header", 40)
    changes = []
    for change_id, row in zip(rng.sample(range(1000), len(rows)), rows):
        statement_id, committed_at = rng.choice(commits)
        change = dict(
            change_id=change_id, statement_id=statement_id, committed_at=committed_at
        )
        op = rng.choice(["INSERT", "UPDATE", "DELETE", "delete"])
        changes.append({**row, **change, "op": op, "order_id": rng.randrange(25, 45)})
    return changes


def _generate_stage_lines(rng: random.Random) -> list[dict]:
    files = {
        "raw_pos/truck_notes/notes.csv": ["not a truck"],
        "readme é.txt": ["belongs to no table"],
        "raw_pos/order_detail/damaged.csv": MALFORMED_ORDER_LINES,
    }
    file_names = ["a+b 100%.csv", "week=1/[late] {x}*.csv.gz", "_hidden/.at 10:30.csv"]
    for table, folder in sorted({*MAIN_FOLDERS.items(), *SUBSET_FOLDERS.items()}):
        if table != "country":
            lines = [
                to_csv_line(row) for row in _rows(rng, table, ROW_COUNTS.get(table, 10))
            ]
            for offset, file_name in enumerate(file_names):
                files[f"{folder}/{file_name}"] = lines[offset :: len(file_names)]
    rows = []
    for path, lines in files.items():
        file_time = datetime(2026, 1, rng.choice([3, 15, 28]))
        for line_no, line in enumerate(lines, 1):
            staged_at = file_time - timedelta(seconds=len(lines) - line_no)
            rows.append(
                dict(
                    file_path=path, line_no=line_no, staged_at=staged_at, line_text=line
                )
            )
    rng.shuffle(rows)
    return rows


def _generate_load_history(rng: random.Random, stage_lines: list[dict]) -> list[dict]:
    paths = sorted({line["file_path"] for line in stage_lines})
    return [
        {
            "file_name": rng.choice([*paths, "gone.csv"]),
            "table_name": "any",
            "last_load_time": datetime(2026, 1, rng.choice([3, 15, 28])),
            "status": rng.choice(
                ["Loaded", "Partially loaded", "Load failed", "LOADED"]
            ),
            "error_count": rng.choice([None, 0, 2]),
        }
        for _ in range(40)
    ]
