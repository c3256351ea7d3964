"""DuckDB SQL equivalents of the ``key_audits`` jobs."""

from tillhouse.plans.key_audits import FOREIGN_KEYS, ID_COLUMNS
from tillhouse.plans.staging_sql import build_valid_records_sql

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS row_count,
               count(DISTINCT whole_row) AS distinct_rows
        FROM {table} AS whole_row WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"""
    for table, key in ID_COLUMNS.items()
)

ORPHANED_KEYS = " UNION ALL ".join(
    f"""SELECT '{child}' AS table_name, '{ID_COLUMNS[parent]}' AS column_name, count(*) AS row_count,
               count(*) - count(id) AS null_rows, count(id) FILTER (lost) AS dangling_rows,
               count(DISTINCT id) FILTER (lost) AS dangling_ids
        FROM (SELECT id, NOT EXISTS (FROM {parent} WHERE {ID_COLUMNS[parent]} = id) AS lost
              FROM (SELECT {ID_COLUMNS[parent]} AS id FROM {child}))"""
    for child, parent in FOREIGN_KEYS
)

HOT_KEYS = " UNION ALL ".join(
    f"""(SELECT '{child}' AS table_name, '{ID_COLUMNS[parent]}' AS column_name,
                id::VARCHAR AS key_value, count(DISTINCT place) AS row_count,
                count({ID_COLUMNS[parent]}) // row_count AS matches, count(*) AS joined_rows
         FROM (SELECT {ID_COLUMNS[parent]} AS id, row_number() OVER () AS place FROM {child})
         LEFT JOIN {parent} ON {ID_COLUMNS[parent]} = id
         GROUP BY id ORDER BY joined_rows DESC, id NULLS FIRST LIMIT 5)"""
    for child, parent in FOREIGN_KEYS
)

ID_GAPS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{origin}' AS origin,
               lag({ID_COLUMNS[table]}) OVER (ORDER BY {ID_COLUMNS[table]}) + 1 AS first_missing,
               {ID_COLUMNS[table]} - 1 AS last_missing
        FROM {relation} QUALIFY first_missing <= last_missing"""
    for table in ("order_header", "order_detail")
    for origin, relation in (
        ("table", table),
        ("stage", f"({build_valid_records_sql(table)})"),
    )
)
