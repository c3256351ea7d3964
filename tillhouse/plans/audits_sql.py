"""DuckDB reference queries for the jobs in ``audits``."""

from tillhouse.schemas import RAW_TABLES, SOURCE_TABLES, Field


def _build_column_profile_sql(table: str, field: Field) -> str:
    column = f'{table}."{field.name}"'
    text = column if field.type == "string" else "NULL::VARCHAR"
    return f"""
        SELECT '{table}' AS table_name, '{field.name}' AS column_name, '{field.type}' AS data_type,
               count(*) AS row_count, count(*) FILTER ({column} IS NULL) AS null_count,
               count(*) FILTER ({text} SIMILAR TO ' *') AS blank_count,
               count(*) FILTER (regexp_matches({text}, '^ +[^ ]|[^ ] +$')) AS padded_count,
               min({column})::VARCHAR AS min_value, max({column})::VARCHAR AS max_value,
               max(length({text}))::INTEGER AS max_length,
               count(DISTINCT {column}) AS distinct_count
        FROM {table}"""


EXACT_COLUMN_PROFILE = " UNION ALL ".join(
    _build_column_profile_sql(table, field)
    for table in RAW_TABLES
    for field in SOURCE_TABLES[table]
)

LINE_OUTCOMES = """
WITH with_truck AS (FROM order_header JOIN truck USING (truck_id)),
with_franchise AS (FROM with_truck SEMI JOIN franchise USING (franchise_id)),
with_location AS (
    FROM with_franchise WHERE location_id IN (SELECT location_id::DOUBLE FROM pos_location)
)
SELECT CASE
    WHEN NOT EXISTS (FROM order_header o WHERE o.order_id = d.order_id) THEN 'no_order'
    WHEN NOT EXISTS (FROM with_truck o WHERE o.order_id = d.order_id) THEN 'no_truck'
    WHEN NOT EXISTS (FROM menu m WHERE m.menu_item_id = d.menu_item_id) THEN 'no_menu_item'
    WHEN NOT EXISTS (FROM with_franchise o WHERE o.order_id = d.order_id) THEN 'no_franchise'
    WHEN NOT EXISTS (FROM with_location o WHERE o.order_id = d.order_id) THEN 'no_location'
    ELSE 'kept'
END AS outcome, count(*) AS line_count, sum(price) AS price_total
FROM order_detail d GROUP BY outcome
"""

AMOUNT_MISMATCHES = """
SELECT *, abs(order_amount - line_total) AS difference
FROM (
    SELECT order_id, order_amount,
           coalesce((SELECT sum(price) FROM order_detail d WHERE d.order_id = h.order_id), 0)
               AS line_total
    FROM order_header h
)
WHERE order_amount != line_total
"""

CHARGED_PRICES = """
SELECT truck_brand_name,
       CASE WHEN unit_price IS NULL OR lowest IS NULL THEN 'unpriced'
            WHEN unit_price < lowest THEN 'undercharged'
            WHEN unit_price > highest THEN 'overcharged'
            ELSE 'as_listed' END AS verdict,
       count(*) AS line_count,
       count(*) FILTER (price != quantity * unit_price) AS miscalculated_lines,
       sum(quantity * CASE WHEN unit_price < lowest THEN unit_price - lowest
                           WHEN unit_price > highest THEN unit_price - highest
                           WHEN unit_price >= lowest THEN 0 END) AS difference
FROM order_detail
LEFT JOIN (
    SELECT menu_item_id, min(truck_brand_name) AS truck_brand_name,
           min(sale_price_usd) AS lowest, max(sale_price_usd) AS highest
    FROM menu GROUP BY menu_item_id
) USING (menu_item_id)
GROUP BY truck_brand_name, verdict
"""
