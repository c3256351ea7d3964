"""DuckDB reference queries for the jobs in ``cleaning``."""

from tillhouse.schemas import CUSTOMER_LOYALTY, Field


def _build_mode_sql(field: Field) -> str:
    value = (
        f"nullif(trim({field.name}, ' '), '')" if field.type == "string" else field.name
    )
    return f"""(
        SELECT {value} AS vote FROM customer_loyalty
        WHERE customer_id = card.customer_id AND {value} IS NOT NULL
        GROUP BY vote ORDER BY count(*) DESC, vote LIMIT 1
    ) AS {field.name}"""


TYPED_CHARGES = r"""
SELECT order_id,
       if(s SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d' AND s[:4] > '0000',
          try_cast(s AS TIMESTAMP), NULL) AS served_at,
       if(t SIMILAR TO '[+-]?\d{1,30}(\.\d+)?', try_cast(t AS DECIMAL(38,4)), NULL) AS tax,
       if(d SIMILAR TO '[+-]?\d{1,30}(\.\d+)?', try_cast(d AS DECIMAL(38,4)), NULL) AS discount,
       if(s != '' AND served_at IS NULL, 1, 0) + if(t != '' AND tax IS NULL, 1, 0)
           + if(d != '' AND discount IS NULL, 1, 0) AS unreadable_fields
FROM (
    SELECT order_id, trim(served_ts, ' ') AS s, trim(order_tax_amount, ' ') AS t,
           trim(order_discount_amount, ' ') AS d
    FROM order_header
)
"""

DISTINCT_ORDER_LINES = "SELECT DISTINCT * FROM order_detail"

GOLDEN_CUSTOMERS = f"""
SELECT customer_id, {", ".join(map(_build_mode_sql, CUSTOMER_LOYALTY[1:]))}, source_rows
FROM (SELECT customer_id, count(*) AS source_rows FROM customer_loyalty GROUP BY ALL) AS card
WHERE customer_id IS NOT NULL
"""
