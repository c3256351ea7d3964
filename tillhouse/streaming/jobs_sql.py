"""DuckDB SQL for the final results of streaming jobs that have no batch equivalent."""

from tillhouse.plans.staging_sql import build_valid_records_sql

ORDER_HEADERS_WITH_FILE = build_valid_records_sql("order_header", ", file_path")

DAILY_TRUCK_SALES = """
SELECT truck_id, order_ts::DATE AS date, count(*) AS order_count, sum(order_total) AS total_sales
FROM (SELECT DISTINCT * FROM order_header)
WHERE truck_id IS NOT NULL AND order_ts IS NOT NULL
GROUP BY ALL
"""
