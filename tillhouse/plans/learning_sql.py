"""DuckDB SQL equivalents of the aggregated model inputs in ``learning``."""

SHIFT_SALES = """
SELECT truck_id, order_ts::DATE AS date, shift_start_time, sum(order_total) AS actual_sales
FROM order_header
WHERE COLUMNS(['truck_id', 'order_ts', 'shift_start_time', 'order_total']) IS NOT NULL
GROUP BY ALL
"""

CUSTOMER_FEATURES = """
SELECT customer_id, count(*) AS order_count, coalesce(sum(order_total), 0) AS total_sales,
       count(DISTINCT location_id) AS location_count
FROM order_header SEMI JOIN customer_loyalty USING (customer_id)
GROUP BY ALL
"""
