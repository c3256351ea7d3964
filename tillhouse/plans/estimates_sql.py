"""DuckDB reference queries for the exact values that ``estimates`` approximates."""

EXACT_LOCATION_VISITORS = """
SELECT location_id, count(*) AS order_count, count(DISTINCT customer_id) AS visitors
FROM order_header WHERE location_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL
"""

EXACT_ITEM_LINES = """
SELECT menu_item_id, count(*) AS lines FROM order_detail WHERE menu_item_id IS NOT NULL GROUP BY ALL
"""
