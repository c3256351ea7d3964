"""DuckDB reference queries for the ``refreshes`` jobs. Each fully recomputes its result."""

from tillhouse.plans.staging_sql import build_valid_records_sql
from tillhouse.plans.time_travel_sql import CURRENT_ORDERS
from tillhouse.plans.views_sql import ANALYTICS_ORDERS, LOYALTY_METRICS

TRUCK_COUNT_FOR_MAKE = (
    "SELECT count(*) AS truck_count FROM truck WHERE make = 'Tavrelo'"
)

CURRENT_LOYALTY_METRICS = LOYALTY_METRICS.replace("order_header", f"({CURRENT_ORDERS})")

CURRENT_ORDER_LINES = ANALYTICS_ORDERS.replace("order_header", f"({CURRENT_ORDERS})")

CURRENT_DAILY_SALES = f"""
SELECT truck_id, order_ts::DATE AS date, count(*) AS order_count,
       coalesce(sum(order_total), 0) AS total_sales
FROM ({CURRENT_ORDERS}) GROUP BY ALL
"""

STAGED_LINES_WITH_ORDERS = f"""
SELECT order_id, order_detail_id, menu_item_id, quantity, price,
       order_ts, truck_id, location_id, customer_id
FROM ({build_valid_records_sql("order_detail")}) JOIN ({build_valid_records_sql("order_header")}) USING (order_id)
"""
