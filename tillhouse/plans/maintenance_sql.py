"""DuckDB reference queries for the ``maintenance`` jobs."""

_CUTOFF = "(SELECT max(order_ts) - INTERVAL 180 DAY FROM order_header)"
_DISCOUNT = "if(menu_item_name = 'Mango Sticky Rice', 1, 0)"

PURGE_PREVIEW = f"""
SELECT count(*) AS order_count, min(order_ts) AS min_ts, max(order_ts) AS max_ts,
       {_CUTOFF} AS cutoff_ts, max(order_ts) FILTER (order_ts < {_CUTOFF}) AS last_ts_before_cutoff
FROM order_header
"""

ORDERS_AFTER_PURGE = (
    f"FROM order_header WHERE order_ts IS NULL OR order_ts >= {_CUTOFF}"
)

LINES_AFTER_PURGE = f"""
FROM order_detail WHERE order_id IN (SELECT order_id FROM ({ORDERS_AFTER_PURGE}))
"""

CUSTOMERS_AFTER_ANONYMIZING = f"""
SELECT * EXCLUDE (stays) REPLACE (
    if(stays, first_name, NULL) AS first_name, if(stays, last_name, NULL) AS last_name,
    if(stays, postal_code, NULL) AS postal_code, if(stays, birthday_date, NULL) AS birthday_date,
    if(stays, e_mail, NULL) AS e_mail, if(stays, phone_number, NULL) AS phone_number
)
FROM (
    SELECT *, {_CUTOFF} IS NULL OR sign_up_date >= {_CUTOFF}::DATE
              OR customer_id IN (SELECT customer_id FROM ({ORDERS_AFTER_PURGE})) AS stays
    FROM customer_loyalty
)
"""

MENU_AFTER_INCREASE = """
SELECT * EXCLUDE (menu_item_health_metrics_obj) REPLACE (sale_price_usd + 1 AS sale_price_usd)
FROM menu
"""

MENU_AFTER_DECREASE = f"""
SELECT * EXCLUDE (menu_item_health_metrics_obj)
         REPLACE (sale_price_usd - {_DISCOUNT} AS sale_price_usd)
FROM menu
"""

MAINTENANCE_REPORT = f"""
SELECT 1 AS step_no, 'purge' AS step_name,
       (SELECT count(*) FROM order_header) - count(*) AS rows_affected,
       count(*) AS rows_after, sum(order_total) AS total_after
FROM ({ORDERS_AFTER_PURGE})
UNION ALL SELECT 2, 'increase', count(*), count(*), sum(sale_price_usd + 1) FROM menu
UNION ALL SELECT 3, 'decrease', count(*) FILTER ({_DISCOUNT} = 1), count(*),
                 sum(sale_price_usd + 1 - {_DISCOUNT}) FROM menu
"""

PRICE_CHANGE_IMPACT = f"""
SELECT truck_brand_name, sum(quantity)::BIGINT AS units,
       sum(quantity * sale_price_usd) AS sales_before,
       sum(quantity * (sale_price_usd + 1 - {_DISCOUNT})) AS sales_after,
       sales_after - sales_before AS sales_change
FROM order_detail JOIN menu USING (menu_item_id)
WHERE quantity IS NOT NULL AND sale_price_usd IS NOT NULL
GROUP BY truck_brand_name
"""

METRICS_AFTER_EACH_CALL = f"""
WITH prices AS (
    SELECT call_no, sale_price_usd + call_no // 2 - if(call_no >= 3, {_DISCOUNT}, 0) AS price
    FROM (SELECT range::INTEGER AS call_no FROM range(5)) LEFT JOIN menu ON true
)
SELECT call_no,
       if(call_no = 0, (SELECT count(*) FROM order_header),
          (SELECT count(*) FROM ({ORDERS_AFTER_PURGE}))) AS order_count,
       round(min(price), 2)::DECIMAL(5,2) AS min_price,
       round(max(price), 2)::DECIMAL(5,2) AS max_price,
       round(max(price) * 1.35, 2)::DECIMAL(5,2) AS max_price_converted,
       count(*) FILTER (price > 15) AS items_above, count(*) FILTER (price < 3) AS items_below,
       sum(if(price > 11, 11, if(price < 4, 4, price))) AS binned_total
FROM prices GROUP BY call_no
"""
