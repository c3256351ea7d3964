"""DuckDB reference query for the job in ``baskets``."""

DISH_PAIRS = """
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS orders
    FROM (
        SELECT DISTINCT order_id, menu_item_name AS item
        FROM order_detail JOIN menu USING (menu_item_id)
        WHERE order_id IS NOT NULL AND quantity > 0 AND menu_item_name IS NOT NULL
    )
)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS pair_orders,
       a.orders AS orders_a, b.orders AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.orders * b.orders) AS lift
FROM items AS a JOIN items AS b ON a.order_id = b.order_id AND a.item < b.item
GROUP BY a.item, b.item, a.orders, b.orders HAVING count(*) >= 2
"""
