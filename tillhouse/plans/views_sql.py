"""DuckDB SQL equivalents of the ``views`` jobs, written for clarity rather than speed."""

HARMONIZED_ORDERS = """
SELECT h.order_id, h.truck_id, h.order_ts, d.order_detail_id, d.line_number,
       m.truck_brand_name, m.menu_type, t.primary_city, t.region, t.country, t.franchise_flag,
       t.franchise_id, f.first_name AS franchisee_first_name, f.last_name AS franchisee_last_name,
       p.location_id, c.customer_id, c.first_name, c.last_name, c.e_mail, c.phone_number,
       c.children_count, c.gender, c.marital_status, d.menu_item_id, m.menu_item_name,
       d.quantity, d.unit_price, d.price,
       h.order_amount, h.order_tax_amount, h.order_discount_amount, h.order_total
FROM order_header h LEFT JOIN customer_loyalty c ON c.customer_id = h.customer_id,
     order_detail d, truck t, menu m, franchise f, pos_location p
WHERE d.order_id = h.order_id AND t.truck_id = h.truck_id AND m.menu_item_id = d.menu_item_id
  AND f.franchise_id = t.franchise_id AND p.location_id::DOUBLE = h.location_id
"""

ANALYTICS_ORDERS = f"SELECT order_ts::DATE AS date, * FROM ({HARMONIZED_ORDERS})"

LOYALTY_METRICS = """
SELECT customer_id, city, country, first_name, last_name, phone_number, e_mail,
       sum(order_total) AS total_sales,
       list_sort(list_distinct(list(location_id))) AS visited_location_ids_array
FROM customer_loyalty JOIN order_header USING (customer_id)
GROUP BY ALL
"""

TRUCKS_WITH_OWNERS = """
SELECT truck.*, first_name AS franchisee_first_name, last_name AS franchisee_last_name
FROM truck JOIN franchise USING (franchise_id)
"""

MAKES_FOR_OWNER = f"""
SELECT make FROM ({TRUCKS_WITH_OWNERS})
WHERE franchisee_first_name = 'Ilvane' AND franchisee_last_name = 'Dorquist'
"""
