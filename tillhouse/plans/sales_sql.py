"""DuckDB SQL equivalents of the ``sales`` jobs."""

from tillhouse.plans.views_sql import ANALYTICS_ORDERS

RANKED_ORDERS = """
SELECT rank() OVER (ORDER BY order_total DESC NULLS FIRST) AS total_rank,
       order_id, order_ts, order_total
FROM order_header
"""

LOCATION_SALES = """
SELECT p.location_id, location, city, count(*) AS order_count, sum(order_total) AS total_sales
FROM order_header h JOIN pos_location p ON h.location_id = p.location_id::DOUBLE
GROUP BY ALL
"""

FRANCHISE_YEARLY_SALES = """
SELECT franchise_id, first_name AS franchisee_first_name, last_name AS franchisee_last_name,
       year(order_ts)::INTEGER AS order_year, count(DISTINCT truck_id) AS truck_count,
       count(*) AS order_count, sum(order_total) AS total_sales
FROM order_header JOIN truck USING (truck_id) JOIN franchise USING (franchise_id)
GROUP BY ALL
"""

SALES_PER_RESIDENT = r"""
SELECT *, total_sales::DOUBLE / nullif(population, 0) AS sales_per_resident
FROM (
    SELECT *, coalesce((
        SELECT sum(order_total) FROM order_header WHERE truck_id IN (
            SELECT truck_id FROM truck t WHERE t.country = c.country AND t.primary_city = c.city)
    ), 0) AS total_sales
    FROM (
        SELECT country, city, max(try_cast(
            regexp_extract(regexp_replace(city_population, '[, ]', '', 'g'), '^\d{1,18}$') AS BIGINT
        )) AS population
        FROM country WHERE country.country IS NOT NULL AND city IS NOT NULL GROUP BY ALL
    ) c
)
"""

MEMBER_PROFILE_SALES = """
SELECT c.customer_id IS NOT NULL AS is_member, gender, marital_status, children_count,
       count(*) AS order_count, sum(order_total) AS total_sales
FROM order_header h LEFT JOIN customer_loyalty c ON c.customer_id = h.customer_id
GROUP BY ALL
"""

BRAND_DAILY_SALES = f"""
SELECT date, truck_brand_name, count(DISTINCT order_id) AS order_count,
       sum(quantity)::BIGINT AS units, sum(price) AS line_sales
FROM ({ANALYTICS_ORDERS}) GROUP BY ALL
"""

TOP_ITEMS_PER_CITY = f"""
SELECT country, primary_city,
       row_number() OVER (
           PARTITION BY country, primary_city ORDER BY sum(quantity) DESC, menu_item_name
       )::INTEGER AS item_rank,
       menu_item_name, sum(quantity)::BIGINT AS units
FROM ({ANALYTICS_ORDERS}) WHERE menu_item_name IS NOT NULL AND quantity IS NOT NULL
GROUP BY country, primary_city, menu_item_name
QUALIFY item_rank <= 3
"""

LINE_PROFITS = """
SELECT menu_item_name, price - quantity * cost_of_goods_usd AS profit
FROM order_detail JOIN menu USING (menu_item_id) WHERE profit IS NOT NULL
"""

SOLD_ITEM_PROFIT = f"""
SELECT menu_item_name, count(*) AS line_count, sum(profit) AS total_profit,
       median(profit::DECIMAL(38,6)) AS median_profit
FROM ({LINE_PROFITS}) GROUP BY ALL
"""
