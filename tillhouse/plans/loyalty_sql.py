"""DuckDB SQL equivalents of the ``loyalty`` jobs."""

from tillhouse.plans.views_sql import LOYALTY_METRICS

# DuckDB's upper() maps characters one to one, so replace the sharp s with "ss" first.
MEMBERS_BY_CITY = """
SELECT upper(replace(trim(country, ' '), 'ß', 'ss')) AS country,
       upper(replace(trim(city, ' '), 'ß', 'ss')) AS city,
       count(DISTINCT customer_id) AS member_count
FROM customer_loyalty WHERE customer_id IS NOT NULL GROUP BY 1, 2
"""

TOP_CUSTOMERS = f"""
SELECT rank() OVER (ORDER BY total_sales DESC) AS sales_rank, *
FROM ({LOYALTY_METRICS}) WHERE total_sales IS NOT NULL
QUALIFY sales_rank <= 100
"""

SPEND_DECILES = """
WITH spenders AS (
    SELECT sum(order_total) AS spent
    FROM order_header SEMI JOIN customer_loyalty USING (customer_id)
    GROUP BY customer_id HAVING spent IS NOT NULL
)
SELECT decile::INTEGER AS decile, count(*) AS customer_count, min(spent) AS least_spent,
       max(spent) AS most_spent, sum(spent) AS decile_sales,
       decile_sales::DOUBLE / nullif((SELECT sum(spent) FROM spenders)::DOUBLE, 0) AS sales_share
FROM (
    SELECT spent, 10 * (rank() OVER (ORDER BY spent DESC) - 1) // count(*) OVER () + 1 AS decile
    FROM spenders
)
GROUP BY decile
"""

LINKED_ACCOUNTS = """
WITH RECURSIVE contacts AS (
    SELECT DISTINCT customer_id, unnest(['mail', 'phone']) AS kind,
           lower(trim(unnest([e_mail, phone_number]), ' ')) AS value
    FROM customer_loyalty WHERE customer_id IS NOT NULL
), stars AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY kind, value) AS b
    FROM contacts WHERE value != ''
), links AS (FROM stars UNION SELECT b, a FROM stars),
reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM contacts
    UNION
    SELECT b, origin FROM reached JOIN links ON a = customer_id AND origin < b
), members AS (
    SELECT customer_id, min(origin) AS group_id,
           (SELECT sum(order_total) FROM order_header WHERE customer_id = r.customer_id) AS sales
    FROM reached r GROUP BY customer_id
)
SELECT customer_id, group_id, count(*) OVER linked AS group_size,
       coalesce(sum(sales) OVER linked, 0) AS group_sales
FROM members WINDOW linked AS (PARTITION BY group_id)
"""
