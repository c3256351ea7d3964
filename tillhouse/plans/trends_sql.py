"""DuckDB SQL equivalents of the ``trends`` jobs."""

TRUCK_SALES_TREND = """
WITH daily AS (
    SELECT truck_id, order_ts::DATE AS date, count(*) AS order_count,
           sum(order_total) AS total_sales
    FROM order_header WHERE truck_id IS NOT NULL AND order_ts IS NOT NULL GROUP BY ALL
)
SELECT *, (date - lag(date) OVER (PARTITION BY truck_id ORDER BY date) - 1)::INTEGER AS idle_days,
       count(total_sales) OVER recent AS recent_days, sum(total_sales) OVER recent AS recent_sales,
       total_sales::DOUBLE / nullif(recent_sales::DOUBLE / recent_days, 0) AS sales_index
FROM daily
WINDOW recent AS (
    PARTITION BY truck_id ORDER BY date
    RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
"""

REGIONAL_SALES_ROLLUP = """
WITH homes AS (
    FROM truck QUALIFY 1 = row_number() OVER (
        PARTITION BY truck_id
        ORDER BY country NULLS FIRST, region NULLS FIRST, primary_city NULLS FIRST
    )
)
SELECT date_trunc('month', order_ts)::DATE AS order_month, country, region, primary_city,
       ['city', 'region', 'country', 'chain']
           [1 + bit_count(grouping(country, region, primary_city))] AS level,
       count(DISTINCT truck_id) AS truck_count, count(*) AS order_count,
       sum(order_total) AS total_sales
FROM order_header LEFT JOIN homes USING (truck_id)
GROUP BY order_month, ROLLUP (country, region, primary_city)
"""

SERVICE_TIME_PERCENTILES = r"""
WITH waits AS (
    SELECT order_channel, hour(order_ts)::INTEGER AS order_hour,
           try_cast(trim(served_ts, ' ') AS TIMESTAMP) AS served_at,
           if(served_at >= order_ts, date_sub('second', order_ts, served_at), NULL) AS wait
    FROM order_header
    WHERE served_ts SIMILAR TO ' *\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d *'
)
SELECT order_channel, order_hour, len(sorted) AS order_count,
       sorted[(50 * order_count + 99) // 100] AS median_seconds,
       sorted[(90 * order_count + 99) // 100] AS p90_seconds,
       sorted[(99 * order_count + 99) // 100] AS p99_seconds
FROM (
    SELECT order_channel, order_hour, list(wait ORDER BY wait) AS sorted
    FROM waits WHERE wait IS NOT NULL GROUP BY ALL
)
"""

COHORT_RETENTION = """
WITH visits AS (
    SELECT *, date_trunc('month', min(order_ts) OVER (PARTITION BY customer_id))::DATE AS cohort
    FROM order_header SEMI JOIN customer_loyalty USING (customer_id) WHERE order_ts IS NOT NULL
), cohorts AS (SELECT cohort, count(DISTINCT customer_id) AS members FROM visits GROUP BY cohort)
SELECT cohort AS cohort_month, date_diff('month', cohort, order_ts)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS active_customers, count(*) AS order_count,
       sum(order_total) AS total_sales, active_customers / any_value(members) AS retention
FROM visits JOIN cohorts USING (cohort) GROUP BY cohort, months_since
"""
