"""DuckDB SQL equivalents of the ``load_audits`` jobs."""

from tillhouse.plans.model import MAIN_FOLDERS, SUBSET_FOLDERS
from tillhouse.plans.staging_sql import VALIDATION_RESULTS, build_valid_records_sql

ORDER_LINES_WITH_FILE = build_valid_records_sql("order_detail", ", file_path")

REJECTED_RECORDS = f"""
SELECT file_path, line_no, table_name, if(malformed, 'malformed', 'bad_value') AS reason,
       column_name, line_text
FROM ({VALIDATION_RESULTS}) WHERE bad
"""

STAGE_LISTING = """
SELECT file_path, sum(strlen(line_text) + 1)::BIGINT AS size_bytes, max(staged_at) AS last_modified
FROM stage_lines GROUP BY file_path
"""

PENDING_FILES = f"""
WITH files AS (
    SELECT file_path, max(staged_at) AS file_time, count(*) AS line_count
    FROM stage_lines WHERE regexp_matches(file_path, '^({"|".join(MAIN_FOLDERS.values())})/')
    GROUP BY file_path
), successes AS (FROM copy_history WHERE status IN ('Loaded', 'Partially loaded'))
SELECT *, CASE WHEN file_path NOT IN (SELECT file_name FROM copy_history) THEN 'new'
               WHEN file_path IN (SELECT file_name FROM successes) THEN 'changed'
               ELSE 'retry' END AS reason
FROM files
WHERE NOT EXISTS (FROM successes WHERE file_name = file_path AND last_load_time >= file_time)
"""

LATEST_LOADS = """
SELECT file_name, error_count, status, last_load_time FROM copy_history
ORDER BY last_load_time DESC, file_name, status, error_count NULLS LAST LIMIT 10
"""

LOAD_RELIABILITY = """
WITH files AS (
    SELECT table_name, min(last_load_time) AS first_try,
           date_sub('microsecond', first_try,
                    min(last_load_time) FILTER (status IN ('Loaded', 'Partially loaded'))) AS delay
    FROM copy_history GROUP BY table_name, file_name
)
SELECT table_name, date_trunc('month', first_try)::DATE AS load_month, count(*) AS file_count,
       count(*) FILTER (delay = 0) AS loaded_at_once,
       count(*) FILTER (delay > 0) AS loaded_on_retry,
       count(*) - count(delay) AS never_loaded, max(delay) // 1000000 AS longest_delay_seconds
FROM files GROUP BY ALL
"""

ARRIVAL_DELAYS = f"""
SELECT date, len(sorted) AS order_count, sorted[(50 * order_count + 99) // 100] AS median_hours,
       sorted[(90 * order_count + 99) // 100] AS p90_hours, sorted[-1] AS max_hours
FROM (
    SELECT order_ts::DATE AS date,
           list_sort(list(floor(date_sub('second', order_ts, file_time) / 3600)::BIGINT)) AS sorted
    FROM ({build_valid_records_sql("order_header", ", file_time")}) WHERE order_ts IS NOT NULL GROUP BY ALL
)
"""

RESENT_FILES = f"""
WITH lines AS (
    SELECT *, regexp_extract(file_path, '^({"|".join(MAIN_FOLDERS.values())})/') AS folder,
           max(staged_at) OVER file AS file_time, count(*) OVER file AS line_count
    FROM stage_lines WHERE folder != '' WINDOW file AS (PARTITION BY file_path)
)
SELECT file_path, earlier_file, line_count, count(*) AS resent_lines
FROM (
    SELECT *, first(file_path) OVER (
        PARTITION BY folder, line_text ORDER BY file_time, file_path
    ) AS earlier_file
    FROM lines
)
WHERE file_path != earlier_file GROUP BY ALL
"""

SUBSET_CONTAINMENT = " UNION ALL ".join(
    f"""(WITH whole AS MATERIALIZED ({build_valid_records_sql(table)}),
              part AS MATERIALIZED ({build_valid_records_sql(table, folders=SUBSET_FOLDERS)})
         SELECT '{table}' AS table_name, (SELECT count(*) FROM whole) AS full_records,
                (SELECT count(*) FROM part) AS subset_records,
                (SELECT count(*) FROM (FROM part EXCEPT ALL FROM whole)) AS unmatched_records)"""
    for table in ("order_header", "order_detail")
)
