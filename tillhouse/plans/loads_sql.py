"""DuckDB SQL equivalents of the ``loads`` jobs."""

from collections.abc import Mapping

from tillhouse.plans.model import MAIN_FOLDERS, SUBSET_FOLDERS
from tillhouse.plans.staging_sql import (
    VALIDATION_RESULTS,
    build_column_list_sql,
    build_valid_records_sql,
    build_parsed_records_sql,
)
from tillhouse.plans.views_sql import ANALYTICS_ORDERS, LOYALTY_METRICS


def _with_loaded_table_ctes(query: str, folders: Mapping[str, str]) -> str:
    ctes = (
        f"{name} AS MATERIALIZED ({build_valid_records_sql(name, '', folders)})"
        for name in folders
    )
    return f"WITH {', '.join(ctes)} {query}"


STAGED_ORDER_LINES = _with_loaded_table_ctes(ANALYTICS_ORDERS, MAIN_FOLDERS)
SUBSET_LOYALTY_METRICS = _with_loaded_table_ctes(LOYALTY_METRICS, SUBSET_FOLDERS)
STAGED_MENU = build_valid_records_sql("menu")
STAGED_ORDER_HEADERS = build_valid_records_sql("order_header")
STAGED_CUSTOMERS = build_valid_records_sql("customer_loyalty")

STRICTLY_LOADED_TRUCKS = f"""
{build_valid_records_sql("truck")} AND NOT EXISTS (FROM ({build_parsed_records_sql("truck", MAIN_FOLDERS)}) WHERE bad)
"""

ORDER_LINES_BY_LOAD_RUN = build_valid_records_sql(
    "order_detail", ", file_path, if(file_time < '2026-01-15', 1, 2) AS load_run"
)

LOADED_AND_RESCUED_LINES = f"""
{build_valid_records_sql("order_detail", ", file_path")}
UNION ALL
SELECT {build_column_list_sql("order_detail")}, file_path
FROM ({build_parsed_records_sql("order_detail", sep=";")})
SEMI JOIN (FROM ({build_parsed_records_sql("order_detail")}) WHERE malformed) USING (file_path, line_no)
WHERE NOT bad
"""

STRICT_LOAD_OUTCOMES = f"""
SELECT table_name, count(DISTINCT file_path) AS file_count, count(line_no) AS record_count,
       count(*) FILTER (bad) AS error_count, if(error_count = 0, record_count, 0) AS rows_loaded,
       if(error_count = 0, 'Loaded', 'Load failed') AS status
FROM (SELECT unnest({list(MAIN_FOLDERS)}) AS table_name) LEFT JOIN ({VALIDATION_RESULTS}) USING (table_name)
GROUP BY table_name
"""

FILE_LOG_WITHOUT_TIMES = f"""
SELECT file_path AS file_name, table_name, count(*) AS rows_parsed,
       count(*) FILTER (NOT bad) AS rows_loaded, count(*) FILTER (bad) AS error_count,
       CASE WHEN error_count = 0 THEN 'Loaded' WHEN rows_loaded = 0 THEN 'Load failed'
            ELSE 'Partially loaded' END AS status
FROM ({VALIDATION_RESULTS}) GROUP BY file_path, table_name
"""
