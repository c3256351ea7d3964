"""DuckDB reference query for the job in ``catch_up``."""

from tillhouse.plans.catch_up import AMOUNT_COLUMNS
from tillhouse.plans.staging_sql import build_column_list_sql, build_parsed_records_sql
from tillhouse.plans.time_travel_sql import CURRENT_ORDERS
from tillhouse.schemas import RAW_TABLES


def _build_table_report_sql(table: str) -> str:
    current_orders_sql = CURRENT_ORDERS.replace("FROM order_header", "FROM loaded")
    return f"""(
        WITH staged AS MATERIALIZED (
            SELECT *, EXISTS (
                FROM copy_history WHERE file_name = file_path AND last_load_time >= file_time
                                    AND status IN ('Loaded', 'Partially loaded')
            ) AS skipped
            FROM ({build_parsed_records_sql(table)})
        ),
        loaded AS (
            FROM {table} UNION ALL SELECT {build_column_list_sql(table)} FROM staged WHERE NOT (skipped OR bad)
        ),
        final AS ({current_orders_sql if table == "order_header" else "FROM loaded"})
        SELECT '{table}' AS table_name,
               count(DISTINCT file_path) FILTER (skipped) AS files_skipped,
               count(DISTINCT file_path) FILTER (NOT skipped) AS files_read,
               (SELECT count(*) FROM {table}) AS rows_before,
               count(*) FILTER (NOT skipped AND NOT bad) AS rows_loaded,
               count(*) FILTER (NOT skipped AND bad) AS rows_rejected,
               (SELECT count(*) FROM final) AS rows_after,
               (SELECT sum({AMOUNT_COLUMNS.get(table, "NULL")}::DECIMAL(38,4)) FROM final) AS total_after
        FROM staged
    )"""


CATCH_UP_REPORT = " UNION ALL ".join(map(_build_table_report_sql, RAW_TABLES))
