"""DuckDB SQL equivalents of the ``time_travel`` jobs."""


def _build_orders_snapshot_sql(commit_filter: str) -> str:
    return f"""
        FROM order_header ANTI JOIN (FROM order_changes WHERE {commit_filter}) USING (order_id)
        UNION ALL
        SELECT * EXCLUDE (change_id, statement_id, committed_at, op)
        FROM order_changes WHERE {commit_filter}
        QUALIFY op != 'DELETE' AND 1 = row_number() OVER (
            PARTITION BY order_id ORDER BY committed_at DESC, change_id DESC
        )
    """


CURRENT_ORDERS = _build_orders_snapshot_sql("true")
ORDERS_AT_TIMESTAMP = _build_orders_snapshot_sql(
    "committed_at <= '2026-03-02 02:00:00'"
)
ORDERS_BEFORE_STATEMENT = _build_orders_snapshot_sql(
    "committed_at < (SELECT min(committed_at) FROM order_changes WHERE statement_id = 'stmt-5')"
)
ORDERS_AT_OFFSET = _build_orders_snapshot_sql(
    "committed_at <= (SELECT max(committed_at) - INTERVAL 6 SECOND FROM order_changes)"
)

CHANGED_ORDERS = f"""
WITH earlier AS ({_build_orders_snapshot_sql("committed_at <= '2026-02-02 02:00:00'")}),
later AS ({CURRENT_ORDERS}),
differing AS ((FROM earlier EXCEPT ALL FROM later) UNION (FROM later EXCEPT ALL FROM earlier))
SELECT order_id,
       CASE WHEN b.n IS NULL THEN 'inserted' WHEN a.n IS NULL THEN 'deleted'
            ELSE 'updated' END AS change_type,
       coalesce(b.n, 0) AS rows_before, coalesce(a.n, 0) AS rows_after,
       b.total AS total_before, a.total AS total_after
FROM (SELECT DISTINCT order_id FROM differing)
LEFT JOIN (SELECT order_id, count(*) n, sum(order_total) total FROM earlier GROUP BY 1) b
    USING (order_id)
LEFT JOIN (SELECT order_id, count(*) n, sum(order_total) total FROM later GROUP BY 1) a
    USING (order_id)
"""

ORDER_ROW_HISTORY = """
WITH written AS (
    SELECT *, NULL::TIMESTAMP AS valid_from FROM order_header
    UNION ALL
    SELECT * EXCLUDE (change_id, statement_id, committed_at, op), committed_at FROM order_changes
    QUALIFY op != 'DELETE' AND change_id = max(change_id) OVER (PARTITION BY order_id, committed_at)
)
SELECT *, (
    SELECT min(committed_at) FROM order_changes c
    WHERE c.order_id = written.order_id AND committed_at > coalesce(valid_from, '-infinity')
) AS valid_to
FROM written
"""

COMMIT_IMPACT = f"""
SELECT committed_at, count(*) FILTER (edge = 'valid_from') AS rows_added,
       count(*) FILTER (edge = 'valid_to') AS rows_removed,
       coalesce(sum(if(edge = 'valid_from', order_total, -order_total)), 0) AS sales_change
FROM (UNPIVOT ({ORDER_ROW_HISTORY}) ON valid_from, valid_to INTO NAME edge VALUE committed_at)
GROUP BY committed_at
"""

VERSIONS_AFTER_EXPIRY = f"""
WITH moments AS (
    SELECT committed_at AS made_at FROM order_changes UNION SELECT TIMESTAMP '-infinity'
), versions AS (
    SELECT row_number() OVER (ORDER BY made_at) - 1 AS version,
           lead(made_at) OVER (ORDER BY made_at) AS replaced_at,
           (SELECT count(*) FROM ({_build_orders_snapshot_sql("committed_at <= made_at")})) AS stored_rows
    FROM moments
)
SELECT retention_days, version, replaced_at,
       coalesce(replaced_at >= TIMESTAMP '2026-06-01' - to_days(retention_days), true) AS retained,
       if(retained, stored_rows, NULL) AS row_count
FROM (SELECT *, unnest([90, 0]) AS retention_days FROM versions)
"""

MODEL_YEARS_BY_READ_MODE = """
SELECT 'current' AS read_mode, truck_id, 1026::BIGINT AS year FROM truck
UNION ALL SELECT unnest(['at_timestamp', 'before_statement']), truck_id, year FROM truck
"""

UNDONE_ORDERS = f"""
WITH outcomes AS (
    SELECT order_id, last(statement_id ORDER BY committed_at, change_id) = 'stmt-3' AS restored
    FROM order_changes GROUP BY order_id HAVING bool_or(statement_id = 'stmt-3')
),
live AS (SELECT order_id, count(*) n, sum(order_total) total FROM ({CURRENT_ORDERS}) GROUP BY 1),
wanted AS (
    SELECT order_id, count(*) n, sum(order_total) total
    FROM ({_build_orders_snapshot_sql("statement_id != 'stmt-3'")}) GROUP BY 1
)
SELECT order_id, if(restored, 'restored', 'superseded') AS outcome,
       coalesce(live.n, 0) AS rows_before,
       coalesce(if(restored, wanted.n, live.n), 0) AS rows_after,
       live.total AS total_before, if(restored, wanted.total, live.total) AS total_after
FROM outcomes LEFT JOIN live USING (order_id) LEFT JOIN wanted USING (order_id)
"""
