"""DuckDB reference queries for the jobs in ``copies``."""

from tillhouse.schemas import RAW_TABLES

_SIZES = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n, {len(fields)} AS column_count FROM {name}"
    for name, fields in RAW_TABLES.items()
)

TRUCKS_AND_APPENDED_CLONE = """
SELECT unnest(['truck', 'truck_clone', 'truck_clone']) AS table_name, * FROM truck
"""

SCRATCH_CLONE_ROWS = """
SELECT unnest(['truck_transient', 'truck_temporary']) AS table_name, * FROM truck
"""

CLONED_TABLE_SIZES = f"""
SELECT database_name, schema_name, table_name,
       if((database_name, schema_name, table_name) = ('main', 'raw_pos', 'order_header'),
          (SELECT count(customer_id) FROM order_header), n) AS row_count,
       column_count
FROM (
    SELECT *, unnest(
        if(table_name = 'customer_loyalty', ['raw_customer'], ['raw_pos', 'raw_pos_clone'])
    ) AS schema_name
    FROM (SELECT *, unnest(['main', 'main_clone']) AS database_name FROM ({_SIZES}))
)
"""

READABILITY_BY_STEP = f"""
SELECT step_no, table_name,
       CASE step_no WHEN 1 THEN table_name != 'order_header'
                    WHEN 3 THEN table_name = 'customer_loyalty'
                    ELSE step_no != 5 END AS readable,
       if(readable, n, NULL) AS row_count
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS step_no FROM ({_SIZES}))
WHERE table_name IN ('order_header', 'order_detail', 'customer_loyalty')
"""
