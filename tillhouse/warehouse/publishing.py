"""Expose a table as a view in the Spark catalog, for sessions that do not use this library."""

from tillhouse.functions.sql_text import identifier
from tillhouse.schemas import names
from tillhouse.sources.metastore import create_or_replace_view
from tillhouse.warehouse.folders import FILE_PATH_SQL, FOLDER_PATH_SQL, PARTITION_COLUMN
from tillhouse.warehouse.history import LOG_SCHEMA, Content
from tillhouse.warehouse.table import Table, log_folder

# The log comes first in the query so that Spark lists it before the data files it references.
CURRENT_ROWS = f"""
WITH entries AS (SELECT from_json(value, '{LOG_SCHEMA}') AS entry FROM text.{{log}}),
moves AS (SELECT stack(2, entry.added, 1, entry.removed, -1) AS (parts, step) FROM entries),
listed AS (
    SELECT path FROM (SELECT inline(parts), step FROM moves)
    WHERE content = '{Content.ROWS}' GROUP BY path HAVING sum(step) > 0
)
SELECT {{columns}}
FROM (SELECT *, {FILE_PATH_SQL} AS _file, {FOLDER_PATH_SQL} AS _folder FROM parquet.{{files}})
LEFT SEMI JOIN listed
    ON substring_index(listed.path, '/', 4) = _folder AND listed.path IN (_file, _folder)
"""


def publish_table(table: Table, view_name: str, comment: str = "") -> None:
    """Create a view, named as ``schema.view``, that always shows the table's current version.

    The view joins the table's files with its log on every read, so commits need not refresh it.
    The trade-off is that it also scans replaced files until they are cleaned up.
    """
    if not table.history.parts(Content.ROWS):
        # Spark needs at least one file under the path to infer the schema.
        table.record(
            "regroup", table.folders.write(table.id, table.read(), Content.ROWS)
        )
    file_store = table.folders.files
    table_ids = ",".join([table.id, *table.history.ancestors])
    query = CURRENT_ROWS.format(
        log=identifier(file_store.literal_url(log_folder(table.id))),
        files=identifier(
            f"{file_store.literal_url('data')}/{{{table_ids}}}/{Content.ROWS}-*/{PARTITION_COLUMN}=*"
        ),
        columns=", ".join(map(identifier, names(table.fields))),
    )
    create_or_replace_view(table.spark, view_name, query, comment)
