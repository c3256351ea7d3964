"""Retention policies for table history and dropped tables."""

from dataclasses import asdict, replace
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tillhouse.functions.times import timestamp_literal
from tillhouse.warehouse.core import Warehouse
from tillhouse.warehouse.table import Table


def set_retention(table: Table, days: int) -> None:
    """Set how long replaced versions are retained. With 0, each commit expires all earlier ones."""
    if days < 0:
        raise ValueError("the retention cannot be negative")
    table.record(
        "retain", definition=asdict(replace(table.definition, retention_days=days))
    )


def expire_history(table: Table, now: datetime | None = None) -> None:
    """Expire the versions replaced strictly before ``now`` minus the retention period.

    A change feed commit replaces a version at its ``committed_at``. The current version is kept.
    """
    cutoff = (now or table.clock()) - timedelta(days=table.definition.retention_days)
    is_recent = F.coalesce("committed_at", "written_at") >= timestamp_literal(cutoff)
    oldest_version_expr = F.coalesce(F.min("version") - 1, F.lit(table.version))
    (oldest_version,) = (
        table.versions()
        .filter(is_recent & (F.col("version") > 0))
        .agg(oldest_version_expr)
        .first()
    )
    if oldest_version > table.history.oldest_version:
        table.record("expire", oldest_version=oldest_version)


def expire_dropped(
    warehouse: Warehouse, namespace: str = "", now: datetime | None = None
) -> list[str]:
    """Expire dropped tables that are past their retention period and return their names."""
    now = now or warehouse.clock()
    expired = {
        table_id: name
        for name, table_id, dropped_at in warehouse.catalog.dropped_tables(namespace)
        if dropped_at
        + timedelta(warehouse.table_by_id(table_id).definition.retention_days)
        < now
    }
    if expired:
        warehouse.catalog.forget(expired)
    for table in map(warehouse.table_by_id, expired):
        table.record("expire", oldest_version=table.version + 1)
    return list(expired.values())
