"""Incrementally refresh derived tables from changes in their source tables.

A refresh tracks every source table and writes only the rows affected by its changes. It falls back
to a full refresh if the last processed version of a source has expired. Each refresh function
returns whether its target table was stale.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import (
    matching_rows,
    split_by_bloom_filter,
    union_all,
    mask_partitioning,
)
from tillhouse.plans import model
from tillhouse.schemas import Field
from tillhouse.scratch import materialized_briefly
from tillhouse.warehouse import edits, merging
from tillhouse.warehouse.core import Warehouse
from tillhouse.warehouse.materialized import PendingChanges
from tillhouse.warehouse.table import Table

LEDGER_FIELDS = (*model.DAILY_SALES_FIELDS, Field("orders_version", "bigint"))


def get_or_create_metrics_table(
    warehouse: Warehouse, name: str = "main.analytics.loyalty_metrics"
) -> Table:
    """Return the metrics table, creating it empty with the loyalty view's schema if needed."""
    return warehouse.ensure_table(name, model.LOYALTY_FIELDS)


def refresh_metrics(metrics: Table, tables: Mapping[str, Table]) -> bool:
    """Recompute loyalty metrics for customers whose orders or profiles have changed."""
    return _refresh_by_key(
        metrics, model.LOYALTY_METRICS, tables, "customer_id", list(tables)
    )


def refresh_order_lines(
    target: Table, tables: Mapping[str, Table], changing: DataFrame | None = None
) -> bool:
    """Recompute enriched lines for orders with changed headers or lines, including late arrivals.

    A change to a truck, menu item, location or customer can affect any order, so it triggers a full
    refresh. Lines whose ``order_id`` is in ``changing`` are then written to separate files, so that
    a later change to those orders rewrites only those files.
    """
    keyed_tables = ["order_header", "order_detail"]
    return _refresh_by_key(
        target, model.ANALYTICS_ORDER_LINES, tables, "order_id", keyed_tables, changing
    )


def post_to_ledger(ledger: Table, orders: Table) -> bool:
    """Append the net change per truck and day from commits since the last ledger update."""
    pending = PendingChanges(ledger, [orders])
    if not pending:
        return False
    if pending.is_confined_to(orders):
        before_df, after_df = pending.differing_rows(orders)
        signed_df = before_df.withColumn("sign", F.lit(-1)).union(
            after_df.withColumn("sign", F.lit(1))
        )
        edits.insert(
            ledger, _build_ledger_entries(signed_df, orders.version), pending.progress
        )
    else:
        snapshot_df = pending.rows(orders).withColumn("sign", F.lit(1))
        edits.overwrite(
            ledger, _build_ledger_entries(snapshot_df, orders.version), pending.progress
        )
    return True


def compute_ledger_balances(ledger: Table) -> DataFrame:
    """Return the current order count and total sales per truck and day."""
    totals = (F.sum(name).alias(name) for name in ("order_count", "total_sales"))
    return (
        ledger.read()
        .groupBy(*model.TRUCK_DAY_KEY)
        .agg(*totals)
        .filter(F.col("order_count") > 0)
    )


def _refresh_by_key(
    target: Table,
    query: str,
    tables: Mapping[str, Table],
    key: str,
    keyed_tables: list[str],
    changing: DataFrame | None = None,
) -> bool:
    """Refresh ``target`` from ``query``, recomputing only the changed keys where possible.

    Each output row must depend only on those rows of ``keyed_tables`` that share its key.
    """
    pending = PendingChanges(target, tables.values())
    if not pending:
        return False
    source_dfs = {name: pending.rows(table) for name, table in tables.items()}
    if not pending.is_confined_to(*(tables[name] for name in keyed_tables)):
        splits = (
            [source_dfs]
            if changing is None
            else _split_sources_by_key(source_dfs, keyed_tables, changing.select(key))
        )
        first_df, *other_dfs = (
            model.run_query(target.spark, query, split) for split in splits
        )
        if other_dfs:
            # A union of co-partitioned DataFrames would write their rows to the same files.
            first_df = first_df.withColumns(
                {name: mask_partitioning(name) for name in first_df.columns}
            )
        edits.overwrite(target, union_all([first_df, *other_dfs]), pending.progress)
        return True
    with materialized_briefly(
        pending.changed_values(key).dropna(), "keys"
    ) as changed_keys_df:
        candidate_dfs = _split_sources_by_key(
            source_dfs, keyed_tables, changed_keys_df
        )[0]
        affected_dfs = source_dfs | {
            name: matching_rows(candidate_dfs[name], changed_keys_df)
            for name in keyed_tables
        }
        recomputed_df = model.run_query(target.spark, query, affected_dfs)
        merging.replace_keys(target, changed_keys_df, recomputed_df, pending.progress)
    return True


def _split_sources_by_key(
    source_dfs: dict[str, DataFrame], keyed_tables: list[str], keys_df: DataFrame
) -> list[dict[str, DataFrame]]:
    """Split ``keyed_tables`` by key and return one set of sources per split.

    The first split contains every row whose key is in ``keys_df``.
    """
    if (
        len(
            {
                tuple(source_dfs[name].select(keys_df.columns).dtypes)
                for name in keyed_tables
            }
        )
        > 1
    ):
        # Equal keys of different types hash differently and could land in different splits.
        return [source_dfs]
    splits = zip(
        *(split_by_bloom_filter(source_dfs[name], keys_df) for name in keyed_tables)
    )
    return [source_dfs | dict(zip(keyed_tables, split)) for split in splits]


def _build_ledger_entries(signed_orders_df: DataFrame, version: int) -> DataFrame:
    entries_df = signed_orders_df.groupBy(
        "truck_id", F.col("order_ts").cast("date").alias("date")
    ).agg(
        F.sum("sign").alias("order_count"),
        F.zeroifnull(F.sum(F.col("sign") * F.col("order_total"))).alias("total_sales"),
        F.lit(version).alias("orders_version"),
    )
    return entries_df.filter((F.col("order_count") != 0) | (F.col("total_sales") != 0))
