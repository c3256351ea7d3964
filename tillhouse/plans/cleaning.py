"""Jobs that write cleaned versions of raw tables. The raw tables are not modified."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.conversion import (
    cast_if_matches,
    parse_timestamp_sql,
    build_number_pattern,
)
from tillhouse.operators.duplicates import deduplicate_by_mode, without_copies
from tillhouse.plans.procedures import create_working_clone
from tillhouse.plans.raw_layer import prepare_warehouse
from tillhouse.registry import job
from tillhouse.schemas import MONEY_TYPE
from tillhouse.sources.tables import Source, read_table
from tillhouse.warehouse import edits
from tillhouse.warehouse.core import Warehouse

log = logging.getLogger(__name__)

CHARGE_PATTERN = build_number_pattern(30)


@job
def order_charges_table(
    spark: SparkSession, source: Source, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the serving time, tax and discount of each order as typed values instead of strings.

    Blank strings are treated as missing. Other unparseable strings, such as '1,25' or '10%', are
    not coerced: they become null and are counted in ``unreadable_fields``.
    """
    parse_exprs = {
        "served_ts": parse_timestamp_sql("served_ts"),
        "order_tax_amount": cast_if_matches(
            "order_tax_amount", CHARGE_PATTERN, MONEY_TYPE
        ),
        "order_discount_amount": cast_if_matches(
            "order_discount_amount", CHARGE_PATTERN, MONEY_TYPE
        ),
    }
    trimmed_df = _trim_strings_to_null(
        read_table(spark, source, "order_header").select("order_id", *parse_exprs)
    )
    parsed_columns = {
        f"{name}_value": F.expr(expr) for name, expr in parse_exprs.items()
    }
    parse_error_count = sum(
        (F.col(raw_name).isNotNull() & F.col(parsed_name).isNull()).cast("int")
        for raw_name, parsed_name in zip(parse_exprs, parsed_columns)
    )
    warehouse = warehouse or Warehouse.scratch(spark)
    charges = warehouse.create_table_as(
        "main.harmonized.order_charges",
        trimmed_df.withColumns(parsed_columns).select(
            "order_id", *parsed_columns, parse_error_count
        ),
        columns=("order_id", "served_at", "tax", "discount", "unreadable_fields"),
        replace=True,
    )
    return charges.read()


@job
def remove_repeated_lines(
    spark: SparkSession, source: Source, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Delete exact duplicates caused by re-sent files from a clone of the order lines.

    One row is kept from each set of identical rows. Lines that only share an id are conflicts
    rather than duplicates, so they are all kept. Returns the rows of the stored clone.
    """
    warehouse = prepare_warehouse(spark, source, ["order_detail"], warehouse)
    clone = create_working_clone(warehouse, "order_detail")
    deleted_count = edits.retain(
        clone, lambda df: without_copies(df, "order_detail_id")
    )
    log.info("deleted %d copies of order lines", deleted_count)
    return clone.read()


@job
def customer_golden_records(
    spark: SparkSession, source: Source, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store exactly one profile per loyalty customer, so that joins to orders never fan out.

    Strings are trimmed, and blank strings are treated as missing. Where a customer's rows conflict,
    each column takes its most frequent value. Rows with a null ``customer_id`` are excluded.
    """
    customers = read_table(spark, source, "customer_loyalty").filter(
        F.col("customer_id").isNotNull()
    )
    profiles = deduplicate_by_mode(_trim_strings_to_null(customers), "customer_id")
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.create_table_as(
        "main.harmonized.customers", profiles, replace=True
    ).read()


def _trim_strings_to_null(df: DataFrame) -> DataFrame:
    """Trim spaces from every string column and replace the resulting empty strings with null."""
    string_columns = [name for name, type_name in df.dtypes if type_name == "string"]
    return df.withColumns(
        {name: F.nullif(F.trim(name), F.lit("")) for name in string_columns}
    )
