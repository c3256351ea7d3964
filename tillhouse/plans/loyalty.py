"""Loyalty customer jobs: member counts, spend rankings and account linking."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.sql_text import find_placeholders
from tillhouse.functions.text import lower_case, upper_case
from tillhouse.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from tillhouse.operators.joins import prepare_lookup, matching_rows
from tillhouse.operators.ordering import top_n_with_ties, compute_cumulative_frequencies
from tillhouse.plans import model
from tillhouse.plans.sales import aggregate_sales_by
from tillhouse.registry import job
from tillhouse.scratch import materialize
from tillhouse.sources.tables import Source, read_table, read_tables


@job
def members_by_city(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct members per country and city, ignoring case and surrounding spaces.

    Names are uppercased with full Unicode case mapping, so 'Straße' matches 'STRASSE'.
    """
    location_cols = (
        upper_case(F.trim(name)).alias(name) for name in ("country", "city")
    )
    return (
        read_table(spark, source, "customer_loyalty")
        .filter(F.col("customer_id").isNotNull())
        .groupBy(*location_cols)
        .agg(F.count_distinct("customer_id").alias("member_count"))
    )


@job
def top_loyalty_customers(
    spark: SparkSession, source: Source, *, count: int = 100
) -> DataFrame:
    """Return the top rows of the loyalty view by total sales, including ties at the cutoff.

    Ranking uses only the totals. Visited locations are then collected for the top customers only.
    """
    source_dfs = read_tables(spark, source, find_placeholders(model.LOYALTY_METRICS))
    metrics_df = model.run_query(spark, model.LOYALTY_METRICS, source_dfs)
    totals_df = materialize(metrics_df.select("customer_id", "total_sales"), "totals")
    top_customers_df = top_n_with_ties(
        totals_df, "total_sales", count, "sales_rank"
    ).distinct()
    top_customers_df = materialize(top_customers_df, "leaders")
    top_ids_df = top_customers_df.select("customer_id")
    filtered_dfs = {
        name: matching_rows(df, top_ids_df) for name, df in source_dfs.items()
    }
    return (
        model.run_query(spark, model.LOYALTY_METRICS, filtered_dfs)
        .join(top_customers_df, totals_df.columns)
        .select("sales_rank", *metrics_df.columns)
        .orderBy("sales_rank", "customer_id")
    )


@job
def customer_spend_deciles(spark: SparkSession, source: Source) -> DataFrame:
    """Group loyalty customers into spend deciles to show sales concentration.

    Decile 1 holds the highest spenders. Boundaries are exact, except that tied customers all go to
    the higher-spending decile. Only known customers with a non-null total are counted, once each.
    """
    customer_ids_df = (
        read_table(spark, source, "customer_loyalty").select("customer_id").distinct()
    )
    customer_sales_df = aggregate_sales_by(spark, source, "customer_id").join(
        customer_ids_df, "customer_id"
    )
    frequencies_df = compute_cumulative_frequencies(
        customer_sales_df.filter(F.col("total_sales").isNotNull()),
        "total_sales",
        descending=True,
    )
    decile = F.expr("int(10 * rows_before DIV group_rows) + 1")
    deciles_df = frequencies_df.groupBy(decile.alias("decile")).agg(
        F.sum("frequency").alias("customer_count"),
        F.min("total_sales").alias("least_spent"),
        F.max("total_sales").alias("most_spent"),
        F.sum(F.col("total_sales") * F.col("frequency")).alias("decile_sales"),
    )
    # An unpartitioned window is safe here because it holds at most ten rows.
    grand_total = F.sum("decile_sales").over(Window.partitionBy()).cast("double")
    sales_share = F.try_divide(F.col("decile_sales").cast("double"), grand_total)
    return deciles_df.withColumn("sales_share", sales_share).orderBy("decile")


@job
def linked_loyalty_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Group loyalty accounts linked by shared contact details and total each group's sales.

    Accounts are linked by a matching email address or phone number, ignoring case and surrounding
    spaces. Links are transitive, and each group is identified by its lowest customer ID. Common
    values are not excluded, so a placeholder address creates one very large group, but its accounts
    are never expanded into all pairs.
    """
    accounts_df = read_table(spark, source, "customer_loyalty").filter(
        F.col("customer_id").isNotNull()
    )
    contacts_df = (
        accounts_df.unpivot("customer_id", ["e_mail", "phone_number"], "kind", "value")
        .filter(F.trim("value") != "")
        .select(
            "customer_id",
            F.concat("kind", lower_case(F.trim("value"))).alias("contact"),
        )
    )
    components_df = connected_components(
        build_edges_by_shared_value(contacts_df, "customer_id", "contact")
    )
    members_df = (
        accounts_df.select("customer_id")
        .distinct()
        .join(components_df.toDF("customer_id", "component"), "customer_id", "left")
        .select("customer_id", F.coalesce("component", "customer_id").alias("group_id"))
    )
    group_totals_df = (
        members_df.join(
            aggregate_sales_by(spark, source, "customer_id"), "customer_id", "left"
        )
        .groupBy("group_id")
        .agg(
            F.count("*").alias("group_size"),
            F.zeroifnull(F.sum("total_sales")).alias("group_sales"),
        )
    )
    enriched_df = members_df.join(
        prepare_lookup(group_totals_df, "group_id"), "group_id"
    )
    return enriched_df.select("customer_id", "group_id", "group_size", "group_sales")
