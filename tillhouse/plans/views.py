"""Jobs that publish named views over the tables. The views are never materialized.

A Spark catalog view can reference only named tables, so jobs that publish to the catalog take a
data directory rather than an arbitrary source. A built warehouse already includes the same views.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.routines import publish_routines
from tillhouse.functions.sql_text import find_placeholders
from tillhouse.plans import model
from tillhouse.registry import job
from tillhouse.sources.metastore import create_or_replace_view
from tillhouse.sources.tables import Source, build_file_scan_sql, register_tables

MAKES_FOR_OWNER = """
SELECT make FROM truck_v WHERE franchisee_first_name = :first AND franchisee_last_name = :last
"""


@job
def harmonized_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``harmonized.orders_v``, the denormalized view of order lines.

    Lines are inner-joined to orders, trucks, menu items, franchises and locations, and left-joined
    to loyalty customers. Duplicate join keys fan out rows. Order-level amounts repeat on every
    line, so they must not be summed from this view.
    """
    return spark.table(publish_layer_view(spark, data_dir, model.HARMONIZED_ORDERS))


@job
def analytics_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``analytics.orders_v``: the harmonized order lines with a leading order date column.

    This is the view that analysts query. Lines with no order timestamp are kept, with a null date.
    """
    return spark.table(publish_layer_view(spark, data_dir, model.ANALYTICS_ORDERS))


@job
def loyalty_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each loyalty customer's total sales and visited locations, in both layers.

    There is one row per distinct profile of a customer with orders. A duplicated profile doubles
    its total. Location ids come from the orders, including unknown ids, and are sorted ascending.
    """
    return spark.table(publish_layer_view(spark, data_dir, model.ANALYTICS_LOYALTY))


def publish_layer_view(
    spark: SparkSession, data_dir: str, view: model.LayerView
) -> str:
    """Register a view and its upstream views in the Spark catalog, and return its name."""

    def resolve_relation(name: str) -> str:
        if name in model.LAYER_VIEWS:
            return publish_layer_view(spark, data_dir, model.LAYER_VIEWS[name])
        return f"({build_file_scan_sql(spark, data_dir, name)})"

    query = view.query.format_map(
        {name: resolve_relation(name) for name in find_placeholders(view.query)}
    )
    create_or_replace_view(spark, view.name, query, view.comment)
    return view.name


def publish_menu_routines(
    spark: SparkSession, data_dir: str, schema: str = "analytics"
) -> None:
    """Register the menu view and price routines in ``schema`` so later sessions can use them."""
    create_or_replace_view(
        spark,
        f"{schema}.menu",
        build_file_scan_sql(spark, data_dir, "menu"),
        "The menu listings",
    )
    publish_routines(spark, schema)


@job
def truck_franchise_view(
    spark: SparkSession,
    source: Source,
    *,
    first_name: str = "Ilvane",
    last_name: str = "Dorquist",
) -> DataFrame:
    """Return the make of each truck operated by the given franchisee.

    The query uses a temporary view of trucks and franchisee names, which is dropped afterwards.
    Spark pushes the name predicates down through the view to the franchise table scan.
    """
    tables = {name: name for name in find_placeholders(model.TRUCKS_WITH_OWNERS)}
    register_tables(spark, source, tables)
    view_sql = model.TRUCKS_WITH_OWNERS.format(**tables)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW truck_v AS {view_sql}")
    try:
        return spark.sql(MAKES_FOR_OWNER, args={"first": first_name, "last": last_name})
    finally:
        spark.catalog.dropTempView("truck_v")
