"""Layered data model of the point-of-sale database: raw table locations and view definitions.

Queries are templates in which ``{name}`` is a placeholder for a raw table or an upstream view, so
one definition serves stored views, the Spark catalog, batch DataFrames and streams.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.bundles import pack_strings, pack_amounts
from tillhouse.functions.sql_text import find_placeholders
from tillhouse.schemas import MONEY_TYPE, Field
from tillhouse.sources.tables import Source, read_tables

DATABASE = "main"
CLONE_DATABASE = "main_clone"

# Stage folder of each raw table, for the full export and for the export with a subset of orders.
MAIN_FOLDERS = {
    "country": "raw_pos/country",
    "franchise": "raw_pos/franchise",
    "pos_location": "raw_pos/location",
    "menu": "raw_pos/menu",
    "truck": "raw_pos/truck",
    "order_header": "raw_pos/order_header",
    "order_detail": "raw_pos/order_detail",
    "customer_loyalty": "raw_customer/customer_loyalty",
}
SUBSET_FOLDERS = {
    **MAIN_FOLDERS,
    "order_header": "raw_pos/subset_order_header",
    "order_detail": "raw_pos/subset_order_detail",
}

# Many listings share a label (brand, menu type and item name), so the most common labels are
# dictionary-encoded. The dictionary is sent to every task, so its size is capped. All other labels
# are carried inline on their order lines.
MAX_COMMON_LABELS = 2**15
MAX_COMMON_LABEL_BYTES = 128
COMMON_LABELS = f"""
SELECT sort_array(collect_list(label)) AS labels
FROM (
    SELECT label FROM listing
    WHERE octet_length(concat_ws('', label.*)) <= {MAX_COMMON_LABEL_BYTES}
    GROUP BY label ORDER BY count(*) DESC, label LIMIT {MAX_COMMON_LABELS}
)
"""

LINE_AMOUNTS = pack_amounts("line_amounts", "unit_price", "price")
ORDER_AMOUNTS = pack_amounts("order_amounts", "order_amount", "order_total")
CARD_DETAILS = pack_strings(
    "details",
    "children_count",
    "gender",
    "marital_status",
    "phone_number",
    "first_name",
    "last_name",
    "e_mail",
)

# The menu and customer dimensions grow with the business, so each is joined at its own grain before
# the two fact tables are joined: customer details are shuffled once per order rather than once per
# line, and a line carries only the dictionary index of a common label. The small truck, franchise
# and location dimensions are joined last, so their string columns are never shuffled. Spark
# overestimates the size of a join of two small tables and would broadcast the orders instead. The
# menu join therefore has a SHUFFLE_HASH hint, which also avoids sorting the skewed lines of a
# best-selling item, and every other lookup is a base table of known size.
ENRICHED_ORDER_LINES = f"""
WITH listing AS (
    SELECT menu_item_id, struct(truck_brand_name, menu_type, menu_item_name) AS label FROM {{menu}}
),
common AS ({COMMON_LABELS}),
dish AS (
    SELECT menu_item_id, label_number, if(label_number IS NULL, label, NULL) AS rare_label
    FROM listing
    LEFT JOIN (
        SELECT posexplode(labels) AS (label_number, label)
        FROM (SELECT (SELECT labels FROM common) AS labels)
    ) USING (label)
),
line AS (
    SELECT order_detail_id, order_id, menu_item_id, line_number, quantity, {LINE_AMOUNTS.packed}
    FROM {{order_detail}}
),
sold AS (
    SELECT /*+ SHUFFLE_HASH(dish) */ line.*, dish.label_number, dish.rare_label
    FROM line
    JOIN dish ON dish.menu_item_id = line.menu_item_id
),
sale AS (
    SELECT order_id, order_ts, truck_id, location_id AS spot_id, customer_id AS card_id,
           {ORDER_AMOUNTS.packed}, order_tax_amount, order_discount_amount
    FROM {{order_header}}
),
card AS (SELECT customer_id, {CARD_DETAILS.packed} FROM {{customer_loyalty}}),
placed AS (
    SELECT sale.*, card.*
    FROM sale
    LEFT JOIN card ON card.customer_id = sale.card_id
    WHERE sale.card_id IS NOT NULL
    UNION ALL
    -- Orders of guests can match no card, and skip the shuffle by customer.
    SELECT sale.*, NULL, NULL, NULL
    FROM sale
    WHERE sale.card_id IS NULL
),
served AS (
    SELECT sold.*, placed.* EXCEPT (order_id), van.primary_city, van.region, van.country,
           van.franchise_flag, van.franchise_id, owner.first_name AS franchisee_first_name,
           owner.last_name AS franchisee_last_name, spot.location_id,
           coalesce(rare_label, get((SELECT labels FROM common), label_number)) AS label
    FROM sold
    JOIN placed ON placed.order_id = sold.order_id
    JOIN {{truck}} AS van ON van.truck_id = placed.truck_id
    JOIN {{franchise}} AS owner ON owner.franchise_id = van.franchise_id
    JOIN {{pos_location}} AS spot ON CAST(spot.location_id AS DOUBLE) = placed.spot_id
),
restored AS (
    SELECT * EXCEPT (unit_price, price, order_amount, order_total),
           {LINE_AMOUNTS.unpacked}, {ORDER_AMOUNTS.unpacked}, {CARD_DETAILS.unpacked}
    FROM served
)
SELECT order_id, truck_id, order_ts, order_detail_id, line_number, label.truck_brand_name,
       label.menu_type, primary_city, region, country, franchise_flag, franchise_id,
       franchisee_first_name, franchisee_last_name, location_id, customer_id, first_name, last_name,
       e_mail, phone_number, children_count, gender, marital_status, menu_item_id,
       label.menu_item_name, quantity, unit_price, price, order_amount, order_tax_amount,
       order_discount_amount, order_total
FROM restored
"""

DATED_ORDER_LINES = "SELECT CAST(order_ts AS DATE) AS date, * FROM {harmonized_orders}"

TRUCKS_WITH_OWNERS = """
SELECT van.*, owner.first_name AS franchisee_first_name, owner.last_name AS franchisee_last_name
FROM {truck} AS van
JOIN {franchise} AS owner ON owner.franchise_id = van.franchise_id
"""

PROFILE_COLUMNS = (
    "customer_id",
    "city",
    "country",
    "first_name",
    "last_name",
    "phone_number",
    "e_mail",
)
LOYALTY_FIELDS = (
    Field("customer_id", "bigint"),
    *map(Field, PROFILE_COLUMNS[1:]),
    Field("total_sales", MONEY_TYPE),
    Field("visited_location_ids_array", "array<double>"),
)

TRUCK_DAY_KEY = ("truck_id", "date")
DAILY_SALES_FIELDS = (
    Field("truck_id", "bigint"),
    Field("date", "date"),
    Field("order_count", "bigint"),
    Field("total_sales", MONEY_TYPE),
)

# Orders are partially aggregated before any shuffle or join, so even a skewed customer emits one
# row per task, with each location at most once in its set. Adding zero normalizes -0.0 to 0.0.
CUSTOMER_ACTIVITY = """
SELECT customer_id, sum(order_total) AS sales, collect_set(location_id + 0D) AS locations
FROM {order_header}
WHERE customer_id IS NOT NULL
GROUP BY customer_id
"""

# A profile stored n times matches each order n times, so sales are multiplied by the copy count.
# See operators.joins.unpartitioned for why the join key is wrapped in greatest().
METRICS_FROM_ACTIVITY = f"""
SELECT {", ".join(f"profile.{column}" for column in PROFILE_COLUMNS)},
       activity.sales * profile.copies AS total_sales,
       sort_array(array_distinct(activity.locations)) AS visited_location_ids_array
FROM (
    SELECT {", ".join(PROFILE_COLUMNS)}, count(*) AS copies FROM {{customer_loyalty}} GROUP BY ALL
) AS profile
JOIN {{activity}} AS activity
    ON greatest(activity.customer_id, activity.customer_id) = profile.customer_id
"""

LOYALTY_METRICS = METRICS_FROM_ACTIVITY.replace("{activity}", f"({CUSTOMER_ACTIVITY})")
ANALYTICS_ORDER_LINES = DATED_ORDER_LINES.format(
    harmonized_orders=f"({ENRICHED_ORDER_LINES})"
)


class LayerView(NamedTuple):
    """Definition of a published view. ``name`` has the form ``schema.view``."""

    name: str
    query: str
    comment: str


HARMONIZED_ORDERS = LayerView(
    "harmonized.orders_v",
    ENRICHED_ORDER_LINES,
    "Order lines with their truck, dish, franchise and customer",
)
HARMONIZED_LOYALTY = LayerView(
    "harmonized.customer_loyalty_metrics_v",
    LOYALTY_METRICS,
    "Orders summed up per loyalty customer",
)
ANALYTICS_ORDERS = LayerView(
    "analytics.orders_v",
    DATED_ORDER_LINES,
    "Order lines with their date, truck, dish, franchise and customer",
)
ANALYTICS_LOYALTY = LayerView(
    "analytics.customer_loyalty_metrics_v",
    "SELECT * FROM {harmonized_loyalty}",
    "Total sales and visited locations of each loyalty customer",
)

# Views in dependency order, keyed by the placeholder that downstream views use to reference them.
LAYER_VIEWS: Mapping[str, LayerView] = {
    "harmonized_orders": HARMONIZED_ORDERS,
    "harmonized_loyalty": HARMONIZED_LOYALTY,
    "analytics_orders": ANALYTICS_ORDERS,
    "analytics_loyalty": ANALYTICS_LOYALTY,
}


def raw_table_name(table: str, database: str = DATABASE) -> str:
    """Return the fully qualified name of a raw table. Customer PII is in a separate schema."""
    schema = "raw_customer" if table == "customer_loyalty" else "raw_pos"
    return f"{database}.{schema}.{table}"


def run_query(spark: SparkSession, query: str, source: Source) -> DataFrame:
    """Run a query template against the source tables without publishing any views."""
    return spark.sql(query, **read_tables(spark, source, find_placeholders(query)))
