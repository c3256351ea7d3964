"""Test physical plan properties that determine whether jobs scale to very large tables."""

import re
from pathlib import Path

import pytest

from tests.support import (
    SINGLE_SALE_VALUES,
    connect_duckdb,
    get_explain_output,
    settings,
    write_single_sale_tables,
    write_rows,
)
from tillhouse.operators.ordering import rank_descending, top_n_with_ties
from tillhouse.plans import (
    audits,
    documents,
    key_audits,
    loyalty,
    menu,
    sales,
    time_travel,
    views,
)
from tillhouse.schemas import SOURCE_TABLES
from tillhouse.scratch import materialize
from tillhouse.sources.tables import read_table

# Simulate large inputs for the planner: disable auto-broadcast and lower the skew thresholds.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.files.maxPartitionBytes": "128k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def write_skewed_tables(
    source_dir: str, output_dir: Path, table: str, column: str
) -> str:
    """Copy the source tables, giving a third of the rows in `table` the same `column` value."""
    with connect_duckdb(source_dir) as connection:
        for name in SOURCE_TABLES:
            skew_expr = (
                f"if(row_number() OVER () % 3 = 0, first({column}) OVER (), {column})"
            )
            columns = f"* REPLACE ({skew_expr} AS {column})" if name == table else "*"
            output_path = str(output_dir / f"{name}.parquet")
            relation = connection.sql(f"SELECT {columns} FROM {name}")
            relation.write_parquet(output_path, row_group_size=2048)
    return str(output_dir)


def ranked_orders(spark, data_dir):
    return rank_descending(
        read_table(spark, data_dir, "order_header"), "order_total", "rank"
    )


def get_final_plan(df) -> str:
    df.toArrow()
    return get_explain_output(df).split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (views.harmonized_orders, "order_detail", "order_id"),
        (views.harmonized_orders, "order_detail", "menu_item_id"),
        (views.harmonized_orders, "order_header", "truck_id"),
        (sales.brand_daily_sales, "order_detail", "order_id"),
        (sales.top_items_per_city, "order_detail", "order_id"),
        (ranked_orders, "order_header", "order_total"),
        (documents.ingredient_demand, "order_detail", "order_id"),
        (audits.order_view_loss_audit, "order_detail", "order_id"),
        (audits.order_amount_mismatches, "order_header", "order_id"),
        (key_audits.repeated_key_audit, "order_detail", "order_detail_id"),
        (time_travel.order_row_history, "order_header", "order_id"),
        (time_travel.order_version_diff, "order_header", "order_id"),
    ],
)
def test_hot_join_key_triggers_aqe_skew_join(
    spark, larger_dir, tmp_path, job, table, column
):
    data_dir = write_skewed_tables(larger_dir, tmp_path, table, column)
    with settings(spark, LARGE_SCALE_CONF):
        plan = get_final_plan(job(spark, data_dir))
    assert re.search(rf"Join\(skew=true\) \[(coalesce\()?{column}#", plan), plan


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (menu.menu_sql_lookup, "EqualTo(menu_id,10007)"),
        (menu.menu_prices_above_matching, "GreaterThan(sale_price_usd,15.0000)"),
        (documents.first_ingredient, "EqualTo(menu_item_name,Mango Sticky Rice)"),
        (views.truck_franchise_view, "EqualTo(first_name,Ilvane)"),
    ],
)
def test_predicates_are_pushed_down_through_views_and_routines(
    spark, data_dir, job, pushed
):
    assert pushed in get_explain_output(job(spark, data_dir), "formatted")


def test_order_view_reports_prune_unused_columns(spark, data_dir):
    plan = get_explain_output(sales.brand_daily_sales(spark, data_dir), "formatted")
    scans = re.findall("ReadSchema: .*", plan)
    assert not re.search(
        "e_mail|order_total|health_metrics|unit_price", " ".join(scans)
    )


def test_broadcast_is_forced_only_for_bounded_top_n(spark, data_dir):
    orders_df = read_table(spark, data_dir, "order_header")
    with settings(spark, LARGE_SCALE_CONF):
        for job in (
            views.analytics_orders,
            sales.brand_daily_sales,
            loyalty.top_loyalty_customers,
        ):
            assert "Broadcast" not in get_explain_output(job(spark, data_dir))
        plan = get_explain_output(
            top_n_with_ties(orders_df, "order_total", 100, "rank")
        )
    assert plan.count("BroadcastExchange") == 1
    assert "limit=100" in plan.split("BroadcastExchange")[1]


def get_broadcast_columns(df) -> str:
    plan = get_explain_output(df, "formatted")
    return " ".join(re.findall(r"\) BroadcastExchange\nInput (.*)", plan))


@pytest.mark.parametrize(
    "job",
    [
        views.harmonized_orders,
        sales.brand_daily_sales,
        sales.top_items_per_city,
        ranked_orders,
    ],
)
def test_joins_broadcast_lookup_tables_but_not_orders(spark, larger_dir, job):
    """Broadcasting orders would process them all in the small lookup table's single task."""
    broadcast_columns = get_broadcast_columns(job(spark, larger_dir))
    assert broadcast_columns
    assert "order_id#" not in broadcast_columns


def test_reports_count_duplicate_lookup_rows_without_join_fan_out(spark):
    def make_duplicates(table: str, count: int):
        columns = (
            f"try_cast('1' AS {f.type}) AS {f.name}" for f in SOURCE_TABLES[table]
        )
        return materialize(spark.range(count).selectExpr(*columns), table)

    lookups = ("truck", "franchise", "pos_location", "customer_loyalty", "menu")
    tables = {name: make_duplicates(name, 1000) for name in lookups}
    tables |= {
        name: make_duplicates(name, 1) for name in ("order_header", "order_detail")
    }
    assert sales.brand_daily_sales(spark, tables).first().units == 1000 ** len(lookups)


def get_shuffled_columns(df) -> list[set[str]]:
    inputs = re.findall(r"\) Exchange\nInput (.*)", get_explain_output(df, "formatted"))
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


@pytest.mark.parametrize("job", [views.harmonized_orders, views.analytics_orders])
def test_truck_and_franchise_attributes_are_not_shuffled(spark, larger_dir, job):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        shuffled_columns = set().union(*get_shuffled_columns(job(spark, larger_dir)))
    assert {"order_total", "price"} <= shuffled_columns
    assert not shuffled_columns & {
        "primary_city",
        "region",
        "country",
        "franchisee_last_name",
    }


@pytest.mark.parametrize("job", [views.analytics_orders, views.harmonized_orders])
def test_menu_item_name_is_not_shuffled_per_order_line(spark, tmp_path, job):
    def get_max_shuffle_bytes(item_name: str) -> float:
        output_dir = tmp_path / str(len(item_name))
        data_dir = write_single_sale_tables(output_dir)
        sale = {"order_id": 1, "menu_item_id": 2, "menu_item_name": item_name}
        for table, count in (("menu", 1), ("order_detail", line_count)):
            write_rows(
                output_dir / f"{table}.parquet/more.parquet", table, [sale] * count
            )
        with settings(spark, LARGE_SCALE_CONF):
            df = job(spark, data_dir)
            assert (
                df.toArrow()["menu_item_name"].to_pylist().count(item_name)
                == line_count
            )
        stage_pattern = (
            r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w)"
        )
        sizes = re.findall(stage_pattern, get_explain_output(df, "formatted"))
        return max(float(size) * 1024 ** "BKM".index(unit) for size, unit in sizes)

    line_count = 2000
    assert get_max_shuffle_bytes("pie " * 25) == get_max_shuffle_bytes("pie")


@pytest.mark.parametrize("job", [views.analytics_orders, views.harmonized_orders])
@pytest.mark.parametrize(
    ("table", "most_bytes"), [("order_detail", 90), ("order_header", 140)]
)
def test_amounts_and_customer_attributes_use_compact_shuffle_encoding(
    spark, tmp_path, job, table, most_bytes
):
    row_count = 2000
    data_dir = write_single_sale_tables(tmp_path)
    customer = {
        "customer_id": 2,
        "first_name": "Al",
        "last_name": "Bo",
        "children_count": "0",
    }
    sale = {
        **SINGLE_SALE_VALUES,
        "customer_id": 2,
        "unit_price": 5,
        "price": 5,
        "order_amount": 5,
    }
    write_rows(
        tmp_path / "customer_loyalty.parquet/more.parquet",
        "customer_loyalty",
        [customer],
    )
    write_rows(tmp_path / f"{table}.parquet/more.parquet", table, [sale] * row_count)
    with settings(spark, LARGE_SCALE_CONF):
        df = job(spark, data_dir)
        assert len(df.toArrow()) == row_count + 1
    # Only check shuffles up to the order_id join; trucks and locations are broadcast in production.
    stage_pattern = (
        r"ShuffleQueryStage \((\d+)\), Statistics\(sizeInBytes=([\d.]+) (\w)"
    )
    plan = get_explain_output(df, "formatted")
    outputs = dict(re.findall(r"\((\d+)\) ShuffleQueryStage\nOutput (.*)", plan))
    sizes = [
        float(size) * 1024 ** "BKM".index(unit)
        for node_id, size, unit in re.findall(stage_pattern, plan)
        if ("quantity#" in outputs[node_id]) != ("order_ts#" in outputs[node_id])
    ]
    assert row_count < max(sizes) <= most_bytes * row_count
