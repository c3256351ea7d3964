"""Data profiling: column statistics and the structure of VARIANT documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.documents import get_variant_type, serialize_variant_columns
from tillhouse.functions.sql_text import identifier, string_literal
from tillhouse.operators.joins import union_all
from tillhouse.operators.sketches import DISTINCT_SKETCH_BITS
from tillhouse.scratch import materialize

LEVELS_PER_PASS = 8


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute one row of statistics per column in a single scan, shuffling one row per task.

    ``blank_count`` counts empty or space-only strings, and ``padded_count`` counts other strings
    with leading or trailing spaces. ``approx_distinct`` is an estimate; all other metrics are exact.
    """
    summaries_sql = ", ".join(
        _build_column_summary_sql(name, type_name) for name, type_name in df.dtypes
    )
    summary_df = serialize_variant_columns(df).selectExpr(
        f"array({summaries_sql}) AS summaries"
    )
    return summary_df.select(F.inline("summaries"))


def extract_variant_paths(df: DataFrame, column: str) -> DataFrame:
    """Return the ``path`` and ``value_type`` of every value, at any depth, in a VARIANT column.

    Paths start at ``$`` and append ``.key`` for an object member and ``[]`` for any array element.
    Keys containing a dot, bracket or double quote are double-quoted, with inner quotes doubled.
    Each pass flattens several nesting levels and is materialized to shared storage, until no
    nested values remain.
    """
    nodes = df.select(F.inline(F.array(_build_node(F.lit("$"), F.col(column)))))
    path_dfs = []
    while not path_dfs or not nodes.isEmpty():
        for _ in range(LEVELS_PER_PASS):
            nodes = nodes.select(F.inline(_expand_node()))
        materialized_df = materialize(nodes, "json")
        path_dfs.append(
            materialized_df.filter(F.col("unopened").isNull()).drop("unopened").dropna()
        )
        nodes = materialized_df.filter(F.col("unopened").isNotNull())
    return union_all(path_dfs)


def _build_node(path: Column, value: Column) -> Column:
    return F.struct(
        path.alias("path"),
        get_variant_type(value).alias("value_type"),
        value.alias("unopened"),
    )


def _expand_node() -> Column:
    """Build an array of the current node, with its value set to null, followed by its children."""
    path, value = F.col("path"), F.col("unopened")

    def build_member_node(entry: Column) -> Column:
        quoted_key = F.format_string(
            '"%s"', F.replace(entry.key, F.lit('"'), F.lit('""'))
        )
        key = F.when(entry.key.rlike(r'\A[^.\[\]"]*\z'), entry.key).otherwise(
            quoted_key
        )
        return _build_node(F.concat(path, F.lit("."), key), entry.value)

    members = F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))
    elements = F.try_variant_get(value, "$", "array<variant>")
    children = F.coalesce(
        F.transform(members, build_member_node),
        F.transform(
            elements, lambda element: _build_node(F.concat(path, F.lit("[]")), element)
        ),
        F.array(),
    )
    parent = F.struct(path, "value_type", F.lit(None).cast("variant").alias("unopened"))
    return F.concat(F.array(parent), children)


def _build_column_summary_sql(name: str, type_name: str) -> str:
    column = identifier(name)
    text_sql = column if type_name == "string" else "CAST(NULL AS STRING)"
    hash_sql = f"if({column} IS NULL, NULL, xxhash64({column}))"
    return f"""struct(
        {string_literal(name)} AS column_name,
        {string_literal(type_name)} AS data_type,
        count(*) AS row_count,
        count(*) - count({column}) AS null_count,
        count_if(trim({text_sql}) = '') AS blank_count,
        count_if(trim({text_sql}) NOT IN ('', {text_sql})) AS padded_count,
        CAST(min({column}) AS STRING) AS min_value,
        CAST(max({column}) AS STRING) AS max_value,
        max(char_length({text_sql})) AS max_length,
        hll_sketch_estimate(hll_sketch_agg({hash_sql}, {DISTINCT_SKETCH_BITS})) AS approx_distinct
    )"""
