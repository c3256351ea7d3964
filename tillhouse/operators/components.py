"""Find connected components of ids that share values, without generating all pairs of ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import prepare_lookup
from tillhouse.scratch import materialize


def build_edges_by_shared_value(
    memberships: DataFrame, node: str, value: str
) -> DataFrame:
    """Connect each node to the smallest node with the same value: n - 1 edges for n nodes."""
    min_nodes = (
        memberships.groupBy(value)
        .agg(F.min(node).alias("low"), F.max(node).alias("_greatest"))
        .filter(F.col("low") < F.col("_greatest"))
    )
    links = memberships.join(prepare_lookup(min_nodes, value), value).select(
        F.col(node).alias("high"), "low"
    )
    return links.filter(F.col("high") != F.col("low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by its smallest node (the root).

    ``links`` is an edge list with ``high`` > ``low``. Large-star and small-star steps (Kiveris et
    al., "Connected Components in MapReduce and Beyond", 2014) shorten all paths geometrically and
    never increase the edge count. Each step is a partial aggregate and a join that Spark can split,
    so no task holds all neighbours of a high-degree node. Every iteration is materialized to
    shared storage.

    Most nodes are leaves, with a single edge to a smaller node. They are excluded from the
    iterations and inherit that node's component at the end.
    """
    links = materialize(links, "links")
    leaves = _compute_node_degrees(links).filter(
        F.col("is_high") & (F.col("degree") == 1)
    )
    leaves = leaves.select(F.col("node").alias("high"), F.lit(True).alias("is_leaf"))
    flagged_links = materialize(
        links.join(prepare_lookup(leaves, "high"), "high", "left"), "links"
    )

    core_links = flagged_links.filter(F.col("is_leaf").isNull()).drop("is_leaf")
    while not _is_star_forest(core_links):
        core_links = materialize(_small_star(_large_star(core_links)), "links")
    core_components = core_links.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )
    leaf_components = flagged_links.filter("is_leaf").join(
        core_components, F.col("low") == F.col("node"), "left"
    )
    return core_components.union(
        leaf_components.select("high", F.coalesce("component", "low"))
    )


def _find_min_neighbours(links: DataFrame, name: str) -> DataFrame:
    min_neighbours = links.groupBy(F.col("high").alias(name)).agg(
        F.min("low").alias("least")
    )
    return prepare_lookup(min_neighbours, name)


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    joined_df = links.join(_find_min_neighbours(links, "low"), "low", "left")
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined_df = links.join(_find_min_neighbours(links, "high"), "high")
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(
        new_high.alias("high"), F.col("least").alias("low")
    ).distinct()


def _compute_node_degrees(links: DataFrame) -> DataFrame:
    """Return each ``node``, its ``degree``, and whether it ``is_high`` in any of its edges."""
    endpoints = links.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.bool_or("is_high").alias("is_high")
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has exactly one edge."""
    return (
        _compute_node_degrees(links)
        .filter(F.col("is_high") & (F.col("degree") > 1))
        .isEmpty()
    )
