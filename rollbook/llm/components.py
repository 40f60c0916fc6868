"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join
from rollbook.sources.scratch import IterationState, materialize


def _with_min_parent(links: DataFrame, join_key: str) -> DataFrame:
    min_parents = links.groupBy(F.col("node").alias(join_key)).agg(
        F.min("parent").alias("lowest")
    )
    return lookup_join(links, min_parents, [join_key])


def _compress_paths(links: DataFrame) -> DataFrame:
    """Link each node to its grandparents, then link the node and its other parents to its smallest parent."""
    grandparent_links = _with_min_parent(links, "parent").selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    )
    joined = _with_min_parent(materialize(grandparent_links.distinct()), "node")
    return joined.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = links.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, up, down)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("sum(up) + max(down) AS roles"))
        .filter("roles > 1")
        .count()
        == 0
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    No step increases the edge count, and neighbours are reduced by aggregation, so nodes may have any degree.
    """
    directed_edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
    )
    state = IterationState(edges.sparkSession)
    links = state.store(directed_edges.distinct)
    while not _is_star_forest(links):
        links = state.store(partial(_compress_paths, links))
    return links.withColumnRenamed("parent", "root")
