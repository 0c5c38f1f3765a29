"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from colsift.frames import aggregate
from colsift.llm.common.steps import stored, aggregate_for_skew_join


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``input_edges`` has two columns of node ids. Each step uses joins and partial min aggregations,
    so a high-degree node's edges are never collected in one task. Long chains shrink geometrically.
    """
    pairs = input_edges.toDF("a", "b").filter("a != b")
    edges = pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    while True:
        edges = stored(edges.distinct(), "component-edges")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with the minimum of itself and its neighbours."""
    min_neighbours = aggregate_for_skew_join(
        edges, "node", lowest="min(root)"
    ).withColumnRenamed("node", "root")
    return edges.join(min_neighbours, "root", "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = aggregate_for_skew_join(edges, "node", lowest="min(root)")
    return edges.join(min_neighbours, "node").selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree one."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    degrees = aggregate(endpoints, ["id"], points="bool_or(points)", degree="count(*)")
    return degrees.filter("points AND degree > 1").count() == 0
