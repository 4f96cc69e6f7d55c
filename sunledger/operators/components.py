"""Connected components of a graph with node IDs of any orderable type.

The graph is contracted by alternating large-star and small-star steps (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014). The number of iterations is logarithmic in
the length of the longest path, and no step collects a node's full adjacency list in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sunledger.functions.sql import exprs
from sunledger.operators.skew import skew_aware_join
from sunledger.workspace import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's smallest lower neighbor, if it has one."""
    min_neighbors = (
        edges.groupBy("high")
        .agg(*exprs("min(low) AS lowest"))
        .withColumnRenamed("high", "low")
    )
    joined = skew_aware_join(
        edges, min_neighbors, ["low"], how="left", salt_by=["high"]
    )
    return joined.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbors to the smallest of them."""
    min_neighbors = edges.groupBy("high").agg(*exprs("min(low) AS lowest"))
    joined = skew_aware_join(edges, min_neighbors, ["high"], salt_by=["low"])
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star center or a leaf with a single edge to a center."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    nodes = endpoints.groupBy("node").agg(
        *exprs("bool_or(points_down) AND count(*) > 1 AS unsettled")
    )
    return nodes.where("unsettled").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute (node, component) rows from edges (a, b), labeling each component with its smallest node.

    The smallest node of each component is omitted from the output.
    """
    oriented_edges = edges.where("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    oriented_edges = materialize(oriented_edges.distinct())
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(
            _small_star(materialize(_large_star(oriented_edges)))
        )
    return oriented_edges.selectExpr("high AS node", "low AS component")
