"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and a chain of n nodes converges in about log n iterations. Each step is an
aggregation and a salted join, so no single task processes all neighbours of a high-degree node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least, lit

from tillstar.operators.joins import join_spread
from tillstar.operators.staging import restage, stage


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (minimum node id) and the component's ``size``.

    ``nodes`` has one column of distinct ids, and ``edges`` has two columns of node ids.
    """
    node_roots = find_component_roots(edges)
    sizes = node_roots.groupBy("component").agg((count("*") + 1).alias("size"))
    labelled = (
        nodes.toDF("node")
        .join(node_roots, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    return join_spread(labelled, sizes, "component", "node", probe=node_roots).select(
        "node", "component", coalesce("size", lit(1)).alias("size")
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, the minimum node id it is connected to."""
    oriented_edges = (
        edges.toDF("a", "b")
        .where("a != b")
        .select(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
    )
    oriented_edges = stage(oriented_edges.distinct(), "links")
    while not _is_star_forest(oriented_edges):
        oriented_edges = restage(
            oriented_edges,
            _small_star(_large_star(oriented_edges), oriented_edges),
            "links",
        )
    return oriented_edges.toDF("node", "component")


def _min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_column, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    return join_spread(edges, _min_neighbours(edges, "low"), "low", "high").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame, staged_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour.

    Hot keys are sampled from ``staged_edges``, which has the same ``high`` endpoints.
    """
    return (
        join_spread(
            edges, _min_neighbours(edges, "high"), "high", "low", probe=staged_edges
        )
        .selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), F.max("is_high").alias("leaf")
    )
    return degrees.where("leaf AND links > 1").isEmpty()
