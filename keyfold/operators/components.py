"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The
number of iterations is logarithmic in the path length, the edge count never increases, and a node's
neighbours are only aggregated to their minimum, never collected into a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.operators.joins import lookup_join
from keyfold.sources.scratch import materialize


def link_by_shared_value(node_values: DataFrame) -> DataFrame:
    """Build edges from each ``node`` to the minimum node with the same ``value``, avoiding all-pairs edges."""
    min_nodes = node_values.groupBy("value").agg(
        F.expr("min(node) AS low"), F.expr("count(*) AS _members")
    )
    shared_values = min_nodes.filter("_members > 1").drop("_members")
    return lookup_join(node_values, shared_values, ["value"], "inner").selectExpr(
        "node AS high", "low"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its connected ``component``, given edges between ``high`` and ``low``.

    A component is identified by its minimum node, which has no output row of its own.
    """
    edges = _materialize_edges(
        edges.selectExpr("greatest(high, low) AS high", "least(high, low) AS low")
    )
    while not _has_converged(edges):
        edges = _materialize_edges(_small_star(_materialize_edges(_large_star(edges))))
    return edges.selectExpr("high AS node", "low AS component")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter("high <> low").distinct())


def _min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return (
        edges.groupBy("high")
        .agg(F.expr("min(low) AS lowest"))
        .withColumnRenamed("high", node_column)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    return lookup_join(edges, _min_neighbours(edges, "low"), ["low"]).selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the minimum of those neighbours."""
    joined = lookup_join(edges, _min_neighbours(edges, "high"), ["high"], "inner")
    return joined.selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(is_high) AND count(*) > 1 AS in_chain"))
        .filter("in_chain")
        .isEmpty()
    )
