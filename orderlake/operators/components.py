"""Connected components of a graph with integer node ids.

Follows the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014). The number of edges never grows, and a path of n nodes converges in about log n iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import skew_safe_join
from orderlake.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), return one (`node`, `component`) row per node connected to a smaller node.

    The component id is its minimum node id. That node is omitted from the output.
    """
    edges = input_edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")
    )
    edges = materialize(_clean_edges(edges))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.select("node", F.col("other").alias("component"))


def _clean_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("node") != F.col("other")).distinct()


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges.select(F.inline(F.array(F.struct("node", "other"), reversed_edge)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.count("*").alias("count"))
    )
    return nodes.filter(
        (F.col("least") < F.col("node")) & (F.col("count") > 1)
    ).isEmpty()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add `least`, the minimum id among each edge's `node` and that node's neighbours."""
    min_neighbours = edges.groupBy("node").agg(
        F.least(F.min("other"), F.col("node")).alias("least")
    )
    return skew_safe_join(edges, min_neighbours, ["node"], "inner", ["other"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrise_edges(edges)).filter(
        F.col("other") > F.col("node")
    )
    return larger_neighbours.select(
        F.col("other").alias("node"), F.col("least").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return _clean_edges(
        _with_min_neighbour(edges).select(
            source_node.alias("node"), F.col("least").alias("other")
        )
    )
