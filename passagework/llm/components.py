"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.sources.scratch import Scratch


def connected_components(input_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``(node, root)`` for each non-root node. A component's root is its smallest node.

    ``input_edges`` has two node columns. In each iteration, every node takes its minimum neighbour
    as its parent if that neighbour is smaller than itself. Parent edges are shortcut to the
    grandparent, and other edges are rewired to their endpoints' parents (Liu and Tarjan, 2019), so
    long chains shrink geometrically. Neighbours are reduced to a minimum rather than collected, so
    high-degree nodes are not a bottleneck.
    """
    edges = scratch.stage(_orient_edges(input_edges, *map(F.col, input_edges.columns)))
    while True:
        endpoints = edges.union(edges.select("root", F.lit(None)))
        not_converged = (F.count("root") > 0) & (F.count("*") > 1)
        by_node = endpoints.groupBy("node").agg(
            F.min("root").alias("parent"), not_converged.alias("open")
        )
        parents = scratch.stage(by_node.filter(F.col("parent").isNotNull()))
        if parents.filter("open").isEmpty():
            return edges
        root_parents = parents.select(
            F.col("node").alias("root"), F.col("parent").alias("above")
        )
        joined = edges.join(parents, "node").join(root_parents, "root", "left")
        is_parent_edge = F.col("parent") == F.col("root")
        new_src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
        edges = scratch.stage(
            _orient_edges(joined, new_src, F.coalesce("above", "root"))
        )


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    return edges.filter(src != dst).select(*endpoints).distinct()
