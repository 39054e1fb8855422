"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, when

from reelwise.llm.frames import write_intermediate
from reelwise.operators.joins import join_lookup


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, return ``(node, root)`` for each non-root node. A component's root is its smallest node.

    In each iteration, a node's parent is its minimum neighbour with a smaller id. Parent edges are shortcut to the
    grandparent, and all other edges are rewired to the parents of their endpoints (Liu and Tarjan, "Simple Concurrent
    Labeling Algorithms for Connected Components", 2019). The edge count never grows, and long paths halve in length.
    The minimum is aggregated map-side and the joins are salted, so high-degree nodes do not cause task skew.
    """
    edges = write_intermediate(_orient_edges(input_edges))
    while True:
        parents = write_intermediate(
            edges.groupBy("high").agg(F.min("low").alias("parent"))
        )
        joined = join_lookup(edges, parents, "high")
        joined = join_lookup(
            joined, parents.toDF("low", "low_parent"), "low", "left", sample_from=edges
        )
        is_parent_edge = col("low") == col("parent")
        changes = Observation()
        rewired_edges = joined.observe(
            changes,
            count_if(~is_parent_edge | col("low_parent").isNotNull()).alias("n"),
        ).select(
            when(is_parent_edge, col("high")).otherwise(col("parent")).alias("a"),
            coalesce("low_parent", "low").alias("b"),
        )
        edges = write_intermediate(_orient_edges(rewired_edges))
        if edges.isEmpty() or not changes.get["n"]:
            return edges.toDF("node", "root")


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("a", "b").alias("high"), least("a", "b").alias("low")
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()
