"""The k-core of the bipartite rating graph, computed by iteratively pruning low-degree users and movies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from reelwise.operators.joins import join_lookup, measured
from reelwise.operators.statistics import MIN_RATINGS
from reelwise.sources.scratch import materialize


def compute_k_core(
    ratings: DataFrame, min_movies: int = 20, min_users: int = MIN_RATINGS
) -> DataFrame:
    """Return ``side, id, n_links`` for the largest subgraph in which every node meets its minimum degree.

    Users need ``min_movies`` movies and movies need ``min_users`` users. Each iteration removes the nodes below their
    threshold and decrements only their neighbours' degrees, so the shuffle is proportional to what is removed. The
    edge table is compacted only once half of it is stale. Iterates until convergence.
    """
    edges = materialize(ratings.select("user_id", "movie_id").distinct())
    n_stored_edges = edges.count()
    nodes = materialize(
        _compute_degrees(edges, "user").union(_compute_degrees(edges, "movie"))
    )
    is_low_degree = col("n_links") < when(_is_side("user"), min_movies).otherwise(
        min_users
    )
    while True:
        n_to_prune, n_active_edges = nodes.agg(
            count_if(is_low_degree), F.sum(when(_is_side("user"), col("n_links")))
        ).first()
        if not n_to_prune:
            return nodes
        if n_active_edges and 2 * n_active_edges <= n_stored_edges:
            user_edges = materialize(_get_incident_edges(edges, nodes, "user"))
            edges = materialize(_get_incident_edges(user_edges, nodes, "movie"))
            n_stored_edges = n_active_edges
        nodes = materialize(_prune_nodes(nodes, is_low_degree, edges))


def _prune_nodes(
    nodes: DataFrame, is_low_degree: Column, edges: DataFrame
) -> DataFrame:
    """Remove low-degree nodes and decrement the degrees of their remaining neighbours."""
    pruned_nodes = nodes.filter(is_low_degree)
    movie_decrements = _compute_degrees(
        _get_incident_edges(edges, pruned_nodes, "user"), "movie"
    )
    user_decrements = _compute_degrees(
        _get_incident_edges(edges, pruned_nodes, "movie"), "user"
    )
    decrements = movie_decrements.union(user_decrements).withColumnRenamed(
        "n_links", "n_lost"
    )
    remaining_nodes = nodes.filter(~is_low_degree).join(
        decrements, ["side", "id"], "left"
    )
    return remaining_nodes.select(
        "side", "id", (col("n_links") - zeroifnull("n_lost")).alias("n_links")
    )


def _is_side(side: str) -> Column:
    return col("side") == side


def _get_incident_edges(edges: DataFrame, nodes: DataFrame, side: str) -> DataFrame:
    ids = nodes.filter(_is_side(side)).select(col("id").alias(f"{side}_id"))
    return join_lookup(edges, measured(ids), f"{side}_id", "left_semi")


def _compute_degrees(edges: DataFrame, side: str) -> DataFrame:
    degrees = edges.groupBy(col(f"{side}_id").alias("id")).agg(
        count("*").alias("n_links")
    )
    return degrees.select(lit(side).alias("side"), "id", "n_links")
