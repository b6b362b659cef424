"""Distributed connected components (union-find) using only DataFrame operations.

Each iteration runs the large-star and small-star steps of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). The edge count never increases, and the number of iterations
grows only logarithmically with component size, even for a long chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from foldwright.functions.sql import aliased_columns
from foldwright.operators.groups import with_group_totals
from foldwright.sources.staging import Staging


def union_find(edge_pairs: DataFrame, staging: Staging) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component.

    ``edge_pairs`` must have two integer columns. Root nodes have no output row of their own.
    """
    edges = edge_pairs.toDF("a", "b").select(
        *aliased_columns(node="greatest(a, b)", root="least(a, b)")
    )
    edges = staging.store(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = staging.store(_small_star(_large_star(edges)))
        staging.release(previous_edges)
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = with_group_totals(
        _symmetrize_edges(edges), ["a"], "b", smallest=("min", "least(a, b)")
    )
    return edges_with_min.filter("b > a").select(
        *aliased_columns(node="b", root="smallest")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    edges_with_min = with_group_totals(
        edges, ["node"], "root", smallest=("min", "root")
    )
    return edges_with_min.select(
        *aliased_columns(node="if(root = smallest, node, root)", root="smallest")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has no other neighbour."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("a")
        .agg(*aliased_columns(degree="count(*)", least="min(b)"))
    )
    return degrees.filter("least < a AND degree > 1").count() == 0


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (a, b)")
