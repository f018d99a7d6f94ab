"""Connected components of a graph with 64-bit integer node ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.llm.corpus import checkpoint_to_table
from hearthline.operators.joins import join_salted, salt_mask_agg


def union_find(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component after adding ``edges``.

    ``edges`` holds two rows of indices into ``roots``.
    """
    roots = roots.copy()
    while edges.size:
        endpoint_roots = roots[edges]
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = edges[:, roots[edges[0]] != roots[edges[1]]]
    return roots


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours_df = edges.groupBy("node").agg(
        F.min("other").alias("least"), salt_mask_agg("other")
    )
    return join_salted(edges, min_neighbours_df, ["node"], "other", "inner")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours_df = _with_min_neighbour(_symmetrize_edges(edges)).where(
        "other > node"
    )
    return larger_neighbours_df.selectExpr(
        "other AS node", "least(node, least) AS other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    node_expr = "if(other = least, node, other) AS node"
    return _with_min_neighbour(edges).selectExpr(node_expr, "least AS other")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    node_stats_df = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.count("*"))
    )
    return (
        node_stats_df.toDF("node", "least", "degree")
        .where("least < node AND degree > 1")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, its component's smallest node.

    Roots themselves are omitted. The large-star/small-star algorithm (Kiveris et al., 2014)
    needs a number of iterations that grows with the logarithm of the component size. It uses only
    aggregations and salted joins, so no task collects all neighbours of a high-degree node.
    """
    endpoints_df = edges.toDF("one", "two").where("one != two")
    edges = endpoints_df.selectExpr(
        "greatest(one, two) AS node", "least(one, two) AS other"
    )
    while not _is_star_forest(edges := checkpoint_to_table(edges.distinct(), "edges")):
        edges = _small_star(checkpoint_to_table(_large_star(edges).distinct(), "edges"))
    return edges.toDF("node", "root")
