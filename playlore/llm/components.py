"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from playlore.operators.joins import lookup_join
from playlore.scratch import materialize_and_clean_up, materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges ``a, b``, return ``node, root``, where the root is the component's smallest node.

    Root nodes are omitted. The number of iterations is logarithmic and the edge count never grows.
    No step collects a node's neighbours, so component size and node degree are not limited.
    """
    directed = pairs.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    edges = materialize(directed)
    while not _is_star_forest(edges):
        edges = materialize_and_clean_up(
            edges.sparkSession, partial(_contract_edges, edges)
        )
    return edges


def find_local_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's component, for a graph that fits in one task."""
    roots = np.arange(n_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _contract_edges(edges: DataFrame) -> DataFrame:
    # Large-star: redirect each node's incoming edges to its smallest out-neighbour.
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    joined = lookup_join(edges, min_neighbours, ["root"], "left")
    edges = materialize(joined.selectExpr("node", "coalesce(lowest, root) AS root"))
    # Small-star: connect each node and its out-neighbours to the smallest of them.
    stars = lookup_join(
        edges, edges.groupBy("node").agg(F.min("root").alias("lowest")), ["node"]
    )
    return stars.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either a single outgoing edge or only incoming edges."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, points)")
    nodes = endpoints.groupBy("node").agg(
        expr("max(points) = 1 AND count(*) > 1 AS is_open")
    )
    return nodes.filter("is_open").count() == 0
