"""Local and distributed connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cohortlens.llm.frames import materialize
from cohortlens.operators.joins import join_skewed


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node ID in each node's connected component."""
    root = np.arange(num_nodes)
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    return root


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node; the root is its component's smallest node.

    ``edges`` has columns ``node`` and ``parent``. Alternates large-star and small-star steps
    (Kiveris et al., 2014). Neither step increases the edge count or collects a node's neighbours
    in a single task.
    """
    oriented = edges.selectExpr(
        "greatest(node, parent) AS node", "least(node, parent) AS parent"
    )
    edges = materialize(oriented.filter("node != parent").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.withColumnRenamed("parent", "root")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    min_parents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = join_skewed(edges, min_parents, ["parent"], "left")
    return joined.selectExpr("node", "coalesce(lowest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    joined = join_skewed(edges, _min_parents(edges), ["node"])
    relinked = joined.selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    )
    return relinked.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    flags = endpoints.groupBy("node").agg(
        expr("bool_or(has_parent) AND count(*) > 1 AS tangled")
    )
    return flags.filter("tangled").count() == 0
