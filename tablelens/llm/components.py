"""Distributed connected components, computed without collecting edges to the driver."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from tablelens.llm.frames import join_salted
from tablelens.runtime import materialize


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, for a small in-memory graph."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    Input and output rows are (``node``, ``root``) edges, where ``root`` is the smaller endpoint.
    The smallest node of a component has no output row. Iterations alternate the large-star and small-star
    steps (Kiveris et al., "Connected components in MapReduce and beyond"), so a chain of n nodes takes
    about log n iterations. Minima are pre-aggregated and joins are salted because star centres are hot keys.
    """
    edges = materialize(edges.select("node", "root").filter("root < node").distinct())
    while not _is_star_forest(edges):
        min_roots = edges.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("least")
        )
        large_star = join_salted(edges, min_roots, "root", "node").select(
            "node", coalesce("least", "root").alias("root")
        )
        large_star = materialize(large_star)
        min_roots = large_star.groupBy("node").agg(F.min("root").alias("least"))
        new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
        edges = join_salted(large_star, min_roots, "node", "root").select(
            new_node.alias("node"), col("least").alias("root")
        )
        edges = materialize(edges.distinct())
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that each node has at most one root and that no root has a root of its own."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node, 1 AS up), struct(root AS node, 0 AS up)))"
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("up").alias("up"), count("*").alias("all")
    )
    return degrees.filter("up > 0 AND all > 1").count() == 0
