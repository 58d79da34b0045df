"""Connected components for graphs with 64-bit integer node ids."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, stack, when

from riskloom.llm.scratch import Scratch
from riskloom.llm.skew import with_group_aggregates


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return (node, root), mapping each non-root node to the minimum node id in its component.

    Input edges (node, root) must have root < node and may contain duplicates. Large-star and small-star steps
    (Kiveris et al., 2014) alternate until the graph is a star forest, which takes a roughly logarithmic number of
    rounds. No step collects all of a node's neighbours in one task.
    """
    edges = scratch.write(edges.select("node", "root").distinct())
    while not _is_star_forest(edges):
        edges = scratch.write(_small_star(_large_star(edges)))
    return edges


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node id in each node's component, for a graph small enough to process in one task."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "node", "root", "root", "node").alias("center", "neighbor")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    bounds = (
        _symmetrize_edges(edges)
        .groupBy("center")
        .agg(F.min("neighbor").alias("least"), F.max("neighbor").alias("most"))
    )
    return bounds.filter(
        (col("least") < col("center")) & (col("least") < col("most"))
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = with_group_aggregates(
        _symmetrize_edges(edges), ["center"], ["neighbor"], least=(F.min, "neighbor")
    )
    edges_to_larger = edges_with_min.filter(col("neighbor") > col("center"))
    return edges_to_larger.select(
        col("neighbor").alias("node"), least("least", "center").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges_with_min = with_group_aggregates(
        edges, ["node"], ["root"], least=(F.min, "root")
    )
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return edges_with_min.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()
