"""Distributed and in-memory connected components for graphs with integer node ids."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.joins import KeySummary
from tallyline.sources.scratch import IterationStore, scratch_scope


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes have no output row.

    ``edge_list`` has two integer columns. Each iteration points every node at its grandparent via its
    smallest parent and moves its other edges up the tree, until every component is a star graph.
    Work on high-degree nodes is split across tasks to handle skew.
    """
    spark = edge_list.sparkSession
    endpoints = edge_list.columns
    checkpoints = IterationStore(spark)
    directed = edge_list.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
    )
    edges, metrics = checkpoints.store_measured(
        directed.filter("node != parent").distinct(), unsettled=F.count("*")
    )
    while metrics["unsettled"]:
        with scratch_scope():
            edges, metrics = checkpoints.store_measured(
                _propagate_min_parent(edges), unsettled=F.count_if("moved")
            )
    return edges.filter("node != parent").select("node", F.col("parent").alias("root"))


def _propagate_min_parent(edges: DataFrame) -> DataFrame:
    edges = edges.filter("node != parent").select("node", "parent")
    endpoints = edges.select(
        F.explode(F.array("node", "parent")).alias("node"), "parent"
    )
    min_parents = KeySummary(
        endpoints.groupBy("node").agg(
            F.min("parent").alias("lowest"), F.count("*").alias("n_rows")
        ),
        ["node"],
    )
    edges_by_parent = min_parents.attach_to(edges).select(
        F.col("node").alias("child"),
        F.col("lowest").alias("own"),
        F.col("parent").alias("node"),
    )
    is_min_parent = F.col("node") == F.col("own")
    other_endpoint = F.when(is_min_parent, F.col("child")).otherwise(F.col("own"))
    return (
        min_parents.attach_to(edges_by_parent)
        .groupBy(
            F.greatest(other_endpoint, "lowest").alias("high"),
            F.least(other_endpoint, "lowest").alias("parent"),
        )
        .agg(
            F.bool_or(~is_min_parent | (F.col("lowest") != F.col("node"))).alias(
                "moved"
            )
        )
        .withColumnRenamed("high", "node")
    )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Apply union-find to each index pair. ``roots`` and the result map each index to the smallest in its set."""
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
