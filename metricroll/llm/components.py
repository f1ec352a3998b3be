"""Connected components, in memory for small graphs within a task and on Spark for graphs of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricroll.cluster import checkpoint_df


def find_local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's component, given edges between ``src`` and ``dst``. Ids start at 0."""
    roots = np.arange(n_nodes, dtype=src.dtype)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its component's representative as ``label``, given edges between ``a`` and ``b``.

    Uses randomized contraction: each node is relabeled to the lowest-ranked of itself and its neighbors, and self-loops
    are dropped. Random ranks eliminate a constant fraction of the labels per iteration, even on long chains. Skew from
    high-degree nodes is handled by map-side aggregation and by adaptive query execution splitting the skewed joins.
    """
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        min_rank = F.least(
            _random_rank("a", len(mappings)), _random_rank("b", len(mappings))
        )
        endpoints = edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_rank.alias("best")
        )
        mappings.append(
            checkpoint_df(
                endpoints.groupBy("node").agg(F.min("best")["node"].alias("label"))
            )
        )
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
        ).filter("a != b")
        edges = checkpoint_df(
            edges.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )

    labels = mappings.pop()
    while mappings:
        labels = _relabel_nodes(mappings.pop(), "label", labels)
    return labels


def _random_rank(node_col: str, iteration: int) -> Column:
    # The first iteration ranks by node id, which collapses the star graphs from find_local_roots in one pass.
    rank = F.xxhash64(node_col, F.lit(iteration)) if iteration else F.lit(0)
    return F.struct(rank.alias("rank"), F.col(node_col).alias("node"))


def _relabel_nodes(df: DataFrame, node_col: str, mapping_df: DataFrame) -> DataFrame:
    joined_df = df.join(
        mapping_df.toDF("old", "new"), F.col(node_col) == F.col("old"), "left"
    )
    return joined_df.withColumn(node_col, F.coalesce("new", node_col)).drop(
        "old", "new"
    )
