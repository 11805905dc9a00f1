"""Distributed connected components for graphs of any size."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayframe.llm.batches import with_memory_release
from stayframe.operators.skew import KeyCounts
from stayframe.workspace import materialize, materialize_with_metrics

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edge_count: int, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return a materialized DataFrame mapping each `node` to its `root`, the smallest id in its component.

    `edges` must have two long id columns. Root nodes are omitted from the result. `edge_count` is an
    upper bound on the number of edges and determines the number of partitions.

    Each task contracts its partition into star graphs centred on the smallest node of each local
    component. Every edge is then redirected to its root's root (pointer jumping) and the edges are
    repartitioned by node, until convergence. Each iteration is materialized to truncate the lineage
    and keep recovery from executor loss cheap.
    """
    num_partitions = max(math.ceil(edge_count / edges_per_task), 1)
    edges_df = edges.toDF("node", "root").repartition(num_partitions)
    while True:
        stars = materialize(
            edges_df.mapInArrow(
                with_memory_release(_find_local_components), "node long, root long"
            )
        )
        if num_partitions == 1:
            return stars
        min_roots, conflict_metrics = materialize_with_metrics(
            stars.groupBy("node").agg(
                F.min("root").alias("next"), F.max("root").alias("other")
            ),
            F.count_if(F.col("next") != F.col("other")).alias("torn"),
        )
        parents = min_roots.selectExpr("node AS root", "next")
        joined_df, update_metrics = materialize_with_metrics(
            KeyCounts.of(stars, ["root"]).join(stars, parents, F.col("node"), "left"),
            F.count("next").alias("moves"),
        )
        if not conflict_metrics["torn"] and not update_metrics["moves"]:
            return min_roots.selectExpr("node", "next AS root")
        edges_df = joined_df.selectExpr(
            "node", "coalesce(next, root) AS root"
        ).repartition(num_partitions, "node")


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(
        np.concatenate(endpoints, axis=1), return_inverse=True
    )
    left, right = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        left, right = roots[left], roots[right]
    is_leaf = roots != np.arange(len(nodes))
    yield pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})
