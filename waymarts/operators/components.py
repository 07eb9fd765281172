"""Connected components by randomised contraction.

Each step merges every node into the nearby node with the lowest random priority, which is expected
to shrink the graph by a constant factor regardless of topology. Long chains therefore converge in
O(log n) steps, and high-degree nodes are handled by map-side aggregation. See Bögeholz, Brand and
Todor, "In-database connected component analysis", ICDE 2020.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, expr, lit, min_by, xxhash64

from waymarts.operators.skew import lookup
from waymarts.sources.scratch import (
    RollingCheckpoint,
    materialize,
    materialize_with_metrics,
)

# Number of Arrow batches of edges that a task buffers and contracts at a time.
BATCHES_PER_CHUNK = 200


def connected_components(
    edges_df: DataFrame, batches_per_chunk: int = BATCHES_PER_CHUNK
) -> DataFrame:
    """Return ``node, component, size`` for a two-column edge list, labelled by minimum node id."""
    edges_df = edges_df.toDF("a", "b")
    parents_by_step = []
    checkpoint = RollingCheckpoint(edges_df.sparkSession)
    for step in itertools.count():
        stars_df = checkpoint.store(
            _contract_local_components(edges_df, step, batches_per_chunk)
        )
        parents_df, metrics = materialize_with_metrics(
            stars_df.groupBy("node").agg(
                min_by("hub", _priority("hub", step)).alias("parent"),
                expr("min(hub) < max(hub) AS joins_stars"),
            ),
            unfinished=bool_or("joins_stars"),
        )
        parents_df = parents_df.drop("joins_stars")
        parents_by_step.append(parents_df)
        if not metrics["unfinished"]:
            break
        edges_df = (
            stars_df.join(parents_df.toDF("node", "a"), "node")
            .join(parents_df.toDF("hub", "b"), "hub")
            .filter("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )

    roots_df = parents_by_step.pop()
    for parents_df in reversed(parents_by_step):
        joined_df = parents_df.join(roots_df.toDF("parent", "root"), "parent", "left")
        roots_df = materialize(
            joined_df.selectExpr("node", "coalesce(root, parent) AS parent")
        )
    components_df = roots_df.groupBy("parent").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup(roots_df, components_df, ["parent"]).select(
        "node", "component", "size"
    )


def label_local_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label nodes ``0 .. n_nodes - 1`` of an in-memory graph with their component's minimum id."""
    labels = np.arange(n_nodes)
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _priority(node_col: str, step: int) -> Column:
    return xxhash64(lit(step), node_col)


def _contract_local_components(
    edges_df: DataFrame, step: int, batches_per_chunk: int
) -> DataFrame:
    """Map each ``node`` to its ``hub``, the lowest-priority node reachable within a chunk of edges.

    Contracting edges within a chunk needs no shuffle, which reduces the number of steps.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(itertools.islice(batches, batches_per_chunk)):
            a, b, *priorities = (
                column.to_numpy() for column in pa.Table.from_batches(chunk)
            )
            nodes, first_idx, inverse = np.unique(
                np.r_[a, b], return_index=True, return_inverse=True
            )
            priority_order = np.concatenate(priorities)[first_idx].argsort()
            left, right = priority_order.argsort()[inverse].reshape(2, -1)
            nodes, labels = nodes[priority_order], label_local_components(
                len(nodes), left, right
            )
            yield pa.record_batch({"node": nodes, "hub": nodes[labels]})

    prioritised_df = edges_df.select(
        "a", "b", _priority("a", step), _priority("b", step)
    )
    return prioritised_df.mapInArrow(contract_partition, "node long, hub long")
