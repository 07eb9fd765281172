"""User embeddings are independent of partitioning, and shuffle size is stable as tasks increase."""

from __future__ import annotations

import json
import random
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pytest

from tests.builders import frame
from waymarts.plans.models.trait_matrix import _with_blocks
from waymarts.plans.models.vectors import compute_user_embeddings

FEATURE_SCHEMA = "user_id long, trait long, weight double"


def random_features(
    num_users: int, num_features: int, features_per_user: int
) -> list[tuple]:
    rng = random.Random(1)
    return [
        (user, feature, rng.uniform(0.1, 1))
        for user in range(num_users)
        for feature in rng.sample(range(num_features), features_per_user)
    ]


def measure_shuffle_bytes(spark, log_dir: Path, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by ``action``, using a Spark event log in ``log_dir``."""
    log_dir.mkdir()
    context = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "work",
        context.applicationAttemptId(),
        log_uri,
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    lines = [
        line
        for path in log_dir.rglob("events_*")
        for line in path.read_text().splitlines()
    ]
    task_metrics = filter(
        None, (json.loads(line).get("Task Metrics") for line in lines)
    )
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in task_metrics
    )


def test_shuffle_size_does_not_scale_with_partition_count(spark, settings, tmp_path):
    features_df = frame(spark, random_features(2_000, 500, 20), FEATURE_SCHEMA)
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})

    def get_shuffle_bytes(num_partitions: int) -> int:
        settings({"spark.sql.shuffle.partitions": num_partitions})
        log_dir = tmp_path / str(num_partitions)
        return measure_shuffle_bytes(
            spark, log_dir, lambda: compute_user_embeddings(features_df, iterations=1)
        )

    assert 0 < get_shuffle_bytes(16) < 1.2 * get_shuffle_bytes(2)


@pytest.mark.parametrize("block_entries", [40, 10_000])
def test_embeddings_match_dense_numpy_reference(spark, block_entries):
    num_users, num_features, dimensions = 80, 120, 6
    rows = random_features(num_users, num_features, 4)
    rows += [(0, feature, 1.0) for feature in range(num_features)]
    rows += [(user, 0, 1.0) for user in range(num_users)]
    rows += [*rows[:20], (None, 1, 2.0), (1, None, 3.0), (2, 2, None)]

    # A weight with a null user or feature counts only towards the non-null key's total.
    weights = np.zeros((num_users + 1, num_features + 1))
    for user, feature, weight in rows:
        weights[-1 if user is None else user, -1 if feature is None else feature] += (
            weight or 0
        )
    matrix = (weights / np.sqrt(np.outer(weights.sum(1), weights.sum(0))))[:-1, :-1]
    hash_exprs = [f"xxhash64(id, 'axis_{axis}') / 9e18" for axis in range(dimensions)]
    projection = np.array(spark.range(num_features).selectExpr(*hash_exprs).collect())
    u, _, vt = np.linalg.svd(
        matrix @ matrix.T @ matrix @ projection, full_matrices=False
    )
    expected = u @ vt / np.linalg.norm(u, axis=1, keepdims=True)

    actual = sorted(
        compute_user_embeddings(
            frame(spark, rows, FEATURE_SCHEMA), dimensions, 1, block_entries
        ).collect()
    )
    assert [row.user_id for row in actual] == list(range(num_users))
    assert np.array([row.vector for row in actual]) == pytest.approx(expected, abs=1e-6)


def test_only_skewed_user_is_split_across_blocks(spark):
    rows = random_features(200, 50, 5) + [
        (-1, feature, 1.0) for feature in range(9_000)
    ]
    entries = (
        _with_blocks(frame(spark, rows, FEATURE_SCHEMA), 10, 50).toArrow().to_pandas()
    )
    assert len(entries) == len(rows) and entries["block"].value_counts().max() < 1_200
    assert entries.groupby("user_id")["block"].nunique().drop(-1).max() == 1
