"""Graph algorithms over edge tables.

No step collects a node's neighbours. High-degree nodes (hubs) are reduced by map-side aggregation,
and every join reads two materialized tables, which lets adaptive query execution split skewed
partitions. Undirected edges are distinct rows of ``user_left < user_right``.
"""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
)

from waymarts.operators.pairs import PAIR_COLUMNS, symmetrize_pairs
from waymarts.sources.scratch import (
    RollingCheckpoint,
    materialize,
    materialize_with_metrics,
)


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute PageRank over distinct directed edges, given as two id columns.

    Returns ``user_id, score, in_degree``. The score of a user with no outgoing edges is
    redistributed evenly among all users.
    """
    edges = materialize(edges.toDF("source", "target"))
    endpoints = edges.selectExpr(
        "stack(2, source, true, target, false) AS (user_id, outgoing)"
    )
    users, metrics = materialize_with_metrics(
        endpoints.groupBy("user_id").agg(
            expr("count_if(outgoing) AS out_degree"),
            expr("count_if(NOT outgoing) AS in_degree"),
        ),
        users=count("*"),
    )
    edges = materialize(
        edges.join(users.selectExpr("user_id AS source", "out_degree"), "source")
    )

    # Each score is a uniform base score plus the damped sum of incoming contributions. The base
    # score is chosen so that all scores sum to 1.
    user_count = max(metrics["users"], 1)
    score = lit(1 / user_count)
    contributions = users.select("user_id").limit(0)
    checkpoint = RollingCheckpoint(edges.sparkSession)
    for _ in range(iterations):
        with checkpoint.step():
            contributions, metrics = materialize_with_metrics(
                edges.join(
                    contributions.withColumnRenamed("user_id", "source"),
                    "source",
                    "left",
                )
                .groupBy(col("target").alias("user_id"))
                .agg((damping * F.sum(score / col("out_degree"))).alias("received")),
                total=coalesce(F.sum("received"), lit(0.0)),
            )
        score = (1 - metrics["total"]) / user_count + coalesce("received", lit(0.0))
    scored = users.join(contributions, "user_id", "left")
    return scored.select("user_id", score.alias("score"), "in_degree")


def propagate_labels(edges: DataFrame, iterations: int) -> DataFrame:
    """Return ``user_id, label`` after synchronous label propagation from the users' own ids.

    Each user takes the most frequent label among their neighbours and themselves. Ties are broken
    by the highest label.
    """
    if iterations < 1:
        raise ValueError(
            f"label propagation needs at least one iteration, not {iterations}"
        )
    directed_edges = materialize(symmetrize_pairs(edges))
    # All labels are initially distinct, so the first iteration is a tie broken by the highest id.
    max_id = F.max(greatest("user_id", "other_id"))
    checkpoint = RollingCheckpoint(directed_edges.sparkSession)
    labels = checkpoint.store(
        directed_edges.groupBy("user_id").agg(max_id.alias("label"))
    )
    for _ in range(iterations - 1):
        neighbour_labels = directed_edges.join(
            labels.toDF("other_id", "label"), "other_id"
        ).select("user_id", "label")
        label_counts = (
            neighbour_labels.union(labels).groupBy("user_id", "label").count()
        )
        top_label = F.max(struct("count", "label"))["label"]
        labels = checkpoint.store(
            label_counts.groupBy("user_id").agg(top_label.alias("label"))
        )
    return labels


def propagate_seed_labels(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return ``user_id, label, step`` for the users in ``edges`` who are not in ``seeds``.

    ``seeds`` has a user id and a label. In each step, an unlabelled user takes the most frequent
    label among their labelled neighbours, with ties broken by the lowest label. Unreachable users
    get nulls. Each step processes only the edges of users who are still unlabelled.
    """
    frontier = materialize(seeds.toDF("user_id", "label"))
    pending_edges = symmetrize_pairs(edges)
    checkpoint = RollingCheckpoint(edges.sparkSession)
    labelled = []
    for step in itertools.count(1):
        pending_edges = checkpoint.store(
            pending_edges.join(frontier, "user_id", "left_anti")
        )
        neighbour_labels = pending_edges.join(
            frontier.toDF("other_id", "label"), "other_id"
        )
        top_label = F.min(struct(-col("count"), "label"))["label"]
        frontier, metrics = materialize_with_metrics(
            neighbour_labels.groupBy("user_id", "label")
            .count()
            .groupBy("user_id")
            .agg(top_label.alias("label")),
            reached=count("*"),
        )
        labelled.append(frontier.withColumn("step", lit(step)))
        if not metrics["reached"]:
            break
    unreachable = pending_edges.select("user_id").distinct()
    return reduce(DataFrame.union, labelled).unionByName(
        unreachable, allowMissingColumns=True
    )


def count_triangles(edges: DataFrame) -> DataFrame:
    """Return ``user_id, degree, triangles`` for every user in ``edges``.

    Edges are oriented from lower to higher degree, and each triangle is found from its
    lowest-degree node. A hub has almost no outgoing edges, which avoids pairing its neighbours;
    no out-degree exceeds the square root of twice the edge count.
    """
    edges = materialize(edges)
    degrees = materialize(
        symmetrize_pairs(edges).groupBy("user_id").agg(count("*").alias("degree"))
    )
    oriented = materialize(_orient_by_degree(edges, degrees).select("low", "high"))
    wedges = oriented.toDF("low", "user_left").join(
        oriented.toDF("low", "user_right"), "low"
    )
    triangles = wedges.filter("user_left < user_right").join(
        edges, PAIR_COLUMNS, "left_semi"
    )
    counts = (
        triangles.select(
            explode(array("low", "user_left", "user_right")).alias("user_id")
        )
        .groupBy("user_id")
        .count()
    )
    return degrees.join(counts, "user_id", "left").selectExpr(
        "user_id", "degree", "coalesce(count, 0) AS triangles"
    )


def with_shortest_path_length(
    pairs: DataFrame, edges: DataFrame, max_hops: int
) -> DataFrame:
    """Add ``hops`` to distinct pairs: their shortest path length, or null beyond ``max_hops``.

    Each search expands its lower-degree endpoint to avoid fanning out from a hub. Searches that
    reach the same pair of endpoints are deduplicated, and a search stops once its endpoints have a
    common neighbour.
    """
    if max_hops < 1:
        raise ValueError(f"a path has at least one hop, not {max_hops}")
    pairs, edges = materialize(pairs), materialize(edges)
    directed_edges = symmetrize_pairs(edges).toDF("low", "next")
    degrees = materialize(directed_edges.groupBy("low").count())
    next_pair = ["next_left", "next_right"]

    def search(non_adjacent_pairs: DataFrame, hop_limit: int) -> DataFrame:
        """Return the shortest path lengths, from 2 to ``hop_limit``, of non-adjacent pairs."""
        frontier = (
            _orient_by_degree(non_adjacent_pairs, degrees)
            .join(directed_edges, "low")
            .select(*PAIR_COLUMNS, least("next", "high"), greatest("next", "high"))
            .toDF(*PAIR_COLUMNS, *next_pair)
        )
        frontier = materialize(frontier) if hop_limit > 2 else frontier
        two_hop_paths = frontier.join(edges.toDF(*next_pair), next_pair, "left_semi")
        resolved = (
            two_hop_paths.select(*PAIR_COLUMNS).distinct().withColumn("hops", lit(2))
        )
        if hop_limit == 2:
            return resolved
        resolved = materialize(resolved)
        frontier = frontier.join(resolved, PAIR_COLUMNS, "left_anti")
        subpaths = materialize(
            search(
                frontier.select(*next_pair).distinct().toDF(*PAIR_COLUMNS),
                hop_limit - 1,
            )
        )
        longer_paths = frontier.join(
            subpaths.toDF(*next_pair, "hops"), next_pair
        ).groupBy(*PAIR_COLUMNS)
        return resolved.union(longer_paths.agg(F.min("hops") + 1))

    lengths = (
        pairs.select(*PAIR_COLUMNS)
        .join(edges, PAIR_COLUMNS, "left_semi")
        .withColumn("hops", lit(1))
    )
    if max_hops > 1:
        lengths = lengths.union(
            search(
                pairs.select(*PAIR_COLUMNS).join(edges, PAIR_COLUMNS, "left_anti"),
                max_hops,
            )
        )
    return pairs.join(lengths, PAIR_COLUMNS, "left")


def _orient_by_degree(pairs: DataFrame, degrees: DataFrame) -> DataFrame:
    """Add each pair's users as ``low, high``, ordered by degree then id. Both must be in ``degrees``."""
    return (
        pairs.join(degrees.toDF("user_left", "degree_left"), "user_left")
        .join(degrees.toDF("user_right", "degree_right"), "user_right")
        .selectExpr(
            *pairs.columns,
            "IF(degree_left <= degree_right, user_left, user_right) AS low",
            "IF(degree_left <= degree_right, user_right, user_left) AS high",
        )
    )
