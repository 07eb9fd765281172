"""Check graph algorithms against pure Python versions on hubs, long chains and empty graphs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from tests.builders import frame
from tests.comparison import assert_same_rows
from waymarts.operators import graph
from waymarts.operators.components import connected_components

EDGE_SCHEMA = "user_left long, user_right long"


@pytest.fixture(scope="module")
def edges():
    """Build a sparse random graph with two linked hubs, a 400-node chain and an isolated edge."""
    rng = random.Random(1)
    chain = rng.sample(range(1000, 1400), 400)
    pairs = [rng.sample(range(2, 120), 2) for _ in range(150)]
    pairs += [(hub, user) for hub in (0, 1) for user in range(2 + hub, 70, 2)]
    pairs += [(0, 1), (-9, 2**62), *pairwise(chain)]
    return sorted({(min(pair), max(pair)) for pair in pairs})


@pytest.fixture(scope="module")
def neighbours(edges):
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return dict(adjacency)


def bfs_distances(start, neighbours):
    distances, queue = {start: 0}, [start]
    for user in queue:
        for neighbour in neighbours.get(user, set()) - distances.keys():
            distances[neighbour] = distances[user] + 1
            queue.append(neighbour)
    return distances


@pytest.mark.parametrize("edges_per_chunk", [10_000, 7])
def test_connected_components(spark, settings, edges, neighbours, edges_per_chunk):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_chunk})
    reachable = {user: bfs_distances(user, neighbours) for user in neighbours}
    actual_df = connected_components(
        frame(spark, edges, EDGE_SCHEMA), batches_per_chunk=1
    )
    assert_same_rows(
        actual_df,
        [
            (user, min(component), len(component))
            for user, component in reachable.items()
        ],
    )


def test_page_rank(spark, edges, neighbours):
    out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*edges))
    num_nodes = len(neighbours)
    scores = dict.fromkeys(neighbours, 1 / num_nodes)
    for _ in range(3):
        dangling_mass = sum(
            score for user, score in scores.items() if not out_degree[user]
        )
        contributions = dict.fromkeys(scores, dangling_mass / num_nodes)
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            user: 0.15 / num_nodes + 0.85 * value
            for user, value in contributions.items()
        }
    actual_df = graph.page_rank(
        frame(spark, edges, EDGE_SCHEMA), iterations=3, damping=0.85
    )
    assert_same_rows(
        actual_df, [(user, score, in_degree[user]) for user, score in scores.items()]
    )


def test_label_propagation(spark, edges, neighbours):
    labels = {user: user for user in neighbours}
    for _ in range(3):
        votes = {
            user: Counter(labels[v] for v in {user, *neighbours[user]})
            for user in labels
        }
        labels = {
            user: max(counts, key=lambda x: (counts[x], x))
            for user, counts in votes.items()
        }
    assert_same_rows(
        graph.propagate_labels(frame(spark, edges, EDGE_SCHEMA), 3), labels.items()
    )


def test_count_triangles(spark, edges, neighbours):
    expected = [
        (
            user,
            len(adjacent),
            sum(b in neighbours[a] for a, b in combinations(adjacent, 2)),
        )
        for user, adjacent in neighbours.items()
    ]
    assert_same_rows(graph.count_triangles(frame(spark, edges, EDGE_SCHEMA)), expected)


def test_shortest_path_length(spark, edges, neighbours):
    users = [*range(0, 120, 3), 1, 500, *range(1000, 1030)]
    pairs = list(combinations(sorted(users), 2))
    distances = {
        a: {b: n for b, n in bfs_distances(a, neighbours).items() if n <= 4}
        for a in users
    }
    expected = [(a, b, distances[a].get(b)) for a, b in pairs]
    assert {row[2] for row in expected} == {1, 2, 3, 4, None}
    actual_df = graph.with_shortest_path_length(
        frame(spark, pairs, EDGE_SCHEMA), frame(spark, edges, EDGE_SCHEMA), 4
    )
    assert_same_rows(actual_df, expected)


def test_seed_labels_propagate_by_majority_vote_without_relabelling(spark):
    edges = frame(
        spark,
        [(1, 4), (2, 4), (3, 4), (1, 5), (2, 5), (4, 5), (4, 6), (8, 9)],
        EDGE_SCHEMA,
    )
    seeds = frame(
        spark, [(1, "B"), (2, "a"), (3, "a"), (7, "c")], "user_id long, city string"
    )
    assert_same_rows(
        graph.propagate_seed_labels(edges, seeds),
        [(4, "a", 1), (5, "B", 1), (6, "a", 2), (8, None, None), (9, None, None)],
    )


def test_empty_graph_returns_no_rows(spark):
    empty_df = frame(spark, [], EDGE_SCHEMA)
    assert connected_components(empty_df).isEmpty()
    assert graph.page_rank(empty_df, 2, 0.85).isEmpty()
    assert graph.propagate_seed_labels(empty_df, empty_df).isEmpty()
