"""Test user set overlaps against brute-force pairwise intersection."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tests.builders import frame
from tests.comparison import assert_same_rows
from waymarts.operators import overlap
from waymarts.operators.overlap import UserSets
from waymarts.operators.skew import tiled_join


@pytest.fixture(scope="module")
def sets():
    """Return item sets by user, with two hot items, a user with every item and two equal sets."""
    rng = random.Random(3)
    weights = [1 / (item + 1) for item in range(150)]
    items_by_user = {
        user: {*rng.choices(range(150), weights, k=rng.randrange(1, 9)), -1, -2}
        for user in range(120)
    }
    return items_by_user | {120: set(range(-2, 150)), 121: items_by_user[0], 122: {5}}


@pytest.fixture(scope="module")
def user_sets(spark, sets):
    rows = [(user, item) for user, items in sets.items() for item in items]
    return UserSets(frame(spark, rows, "user_id long, channel long"), "channel")


@pytest.mark.parametrize("at_least", [1, 3])
def test_pairs_sharing(user_sets, sets, at_least):
    shared_counts = [(a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2)]
    expected = [row for row in shared_counts if row[2] >= at_least]
    assert_same_rows(user_sets.pairs_sharing(at_least), expected)


@pytest.mark.parametrize(("least", "min_size"), [(0.5, 4), (0.3, 1), (0.75, 3)])
def test_similar_pairs(user_sets, sets, least, min_size):
    eligible_users = [user for user, items in sets.items() if len(items) >= min_size]
    scored_pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(eligible_users, 2)
    ]
    expected = [row for row in scored_pairs if row[3] >= least]
    assert_same_rows(user_sets.similar_pairs(least, min_size), expected)


def test_hot_channels_do_not_inflate_candidate_pairs(spark, monkeypatch):
    candidate_counts = []

    def spy_tiled_join(left_df, right_df, join_keys, condition):
        candidate_counts.append(left_df.join(right_df, join_keys).count())
        return tiled_join(left_df, right_df, join_keys, condition)

    monkeypatch.setattr(overlap, "tiled_join", spy_tiled_join)
    subscriptions_df = spark.range(2_000).selectExpr(
        "id AS user_id", "explode(array(-1, -2, 2 * id, 2 * id + 1)) AS channel"
    )
    assert UserSets(subscriptions_df, "channel").similar_pairs(0.5, 4).isEmpty()
    assert candidate_counts == [2 * 2_000]


def test_shared_counts_for_given_pairs(spark, user_sets, sets):
    pairs = [(0, 120), (0, 121), (120, 122), (3, 999), (998, 999)]
    pairs_df = frame(spark, pairs, "user_left long, user_right long")
    expected = [(a, b, len(sets.get(a, set()) & sets.get(b, set()))) for a, b in pairs]
    assert_same_rows(user_sets.with_shared_count(pairs_df, "shared"), expected)
