"""Test radius joins, nearest neighbours, clusters and encounters against brute-force results."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from tests.builders import (
    EDGE_CASE_POSITIONS,
    PERTH,
    SYDNEY,
    parse_utc,
    distance_km,
    frame,
    random_point_near,
)
from tests.comparison import assert_same_rows
from waymarts.operators.density import cluster_by_density
from waymarts.operators.neighbours import find_nearest_neighbours
from waymarts.operators.pairs import PAIR_COLUMNS
from waymarts.operators.proximity import find_user_pairs_within
from waymarts.plans.mobility.encounters import find_encounters


def generate_clustered_users(
    seed: int, cluster_size: int, spreads: list[float]
) -> dict[int, tuple]:
    """Generate users near the edge-case positions, plus 12 at one point, with shuffled IDs."""
    rng = random.Random(seed)
    points = [
        random_point_near(rng, p, s)
        for p in EDGE_CASE_POSITIONS
        for s in spreads
        for _ in range(cluster_size)
    ]
    points += [SYDNEY] * 12
    rng.shuffle(points)
    return dict(enumerate(points, -3))


def positions(spark, users):
    rows = [(user, *point) for user, point in users.items()]
    return frame(spark, rows, "user_id long, lat double, lon double")


@pytest.mark.parametrize(
    ("metric", "measure"),
    [("great_circle", distance_km), ("planar", lambda a, b: 111 * math.dist(a, b))],
)
def test_pairs_within_radius(spark, metric, measure):
    users = generate_clustered_users(1, 40, [0.3, 2])
    distances = [(a, b, measure(users[a], users[b])) for a, b in combinations(users, 2)]
    pairs_df = find_user_pairs_within(positions(spark, users), 1.0, metric=metric)
    assert_same_rows(
        pairs_df.select(*PAIR_COLUMNS, "distance_km"),
        [row for row in distances if row[2] <= 1],
    )


@pytest.mark.parametrize(
    "users",
    [
        generate_clustered_users(2, 12, [0.001, 1, 100, 9000]),
        {1: SYDNEY, 2: PERTH, 3: (34.0, -29.0)},
        {1: PERTH},
        {},
    ],
    ids=["mixed densities", "fewer than asked for", "alone", "nobody"],
)
def test_nearest_neighbours(spark, settings, users):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    expected = []
    for user, point in users.items():
        neighbours = sorted(
            (distance_km(point, users[v]), v) for v in users if v != user
        )
        expected += [
            (user, rank, other, km)
            for rank, (km, other) in enumerate(neighbours[:5], 1)
        ]
    assert_same_rows(find_nearest_neighbours(positions(spark, users), 5), expected)


def generate_two_clusters(gap_km: float) -> dict[int, tuple]:
    """Generate two separate clusters, plus two potential bridge users ``gap_km`` apart."""
    degrees_per_km = 360 / (2 * math.pi * 6371)
    east_offsets_km = [0.02] * 6 + [0.84] * 6 + [0.2, 0.2 + gap_km]
    return {
        user: (0.0001, offset * degrees_per_km)
        for user, offset in enumerate(east_offsets_km)
    }


@pytest.mark.parametrize(
    "users",
    [
        generate_clustered_users(3, 45, [0.2, 1.2]),
        generate_two_clusters(0.499),
        generate_two_clusters(0.5002),
        {},
    ],
    ids=["mixed densities", "bridged", "not quite bridged", "nobody"],
)
def test_density_clusters(spark, users):
    neighbours = {
        a: [b for b in users if b != a and distance_km(users[a], users[b]) <= 0.5]
        for a in users
    }
    core_users = {user for user in users if len(neighbours[user]) >= 4}
    cluster_by_user = {}
    for seed in sorted(core_users):
        stack = [seed]
        while stack:
            user = stack.pop()
            if user not in cluster_by_user:
                cluster_by_user[user] = seed
                stack += neighbours[user] if user in core_users else []
    expected = [(user, user in core_users, cluster_by_user.get(user)) for user in users]
    assert_same_rows(cluster_by_density(positions(spark, users), 0.5, 4), expected)


@pytest.mark.parametrize("busy_user_messages", [200, 2])
def test_encounters(spark, busy_user_messages):
    rng = random.Random(4)
    offsets = [
        timedelta(minutes=m, microseconds=u) for m in range(0, 90, 5) for u in (0, 1)
    ]
    track = [
        (
            rng.choice([0, rng.randrange(12)]),
            parse_utc(rng.choice(["1969-12-31 23:20", "2022-03-13 01:40"]))
            + rng.choice(offsets),
            *random_point_near(rng, rng.choice(EDGE_CASE_POSITIONS), 0.08),
        )
        for _ in range(500)
    ]
    track += track[:50]
    times_by_pair = defaultdict(list)
    for a, b in combinations(sorted(track), 2):
        if a[0] < b[0] and abs(a[1] - b[1]) <= timedelta(minutes=10):
            if distance_km(a[2:], b[2:]) <= 0.1:
                times_by_pair[a[0], b[0]].append(max(a[1], b[1]))

    track_df = frame(
        spark, track, "user_id long, datetime timestamp_ntz, lat double, lon double"
    )
    assert_same_rows(
        find_encounters(
            track_df.selectExpr("*", "1L AS weight"),
            busy_user_messages=busy_user_messages,
        ),
        [
            (*pair, len(times), min(times), max(times))
            for pair, times in times_by_pair.items()
        ],
    )
