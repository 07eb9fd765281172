"""Check nearest-centre lookups against a brute-force search."""

from __future__ import annotations

import math
import random

import pytest

from tests.builders import (
    EDGE_CASE_POSITIONS,
    MELBOURNE,
    PERTH,
    SYDNEY,
    distance_km,
    frame,
    random_point_near,
)
from tests.comparison import assert_same_rows, to_sorted_rows
from waymarts.operators.gazetteer import MAX_BROADCAST_BYTES, Gazetteer
from waymarts.plans.zones.geometry import refit_centres

CENTRE_SCHEMA = "city_id long, city string, city_lat double, city_lng double"
POINT_SCHEMA = "lat double, lon double"

parametrize_broadcast_limit = pytest.mark.parametrize(
    "limit", [MAX_BROADCAST_BYTES, 1], ids=["small", "large"]
)


def nearest(centres, point):
    return min(
        centres, key=lambda centre: (distance_km(point, centre[2:]), *centre[:2])
    )


@parametrize_broadcast_limit
def test_geocode_matches_brute_force_search(spark, limit):
    rng = random.Random(1)

    def generate_points(cluster_size):
        spreads = (0.05, 2, 300, 9000)
        return [
            random_point_near(rng, p, s)
            for p in EDGE_CASE_POSITIONS
            for s in spreads
            for _ in range(cluster_size)
        ]

    centres = [
        (city_id, f"c{city_id}", *point)
        for city_id, point in enumerate(generate_points(8))
    ]
    points = [
        *generate_points(60),
        *EDGE_CASE_POSITIONS,
        (0.0, 90.0),
        (0.0, -180.0),
        centres[5][2:],
    ]
    gazetteer = Gazetteer(frame(spark, centres * 2, CENTRE_SCHEMA), limit)
    expected = [(*point, nearest(centres, point)) for point in points]
    assert_same_rows(
        gazetteer.geocode(frame(spark, points, POINT_SCHEMA), "distance_km"),
        [
            (lat, lon, centre[1], distance_km((lat, lon), centre[2:]))
            for lat, lon, centre in expected
        ],
    )


@parametrize_broadcast_limit
def test_geocode_breaks_ties_by_lowest_id_then_name(spark, limit):
    centres = [
        (10, "West", 10.0, 20.0),
        (9, "East", 10.0, 22.0),
        (3, "a", -40.0, 100.0),
        (3, "B", -40.0, 100.0),
        (4, "A", -40.0, 100.0),
    ]
    points_df = frame(spark, [(10.0, 21.0), (-41.0, 99.0)], POINT_SCHEMA)
    actual_df = Gazetteer(frame(spark, centres, CENTRE_SCHEMA), limit).geocode(
        points_df
    )
    assert to_sorted_rows(actual_df.select("city")) == [("B",), ("East",)]


def test_geocode_handles_many_equidistant_centres(spark):
    centres = [(100 - n, f"c{n}", 89.0, n * 9.0 - 180) for n in range(40)]
    points = [(90.0, 0.0), (89.9999, 45.1), (-89.0, -171.2)]
    actual_df = Gazetteer(frame(spark, centres, CENTRE_SCHEMA)).geocode(
        frame(spark, points, POINT_SCHEMA)
    )
    assert_same_rows(
        actual_df, [(*point, name) for point, name in zip(points, ["c39", "c25", "c1"])]
    )


def test_single_centre_matches_all_points(spark):
    gazetteer = Gazetteer(frame(spark, [(1, "Sydney", *SYDNEY)], CENTRE_SCHEMA))
    actual_df = gazetteer.geocode(frame(spark, EDGE_CASE_POSITIONS, POINT_SCHEMA))
    assert_same_rows(actual_df, [(*point, "Sydney") for point in EDGE_CASE_POSITIONS])


def test_refit_centres_matches_reference_k_means(spark):
    rng = random.Random(2)
    cluster_centres = [SYDNEY, MELBOURNE, (-16.8, 180.0), (-90.0, 0.0)]
    points = [
        random_point_near(rng, centre, 200)
        for centre in cluster_centres
        for _ in range(50)
    ]
    initial_centres = [
        (1, "Twin", *SYDNEY),
        (2, "Shadowed", *SYDNEY),
        (1, "Twin", -17.0, -179.0),
        (3, "Pole", -85.0, 10.0),
        (4, "Unused", 60.0, PERTH[1]),
    ]
    centres = initial_centres
    for _ in range(5):
        assignments = [nearest(centres, point) for point in points]
        clusters = [
            [p for p, assigned in zip(points, assignments) if assigned is centre]
            for centre in centres
        ]
        centres = [
            (*c[:2], *mean_direction(cluster)) if cluster else c
            for c, cluster in zip(centres, clusters)
        ]

    messages_df = frame(spark, points, POINT_SCHEMA).selectExpr("*", "1L AS weight")
    actual_df = refit_centres(
        messages_df, frame(spark, initial_centres * 2, CENTRE_SCHEMA)
    )
    assert_same_rows(
        actual_df,
        [(*centre, len(cluster)) for centre, cluster in zip(centres, clusters)],
    )


def test_centre_is_unchanged_when_mean_vector_is_zero(spark):
    points_df = frame(spark, [(0.0, 0.0), (0.0, 180.0)], POINT_SCHEMA).selectExpr(
        "*", "1L AS weight"
    )
    actual_df = refit_centres(
        points_df, frame(spark, [(1, "Sydney", *SYDNEY)], CENTRE_SCHEMA), iterations=1
    )
    assert to_sorted_rows(actual_df) == [(1, "Sydney", *SYDNEY, 2)]


def mean_direction(points):
    points_rad = [tuple(map(math.radians, point)) for point in points]
    x = sum(math.cos(lat) * math.cos(lon) for lat, lon in points_rad)
    y = sum(math.cos(lat) * math.sin(lon) for lat, lon in points_rad)
    z = sum(math.sin(lat) for lat, _ in points_rad)
    return math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x))
