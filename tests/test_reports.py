"""Tests for report edge cases that the sample tables do not cover."""

from __future__ import annotations

from datetime import date
from itertools import combinations

import pytest

from tests.builders import (
    MELBOURNE,
    NULL_POSITION,
    PERTH,
    SYDNEY,
    parse_utc,
    distance_km,
    frame,
    make_log_df,
    message,
)
from tests.comparison import assert_same_rows, to_sorted_rows
from waymarts.operators.events import clean_messages, get_track_messages
from waymarts.plans.ingest.geocoding import (
    assign_nearest_allowed_city,
    get_newest_messages,
)
from waymarts.plans.mobility.positions import fill_missing_positions
from waymarts.plans.mobility.tracks import find_frequent_routes, compute_hop_quantiles


def test_allow_list_with_no_matching_city_returns_no_rows(spark, cities):
    messages_df = clean_messages(make_log_df(spark, [message(1, 1, place=PERTH)]))
    assigned_df = assign_nearest_allowed_city(
        messages_df, cities, ["Sydney", "Atlantis"]
    )
    assert to_sorted_rows(assigned_df.select("city", "reassigned")) == [
        ("Sydney", True)
    ]
    unmatched_df = assign_nearest_allowed_city(messages_df, cities, ["sydney"])
    assert unmatched_df.dtypes == assigned_df.dtypes and unmatched_df.isEmpty()


@pytest.mark.parametrize(("repeats", "senders"), [(2, [1, 1, 2]), (9, [1, 1, 1])])
def test_null_id_duplicates_are_ranked_separately(spark, cities, repeats, senders):
    log_df = make_log_df(
        spark, [message(1, None, "2022-05-02"), message(2, 1)] * repeats
    )
    newest_df = get_newest_messages(get_track_messages(log_df), cities, count=3)
    assert to_sorted_rows(newest_df.select("place", "user_id")) == list(
        enumerate(senders, 1)
    )


def test_null_id_duplicates_count_as_zero_distance_hops(spark, cities):
    log_df = make_log_df(
        spark, [message(1, 1, "2022-04-30", MELBOURNE), *[message(1, None)] * 10]
    )
    assert_same_rows(
        compute_hop_quantiles(get_track_messages(log_df), cities, [50, 99]),
        [("Sydney", 50, 10, 0.0), ("Sydney", 99, 10, distance_km(MELBOURNE, SYDNEY))],
    )


def test_missing_positions_are_filled_from_deduplicated_messages(spark, cities):
    duplicates = [
        message(1, 1, "2022-05-01 08:00", PERTH),
        message(1, 1, "2022-05-01 09:00"),
    ]
    null_position_rows = [message(1, 2, "2022-05-01 10:00", NULL_POSITION)] * 2
    event = ("message", 1, parse_utc("2022-05-01 10:00"), date(2022, 5, 1))
    filled_df = fill_missing_positions(
        make_log_df(spark, duplicates + null_position_rows), cities
    )
    assert (
        to_sorted_rows(filled_df)
        == [(*event, *PERTH, "Perth", parse_utc("2022-05-01 08:00"))] * 2
    )


def test_frequent_routes_match_track_subsequences(spark):
    tracks = ["ABACA", "ACBA", "BABCB", "CAB", "AB", "C"]
    users_by_route = {}
    for user, track in enumerate(tracks):
        for route in combinations(track, 3):
            if route[0] != route[1] != route[2]:
                users_by_route.setdefault(route, set()).add(user)
    counts = [
        (*route, len(users), len(users) / len(tracks))
        for route, users in users_by_route.items()
    ]

    stays = [
        (user, *stay)
        for user, track in enumerate(tracks)
        for stay in enumerate(track, 1)
    ]
    routes_df = find_frequent_routes(
        frame(spark, stays, "user_id long, stay_no long, city string")
    )
    assert_same_rows(routes_df, [row for row in counts if row[3] >= 2])
