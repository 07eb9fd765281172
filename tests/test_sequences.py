"""Test time-sliced window operators against a sequential pass over each user's full history."""

from __future__ import annotations

import random
from datetime import timedelta
from itertools import groupby

import pytest

from tests.builders import parse_utc, frame
from tests.comparison import assert_same_rows
from waymarts.operators.sequences import (
    SLICE_SECONDS,
    asof_join_last_position,
    collapse_runs,
    with_previous_message,
)

TRACK_SCHEMA = "user_id long, datetime timestamp_ntz, msg_id long, lat double, lon double, city string"


def random_timestamp(rng: random.Random):
    """Return a timestamp near the epoch or a DST transition, often tied or on a slice boundary."""
    base_time = parse_utc(
        rng.choice(["1970-01-01 00:00", "2022-03-13 02:00", "2022-03-13 03:00"])
    )
    offset_seconds = SLICE_SECONDS / 4 * rng.randrange(-33, 33) + rng.choice([0, -0.5])
    return base_time + timedelta(seconds=offset_seconds)


@pytest.fixture(scope="module")
def histories():
    """Return sorted tracks by user, with zero to dozens of messages per time slice."""
    rng = random.Random(1)
    tracks = {}
    for user, length in enumerate([1, 2, 20, 70, 150, 900]):
        lats = rng.choices([1.0, 2.0, 3.0], [6, 2, 1], k=length)
        rows = [
            (
                user,
                random_timestamp(rng),
                rng.choice([None, 1, 2]),
                lat,
                0.0,
                f"city {lat}",
            )
            for lat in lats
        ]
        tracks[user] = sorted(
            rows, key=lambda row: (row[1], row[2] is None, row[2] or 0, row[3])
        )
    return tracks


@pytest.fixture(scope="module")
def track(spark, histories):
    rows = [row for history in histories.values() for row in history]
    random.Random(2).shuffle(rows)
    return frame(spark, rows, TRACK_SCHEMA)


def test_with_previous_message(track, histories):
    expected = [
        (*row, previous_row[1], previous_row[5])
        for history in histories.values()
        for previous_row, row in zip([(None,) * 6, *history], history)
    ]
    result_df = with_previous_message(track, ["datetime", "city"])
    flat_df = result_df.selectExpr(
        *track.columns, "previous.datetime AS since", "previous.city AS origin"
    )
    assert_same_rows(flat_df, expected)


def test_collapse_runs(track, histories):
    expected = []
    for user, history in histories.items():
        stays = [list(rows) for _, rows in groupby(history, key=lambda row: row[5])]
        end_times = [*(stay[0][1] for stay in stays[1:]), None]
        for stay_no, (stay, end) in enumerate(zip(stays, end_times), 1):
            expected.append(
                (user, stay_no, stay[0][5], stay[0][1], stay[-1][1], end, len(stay))
            )
    assert_same_rows(
        collapse_runs(track.selectExpr("*", "1L AS weight"), "city"), expected
    )


def test_asof_join_returns_last_known_position(spark, track, histories):
    rng = random.Random(3)
    probes = [(rng.randrange(7), random_timestamp(rng)) for _ in range(900)]
    expected = []
    for user, time in probes:
        prior_rows = [(None,) * 6] + [
            row for row in histories.get(user, []) if row[1] <= time
        ]
        expected.append((user, time, prior_rows[-1][1], prior_rows[-1][5]))
    joined_df = asof_join_last_position(
        frame(spark, probes, "user_id long, datetime timestamp_ntz"), track, "city"
    )
    flat_df = joined_df.selectExpr(
        "user_id", "datetime", "seen.datetime AS since", "seen.city"
    )
    assert_same_rows(flat_df, expected)
