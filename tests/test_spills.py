"""Test that order-dependent operators return the same results when their sorts spill to disk.

A spilled sort may reorder tied rows, such as a message with a null ID that arrived on two dates.
"""

from __future__ import annotations

import pytest

from tests.builders import (
    PERTH,
    SYDNEY,
    parse_utc,
    distance_km,
    frame,
    make_log_df,
    message,
)
from tests.comparison import assert_same_rows
from waymarts.operators.events import get_track_messages
from waymarts.operators.sequences import asof_join_last_position
from waymarts.plans.mobility import tracks

USERS = range(400)
LEFT = parse_utc("2022-05-01 08:00")
ARRIVED = parse_utc("2022-05-01 10:00")


@pytest.fixture(autouse=True)
def frequent_spills(spark):
    """Force frequent spills. Sorters read the threshold at startup, only from the SparkContext."""
    conf_key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    conf = spark._jsc.sc().conf()
    conf.set(conf_key, "101")
    yield
    conf.remove(conf_key)


@pytest.fixture(scope="module")
def track(spark):
    rows = [message(user, 1, LEFT, PERTH) for user in USERS]
    for day in ("2022-05-02", "2022-05-01"):
        rows += [message(user, None, ARRIVED, SYDNEY, day=day) for user in USERS]
    return get_track_messages(make_log_df(spark, rows))


def test_city_flows_count_every_move_in_correct_week(track, cities):
    flows_df = tracks.city_flows(track, cities)
    assert_same_rows(
        flows_df, [(parse_utc("2022-04-25"), "Perth", "Sydney", len(USERS), len(USERS))]
    )


def test_travel_distances_count_every_hop_with_duplicate_rows(track, cities):
    km = distance_km(PERTH, SYDNEY)
    distances_df = tracks.compute_travel_distances(track.drop("date"), cities)
    assert_same_rows(distances_df, [(user, 3, 2, km, km) for user in USERS])


def test_city_stays(track, cities):
    stays = [
        (1, "Perth", LEFT, LEFT, ARRIVED, 1),
        (2, "Sydney", ARRIVED, ARRIVED, None, 2),
    ]
    assert_same_rows(
        tracks.city_stays(track, cities), [(u, *s) for u in USERS for s in stays]
    )


def test_asof_join_returns_last_known_position(spark, track):
    positions = {
        parse_utc("2022-05-01 09:00"): PERTH,
        ARRIVED: SYDNEY,
        parse_utc("2022-05-01 11:00"): SYDNEY,
    }
    probes = [(user, time) for user in USERS for time in positions] * 2
    joined_df = asof_join_last_position(
        frame(spark, probes, "user_id long, datetime timestamp_ntz"), track
    )
    assert_same_rows(
        joined_df.select("user_id", "datetime", "seen.lat", "seen.lon"),
        [(user, time, *positions[time]) for user, time in probes],
    )
