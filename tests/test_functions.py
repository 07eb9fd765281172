"""Tests for the distance, timestamp and string parsing functions."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.builders import MELBOURNE, SYDNEY, parse_utc, frame
from waymarts.functions import clock, geo, parsing


def evaluate(spark, rows, schema, *expressions):
    """Evaluate the expressions on each row and return the results in input order."""
    table = frame(spark, rows, schema).select(*expressions).toArrow()
    values = [column.to_pylist() for column in table.columns]
    return values[0] if len(values) == 1 else list(zip(*values))


@pytest.mark.parametrize(
    ("a", "b", "great_circle", "planar"),
    [
        (SYDNEY, MELBOURNE, 713.427481, 820.022306),
        (SYDNEY, SYDNEY, 0, 0),
        (SYDNEY, (-33.8688, 151.2193), 0.923269, 1.11),
        (SYDNEY, (-33.8598, 151.2093), 1.000754, 0.999),
        ((0, 179.999), (0, -179.999), 0.222390, 39959.778),
        ((0, 0), (0, 180), 20015.086796, 19980),
        ((None, 0), SYDNEY, None, None),
    ],
)
def test_distances(spark, a, b, great_circle, planar):
    distance_exprs = geo.great_circle_km(*"abcd"), geo.planar_km(*"abcd")
    [actual] = evaluate(
        spark, [(*a, *b)], "a double, b double, c double, d double", *distance_exprs
    )
    assert actual == pytest.approx((great_circle, planar), abs=1e-6)


def test_antipodal_distance_is_half_earth_circumference(spark):
    rows = [
        (lat_tenths / 10, 10.0, -lat_tenths / 10, -170.0) for lat_tenths in range(900)
    ]
    schema = "a double, b double, c double, d double"
    actual = evaluate(spark, rows, schema, geo.great_circle_km(*"abcd"))
    assert actual == pytest.approx([math.pi * 6371] * len(rows), abs=1e-3)


def test_valid_position_bounds_are_inclusive(spark):
    valid = [(90, 180), (-90, -180), (0, 0)]
    invalid = [
        (90.001, 0),
        (0, -180.001),
        (math.nan, 0),
        (0, math.inf),
        (None, 0),
        (0, None),
    ]
    actual = evaluate(
        spark, valid + invalid, "lat double, lon double", geo.is_valid_position()
    )
    assert [bool(value) for value in actual] == [True] * len(valid) + [False] * len(
        invalid
    )


def test_local_time_ignores_session_timezone(spark):
    cases = [
        ("2022-04-02 15:30", "Australia/Sydney", parse_utc("2022-04-03 02:30")),
        ("2022-04-02 16:30", "Australia/Sydney", parse_utc("2022-04-03 02:30")),
        ("2024-01-01 00:00", "Australia/Adelaide", parse_utc("2024-01-01 10:30")),
        ("2022-03-13 02:30", "Australia/Eucla", parse_utc("2022-03-13 11:15")),
        ("2022-03-13 02:30", None, None),
    ]
    rows = [(parse_utc(utc), zone) for utc, zone, _ in cases]
    actual = evaluate(
        spark, rows, "utc timestamp_ntz, zone string", clock.local_time("utc", "zone")
    )
    assert actual == [expected for *_, expected in cases]


def test_weeks_start_on_monday(spark):
    days = [(date(2022, 5, 1),), (date(2022, 5, 2),), (date(1970, 1, 1),)]
    actual = evaluate(spark, days, "date date", clock.week_start())
    assert actual == [
        parse_utc("2022-04-25"),
        parse_utc("2022-05-02"),
        parse_utc("1969-12-29"),
    ]


def test_time_arithmetic_ignores_session_dst_transition(spark):
    time_in_new_york_dst_gap = parse_utc("2022-03-13 02:30:00.000001")
    [actual] = evaluate(
        spark,
        [(parse_utc("2022-03-13 01:30"), time_in_new_york_dst_gap)],
        "a timestamp_ntz, b timestamp_ntz",
        clock.seconds_between("a", "b"),
        clock.epoch_seconds("b"),
        clock.from_instant(clock.to_instant("b")),
    )
    assert actual == (Decimal("3600.000001"), 1647138600, time_in_new_york_dst_gap)


def test_utc_literal_converts_aware_datetime_to_utc(spark):
    aware_datetime = datetime(2022, 5, 24, 10, tzinfo=timezone(timedelta(hours=10)))
    assert evaluate(spark, [(1,)], "n int", clock.utc_literal(aware_datetime)) == [
        parse_utc("2022-05-24")
    ]


@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"),
    [
        (parsing.parse_integer, {" 7 ": 7, "-3": -3}, ["7.0", "tbd", "", "9" * 30]),
        (
            parsing.parse_decimal,
            {" -31,95 ": -31.95, "115.86": 115.86, "12": 12.0, ",5": 0.5},
            ["n/a", "1,2,3", "NaN", "Infinity", "33d", "33°50'S", ""],
        ),
        (
            parsing.parse_timezone,
            {
                name: name
                for name in ("Australia/Lord_Howe", "UTC", "Japan", "Etc/GMT+5", "EST")
            },
            [
                "Australia/Newcastle",
                "australia/sydney",
                "+10:00",
                "UTC+3",
                "PST",
                "Z",
                "",
            ],
        ),
    ],
)
def test_parsing(spark, parse, readable, unreadable):
    expected = readable | dict.fromkeys([*unreadable, None])
    actual = evaluate(
        spark, [(text,) for text in expected], "text string", parse(col("text"))
    )
    assert actual == list(expected.values())
