"""Test reports on a small synthetic event log against hand-computed expected rows."""

from __future__ import annotations

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    ADELAIDE,
    MELBOURNE,
    NEWCASTLE,
    NULL_POSITION,
    PERTH,
    SYDNEY,
    TIMEZONES,
    parse_utc,
    distance_km,
    event,
    message,
    write_inputs,
    subscription,
)
from tests.comparison import assert_same_rows
from waymarts.catalog import discover_queries

HARBOUR = (-33.8638, 151.2093)
OUTBACK = (-25.0, 115.8613)
LOG = [
    # User 1 flies to Sydney, and is in Melbourne only half an hour later.
    message(1, 1, "2022-04-18 00:00", PERTH),
    message(1, 2, "2022-04-19 00:00", SYDNEY, to=4),
    message(1, 3, "2022-04-19 00:30", MELBOURNE),
    message(1, 4, "2022-04-20 00:00", SYDNEY),
    # User 2's first message is resent from another location. A week later they message user 1.
    message(2, 5, "2022-04-19 01:00", HARBOUR, to=4),
    *[message(2, 5, "2022-04-20 01:00", MELBOURNE)] * 2,
    message(2, 6, "2022-04-26 01:00", HARBOUR, to=1),
    # User 3 forwards message 2, and their first message arrives eight days late.
    message(3, 2, "2022-04-20 02:00", SYDNEY),
    message(3, 8, "2022-04-18 02:00", NEWCASTLE, day="2022-04-26"),
    message(3, 9, "2022-04-20 03:00", NULL_POSITION, to=4),
    message(4, 10, "2022-04-18 03:00", PERTH),
    message(5, None, None, OUTBACK, day="2022-04-26"),
    *(subscription(user, 10, "2022-04-18", NULL_POSITION) for user in (1, 2, 3, 3)),
    *(subscription(user, 20, "2022-04-18", NULL_POSITION) for user in (2, 3)),
    subscription(4, 20, "2022-04-18 03:10", PERTH),
    event("reaction", "2022-04-19 05:00", PERTH, message_id=2),
    event("reaction", "2022-04-19 05:00", NULL_POSITION, message_id=2),
]
DECLARED_POSITIONS = {1: MELBOURNE, 2: (999.0, 0.0), 9: ADELAIDE}

WEEK_1 = parse_utc("2022-04-18")
WEEK_2 = parse_utc("2022-04-25")
NEAR = distance_km(SYDNEY, HARBOUR)
REMOTE = distance_km(PERTH, OUTBACK)
FROM_PERTH, FROM_MELBOURNE, FROM_NEWCASTLE = (
    distance_km(origin, SYDNEY) for origin in (PERTH, MELBOURNE, NEWCASTLE)
)


def april(day: int) -> date:
    return date(2022, 4, day)


# Long daily series are only checked on selected dates.
RESULT_FILTERS = {
    "zone_period_totals": "grain <> 'day' OR period_start = '2022-04-18'",
    "zone_daily_trend": "date = '2022-04-26'",
    "zone_daily_population": "day(date) IN (19, 25, 26)",
}
EXPECTED = {
    "latest_zone": [
        (1, "Sydney", "Australia/Sydney", april(20)),
        (2, "Sydney", "Australia/Sydney", april(26)),
        (3, "Newcastle", None, april(26)),
        (4, "Perth", "Australia/Perth", april(18)),
        (5, "Perth", "Australia/Perth", april(26)),
    ],
    "main_city": [
        (1, "Sydney", 2, 3, "Perth"),
        (2, "Sydney", 2, 2, "Sydney"),
        (3, "Newcastle", 1, 2, "Newcastle"),
        (4, "Perth", 1, 1, "Perth"),
    ],
    "city_flows": [
        (WEEK_1, "Perth", "Sydney", 1, 1),
        (WEEK_1, "Sydney", "Melbourne", 1, 1),
        (WEEK_1, "Melbourne", "Sydney", 1, 1),
        (WEEK_1, "Newcastle", "Sydney", 1, 1),
    ],
    "impossible_travel": [
        (
            1,
            parse_utc("2022-04-19"),
            "Sydney",
            parse_utc("2022-04-19 00:30"),
            "Melbourne",
            FROM_MELBOURNE,
        )
    ],
    "user_travel_distance": [
        (1, 4, 3, FROM_PERTH + 2 * FROM_MELBOURNE, FROM_PERTH),
        (2, 2, 1, 0.0, 0.0),
        (3, 2, 2, FROM_NEWCASTLE, FROM_NEWCASTLE),
        (4, 1, 1, 0.0, 0.0),
    ],
    "message_conflicts": [(2, 5, 3, 2, 2, april(19), april(20), "Sydney")],
    "message_reactions": [
        (1, "Sydney", 2, 1, 2, 1),
        (1, "Perth", 1, 0, 0, 0),
        (1, "Melbourne", 1, 0, 0, 0),
        (2, "Sydney", 2, 0, 0, 0),
        (3, "Sydney", 1, 0, 0, 0),
        (3, "Newcastle", 1, 0, 0, 0),
        (4, "Perth", 1, 0, 0, 0),
        (5, "Perth", 1, 0, 0, 0),
    ],
    "resolve_positions": [
        (1, *MELBOURNE, "stored", "Melbourne", "Australia/Melbourne"),
        (2, *HARBOUR, "message", "Sydney", "Australia/Sydney"),
        (3, *SYDNEY, "message", "Sydney", "Australia/Sydney"),
        (4, *PERTH, "message", "Perth", "Australia/Perth"),
        (5, *OUTBACK, "message", "Perth", "Australia/Perth"),
        (9, *ADELAIDE, "stored", "Adelaide", "Australia/Adelaide"),
    ],
    "friend_funnel": [("Sydney", 3, 3, 3, 2, 3), ("Perth", 2, 0, 0, 0, 0)],
    "friend_mart_backtest": [("Sydney", 3, 1, 1 / 3)],
    "ranked_friend_suggestions": [
        (1, 1, 3, 1, 1, 0.0),
        (2, 1, 3, 1, 2, NEAR),
        (3, 1, 2, 1, 2, NEAR),
        (3, 2, 1, 1, 1, 0.0),
    ],
    "channel_overlap": [(10, 20, 2, 0.5)],
    "cohort_retention": [
        ("Perth", WEEK_1, 0, 2, 2, 1.0),
        ("Perth", WEEK_2, 0, 1, 1, 1.0),
        ("Sydney", WEEK_1, 0, 1, 1, 1.0),
        ("Sydney", WEEK_1, 1, 1, 1, 1.0),
        ("Newcastle", WEEK_1, 0, 1, 1, 1.0),
        ("Newcastle", WEEK_1, 1, 1, 1, 1.0),
    ],
    "zone_period_totals": [
        ("day", april(18), "Perth", 2, 0, 1, 0),
        ("day", april(18), None, 2, 0, 1, 0),
        ("week", april(18), "Perth", 2, 1, 1, 0),
        ("week", april(18), "Sydney", 4, 0, 0, 0),
        ("week", april(18), "Melbourne", 1, 0, 0, 0),
        ("week", april(18), None, 7, 1, 1, 0),
        ("week", april(25), "Perth", 1, 0, 0, 0),
        ("week", april(25), "Sydney", 1, 0, 0, 0),
        ("week", april(25), "Newcastle", 1, 0, 0, 0),
        ("week", april(25), None, 3, 0, 0, 0),
        ("month", april(1), "Perth", 3, 1, 1, 0),
        ("month", april(1), "Sydney", 5, 0, 0, 0),
        ("month", april(1), "Melbourne", 1, 0, 0, 0),
        ("month", april(1), "Newcastle", 1, 0, 0, 0),
        ("month", april(1), None, 10, 1, 1, 0),
    ],
    "zone_daily_trend": [
        (april(26), "Sydney", 1, 3, -0.5),
        (april(26), "Perth", 1, 1, 0.0),
        (april(26), "Melbourne", 0, 0, -1.0),
        (april(26), "Newcastle", 1, 1, None),
        (april(26), "Adelaide", 0, 0, None),
    ],
    "zone_weekly_users": [
        (WEEK_1, "Perth", 2, 2, 0),
        (WEEK_1, "Sydney", 3, 1, 2),
        (WEEK_1, "Melbourne", 1, 0, 1),
        (WEEK_2, "Perth", 1, 1, 0),
        (WEEK_2, "Sydney", 1, 0, 0),
        (WEEK_2, "Newcastle", 1, 1, 0),
    ],
    "zone_local_hours": [
        ("Perth", 1, 8, 1, 0.25),
        ("Perth", 1, 11, 2, 0.5),
        ("Perth", 2, 13, 1, 0.25),
        ("Sydney", 2, 10, 1, 0.2),
        ("Sydney", 2, 11, 2, 0.4),
        ("Sydney", 3, 10, 1, 0.2),
        ("Sydney", 3, 12, 1, 0.2),
        ("Melbourne", 2, 10, 1, 1.0),
    ],
    "zone_daily_population": [
        (april(19), "Perth", 1, 0),
        (april(19), "Sydney", 1, 1),
        (april(19), "Melbourne", 1, 1),
        (april(25), "Perth", 1, 0),
        (april(25), "Sydney", 3, 0),
        (april(26), "Perth", 2, 1),
        (april(26), "Sydney", 2, 1),
        (april(26), "Newcastle", 1, 1),
    ],
    "zone_message_matrix": [("Sydney", "Perth", 3, 3), ("Sydney", "Sydney", 1, 1)],
    "zone_coverage": [
        ("Sydney", 5, 0.4 * NEAR, 0.0, NEAR, NEAR, 0),
        ("Perth", 5, 0.2 * REMOTE, 0.0, REMOTE, REMOTE, 1),
        ("Melbourne", 1, 0.0, 0.0, 0.0, 0.0, 0),
        ("Newcastle", 1, 0.0, 0.0, 0.0, 0.0, 0),
    ],
}


@pytest.fixture(scope="module")
def results(spark, background, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("tables")
    write_inputs(tables_dir, LOG)
    timezones = [{"city": city, "timezone": tz} for city, tz in TIMEZONES.items()]
    positions = [
        {"user_id": user, "lat": lat, "lon": lon}
        for user, (lat, lon) in DECLARED_POSITIONS.items()
    ]
    pq.write_table(
        pa.Table.from_pylist(timezones), tables_dir / "city_timezones.parquet"
    )
    pq.write_table(
        pa.Table.from_pylist(positions), tables_dir / "user_positions.parquet"
    )

    def run_query(name: str) -> pa.Table:
        return (
            discover_queries()[name](spark, str(tables_dir))
            .filter(RESULT_FILTERS.get(name, "true"))
            .toArrow()
        )

    return {name: background.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])
