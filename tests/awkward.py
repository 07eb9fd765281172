"""Synthetic edge-case rows for the event log.

Users, ids, timestamps and positions have low cardinality, so ties, duplicate deliveries and exact
boundary values are common. The data is skewed: one user accounts for a third of the rows.
"""

from __future__ import annotations

import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests import builders
from tests.builders import parse_utc, event, make_log_table, random_point_near
from tests.comparison import TABLES

_USERS = [-5, 0, *range(1, 40), 2**62]
_INVALID_POSITIONS = [
    (None, None),
    (None, 151.0),
    (math.nan, 151.0),
    (-33.0, 999.0),
    (151.0, -33.0),
]
_BOUNDARY_POSITIONS = [(90.0, 180.0), (-90.0, -180.0), (0.0, 0.0)]
# Week and month boundaries, two cutoff dates, and the DST transitions in Sydney and New York.
_BOUNDARY_TIMESTAMPS = [
    "2022-03-13 02:00",
    "2022-04-02 15:30",
    "2022-04-24 23:30",
    "2022-04-30 23:30",
    "2022-05-01 23:30",
    "2022-05-07 23:30",
]


def generate_edge_case_rows(seed: int, count: int) -> list[dict]:
    """Generate ``count`` event log rows, plus duplicates of about 10% of them."""
    rng = random.Random(seed)
    centres = [*builders.EDGE_CASE_POSITIONS, builders.MELBOURNE]
    valid_positions = [
        random_point_near(random.Random(n), centres[n % len(centres)], 0.4)
        for n in range(30)
    ]

    def sample_user_id() -> int | None:
        return rng.choices([7, rng.choice(_USERS), None], [33, 64, 3])[0]

    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.1 else value

    rows = []
    for _ in range(count):
        offset = timedelta(
            minutes=10 * rng.randrange(12), microseconds=rng.choice([0, 0, 1])
        )
        event_time = parse_utc(rng.choice(_BOUNDARY_TIMESTAMPS)) + offset
        day = event_time.date() + timedelta(
            days=rng.choice([0, 0, 0, 0, 1, 2, 3, 20, -1])
        )
        event_time = rng.choices(
            [event_time, None, parse_utc("1969-12-31 23:59:59.5")], [92, 6, 2]
        )[0]
        position = rng.choice(
            rng.choices(
                [valid_positions, _INVALID_POSITIONS, _BOUNDARY_POSITIONS], [80, 15, 5]
            )[0]
        )
        event_type = rng.choices(
            [
                "message",
                "subscription",
                "reaction",
                "registration",
                "Message",
                "",
                None,
            ],
            [70, 15, 6, 3, 2, 2, 2],
        )[0]
        row = event(
            event_type,
            event_time,
            position,
            day,
            message_from=sample_user_id(),
            message_to=sample_user_id() if rng.random() < 0.25 else None,
            message_id=maybe_null(rng.randrange(count // 5)),
            message=rng.choice([None, "", "a", "b"]),
            subscription_user=sample_user_id(),
            subscription_channel=maybe_null(rng.randrange(-1, 8)),
        )
        if rng.random() < 0.01:
            row["event"] = None
        rows += [row] * rng.choices([1, 2], [9, 1])[0]
    return rows


def copy_with_edge_case_rows(source_dir: Path, target_dir: Path) -> None:
    """Copy the input tables, appending edge-case rows to the event log and its incremental batch."""
    extra_rows = {
        "geo_events": generate_edge_case_rows(1, 1500),
        "geo_events_delta": generate_edge_case_rows(2, 300),
    }
    for name in TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        if name in extra_rows:
            table = pa.concat_tables(
                [table, make_log_table(extra_rows[name]).cast(table.schema)]
            )
        pq.write_table(table, target_dir / f"{name}.parquet")
