"""Builders for small test inputs."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waymarts.plans.inputs import MartInputs
from waymarts.sources.events import LOG_SCHEMA

Point = tuple[float | None, float | None]

SYDNEY = (-33.8688, 151.2093)
MELBOURNE = (-37.8136, 144.9631)
PERTH = (-31.9523, 115.8613)
ADELAIDE = (-34.9285, 138.6007)
NEWCASTLE = (-32.9283, 151.7817)
NULL_POSITION = (None, None)

CENTRES = {
    "Sydney": SYDNEY,
    "Melbourne": MELBOURNE,
    "Perth": PERTH,
    "Adelaide": ADELAIDE,
    "Newcastle": NEWCASTLE,
}
TIMEZONES = {name: f"Australia/{name}" for name in CENTRES if name != "Newcastle"}

# Edge cases for lat/lon grids (poles, antimeridian, origin), plus one ordinary position.
EDGE_CASE_POSITIONS = [(90.0, 0.0), (-90.0, 45.0), (-16.8, 180.0), (0.0, 0.0), SYDNEY]


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string that represents a UTC timestamp."""
    return datetime.fromisoformat(text)


def event(
    event_type: str | None,
    time: str | datetime | None = "2022-05-01 12:00",
    place: Point = SYDNEY,
    day: str | date | None = None,
    **payload: object,
) -> dict:
    """Build an event log row. The date is derived from ``time`` unless ``day`` is given."""
    event_time = parse_utc(time) if isinstance(time, str) else time
    if day is None:
        day = event_time.date() if event_time else date(2022, 5, 1)
    return {
        "event": {"datetime": event_time, **payload},
        "event_type": event_type,
        "lat": place[0],
        "lon": place[1],
        "date": date.fromisoformat(day) if isinstance(day, str) else day,
    }


def message(
    user, msg_id, time="2022-05-01 12:00", place=SYDNEY, to=None, day=None
) -> dict:
    """Build a message event row."""
    return event(
        "message", time, place, day, message_from=user, message_id=msg_id, message_to=to
    )


def subscription(
    user, channel, time="2022-05-01 12:00", place=SYDNEY, day=None
) -> dict:
    """Build a subscription event row."""
    payload = {"subscription_user": user, "subscription_channel": channel}
    return event("subscription", time, place, day, **payload)


def make_log_table(rows: Iterable[dict]) -> pa.Table:
    """Create an Arrow table from event log rows."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(LOG_SCHEMA))


def make_log_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from event log rows."""
    return spark.createDataFrame(make_log_table(rows), LOG_SCHEMA)


def frame(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_city_table(rows: Iterable[tuple] | None = None) -> pa.Table:
    """Create a raw city table of strings. Defaults to :data:`CENTRES` with decimal commas."""
    if rows is None:
        rows = [
            (
                str(city_id),
                name,
                *(str(degrees).replace(".", ",") for degrees in centre),
            )
            for city_id, (name, centre) in enumerate(CENTRES.items(), 1)
        ]
    schema = pa.schema([(name, pa.string()) for name in ("id", "city", "lat", "lng")])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_inputs(folder: Path, rows: Iterable[dict]) -> MartInputs:
    """Write the event log and default cities to ``folder`` as Parquet and return their locations."""
    folder.mkdir(exist_ok=True)
    pq.write_table(make_log_table(rows), folder / "geo_events.parquet")
    pq.write_table(make_city_table(), folder / "geo_cities.parquet")
    return MartInputs(
        f"{folder}/geo_events.parquet", f"{folder}/geo_cities.parquet", TIMEZONES
    )


def distance_km(a: Point, b: Point) -> float:
    """Return the haversine distance in km, for use in brute-force checks."""
    lat_term = math.sin(math.radians(b[0] - a[0]) / 2) ** 2
    lon_term = math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    lon_scale = math.cos(math.radians(a[0])) * math.cos(math.radians(b[0]))
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, lat_term + lon_scale * lon_term)))


def random_point_near(rng: random.Random, centre: Point, spread_km: float) -> Point:
    """Sample a valid point about ``spread_km`` from ``centre``, which may be a pole."""
    lat, lon = map(math.radians, centre)
    unit_vector = (
        math.cos(lat) * math.cos(lon),
        math.cos(lat) * math.sin(lon),
        math.sin(lat),
    )
    x, y, z = (component + rng.gauss(0, spread_km / 6371) for component in unit_vector)
    degrees = math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(
        math.atan2(y, x)
    )
    return round(degrees[0], 6), round(degrees[1], 6)
