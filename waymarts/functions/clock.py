"""Time arithmetic on ``timestamp_ntz`` values. Nothing here depends on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    convert_timezone,
    date_sub,
    expr,
    lit,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    weekday,
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def utc_now() -> datetime:
    """Return the current time as a timezone-aware UTC datetime."""
    return datetime.now(timezone.utc)


def utc_literal(timestamp: datetime) -> Column:
    """Return a UTC ``timestamp_ntz`` literal. A naive datetime is assumed to be UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def local_time(utc_ts: Column | str, tz: Column | str = "city_timezone") -> Column:
    """Convert a UTC timestamp to local time in an IANA time zone; null if either is null."""
    return convert_timezone(lit("UTC"), _to_column(tz), _to_column(utc_ts))


def week_start(date_col: Column | str = "date") -> Column:
    """Truncate a date to the start of its week, Monday 00:00."""
    date_col = _to_column(date_col)
    return date_sub(date_col, weekday(date_col)).cast("timestamp_ntz")


def minutes_interval(minutes: int) -> Column:
    """Return an interval literal of whole minutes."""
    return expr(f"INTERVAL {minutes:d} MINUTES")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of seconds between two timestamps, as a decimal.

    ``timestamp_diff`` would interpret both in the session time zone and be an hour off across
    DST transitions; plain subtraction avoids this.
    """
    return (_to_column(end) - _to_column(start)).cast("decimal(18, 6)")


def epoch_seconds(utc_ts: Column | str) -> Column:
    """Return seconds since the Unix epoch, truncating fractional seconds."""
    return (_to_column(utc_ts) - expr(_EPOCH)).cast("long")


def to_instant(utc_ts: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the timezone-aware ``timestamp`` watermarks require."""
    return timestamp_seconds(seconds_between(expr(_EPOCH), utc_ts))


def from_instant(instant: Column | str) -> Column:
    """Convert a timezone-aware ``timestamp`` to a UTC ``timestamp_ntz``."""
    return timestamp_add("MICROSECOND", unix_micros(instant), expr(_EPOCH))
