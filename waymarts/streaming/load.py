"""Sliding-window event counts per zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, isnotnull, window

from waymarts.functions.clock import from_instant, to_instant
from waymarts.operators.events import flatten
from waymarts.operators.gazetteer import Gazetteer
from waymarts.sources.store import Table
from waymarts.streaming.job import StreamJob
from waymarts.streaming.lateness import MAX_DAYS_LATE, filter_on_time_events
from waymarts.streaming.sinks import build_upsert_job

ZONE_LOAD = Table(
    "zone_load",
    "window_start timestamp_ntz, zone_id string, event_count bigint, messages bigint",
    partition_by="week_of",
    partition_date="trunc(date(window_start), 'week')",
)


def zone_load(
    log: DataFrame,
    cities: Gazetteer,
    root: str,
    length: str = "1 hour",
    slide: str = "15 minutes",
) -> StreamJob:
    """Count on-time events and messages per zone and sliding window into ``<root>/zone_load``.

    A window is written as soon as it has an event, and updated until the watermark passes it.
    """
    events = cities.geocode(
        flatten(filter_on_time_events(log)).filter(isnotnull("lat"))
    )
    counts = (
        events.withColumn("instant", to_instant("datetime"))
        .withWatermark("instant", f"{MAX_DAYS_LATE + 1} days")
        .groupBy(window("instant", length, slide), col("city").alias("zone_id"))
        .agg(
            count("*").alias("event_count"),
            expr("count_if(event_type = 'message') messages"),
        )
        .select(
            from_instant("window.start").alias("window_start"),
            *ZONE_LOAD.schema.names[1:],
        )
    )
    return build_upsert_job(counts, root, ZONE_LOAD, ["window_start", "zone_id"])
