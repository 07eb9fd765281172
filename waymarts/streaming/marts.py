"""Streaming versions of the marts. They accept out-of-order events and never drop late data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from waymarts.functions.clock import local_time, utc_now
from waymarts.functions.ordering import recency_order
from waymarts.operators.events import flatten, located_messages
from waymarts.operators.gazetteer import Gazetteer
from waymarts.plans.incremental.friends import FRIEND_MART, update_friend_mart
from waymarts.plans.incremental.updates import ZONE_MART, update_zone_mart
from waymarts.sources.sinks import read_table
from waymarts.sources.store import Table, StoreUpdate
from waymarts.streaming.job import StreamJob
from waymarts.streaming.sinks import build_incremental_job, build_upsert_job

LAST_KNOWN_POSITIONS = Table(
    "current_city",
    "user_id bigint, act_city string, lat double, lon double, datetime timestamp_ntz,"
    " local_time timestamp_ntz",
    bucket_by="user_id",
)


def geocoded_events(log: DataFrame, cities: Gazetteer, root: str) -> StreamJob:
    """Append events that have coordinates to ``<root>/events``, adding city and local time.

    The table is partitioned by date.
    """
    geocoded = cities.geocode(flatten(log).filter(isnotnull("lat")), "city_timezone")
    events = geocoded.select(
        *["event_type", "user_id", "datetime", "date", "lat", "lon", "city"],
        local_time("datetime").alias("local_time"),
    )
    path = f"{root}/events"
    writer = (
        events.writeStream.format("parquet").partitionBy("date").option("path", path)
    )
    return StreamJob(
        writer, root, lambda: read_table(log.sparkSession, path, events.schema)
    )


def current_cities(log: DataFrame, cities: Gazetteer, root: str) -> StreamJob:
    """Maintain each user's last known position in ``<root>/current_city``.

    Messages are not deduplicated, so every copy counts as an observation.
    """
    latest_positions = (
        located_messages(log)
        .filter(isnotnull("datetime"))
        .groupBy("user_id")
        .agg(F.max(recency_order()).alias("last"))
        .select("user_id", "last.lat", "last.lon", "last.datetime")
    )
    geocoded = cities.geocode(latest_positions, "city_timezone").withColumns(
        {"act_city": col("city"), "local_time": local_time("datetime")}
    )
    return build_upsert_job(geocoded, root, LAST_KNOWN_POSITIONS, ["user_id"])


def zone_mart(log: DataFrame, cities: Gazetteer, root: str) -> StreamJob:
    """Maintain the weekly zone counts in ``<root>/zone_mart``."""
    return build_incremental_job(
        log,
        root,
        ZONE_MART,
        lambda update, batch_df: update_zone_mart(update, batch_df, cities),
    )


def friend_mart(
    log: DataFrame, cities: Gazetteer, root: str, as_of: datetime | None = None
) -> StreamJob:
    """Maintain the friend recommendations in ``<root>/friend_mart``.

    Without ``as_of``, each pair gets the processing time of the batch that last recomputed it.
    """

    def apply_batch(update: StoreUpdate, batch_df: DataFrame) -> None:
        update_friend_mart(update, batch_df, cities, as_of or utc_now())

    return build_incremental_job(log, root, FRIEND_MART, apply_batch)
