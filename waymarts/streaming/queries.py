"""Each query replays a folder's log through one streaming job and returns the output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waymarts.plans.parameters import AS_OF
from waymarts.plans.tables import Tables
from waymarts.sources.scratch import new_output_path
from waymarts.streaming import marts
from waymarts.streaming.job import replay
from waymarts.streaming.load import zone_load
from waymarts.streaming.timelines import CityChanges, MessageReplies, MessageSessions


def stream_geocode_events(spark: SparkSession, folder: str) -> DataFrame:
    """Geocode events as files arrive, and append each exactly once to a date-partitioned table."""
    log, cities = Tables(spark, folder).open(timezones=True)
    root = new_output_path(spark, "live_events")
    return replay(log, lambda stream: marts.geocoded_events(stream, cities, root))


def stream_zone_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Update the weekly zone counts as events arrive."""
    log, cities = Tables(spark, folder).open()
    root = new_output_path(spark, "live_zone_mart")
    return replay(log, lambda stream: marts.zone_mart(stream, cities, root))


def stream_current_city(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a table of each user's last known position, city and local time."""
    log, cities = Tables(spark, folder).open(timezones=True)
    root = new_output_path(spark, "live_current_city")
    return replay(log, lambda stream: marts.current_cities(stream, cities, root))


def stream_friend_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Update friend recommendations as users subscribe, move and message each other."""
    log, cities = Tables(spark, folder).open(timezones=True)
    root = new_output_path(spark, "live_friend_mart")
    return replay(log, lambda stream: marts.friend_mart(stream, cities, root, AS_OF))


def stream_zone_load(spark: SparkSession, folder: str) -> DataFrame:
    """Count events per zone in one-hour windows that slide every 15 minutes."""
    log, cities = Tables(spark, folder).open()
    root = new_output_path(spark, "live_zone_load")
    return replay(log, lambda stream: zone_load(stream, cities, root))


def stream_city_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Emit a record whenever a user's city changes."""
    log, cities = Tables(spark, folder).open()
    root = new_output_path(spark, "live_city_changes")
    return replay(log, lambda stream: CityChanges(cities).job(stream, root))


def stream_message_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Group each user's messages into sessions, with the city where each began."""
    log, cities = Tables(spark, folder).open()
    root = new_output_path(spark, "live_sessions")
    return replay(log, lambda stream: MessageSessions(cities).job(stream, root))


def stream_message_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Match direct messages to replies to distinguish active conversations from one-way contact."""
    root = new_output_path(spark, "live_replies")
    return replay(
        Tables(spark, folder).log(), lambda stream: MessageReplies().job(stream, root)
    )
