"""Mart queries over a directory of source tables.

Outputs are written to new directories in the shared scratch space.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from waymarts.errors import RefreshError
from waymarts.operators.events import get_weighted_messages
from waymarts.plans.marts import jobs, users
from waymarts.plans.marts.friends import ProximityThreshold
from waymarts.plans.marts.refresh import MartRefresh
from waymarts.plans.parameters import AS_OF, DAY
from waymarts.plans.tables import Tables
from waymarts.sources.events import write_log
from waymarts.sources.scratch import new_output_path, new_temporary_path

logger = logging.getLogger(__name__)

_PLANAR = ProximityThreshold(metric="planar")


def user_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each sender's current city, home city, travel history and local time."""
    inputs = Tables(spark, data_dir).inputs(timezones=True)
    return jobs.publish_user_mart(spark, inputs, new_output_path(spark, "user_mart"))


def user_mart_for_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log partitioned by date, then publish the user mart for a single partition."""
    log, cities = Tables(spark, data_dir).open(timezones=True)
    log_root = new_temporary_path(spark)
    write_log(log, log_root)
    output_root = new_output_path(spark, "daily_user_mart")
    return jobs.publish_user_mart_for_day(
        spark, f"{log_root}/date={DAY}", cities, output_root
    )


def current_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each user's latest position, city and local time."""
    inputs = Tables(spark, data_dir).inputs(timezones=True)
    return jobs.publish_current_cities(
        spark, inputs, new_output_path(spark, "current_city")
    )


def home_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's home city without the cost of building their travel history."""
    log, cities = Tables(spark, data_dir).open()
    return users.get_home_cities(get_weighted_messages(log), cities)


def latest_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's zone on their latest log date."""
    log, cities = Tables(spark, data_dir).open(timezones=True)
    return users.get_latest_zones(get_weighted_messages(log), cities)


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user mart without the travel array, so it scales to any per-user message volume."""
    log, cities = Tables(spark, data_dir).open(timezones=True)
    return users.build_user_profiles(get_weighted_messages(log), cities)


def travel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city of every message as rows, for histories too long for a single array."""
    log, cities = Tables(spark, data_dir).open()
    return users.travel_history(get_weighted_messages(log), cities)


def zone_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish message, reaction, subscription and registration counts per week and zone."""
    inputs = Tables(spark, data_dir).inputs()
    return jobs.publish_zone_mart(spark, inputs, new_output_path(spark, "zone_mart"))


def zone_mart_messages_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the zone mart from messages only, leaving the other three counters at 0."""
    inputs = Tables(spark, data_dir).inputs()
    return jobs.publish_zone_mart(
        spark, inputs, new_output_path(spark, "zone_mart"), ["message"]
    )


def friend_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish user pairs who share a channel, never messaged, and were last seen within 1 km."""
    inputs = Tables(spark, data_dir).inputs(timezones=True)
    return jobs.publish_friend_mart(
        spark, inputs, new_output_path(spark, "friend_mart"), AS_OF
    )


def friend_mart_planar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish friend recommendations by planar distance, for consumers who rely on that metric."""
    inputs = Tables(spark, data_dir).inputs(timezones=True)
    output_path = new_output_path(spark, "friend_mart")
    return jobs.publish_friend_mart(
        spark, inputs, output_path, AS_OF, closeness=_PLANAR
    )


def friend_mart_stored_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish friend recommendations from the ``user_positions`` table, using planar distance."""
    tables = Tables(spark, data_dir)
    return jobs.publish_friend_mart(
        spark,
        tables.inputs(timezones=True),
        new_output_path(spark, "friend_mart"),
        AS_OF,
        positions=tables.path("user_positions"),
        closeness=_PLANAR,
    )


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the user, zone and friend marts in one run and return their summary statistics."""
    inputs = Tables(spark, data_dir).inputs(timezones=True)
    return MartRefresh(inputs, new_output_path(spark, "marts"), AS_OF).run(spark)


def refresh_marts_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure after the user mart in the next day's refresh, then retry once."""
    tables = Tables(spark, data_dir)
    root = new_output_path(spark, "marts")
    inputs = tables.inputs(timezones=True)
    before = MartRefresh(inputs, root, AS_OF).run(spark)

    def fail_after_user_mart(mart: str) -> None:
        if mart != "user_mart":
            raise InterruptedError("stopped by the recovery drill")

    inputs_with_delta = replace(
        inputs, events=(inputs.events, tables.path("geo_events_delta"))
    )
    next_refresh = MartRefresh(inputs_with_delta, root, AS_OF, run_id="drill")
    with next_refresh.prepare(spark) as prepared:
        try:
            next_refresh.run(spark, before_mart=fail_after_user_mart, prepared=prepared)
        except RefreshError as error:
            logger.warning("%s (%s); retrying once", error, error.__cause__)
        after = next_refresh.run(spark, prepared=prepared)
    return before.selectExpr("mart", "row_count AS previous_row_count").join(
        after, "mart"
    )
