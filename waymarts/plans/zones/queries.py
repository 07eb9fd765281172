"""Zone reports built from a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waymarts.operators.events import (
    get_countable_events,
    located_messages,
    get_weighted_messages,
)
from waymarts.plans.tables import Tables
from waymarts.plans.zones import activity, audience, geometry
from waymarts.sources.cities import get_valid_cities
from waymarts.sources.scratch import new_output_path
from waymarts.sources.sinks import publish_table


def zone_period_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the four event counts by day, week and month, per zone and across all zones."""
    log, cities = Tables(spark, folder).open()
    return activity.compute_period_totals(get_countable_events(log), cities)


def zone_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Build each zone's gap-filled daily series, with a seven-day total and week-on-week change."""
    log, cities = Tables(spark, folder).open()
    return activity.compute_daily_trend(get_countable_events(log), cities)


def zone_local_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Count each zone's events by weekday and hour in local time."""
    log, cities = Tables(spark, folder).open(timezones=True)
    return activity.count_events_by_local_hour(get_countable_events(log), cities)


def activity_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages and senders per map grid cell at three zoom levels."""
    return activity.build_heatmap(get_weighted_messages(Tables(spark, folder).log()))


def zone_message_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count direct messages by the sender's and recipient's zones at send time."""
    return activity.build_message_matrix(*Tables(spark, folder).open())


def zone_daily_population(spark: SparkSession, folder: str) -> DataFrame:
    """Count the users last seen in each zone as of each log date."""
    log, cities = Tables(spark, folder).open()
    return audience.compute_daily_population(get_weighted_messages(log), cities)


def zone_weekly_users(spark: SparkSession, folder: str) -> DataFrame:
    """Count active, new and visiting users per week and zone."""
    log, cities = Tables(spark, folder).open()
    return audience.count_weekly_users(get_weighted_messages(log), cities)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sender retention by weekly cohort and home city."""
    log, cities = Tables(spark, folder).open()
    return audience.cohort_retention(get_weighted_messages(log), cities)


def approx_zone_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Write a sender sketch per week and zone, then estimate audiences from the stored sketches."""
    log, cities = Tables(spark, folder).open()
    sketches = audience.audience_sketches(get_weighted_messages(log), cities)
    return audience.estimate_audiences(
        publish_table(sketches, new_output_path(spark, "audience_sketches"))
    )


def approx_heavy_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Find the senders that dominate a zone's traffic, without deduplicating messages."""
    log, cities = Tables(spark, folder).open()
    return audience.find_heavy_senders(located_messages(log), cities)


def zone_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize event distances from each zone's centre to reveal gaps in the city list."""
    log, cities = Tables(spark, folder).open()
    return geometry.zone_coverage(get_countable_events(log), cities)


def refit_zone_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Propose updated city centres by refitting them to message locations."""
    tables = Tables(spark, folder)
    cities = get_valid_cities(tables.read("geo_cities"))
    return geometry.refit_centres(get_weighted_messages(tables.log()), cities)
