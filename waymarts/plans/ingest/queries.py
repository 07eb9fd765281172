"""Ingestion, geocoding, sampling and data quality queries over a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waymarts.operators import events, sampling
from waymarts.plans.ingest import geocoding, landing, quality
from waymarts.plans.parameters import DAY
from waymarts.plans.tables import Tables
from waymarts.sources import cities as city_files
from waymarts.sources.events import read_log, write_log
from waymarts.sources.scratch import new_output_path, new_temporary_path

ALLOWED_CITIES = ("Sydney", "Marrowgate", "Port Ellory")


def clean_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flattened, deduplicated messages that have a sender and a valid position."""
    return events.clean_messages(Tables(spark, data_dir).log())


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log as a flat table partitioned by date, quarantining unknown event types."""
    root = new_output_path(spark, "flat_events")
    log = Tables(spark, data_dir).log()
    return landing.publish_flat_events(log, f"{root}/events", f"{root}/quarantine")


def scan_events_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log partitioned by date, then read one day back using partition pruning."""
    root = new_temporary_path(spark)
    write_log(Tables(spark, data_dir).log(), root)
    return events.flatten_log(read_log(spark, root, first_day=DAY, last_day=DAY))


def load_cities_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the city list as CSV, then load it back with typed coordinates and time zones."""
    tables = Tables(spark, data_dir)
    root = new_output_path(spark, "cities")
    city_files.write_city_csv(tables.read("geo_cities"), f"{root}/list", separator=";")
    timezones = tables.read("city_timezones")
    return city_files.load_cities(
        spark, f"{root}/list", timezones, ";", f"{root}/rejected"
    )


def rejected_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid city list rows and their rejection reasons for the list's maintainer."""
    return city_files.get_rejected_cities(Tables(spark, data_dir).read("geo_cities"))


def geocode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cleaned message with its nearest city and that city's time zone."""
    log, cities = Tables(spark, data_dir).open(timezones=True)
    return geocoding.geocode_messages(events.clean_messages(log), cities)


def geocode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events of all four types with their nearest city, distance to it, and local time."""
    log, cities = Tables(spark, data_dir).open(timezones=True)
    countable_events = events.get_countable_events(
        log, messages=events.clean_messages(log)
    )
    return geocoding.geocode_events(countable_events, cities)


def nearest_allowed_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode messages against an allow-list, reassigning those from other cities."""
    log, cities = Tables(spark, data_dir).open()
    return geocoding.assign_nearest_allowed_city(
        events.clean_messages(log), cities, ALLOWED_CITIES
    )


def nearest_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode every message against thousands of suburb and village centres."""
    tables = Tables(spark, data_dir)
    return geocoding.assign_nearest_locality(
        events.clean_messages(tables.log()), tables.localities()
    )


def newest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the 50 newest geocoded messages."""
    log, cities = Tables(spark, data_dir).open()
    return geocoding.get_newest_messages(
        events.get_track_messages(log), cities, count=50
    )


def sample_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded 1% sample of the cleaned messages for cheap trial runs."""
    return sampling.sample_messages(Tables(spark, data_dir).log(), fraction=0.01)


def sample_user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cleaned messages for a seeded 10% sample of users, so profiles stay accurate."""
    return sampling.sample_by_key(
        clean_messages(spark, data_dir), ["user_id"], fraction=0.1
    )


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of the issues that cause the marts to drop or misattribute events."""
    return quality.build_quality_report(Tables(spark, data_dir).log())


def message_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages with conflicting duplicates, and the city of the retained record."""
    return quality.message_conflicts(*Tables(spark, data_dir).open())
