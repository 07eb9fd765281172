"""Data quality reports on the raw log: rows the marts drop and deduplication conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    min_by,
    sha2,
    unhex,
    when,
)

from waymarts.functions.geo import is_valid_position
from waymarts.functions.ordering import dedup_order
from waymarts.operators.events import MESSAGE_KEY, is_known_type, located_messages
from waymarts.operators.gazetteer import Gazetteer
from waymarts.operators.skew import lookup
from waymarts.sources.events import PAYLOAD_SCHEMA
from waymarts.sources.schema import require_columns
from waymarts.sources.scratch import materialize


def build_quality_report(log: DataFrame) -> DataFrame:
    """Count total rows, duplicates and rows with each data quality issue per log date."""
    payload_cols = [f"event.{name}" for name in PAYLOAD_SCHEMA.names]
    require_columns(
        log, ["event_type", "lat", "lon", "date", *payload_cols], "the event log"
    )
    # Duplicate detection shuffles every row, so hash the message body to reduce shuffle size.
    message_hash = unhex(sha2("event.message", 256))
    log = log.withColumn("event", col("event").withField("message", message_hash))

    no_position = isnull("lat") | isnull("lon")
    checks = {
        "unknown_type": ~is_known_type(),
        "no_payload": isnull("event"),
        "no_position": no_position,
        "invalid_position": ~no_position & ~is_valid_position(),
        "no_user": expr(
            "event_type = 'message' AND event.message_from IS NULL"
            " OR event_type = 'subscription' AND event.subscription_user IS NULL"
        ),
        "no_datetime": isnull("event.datetime"),
        "late_rows": expr("date(event.datetime) < date"),
        "future_rows": expr("date(event.datetime) > date"),
    }
    copies = col("copies")
    return (
        log.groupBy(*log.columns)
        .agg(count("*").alias("copies"))
        .groupBy("date")
        .agg(
            F.sum(copies).alias("row_count"),
            F.sum(copies - 1).alias("repeated_rows"),
            *[
                F.sum(when(cond, copies).otherwise(0)).alias(name)
                for name, cond in checks.items()
            ],
        )
    )


def message_conflicts(log: DataFrame, cities: Gazetteer) -> DataFrame:
    """Return messages whose duplicates differ in timestamp, date or position."""
    messages = located_messages(log).filter(isnotnull("msg_id"))
    # Nearly all messages have one version. Filter them out with a cheap aggregate before geocoding.
    conditions = [
        f"min({name}) < max({name})" for name in ("datetime", "date", "lat", "lon")
    ]
    conditions.append("count(datetime) NOT IN (0, count(*))")
    has_conflict = expr(" OR ".join(conditions)).alias("differ")
    conflicts = materialize(
        messages.groupBy(*MESSAGE_KEY).agg(has_conflict).filter("differ")
    )
    versions = (
        lookup(messages, conflicts, MESSAGE_KEY, "left_semi")
        .groupBy(*messages.columns)
        .count()
    )
    return (
        cities.geocode(versions)
        .groupBy("user_id", "msg_id")
        .agg(
            F.sum("count").alias("copies"),
            count("*").alias("versions"),
            count_distinct("city").alias("city_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            min_by("city", dedup_order()).alias("kept_city"),
        )
    )
