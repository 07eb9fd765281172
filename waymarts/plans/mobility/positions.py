"""Impute missing positions for users and events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from waymarts.operators.events import flatten, get_track_messages
from waymarts.operators.gazetteer import Gazetteer
from waymarts.operators.sequences import asof_join_last_position
from waymarts.operators.skew import explode_range
from waymarts.plans.marts.users import get_latest_positions
from waymarts.sources.positions import filter_valid_positions


def resolve_positions(
    stored_positions: DataFrame, messages: DataFrame, cities: Gazetteer
) -> DataFrame:
    """Geocode each user's stored position if valid, falling back to their latest message's."""
    declared = filter_valid_positions(stored_positions).selectExpr(
        "user_id", "struct(lat, lon, 'stored' AS source) AS declared"
    )
    observed = get_latest_positions(messages).selectExpr(
        "user_id", "struct(lat, lon, 'message' AS source) AS observed"
    )
    resolved = declared.join(observed, "user_id", "full").withColumn(
        "position", coalesce("declared", "observed")
    )
    return cities.geocode(resolved.select("user_id", "position.*"), "city_timezone")


def fill_missing_positions(log: DataFrame, cities: Gazetteer) -> DataFrame:
    """Return timestamped user events lacking a valid position, filled with the last known one.

    Events that precede the user's first geotagged message are kept with a null position.
    """
    event_columns = ["event_type", "user_id", "datetime", "date"]
    missing_position = flatten(log).filter(
        "user_id IS NOT NULL AND datetime IS NOT NULL AND lat IS NULL"
    )
    # Deduplicate before the as-of join, then restore the duplicates from their counts.
    deduplicated = missing_position.groupBy(*event_columns).count()
    filled = asof_join_last_position(
        deduplicated, cities.geocode(get_track_messages(log)), "city"
    )
    return explode_range(filled, col("count"), "repeat").selectExpr(
        *event_columns,
        "seen.lat",
        "seen.lon",
        "seen.city",
        "seen.datetime AS donor_datetime",
    )
