"""Friend recommendations: nearby users who share a channel and have never messaged each other."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from waymarts.functions.clock import local_time, utc_literal
from waymarts.operators.events import (
    get_channel_members,
    contact_edges,
    get_weighted_messages,
)
from waymarts.operators.gazetteer import Gazetteer
from waymarts.operators.pairs import PAIR_COLUMNS
from waymarts.operators.proximity import find_user_pairs_within
from waymarts.operators.skew import lookup
from waymarts.plans.marts.users import get_latest_positions
from waymarts.sources.positions import filter_valid_positions
from waymarts.sources.scratch import materialize

FRIEND_MART_SCHEMA = (
    "user_left bigint, user_right bigint, processed_dttm timestamp_ntz, zone_id string,"
    " local_time timestamp_ntz"
)


@dataclass(frozen=True)
class ProximityThreshold:
    """The maximum distance (inclusive) between nearby users, and the distance metric to use."""

    radius_km: float = 1.0
    metric: str = "great_circle"


WITHIN_1_KM = ProximityThreshold()


def recommended_pairs(
    log: DataFrame,
    positions: DataFrame | None = None,
    threshold: ProximityThreshold = WITHIN_1_KM,
) -> DataFrame:
    """Return the pairs from :func:`find_nearby_co_subscribers` who have never messaged each other.

    ``positions`` has one ``user_id, lat, lon`` row per user and defaults to the position of their
    latest message. Users without a valid position are excluded.
    """
    if positions is None:
        positions = get_latest_positions(get_weighted_messages(log))
    else:
        positions = filter_valid_positions(positions)
    nearby_pairs = find_nearby_co_subscribers(
        positions, get_channel_members(log), threshold
    )
    return nearby_pairs.join(contact_edges(log), PAIR_COLUMNS, "left_anti")


def find_nearby_co_subscribers(
    positions: DataFrame,
    members: DataFrame,
    threshold: ProximityThreshold = WITHIN_1_KM,
) -> DataFrame:
    """Return pairs of nearby users who share a channel, with ``user_left < user_right``.

    Location and channel form a composite join key. This avoids generating all pairs within a large
    channel or a dense area, so the cost scales with the output size.
    """
    member_positions = materialize(lookup(members, positions, ["user_id"]))
    return aggregate_matches_by_pair(
        find_user_pairs_within(
            member_positions, threshold.radius_km, ["channel_id"], threshold.metric
        )
    )


def aggregate_matches_by_pair(matches: DataFrame) -> DataFrame:
    """Aggregate per-channel matches into one row per user pair.

    Each row has ``shared_channels, distance_km`` and the left user's ``lat, lon``.
    """
    return matches.groupBy(*PAIR_COLUMNS).agg(
        count("*").alias("shared_channels"),
        F.min("distance_km").alias("distance_km"),
        F.min("lat_left").alias("lat"),
        F.min("lon_left").alias("lon"),
    )


def friend_mart(pairs: DataFrame, cities: Gazetteer, as_of: datetime) -> DataFrame:
    """Enrich recommended pairs with the left user's zone and ``as_of`` in UTC and local time."""
    return cities.geocode(pairs, "city_timezone").select(
        *PAIR_COLUMNS,
        utc_literal(as_of).alias("processed_dttm"),
        col("city").alias("zone_id"),
        local_time(utc_literal(as_of)).alias("local_time"),
    )
