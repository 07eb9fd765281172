"""Job entry points that read the inputs and write marts as Parquet tables.

Every job validates its inputs before writing, fully overwrites its output, logs the row count, and
returns the written table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from waymarts.functions.clock import utc_now
from waymarts.operators.events import (
    EVENT_TYPES,
    get_countable_events,
    get_weighted_messages,
)
from waymarts.operators.gazetteer import Gazetteer
from waymarts.plans.inputs import MartInputs
from waymarts.plans.marts import friends, users, zones
from waymarts.sources.events import parse_partition_date, read_log
from waymarts.sources.files import require_disjoint_paths
from waymarts.sources.positions import read_positions
from waymarts.sources.scratch import materialize
from waymarts.sources.sinks import publish_table


def publish_user_mart(
    spark: SparkSession, inputs: MartInputs, output_path: str
) -> DataFrame:
    """Publish each sender's current city, home city, travel history and local time."""
    log, cities = inputs.open(spark, output_path)
    return publish_table(
        users.user_mart(materialize(get_weighted_messages(log)), cities), output_path
    )


def publish_user_mart_for_day(
    spark: SparkSession, partition_path: str, cities: Gazetteer, output_root: str
) -> DataFrame:
    """Publish the user mart for one ``date=`` log partition to the matching output partition."""
    require_disjoint_paths(spark, output_root, [partition_path])
    day = parse_partition_date(partition_path)
    mart = users.user_mart(
        materialize(get_weighted_messages(read_log(spark, partition_path))), cities
    )
    return publish_table(mart, f"{output_root}/date={day}").withColumn("date", lit(day))


def publish_current_cities(
    spark: SparkSession, inputs: MartInputs, output_path: str
) -> DataFrame:
    """Publish each user's latest position, usable as the friend mart's ``positions`` input."""
    log, cities = inputs.open(spark, output_path)
    return publish_table(
        users.get_current_cities(get_weighted_messages(log), cities), output_path
    )


def publish_zone_mart(
    spark: SparkSession,
    inputs: MartInputs,
    output_path: str,
    event_types: Sequence[str] = EVENT_TYPES,
) -> DataFrame:
    """Publish the weekly counters per zone. Counters for types not in ``event_types`` are 0."""
    log, cities = inputs.open(spark, output_path)
    return publish_table(
        zones.zone_mart(get_countable_events(log, event_types), cities), output_path
    )


def publish_friend_mart(
    spark: SparkSession,
    inputs: MartInputs,
    output_path: str,
    as_of: datetime | None = None,
    positions: str | DataFrame | None = None,
    closeness: friends.ProximityThreshold = friends.WITHIN_1_KM,
) -> DataFrame:
    """Publish the friend recommendations, timestamped with ``as_of`` (default: the current time).

    ``positions`` is a table path or a DataFrame with one ``user_id, lat, lon`` row per user. It
    defaults to the position of each user's latest message.
    """
    log, cities = inputs.open(spark, output_path)
    if isinstance(positions, str):
        require_disjoint_paths(spark, output_path, [positions])
        positions = read_positions(spark, positions)
    pairs = friends.recommended_pairs(log, positions, closeness)
    return publish_table(
        friends.friend_mart(pairs, cities, as_of or utc_now()), output_path
    )
