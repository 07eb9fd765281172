"""Event-level geocoding: assign each event to its nearest city."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, lit

from waymarts.errors import NoUsableCity
from waymarts.functions.clock import local_time
from waymarts.operators.gazetteer import Gazetteer
from waymarts.operators.ranking import top_n


def geocode_messages(messages: DataFrame, cities: Gazetteer) -> DataFrame:
    """Enrich cleaned messages with the nearest city and its time zone."""
    return cities.geocode(messages, "city_timezone").select(
        *["user_id", "lat", "lon", "msg_id", "date"],
        lit("message").alias("event_type"),
        *["city", "city_timezone", "datetime"],
    )


def geocode_events(events: DataFrame, cities: Gazetteer) -> DataFrame:
    """Add the nearest city, distance to its centre and local time to events with coordinates."""
    return cities.geocode(events, "distance_km", "city_timezone").select(
        *events.columns,
        "city",
        "distance_km",
        local_time("datetime").alias("local_time"),
    )


def assign_nearest_allowed_city(
    messages: DataFrame, cities: Gazetteer, allowed_names: Sequence[str]
) -> DataFrame:
    """Assign each message to the nearest city in ``allowed_names``.

    ``reassigned`` flags messages whose nearest city in the full list is different. The result is
    empty if no valid city matches the allow-list.
    """
    unrestricted = cities.geocode(messages).withColumnRenamed("city", "nearest_of_all")
    try:
        allowed_cities = Gazetteer(
            cities.cities.filter(col("city").isin(list(allowed_names)))
        )
    except NoUsableCity:
        allowed_cities, unrestricted = cities, unrestricted.limit(0)
    return allowed_cities.geocode(unrestricted, "distance_km").selectExpr(
        *["user_id", "msg_id", "datetime", "city", "distance_km"],
        "city <> nearest_of_all AS reassigned",
    )


def assign_nearest_locality(messages: DataFrame, localities: Gazetteer) -> DataFrame:
    """Return each message's nearest suburb or village and the distance to its centre."""
    return localities.geocode(messages, "city_id", "distance_km").selectExpr(
        "user_id",
        "msg_id",
        "datetime",
        "city_id AS locality_id",
        "city AS locality",
        "distance_km",
    )


def get_newest_messages(
    messages: DataFrame, cities: Gazetteer, count: int
) -> DataFrame:
    """Geocode the ``count`` newest timestamped messages, breaking ties deterministically."""
    sort_keys = [desc("datetime"), "user_id", asc_nulls_last("msg_id"), "lat", "lon"]
    repeat_index = expr(f"explode(sequence(1, least(weight, {count})))")
    newest = (
        messages.orderBy(*sort_keys).limit(count).withColumn("repeat", repeat_index)
    )
    return cities.geocode(
        top_n(newest.drop("date", "weight", "repeat"), sort_keys, count)
    )
