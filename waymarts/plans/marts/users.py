"""User mart: current city, home city and travel history derived from weighted messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    isnull,
    lit,
    max_by,
    size,
    sort_array,
    struct,
)

from waymarts.errors import HistoryTooLongError
from waymarts.functions.clock import local_time
from waymarts.functions.ordering import history_order, recency_order
from waymarts.operators.gazetteer import Gazetteer
from waymarts.operators.skew import lookup
from waymarts.sources.scratch import materialize_with_metrics

USER_MART_SCHEMA = (
    "user_id bigint, act_city string, home_city string, travel_count bigint,"
    " travel_array array<string>, local_time timestamp_ntz"
)

LONG_HISTORY_THRESHOLD = 10_000
# A single Spark value is limited to 2 GB, and each city name in an array takes about 25 bytes.
MAX_ARRAY_MESSAGES = 80_000_000

_HOUR_SQL = "timestampadd(HOUR, hour(datetime), CAST(date(datetime) AS TIMESTAMP_NTZ))"
# Messages without a timestamp sort by id, so bucket them into blocks of 2^20 ids, null ids last.
_ID_BLOCK_SQL = (
    "IF(datetime IS NULL, coalesce(shiftright(msg_id, 20), shiftleft(1L, 43)), NULL)"
)


def get_latest_positions(messages: DataFrame) -> DataFrame:
    """Return ``user_id, lat, lon`` from each user's latest message."""
    return _select_message_per_user(messages, F.max(recency_order()))


def get_current_cities(messages: DataFrame, cities: Gazetteer) -> DataFrame:
    """Return the city, position, UTC time and local time of each user's latest message."""
    latest = cities.geocode(
        _select_message_per_user(messages, F.max(recency_order()), "datetime"),
        "city_timezone",
    )
    return latest.select(
        "user_id",
        col("city").alias("act_city"),
        "city_timezone",
        "lat",
        "lon",
        "datetime",
        local_time("datetime").alias("local_time"),
    )


def get_home_cities(messages: DataFrame, cities: Gazetteer) -> DataFrame:
    """Return ``user_id, home_city``, using the city of each user's first message."""
    first_messages = cities.geocode(
        _select_message_per_user(messages, F.min(history_order()))
    )
    return first_messages.select("user_id", col("city").alias("home_city"))


def get_latest_zones(messages: DataFrame, cities: Gazetteer) -> DataFrame:
    """Return the zone of each user's latest message on their most recent ingestion date."""
    latest = _select_message_per_user(
        messages, F.max(recency_order(leading="date")), "date"
    )
    return cities.geocode(latest, "city_timezone").select(
        "user_id", col("city").alias("zone_id"), "city_timezone", "date"
    )


def travel_history(messages: DataFrame, cities: Gazetteer) -> DataFrame:
    """Return geocoded messages as ``user_id, datetime, msg_id, lat, lon, date, city, messages``.

    To reconstruct a user's travel array, sort by these columns with nulls last and repeat each
    city ``messages`` times. Row size is independent of history length, so there is no length limit.
    """
    return cities.geocode(messages).selectExpr(
        "user_id",
        "datetime",
        "msg_id",
        "lat",
        "lon",
        "date",
        "city",
        "weight AS messages",
    )


def build_user_profiles(messages: DataFrame, cities: Gazetteer) -> DataFrame:
    """Build the user mart without ``travel_array``, using constant memory per user."""
    user_stats = messages.groupBy("user_id").agg(
        F.min(history_order()).alias("first"),
        F.max(recency_order()).alias("latest"),
        F.sum("weight").alias("travel_count"),
    )
    with_home_city = cities.geocode(
        user_stats.select("*", "first.lat", "first.lon")
    ).selectExpr("user_id", "city AS home_city", "travel_count", "latest.*")
    return cities.geocode(with_home_city, "city_timezone").select(
        "user_id",
        col("city").alias("act_city"),
        "home_city",
        "travel_count",
        local_time("datetime").alias("local_time"),
    )


def user_mart(
    messages: DataFrame, cities: Gazetteer, long_history: int = LONG_HISTORY_THRESHOLD
) -> DataFrame:
    """Build one profile per sender: current city, home city, every message's city and local time.

    Histories longer than ``long_history`` messages are sorted in hourly chunks across the
    cluster, so the task that assembles the array receives only presorted lists of city names. The
    array must still fit in one Spark value; :class:`HistoryTooLongError` is raised eagerly if it
    cannot. ``messages`` is scanned twice, so it should be materialized.
    """
    flagged = _flag_hot_users(messages, long_history)
    sorted_chunks = sort_array(
        collect_list(struct(isnull("hour"), "hour", "id_block", "cities"))
    )
    profiles = (
        _build_history_chunks(flagged, cities)
        .groupBy("user_id")
        .agg(
            flatten(sorted_chunks["cities"]).alias("travel_array"),
            F.max("latest").alias("latest"),
        )
    )
    return profiles.select(
        "user_id",
        col("latest.city").alias("act_city"),
        col("travel_array")[0].alias("home_city"),
        size("travel_array").cast("long").alias("travel_count"),
        "travel_array",
        local_time("latest.datetime", "latest.city_timezone").alias("local_time"),
    )


def _select_message_per_user(
    messages: DataFrame, agg_expr: Column, *extra_fields: str
) -> DataFrame:
    """Select one message per user, so that geocoding needs only one lookup per user."""
    selected = messages.groupBy("user_id").agg(agg_expr.alias("picked"))
    return selected.select(
        "user_id", *[f"picked.{name}" for name in ("lat", "lon", *extra_fields)]
    )


def _flag_hot_users(messages: DataFrame, long_history: int) -> DataFrame:
    """Add a ``busy`` flag that is true for users with more than ``long_history`` messages."""
    message_counts = messages.groupBy("user_id").agg(F.sum("weight").alias("size"))
    hot_users, metrics = materialize_with_metrics(
        message_counts.filter(col("size") > min(long_history, MAX_ARRAY_MESSAGES)),
        size=coalesce(F.max("size"), lit(0)),
        user_id=max_by("user_id", "size"),
    )
    if metrics["size"] > MAX_ARRAY_MESSAGES:
        raise HistoryTooLongError(metrics["user_id"], metrics["size"])
    if not metrics["size"]:
        return messages.withColumn("busy", lit(False))
    return lookup(
        messages, hot_users.selectExpr("user_id", "true AS busy"), ["user_id"], "left"
    )


def _build_history_chunks(messages: DataFrame, cities: Gazetteer) -> DataFrame:
    """Collect ordered ``cities`` and the ``latest`` message per user, or per hour for hot users."""
    chunk_keys = ["user_id", "hour", "id_block"]
    chunked = messages.selectExpr(
        "*",
        f"IF(busy, {_HOUR_SQL}, NULL) AS hour",
        f"IF(busy, {_ID_BLOCK_SQL}, NULL) AS id_block",
    )
    # collect_list gains nothing from map-side aggregation, so shuffle while rows are still narrow.
    geocoded = cities.geocode(chunked.repartition(*chunk_keys), "city_timezone")
    visit = history_order(
        "city_timezone", expr("array_repeat(city, int(weight)) AS cities")
    )
    return (
        geocoded.groupBy(*chunk_keys)
        .agg(
            sort_array(collect_list(visit)).alias("visits"),
            count("datetime").alias("dated"),
        )
        .withColumn("last", expr("element_at(visits, IF(dated > 0, int(dated), -1))"))
        .selectExpr(
            *chunk_keys,
            "flatten(visits.cities) AS cities",
            "struct(last.datetime, id_block, last.cities[0] AS city, last.city_timezone) AS latest",
        )
    )
