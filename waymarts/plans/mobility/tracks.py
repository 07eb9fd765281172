"""Trajectory analytics. A track is a user's timestamped, weighted messages in time order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_distinct,
    dense_rank,
    expr,
    inline,
    isnotnull,
    lit,
    min_by,
    percentile_approx,
    to_date,
)

from waymarts.functions.clock import seconds_between, week_start
from waymarts.functions.geo import great_circle_km
from waymarts.functions.ordering import history_order
from waymarts.operators.gazetteer import Gazetteer
from waymarts.operators.sequences import collapse_runs, with_previous_message
from waymarts.operators.skew import explode_range, lookup
from waymarts.sources.scratch import materialize, materialize_with_metrics


def hops(track: DataFrame, cities: Gazetteer) -> DataFrame:
    """Add each message's ``city``, the ``previous`` message and the ``distance_km`` from it."""
    with_previous = with_previous_message(
        cities.geocode(track), ["datetime", "lat", "lon", "city"]
    )
    distance = great_circle_km("previous.lat", "previous.lon", "lat", "lon")
    return with_previous.withColumn("distance_km", distance)


def moves(track: DataFrame, cities: Gazetteer) -> DataFrame:
    """Return messages whose ``city`` differs from that of the ``previous`` message."""
    with_previous = with_previous_message(cities.geocode(track), ["datetime", "city"])
    return with_previous.filter("previous.city <> city")


def city_stays(track: DataFrame, cities: Gazetteer) -> DataFrame:
    """Sessionize each user's track into numbered city stays, each valid until the next begins."""
    return collapse_runs(cities.geocode(track), "city").withColumnsRenamed(
        {"run_no": "stay_no", "next_seen": "valid_to"}
    )


def city_flows(track: DataFrame, cities: Gazetteer) -> DataFrame:
    """Count moves and distinct travellers by arrival week, origin and destination."""
    return (
        moves(track, cities)
        .groupBy(
            week_start().alias("week"),
            col("previous.city").alias("from_city"),
            col("city").alias("to_city"),
        )
        .agg(count("*").alias("moves"), count_distinct("user_id").alias("travellers"))
    )


def get_main_cities(track: DataFrame, cities: Gazetteer) -> DataFrame:
    """Return each user's city with the most active UTC days, and their first message's city."""
    # Aggregating to one row per user, day and city keeps the per-user window partitions small.
    daily_stats = (
        cities.geocode(track)
        .groupBy("user_id", to_date("datetime").alias("day"), "city")
        .agg(F.sum("weight").alias("messages"), F.min(history_order()).alias("first"))
        .withColumn(
            "day_no", dense_rank().over(Window.partitionBy("user_id").orderBy("day"))
        )
    )
    city_stats = daily_stats.groupBy("user_id", "city").agg(
        count("*").alias("days"),
        F.sum("messages").alias("messages"),
        F.min("first").alias("first"),
        F.max("day_no").alias("day_no"),
    )
    return city_stats.groupBy("user_id").agg(
        expr("min_by(city, struct(-days, -messages, city)) AS main_city"),
        F.max("days").alias("days_there"),
        F.max("day_no").cast("long").alias("active_days"),
        min_by("city", "first").alias("home_city"),
    )


def compute_travel_distances(track: DataFrame, cities: Gazetteer) -> DataFrame:
    """Compute each user's message count, distinct city count, total distance and longest hop."""
    return (
        hops(track, cities)
        .fillna({"distance_km": 0.0})
        .groupBy("user_id")
        .agg(
            F.sum("weight").alias("messages"),
            count_distinct("city").alias("city_count"),
            F.sum("distance_km").alias("total_km"),
            F.max("distance_km").alias("longest_hop_km"),
        )
    )


def find_impossible_hops(
    track: DataFrame,
    cities: Gazetteer,
    min_km: float = 100,
    max_km_per_hour: float = 1000,
) -> DataFrame:
    """Find hops longer than ``min_km`` whose implied speed exceeds ``max_km_per_hour``."""
    elapsed_hours = (
        seconds_between("previous.datetime", "datetime").cast("double") / 3600
    )
    distance = col("distance_km")
    return (
        hops(track, cities)
        .filter((distance > min_km) & (distance > max_km_per_hour * elapsed_hours))
        .selectExpr(
            "user_id",
            "previous.datetime AS from_time",
            "previous.city AS from_city",
            "datetime AS to_time",
            "city AS to_city",
            "distance_km",
        )
    )


def compute_hop_quantiles(
    track: DataFrame,
    cities: Gazetteer,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate hop distance percentiles by destination zone, within ``1 / accuracy`` rank error."""
    probabilities = [percentile / 100 for percentile in percentiles]
    hop_distances = materialize(
        hops(track, cities).select("city", "distance_km", "weight")
    )
    duplicate_counts = hop_distances.groupBy("city").agg(
        F.sum(col("weight") - 1).alias("repeats")
    )
    zero_distance_hops = explode_range(duplicate_counts, col("repeats"), "repeat")
    return (
        hop_distances.filter(isnotnull("distance_km"))
        .select("city", "distance_km")
        .union(zero_distance_hops.select("city", lit(0.0)))
        .groupBy(col("city").alias("zone_id"))
        .agg(
            count("*").alias("hops"),
            percentile_approx("distance_km", probabilities, accuracy).alias(
                "estimates"
            ),
        )
        .select(
            "*",
            inline(arrays_zip(lit(list(percentiles)), "estimates")).alias("p", "km"),
        )
        .selectExpr("zone_id", "p AS percentile", "hops", "km AS approx_km")
    )


def find_frequent_routes(
    stays: DataFrame, min_users: int = 2, min_support: float = 0.001
) -> DataFrame:
    """Find three-city sequences (gaps allowed) that meet ``min_users`` and ``min_support``.

    A user follows A, B, C if and only if their first stay in B after first reaching A precedes
    their last stay in C. Stays are therefore joined to the user's cities, avoiding a self-join.
    """
    stays, metrics = materialize_with_metrics(
        stays.select("user_id", "stay_no", "city"), users=expr("count_if(stay_no = 1)")
    )
    stay_bounds = materialize(
        stays.groupBy("user_id", "city").agg(
            F.min("stay_no").alias("first_stay"), F.max("stay_no").alias("last_stay")
        )
    )
    origins = stay_bounds.selectExpr("user_id", "city AS first_city", "first_stay")
    destinations = stay_bounds.selectExpr("user_id", "city AS third_city", "last_stay")
    first_legs = (
        lookup(stays.withColumnRenamed("city", "second_city"), origins, ["user_id"])
        .filter("first_stay < stay_no AND first_city <> second_city")
        .groupBy("user_id", "first_city", "second_city")
        .agg(F.min("stay_no").alias("stay_no"))
    )
    return (
        lookup(first_legs, destinations, ["user_id"])
        .filter("stay_no < last_stay AND second_city <> third_city")
        .groupBy("first_city", "second_city", "third_city")
        .agg(count("*").alias("users"))
        .withColumn("support", col("users") / metrics["users"])
        .filter((col("users") >= min_users) & (col("support") >= min_support))
    )
