"""Audience metrics per zone.

Each report first pre-aggregates a user's messages by day or week on the map side, so the size of a
window partition is bounded by the number of periods, even for the most active user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lead,
    lit,
    row_number,
    sequence,
    trunc,
)

from waymarts.functions.clock import week_start
from waymarts.functions.ordering import history_order, recency_order
from waymarts.operators.gazetteer import Gazetteer
from waymarts.sources.scratch import materialize_with_metrics

# 2^14 registers: a sketch takes about 8 KB at most and has a standard error of 0.8%.
_SKETCH_BITS = 14
# The maximum count error, as a share of the zone's messages, is about 3.5 divided by this value.
_MAX_TRACKED_SENDERS = 4_000


def compute_daily_population(messages: DataFrame, cities: Gazetteer) -> DataFrame:
    """Count the users last seen in each zone as of each log date, and those seen on that date."""
    daily_positions = (
        messages.groupBy("user_id", "date")
        .agg(F.max(recency_order()).alias("last"))
        .select("user_id", "date", "last.lat", "last.lon")
        .withColumn(
            "next_date",
            lead("date").over(Window.partitionBy("user_id").orderBy("date")),
        )
    )
    # Aggregate users by zone and date interval before exploding the intervals into days.
    intervals, metrics = materialize_with_metrics(
        cities.geocode(daily_positions).groupBy("city", "date", "next_date").count(),
        last=F.max("date"),
    )
    end_date = coalesce(date_sub("next_date", 1), lit(metrics["last"]))
    return (
        intervals.withColumnRenamed("date", "since")
        .withColumn("date", explode(sequence("since", end_date)))
        .groupBy("date", col("city").alias("zone_id"))
        .agg(
            F.sum("count").alias("users"),
            expr("sum(IF(date = since, count, 0)) AS seen_users"),
        )
    )


def count_weekly_users(messages: DataFrame, cities: Gazetteer) -> DataFrame:
    """Count distinct senders, first-time senders and visitors from other zones per week and zone."""
    weekly_activity = (
        cities.geocode(messages)
        .groupBy("user_id", week_start().alias("week"), col("city").alias("zone_id"))
        .agg(F.min(history_order("date")).alias("first"))
    )
    user_window = Window.partitionBy("user_id").orderBy("first")
    return (
        weekly_activity.withColumns(
            {
                "is_new": row_number().over(user_window) == 1,
                "is_away": col("zone_id") != first("zone_id").over(user_window),
            }
        )
        .groupBy("week", "zone_id")
        .agg(
            count("*").alias("active_users"),
            count_if("is_new").alias("new_users"),
            count_if("is_away").alias("visitors"),
        )
    )


def cohort_retention(messages: DataFrame, cities: Gazetteer) -> DataFrame:
    """Compute weekly retention for cohorts defined by home city and first active week."""
    users = (
        messages.groupBy("user_id")
        .agg(
            F.min(history_order()).alias("first"),
            collect_set(trunc("date", "week")).alias("weeks"),
        )
        .select(
            "first.lat", "first.lon", "weeks", array_min("weeks").alias("first_week")
        )
    )
    cohort_window = Window.partitionBy("home_city", "cohort_week").orderBy(
        "weeks_since"
    )
    return (
        cities.geocode(users)
        .withColumn("week", explode("weeks"))
        .groupBy(
            col("city").alias("home_city"),
            week_start("first_week").alias("cohort_week"),
            expr("int(datediff(week, first_week) DIV 7) AS weeks_since"),
        )
        .agg(count("*").alias("active_users"))
        .withColumn("cohort_size", first("active_users").over(cohort_window))
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def audience_sketches(messages: DataFrame, cities: Gazetteer) -> DataFrame:
    """Compute the message count and a mergeable HyperLogLog sender sketch per week and zone."""
    # Sketch functions fall back to sort-based aggregation, so pre-aggregate to reduce their input.
    senders = (
        cities.geocode(messages)
        .groupBy(week_start().alias("week"), col("city").alias("zone_id"), "user_id")
        .agg(F.sum("weight").alias("count"))
    )
    return senders.groupBy("week", "zone_id").agg(
        F.sum("count").alias("messages"),
        hll_sketch_agg("user_id", _SKETCH_BITS).alias("senders"),
    )


def estimate_audiences(sketches: DataFrame) -> DataFrame:
    """Estimate distinct senders from :func:`audience_sketches`. A null week or zone marks a total."""
    return sketches.cube("week", "zone_id").agg(
        F.sum("messages").alias("messages"),
        hll_sketch_estimate(hll_union_agg("senders")).alias("approx_users"),
    )


def find_heavy_senders(
    messages: DataFrame, cities: Gazetteer, min_share: float = 0.015
) -> DataFrame:
    """Find senders whose estimated share of a zone's messages is at least ``min_share``.

    Builds a fixed-size frequent-items sketch per zone in one pass, without shuffling the messages.
    """
    if not 0.005 <= min_share <= 1:
        raise ValueError(f"the sketch resolves shares from 0.005 to 1, not {min_share}")
    top_k = int(2 / min_share)
    return (
        cities.geocode(messages)
        .groupBy(col("city").alias("zone_id"))
        .agg(
            count("*").alias("zone_messages"),
            expr(f"approx_top_k(user_id, {top_k}, {_MAX_TRACKED_SENDERS}) AS top"),
        )
        .select("*", inline("top").alias("user_id", "approx_messages"))
        .filter(col("approx_messages") >= min_share * col("zone_messages"))
        .select("zone_id", "user_id", "zone_messages", "approx_messages")
    )
