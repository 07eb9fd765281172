"""Event volume by zone and time period.

Each report first aggregates weighted events to counts per zone and period. Window functions then
run over a table whose size is bounded by the number of cities and periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    expr,
    hour,
    isnotnull,
    lag,
    lit,
    sequence,
    try_divide,
    weekday,
)

from waymarts.functions.clock import local_time
from waymarts.operators.events import (
    EVENT_TYPES,
    get_direct_messages,
    get_track_messages,
)
from waymarts.operators.gazetteer import Gazetteer
from waymarts.operators.sequences import asof_join_last_position
from waymarts.sources.scratch import materialize_with_metrics


def compute_period_totals(events: DataFrame, cities: Gazetteer) -> DataFrame:
    """Count events by type and zone per day, week and month. A null zone is the overall total."""
    count_columns = [f"{event_type}s" for event_type in EVENT_TYPES]
    count_exprs = [
        expr(f"sum(IF(event_type = '{name}', weight, 0)) {name}s")
        for name in EVENT_TYPES
    ]
    daily_counts = (
        cities.geocode(events)
        .groupBy("date", col("city").alias("zone_id"))
        .agg(*count_exprs)
    )
    periods = (
        "stack(3, 'day', date, 'week', trunc(date, 'week'), 'month', trunc(date, 'month'))"
        " AS (grain, period_start)"
    )
    keys = ["grain", "period_start", "zone_id"]
    return (
        daily_counts.selectExpr(periods, "zone_id", *count_columns)
        .groupingSets([keys, keys[:2]], *keys)
        .agg(*[F.sum(column).alias(column) for column in count_columns])
    )


def compute_daily_trend(events: DataFrame, cities: Gazetteer) -> DataFrame:
    """Compute gap-filled daily counts per zone, a rolling 7-day total and week-on-week change."""
    daily_counts, date_range = materialize_with_metrics(
        cities.geocode(events)
        .groupBy("date", "city")
        .agg(F.sum("weight").alias("count")),
        first=F.min("date"),
        last=F.max("date"),
    )
    dates = sequence(
        lit(date_range["first"]).cast("date"), lit(date_range["last"]).cast("date")
    )
    date_spine = (
        cities.cities.select("city").distinct().withColumn("date", explode(dates))
    )
    city_window = Window.partitionBy("city").orderBy("date")
    count = col("count")
    prev_week_count = lag("count", 7).over(city_window)
    return (
        date_spine.join(daily_counts, ["date", "city"], "left")
        .fillna({"count": 0})
        .select(
            "date",
            col("city").alias("zone_id"),
            count.alias("event_count"),
            F.sum(count).over(city_window.rowsBetween(-6, 0)).alias("count_7d"),
            try_divide(count - prev_week_count, prev_week_count).alias("weekly_change"),
        )
    )


def count_events_by_local_hour(events: DataFrame, cities: Gazetteer) -> DataFrame:
    """Count events by zone, local weekday (1 is Monday) and hour, with share of the zone total."""
    zone_total = F.sum("event_count").over(Window.partitionBy("zone_id"))
    return (
        cities.geocode(events, "city_timezone")
        .withColumn("clock", local_time("datetime"))
        .groupBy(
            col("city").alias("zone_id"),
            (weekday("clock") + 1).alias("local_weekday"),
            hour("clock").alias("local_hour"),
        )
        .agg(expr("sum(weight) FILTER (WHERE clock IS NOT NULL) AS event_count"))
        .filter("event_count > 0")
        .withColumn("share", col("event_count") / zone_total)
    )


def build_heatmap(
    messages: DataFrame, cells_per_degree: Sequence[int] = (1, 8, 64)
) -> DataFrame:
    """Count messages and distinct senders per grid cell, at several zoom levels."""
    return (
        messages.withColumn("cells_per_degree", explode(lit(list(cells_per_degree))))
        .groupBy(
            "cells_per_degree",
            expr("int(floor(lat * cells_per_degree)) AS cell_lat"),
            expr("int(floor(lon * cells_per_degree)) AS cell_lon"),
        )
        .agg(
            F.sum("weight").alias("messages"), count_distinct("user_id").alias("users")
        )
    )


def build_message_matrix(log: DataFrame, cities: Gazetteer) -> DataFrame:
    """Count direct messages between zones, using each user's last known zone as of send time."""
    message_keys = ["sender_id", "recipient_id", "datetime"]
    participants = (
        get_direct_messages(log, "datetime")
        .filter(isnotnull("datetime"))
        .distinct()
        .withColumn("user_id", explode(array("sender_id", "recipient_id")))
    )
    return (
        asof_join_last_position(
            participants, cities.geocode(get_track_messages(log)), "city"
        )
        .groupBy(*message_keys)
        .agg(
            expr("max(seen.city) FILTER (WHERE user_id = sender_id) AS from_zone"),
            expr("max(seen.city) FILTER (WHERE user_id = recipient_id) AS to_zone"),
        )
        .dropna()
        .groupBy("from_zone", "to_zone")
        .agg(
            F.count("*").alias("messages"), count_distinct("sender_id").alias("senders")
        )
    )
