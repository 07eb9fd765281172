"""Forecast daily sender counts per zone for the next week."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_add,
    datediff,
    expm1,
    expr,
    floor,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    median,
    try_divide,
)

from waymarts.operators.events import get_weighted_messages
from waymarts.operators.gazetteer import Gazetteer
from waymarts.sources.events import before
from waymarts.sources.scratch import materialize, materialize_with_metrics

# Trend and weekly seasonality change slowly; the level and zone shares may change quickly.
_SLOW_HALF_LIFE_DAYS = 28
_FAST_HALF_LIFE_DAYS = 7


def forecast_senders(log: DataFrame, cities: Gazetteer, cutoff: date) -> DataFrame:
    """Return ``zone_id, date, baseline, forecast`` for the seven days starting at ``cutoff``.

    Counts in small zones are too noisy to estimate trend or weekly seasonality, so both are fitted
    to the total across zones, which is then allocated by each zone's recent share. The fit uses all
    days before ``cutoff`` with exponentially decaying weights, and trims outliers so that a single
    holiday cannot distort it. The baseline is seasonal naive: the count from seven days earlier.
    """
    daily_counts, metrics = materialize_with_metrics(
        cities.geocode(get_weighted_messages(before(log, cutoff)))
        .groupBy(
            col("city").alias("zone_id"), datediff("date", lit(cutoff)).alias("day")
        )
        .agg(count_distinct("user_id").alias("senders"))
        .withColumn(
            "recent", col("senders") * F.pow(2, col("day") / _FAST_HALF_LIFE_DAYS)
        ),
        first_day=coalesce(F.min("day"), lit(0)),
        recent=coalesce(F.sum("recent"), lit(0.0)),
    )
    date_spine = log.sparkSession.range(metrics["first_day"], 0, 1, 1).toDF("day")
    weekday_window = Window.partitionBy("weekday").orderBy("day")
    totals = materialize(
        date_spine.join(daily_counts, "day", "left")
        .groupBy("day")
        .agg(expr("ln(1 + coalesce(sum(senders), 0)) AS level"))
        .withColumn("weekday", expr("int(pmod(day, 7))"))
        .withColumn("rise", col("level") - lag("level").over(weekday_window))
    )
    total_forecast = _forecast_next_week(totals)

    zone_shares = (
        daily_counts.groupBy("zone_id")
        .agg(try_divide(F.sum("recent"), lit(metrics["recent"])).alias("share"))
        .withColumn("weekday", expr("explode(sequence(0, 6))"))
    )
    last_week = daily_counts.selectExpr("zone_id", "day + 7 AS weekday", "senders")
    return (
        zone_shares.join(total_forecast, "weekday", "left")
        .join(last_week, ["zone_id", "weekday"], "left")
        .select(
            "zone_id",
            date_add(lit(cutoff), "weekday").alias("date"),
            expr("coalesce(senders, 0) AS baseline"),
            expr("round(greatest(share * total, 0D), 4) AS forecast"),
        )
    )


def _forecast_next_week(totals: DataFrame) -> DataFrame:
    """Forecast ``weekday, total`` as the sum of level, trend and weekday effect in log space."""

    def global_trimmed_mean(df: DataFrame, value_column: str, half_life: int) -> float:
        return (
            _weighted_trimmed_mean(df, value_column, half_life).first()["typical"]
            or 0.0
        )

    daily_trend = global_trimmed_mean(totals, "rise", _SLOW_HALF_LIFE_DAYS) / 7
    weekly_median = median("level").over(Window.partitionBy(floor(col("day") / 7)))
    detrended = totals.withColumn("level", col("level") - daily_trend * col("day"))
    seasonality = detrended.withColumn("effect", col("level") - weekly_median)
    seasonality = _weighted_trimmed_mean(
        seasonality, "effect", _SLOW_HALF_LIFE_DAYS, "weekday"
    )
    deseasonalized = detrended.join(seasonality, "weekday").selectExpr(
        "day", "level - typical AS level"
    )
    projected_level = global_trimmed_mean(
        deseasonalized, "level", _FAST_HALF_LIFE_DAYS
    ) + daily_trend * col("weekday")
    return seasonality.select(
        "weekday", expm1(projected_level + col("typical")).alias("total")
    )


def _weighted_trimmed_mean(
    df: DataFrame, value_column: str, half_life: int, *group_keys: str
) -> DataFrame:
    """Return ``<group_keys>, typical``: the weighted mean of the middle third of values by weight.

    The input has one row per calendar day, so window partitions stay small.
    """
    window = Window.partitionBy(*group_keys)
    weight = F.pow(2, col("day") / half_life)
    total_weight = F.sum(weight).over(window)
    cum_weight = F.sum(weight).over(window.orderBy(value_column, "day"))
    trimmed_weight = least(cum_weight, 2 * total_weight / 3) - greatest(
        cum_weight - weight, total_weight / 3
    )
    trimmed = (
        df.filter(isnotnull(value_column))
        .withColumn("inside", trimmed_weight)
        .filter("inside > 0")
    )
    return trimmed.groupBy(*group_keys).agg(
        expr(f"sum(inside * {value_column}) / sum(inside) AS typical")
    )
