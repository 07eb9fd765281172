"""Measure and improve how well city centres fit the observed event locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from waymarts.functions.geo import cartesian_km
from waymarts.operators.gazetteer import Gazetteer
from waymarts.operators.quantiles import compute_exact_percentiles
from waymarts.sources.scratch import materialize

# A centroid this close to the Earth's centre is floating-point noise and has no direction.
_MIN_CENTROID_NORM_KM = 1e-9


def zone_coverage(
    events: DataFrame, cities: Gazetteer, remote_km: float = 100
) -> DataFrame:
    """Compute the mean, median, p95 and maximum distance of events from their zone's centre."""
    distances = materialize(
        cities.geocode(events, "distance_km").selectExpr(
            "city AS zone_id", "distance_km", "weight"
        )
    )
    totals = distances.groupBy("zone_id").agg(
        F.sum("weight").alias("event_count"),
        expr("sum(distance_km * weight) / sum(weight) AS mean_km"),
        F.max("distance_km").alias("max_km"),
        expr(f"sum(IF(distance_km > {remote_km}, weight, 0)) AS remote_events"),
    )
    percentiles = (
        compute_exact_percentiles(distances, "zone_id", "distance_km", [50, 95])
        .groupBy("zone_id")
        .agg(
            F.min("distance_km").alias("median_km"),
            F.max("distance_km").alias("p95_km"),
        )
    )
    return totals.join(percentiles, "zone_id").select(
        "zone_id",
        "event_count",
        "mean_km",
        "median_km",
        "p95_km",
        "max_km",
        "remote_events",
    )


def refit_centres(
    messages: DataFrame, cities: DataFrame, iterations: int = 5
) -> DataFrame:
    """Refit the centres of the valid ``cities`` to weighted messages using spherical k-means.

    Returns ``city_id, city, lat, lon`` and the ``messages`` assigned in the last iteration. A
    centre without messages is unchanged. Each iteration is one scan with a map-side sum.
    """
    if iterations < 1:
        raise ValueError(f"refitting needs at least one iteration, not {iterations}")
    points = materialize(messages.select("lat", "lon", "weight"))
    # IDs and names may not be unique, so use the whole original row as a composite key.
    key_columns = ["city_id", "city", "listed_lat", "listed_lng"]
    centres = (
        cities.select("city_id", "city", "city_lat", "city_lng")
        .distinct()
        .selectExpr("*", "city_lat AS listed_lat", "city_lng AS listed_lng")
    )
    weighted_xyz = [
        (value * col("weight")).alias(axis) for axis, value in cartesian_km().items()
    ]
    has_direction = f"sqrt(x * x + y * y + z * z) > {_MIN_CENTROID_NORM_KM} * messages"
    for _ in range(iterations):
        centres = centres.drop("messages")
        cluster_sums = (
            Gazetteer(centres)
            .locate(points)
            .select(
                *[f"nearest.{name}" for name in key_columns], *weighted_xyz, "weight"
            )
            .groupBy(*key_columns)
            .agg(
                *[F.sum(axis).alias(axis) for axis in "xyz"],
                F.sum("weight").alias("messages"),
            )
        )
        centres = materialize(
            centres.join(cluster_sums, key_columns, "left").selectExpr(
                *key_columns,
                f"IF({has_direction}, degrees(atan2(z, hypot(x, y))), city_lat) AS city_lat",
                f"IF({has_direction}, degrees(atan2(y, x)), city_lng) AS city_lng",
                "coalesce(messages, 0) AS messages",
            )
        )
    return centres.selectExpr(
        "city_id", "city", "city_lat AS lat", "city_lng AS lon", "messages"
    )
