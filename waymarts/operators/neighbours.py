"""Exact k-nearest-neighbour search that adapts to the local density of users."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    conv,
    explode,
    floor,
    get,
    lag,
    lit,
    log,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)

from waymarts.functions.geo import EARTH_RADIUS_KM, great_circle_km
from waymarts.operators.pairs import add_column_suffix
from waymarts.operators.proximity import (
    with_cube_key,
    explode_to_candidate_cubes,
    is_within_radius,
    pair_distance,
    search_extent_km,
)
from waymarts.operators.ranking import top_n_per_group
from waymarts.operators.skew import tiled_join
from waymarts.sources.scratch import materialize, materialize_with_metrics

_Z_ORDER_BITS = 30
# The ratio between the cube side lengths of consecutive grid levels.
_GRID_STEP = 3.0


def find_nearest_neighbours(positions: DataFrame, count: int) -> DataFrame:
    """Return ``user_id, place, neighbour_id, distance_km`` for each user's ``count`` nearest neighbours.

    Ties are broken by the lowest id. The search runs once per distinct position, within a radius
    guaranteed to contain enough users, on a grid sized for that radius.
    """
    if count < 1:
        raise ValueError(f"the number of neighbours must be positive, not {count}")
    count_with_self = count + 1
    positions = materialize(positions.select("user_id", "lat", "lon"))
    # Among users at the same position, only the lowest ids can be anyone's nearest neighbours.
    eligible = top_n_per_group(positions, ["lat", "lon"], ["user_id"], count_with_self)
    eligible, metrics = materialize_with_metrics(
        _with_search_radius(eligible, count), grids=collect_set("grid")
    )

    join_keys = ["grid", "cube"]
    side_km = F.pow(lit(_GRID_STEP), "grid")
    query_points = eligible.filter("place = 1").select(
        "lat", "lon", "radius_km", "grid"
    )
    grids = lit(sorted(metrics["grids"])).cast("array<bigint>")
    users = eligible.select("user_id", "lat", "lon", explode(grids).alias("grid"))
    candidates = tiled_join(
        add_column_suffix(
            explode_to_candidate_cubes(query_points, col("radius_km"), side_km),
            "left",
            join_keys,
        ),
        add_column_suffix(with_cube_key(users, side_km), "right", join_keys),
        join_keys,
        is_within_radius(col("radius_km_left")),
    ).select(
        col("lat_left").alias("lat"),
        col("lon_left").alias("lon"),
        col("user_id_right").alias("neighbour_id"),
        pair_distance().alias("distance_km"),
    )

    order_by = ["distance_km", "neighbour_id"]
    closest = (
        top_n_per_group(candidates, ["lat", "lon"], order_by, count_with_self)
        .groupBy("lat", "lon")
        .agg(sort_array(collect_list(struct(*order_by))).alias("closest"))
    )
    neighbours = F.filter(
        "closest", lambda neighbour: neighbour["neighbour_id"] != col("user_id")
    )
    return (
        positions.join(materialize(closest), ["lat", "lon"])
        .select(
            "user_id", posexplode(F.slice(neighbours, 1, count)).alias("index", "other")
        )
        .selectExpr(
            "user_id", "index + 1 AS place", "other.neighbour_id", "other.distance_km"
        )
    )


def _with_search_radius(users: DataFrame, count: int) -> DataFrame:
    """Add a ``radius_km`` that contains ``count`` other users, and the ``grid`` level to search.

    Any ``count`` users give an upper bound on the radius, and users adjacent on a Z-order curve
    give a tight one. Partition boundaries affect only how tight it is, never the final result.
    """
    partitioned = (
        users.withColumn("curve", _z_order())
        .repartitionByRange("curve")
        .withColumn("stretch", spark_partition_id())
    )
    window = Window.partitionBy("stretch").orderBy("curve")
    offsets = [offset for offset in range(-count, count + 1) if offset]
    curve_neighbours = array(
        *[lag(struct("lat", "lon"), offset).over(window) for offset in offsets]
    )
    distances = transform(
        array_compact("beside"),
        lambda neighbour: great_circle_km(
            "lat", "lon", neighbour["lat"], neighbour["lon"]
        ),
    )
    max_distance_km = lit(math.pi * EARTH_RADIUS_KM)
    radius_km = search_extent_km(
        coalesce(get(sort_array(distances), count - 1), max_distance_km)
    )
    grid = ceil(log(_GRID_STEP, 2.01 * search_extent_km(col("radius_km"))))
    return (
        partitioned.withColumn("beside", curve_neighbours)
        .select(*users.columns, radius_km.alias("radius_km"))
        .withColumn("grid", grid)
    )


def _z_order() -> Column:
    def spread_bits(fraction: Column) -> Column:
        # Parsing binary digits as base 4 interleaves them with zero bits.
        return conv(F.bin(floor(fraction * 2**_Z_ORDER_BITS)), 4, 10).cast("long")

    return 2 * spread_bits((col("lat") + 90) / 360) + spread_bits(
        (col("lon") + 180) / 360
    )
