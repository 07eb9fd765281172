"""Spatial joins of points that lie within a given distance of each other.

Space is partitioned into a grid of cubes. One side is keyed by its own cube; the other is
replicated to every cube its search radius overlaps. Two nearby points therefore match exactly once,
anywhere on the globe, and only nearby points are compared. Skewed cubes are split across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor

from waymarts.functions.geo import (
    EARTH_RADIUS_KM,
    KM_PER_DEGREE,
    cartesian_km,
    great_circle_km,
    planar_km,
)
from waymarts.operators.pairs import add_column_suffix
from waymarts.operators.skew import tiled_join

METRICS = {"great_circle": great_circle_km, "planar": planar_km}

# Under either metric, the arc between two points never exceeds their distance times this factor.
# The 1 mm margin covers floating-point error.
_PLANAR_SCALE_FACTOR = math.radians(EARTH_RADIUS_KM) / KM_PER_DEGREE
_MARGIN_KM = 1e-6

# Bits per axis in a cube key. Keys of distant cubes collide only if the cube side is smaller than
# MIN_COLLISION_FREE_SIDE_KM, and in a join a collision only adds candidate pairs.
_AXIS_BITS = 21
MIN_COLLISION_FREE_SIDE_KM = 2.001 * EARTH_RADIUS_KM / 2**_AXIS_BITS


def with_cube_key(points: DataFrame, side_km: Column | float) -> DataFrame:
    """Add ``cube``, the key of the grid cube that contains each point."""
    indices = {f"_{axis}": floor(km / side_km) for axis, km in cartesian_km().items()}
    return points.withColumns(indices).select(
        *points.columns, _cube_key("_x", "_y", "_z")
    )


def explode_to_candidate_cubes(
    points: DataFrame, radius_km: Column | float, side_km: Column | float
) -> DataFrame:
    """Replicate each point to every ``cube`` that may contain a point within its radius.

    ``side_km`` must be more than twice :func:`search_extent_km`, so that a search crosses at most
    one boundary per axis. The three bits of ``_step`` encode which boundaries a replica crosses.
    """
    extent_km = search_extent_km(radius_km)
    indices = {}
    for axis, km in cartesian_km().items():
        indices[f"_{axis}"] = floor((km - extent_km) / side_km)
        indices[f"_last_{axis}"] = floor((km + extent_km) / side_km)
    boundary_mask = (
        "4 * (_last_x - _x) + 2 * (_last_y - _y) + (_last_z - _z) AS _borders"
    )
    return (
        points.withColumns(indices)
        .selectExpr("*", boundary_mask)
        .selectExpr("*", "explode(array(0, 1, 2, 3, 4, 5, 6, 7)) AS _step")
        .filter("(_step | _borders) <=> _borders")
        .select(
            *points.columns,
            _cube_key(
                "_x + getbit(_step, 2)",
                "_y + getbit(_step, 1)",
                "_z + getbit(_step, 0)",
            ),
        )
    )


def search_extent_km(radius_km: Column | float) -> Column | float:
    """Return the per-axis search distance that covers all points within a radius."""
    return radius_km * _PLANAR_SCALE_FACTOR + _MARGIN_KM


def pair_distance(metric: str = "great_circle") -> Column:
    """Return the distance in km between the ``_left`` and ``_right`` points of a row."""
    if metric not in METRICS:
        raise ValueError(f"the metric must be one of {sorted(METRICS)}, not {metric!r}")
    return METRICS[metric]("lat_left", "lon_left", "lat_right", "lon_right")


def is_within_radius(radius_km: Column | float, metric: str = "great_circle") -> Column:
    """Test whether :func:`pair_distance` is at most the radius, with a cheap latitude prefilter."""
    lat_delta_km = F.abs(col("lat_left") - col("lat_right")) * KM_PER_DEGREE
    return (lat_delta_km <= search_extent_km(radius_km)) & (
        pair_distance(metric) <= radius_km
    )


def join_within(
    left: DataFrame,
    right: DataFrame,
    radius_km: float,
    condition: Column,
    keys: Sequence[str] = (),
    metric: str = "great_circle",
) -> DataFrame:
    """Join rows with valid ``lat, lon`` that are at most ``radius_km`` apart.

    The rows must also match on ``keys`` and satisfy ``condition``. All other columns get the
    suffix ``_left`` or ``_right``, and ``distance_km`` is added. The inputs are read twice.
    """
    if radius_km < 0:
        raise ValueError(f"the radius cannot be negative: {radius_km}")
    side_km = 3 * search_extent_km(radius_km)
    join_keys = [*keys, "cube"]
    pairs = tiled_join(
        add_column_suffix(
            explode_to_candidate_cubes(left, radius_km, side_km), "left", join_keys
        ),
        add_column_suffix(with_cube_key(right, side_km), "right", join_keys),
        join_keys,
        condition & is_within_radius(radius_km, metric),
    )
    return pairs.drop("cube").withColumn("distance_km", pair_distance(metric))


def find_user_pairs_within(
    positions: DataFrame,
    radius_km: float,
    keys: Sequence[str] = (),
    metric: str = "great_circle",
) -> DataFrame:
    """Self-join positions with :func:`join_within`, returning pairs ``user_left < user_right``."""
    users = positions.withColumnRenamed("user_id", "user")
    return join_within(
        users, users, radius_km, expr("user_left < user_right"), keys, metric
    )


def _cube_key(*index_exprs: str) -> Column:
    bit_fields = [
        f"shiftleft(({index_expr}) & {2**_AXIS_BITS - 1}, {axis * _AXIS_BITS})"
        for axis, index_expr in enumerate(index_exprs)
    ]
    # Spark would evaluate a nullable key twice, once just for the null check.
    return expr(f"coalesce({' | '.join(bit_fields)}, -1) AS cube")
