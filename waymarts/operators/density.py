"""Exact density clustering (DBSCAN) of positions, without enumerating all pairs in dense areas.

Space is divided into grid cells small enough that all users in a cell are neighbours. The neighbour
search runs only for a few representatives per cell, flagged by the ``scout`` column. The
representatives alone are enough to make the cell's other users core users. This finds nearly all
edges between cells in work linear in the number of users, and a second pass finds the rest.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, min_by, struct

from waymarts.functions.geo import EARTH_RADIUS_KM, cartesian_km
from waymarts.operators.components import connected_components
from waymarts.operators.pairs import add_column_suffix
from waymarts.operators.proximity import (
    MIN_COLLISION_FREE_SIDE_KM,
    with_cube_key,
    is_within_radius,
    join_within,
)
from waymarts.operators.ranking import top_n_per_group
from waymarts.operators.skew import tiled_join
from waymarts.sources.scratch import materialize, materialize_with_metrics


def cluster_by_density(
    positions: DataFrame, radius_km: float, min_neighbours: int
) -> DataFrame:
    """Return ``user_id, is_core, cluster_id`` for each row of ``user_id, lat, lon``.

    A core user has at least ``min_neighbours`` others within ``radius_km``. Neighbouring core users
    share a cluster, whose id is its lowest core user id. Any other user is assigned the lowest
    cluster id among their core neighbours, or null if they have none.
    """
    if radius_km < 2 * MIN_COLLISION_FREE_SIDE_KM or min_neighbours < 1:
        raise ValueError(
            "clustering needs a radius of at least 13 m and at least one neighbour"
        )
    points = materialize(
        _assign_cells(positions, radius_km, scouts_per_cell=min_neighbours)
    )
    neighbour_counts = materialize(
        join_within(points.filter("scout"), points, radius_km, lit(True))
        .groupBy(
            col("user_id_left").alias("user_id"),
            col("cell_left").alias("own_cell"),
            col("cell_right").alias("cell"),
            expr("IF(scout_right, user_id_right, NULL)").alias("other_scout"),
        )
        .count()
    )
    # Each representative is included in its own neighbour count.
    non_core = materialize(
        neighbour_counts.groupBy("user_id")
        .agg(F.sum("count").alias("sighted"))
        .filter(col("sighted") <= min_neighbours)
        .select("user_id")
    )
    near_core = neighbour_counts.join(
        non_core.toDF("other_scout"), "other_scout", "left_anti"
    )
    cell_edges = (
        near_core.join(non_core, "user_id", "left_anti")
        .select("own_cell", "cell")
        .distinct()
    )
    components = _merge_adjacent_components(
        points.filter("NOT scout"), _find_cell_components(cell_edges), radius_km
    )

    core = points.join(non_core, "user_id", "left_anti")
    cluster_ids = (
        core.join(components, "cell")
        .groupBy("component")
        .agg(expr("min(user_id) cluster_id"))
    )
    clusters = components.join(materialize(cluster_ids), "component")
    border = (
        near_core.join(non_core, "user_id", "left_semi")
        .join(clusters, "cell")
        .groupBy("user_id")
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    return (
        core.join(clusters, "cell")
        .selectExpr("user_id", "true AS is_core", "cluster_id")
        .union(
            non_core.join(border, "user_id", "left").selectExpr(
                "user_id", "false", "cluster_id"
            )
        )
    )


def _assign_cells(
    positions: DataFrame, radius_km: float, scouts_per_cell: int
) -> DataFrame:
    """Add each user's grid ``cell`` and a ``scout`` flag marking the cell's representatives."""
    diagonal = (
        2 * EARTH_RADIUS_KM * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    )
    side_km = 0.999 * diagonal / math.sqrt(3)
    cubes = with_cube_key(
        materialize(positions.select("user_id", "lat", "lon")), side_km
    )
    points = cubes.withColumnRenamed("cube", "cell")
    representatives = top_n_per_group(points, ["cell"], ["user_id"], scouts_per_cell)
    ranked = points.join(representatives.select("user_id", "place"), "user_id", "left")
    return ranked.withColumn("scout", isnotnull("place")).drop("place")


def _merge_adjacent_components(
    points: DataFrame, components: DataFrame, radius_km: float
) -> DataFrame:
    """Merge cell components that are connected only by a pair of non-representative users.

    Only users within the radius of the bounding box of another component's cell are compared.
    """
    points = points.withColumns(cartesian_km())
    boxes = materialize(
        points.groupBy("cell")
        .agg(
            *[min_by(name, "user_id").alias(name) for name in ("lat", "lon")],
            struct(*[F.min(axis).alias(axis) for axis in "xyz"]).alias("low"),
            struct(*[F.max(axis).alias(axis) for axis in "xyz"]).alias("high"),
        )
        .join(components, "cell")
    )
    # A box's lat and lon are those of one member, who is within the radius of all the others.
    box_pairs = join_within(
        boxes, boxes, 3 * radius_km, expr("component_left <> component_right")
    )
    box_distance_sq = " + ".join(
        f"pow(greatest(low_right.{axis} - {axis}, {axis} - high_right.{axis}, 0), 2)"
        for axis in "xyz"
    )
    candidates, metrics = materialize_with_metrics(
        points.join(box_pairs.withColumnRenamed("cell_left", "cell"), "cell")
        .filter(expr(box_distance_sq) <= (1.001 * radius_km) ** 2)
        .selectExpr("cell", "cell_right AS faced", "lat", "lon")
        .distinct(),
        users=count("*"),
    )
    if not metrics["users"]:
        return components
    join_keys = ["cell", "faced"]
    neighbour_pairs = tiled_join(
        add_column_suffix(candidates.filter("cell < faced"), "left", join_keys),
        add_column_suffix(
            candidates.toDF("faced", "cell", "lat", "lon"), "right", join_keys
        ),
        join_keys,
        is_within_radius(radius_km),
    )
    return _find_cell_components(
        components.union(neighbour_pairs.select(*join_keys)).distinct()
    )


def _find_cell_components(cell_edges: DataFrame) -> DataFrame:
    return materialize(
        connected_components(cell_edges).selectExpr("node AS cell", "component")
    )
