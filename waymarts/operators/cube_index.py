"""A spatial index that reduces a nearest-centre search to a few candidates.

Space is subdivided into cubes, as in an octree. A centre is pruned from a cube's candidates if the
whole cube lies beyond the bisecting plane between it and the centre nearest to the cube's midpoint.
Cubes with many candidates are subdivided again. Every point on the globe then lies in exactly one
leaf cube, whose candidates include its nearest centre and any ties.

An index is a table of ``_cube, _candidates``. It depends only on the centres, so the points are
looked up with one equi-join. Centres and points both carry their position as ``_x, _y, _z``.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from waymarts.functions.geo import EARTH_RADIUS_KM
from waymarts.sources.scratch import materialize, materialize_with_metrics

AXES = ("_x", "_y", "_z")

# Level 0 is one cube enclosing the Earth, and each level halves the side length, down to 125 m.
_ROOT_KM = 16_384.0
_MAX_LEVEL = 17
_CANDIDATES_PER_CUBE = 6
# A larger index is materialized, because rows embedded in a query plan slow down planning.
_MAX_CUBES_IN_PLAN = 2_000
# Floating-point tolerance, in square kilometres. It can only add candidates.
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class CubeIndex:
    """The leaf cubes, the levels that contain them, and the maximum candidate count per cube."""

    cubes: DataFrame
    levels: tuple[int, ...]
    widest: int

    def lookup(self, points: DataFrame) -> DataFrame:
        """Join each point to the leaf cube that contains it.

        The names of all added columns start with an underscore.
        """
        side_km = _cube_side_km(_MAX_LEVEL)
        finest_coords = [
            f"floor(({axis} + {_ROOT_KM / 2}D) / {side_km}D) AS {axis}_no"
            for axis in AXES
        ]
        level_coords = [
            f"shiftright({axis}_no, {_MAX_LEVEL} - _level)" for axis in AXES
        ]
        # Spark would evaluate a nullable join key twice, once just for the null check.
        join_key = f"coalesce({_encode_cube_key_sql('_level', *level_coords)}, -1)"
        return (
            points.selectExpr("*", *finest_coords)
            .selectExpr(
                "*", f"explode(array({', '.join(map(str, self.levels))})) AS _level"
            )
            .join(self.cubes, expr(f"_cube = {join_key}"))
        )


def build_broadcast_index(
    spark: SparkSession, centres: pa.Table, max_bytes: int
) -> CubeIndex | None:
    """Build the index on the driver and broadcast it to avoid shuffling the points.

    Returns None as soon as the index exceeds ``max_bytes``.
    """
    max_entries = max_bytes * centres.num_rows / centres.nbytes
    centre_coords = np.column_stack([centres[axis] for axis in AXES])
    # One entry per cube and candidate. A cube's entries stay contiguous and in input order.
    cubes = np.zeros((len(centre_coords), 3), dtype=np.int64)
    candidates = np.arange(len(centre_coords))
    leaf_keys, leaf_candidates, levels = [], [], []
    for level in range(1, _MAX_LEVEL + 1):
        cubes, candidates = _subdivide_cubes_local(
            cubes, candidates, centre_coords, level
        )
        if len(candidates) + sum(map(len, leaf_candidates)) > max_entries:
            return None
        keys = _encode_cube_key(level, cubes)
        counts = _run_lengths(keys)
        is_leaf = np.repeat(
            (counts <= _CANDIDATES_PER_CUBE) | (level == _MAX_LEVEL), counts
        )
        if is_leaf.any():
            levels.append(level)
            leaf_keys.append(keys[is_leaf])
            leaf_candidates.append(candidates[is_leaf])
        if is_leaf.all():
            break
        cubes = cubes[~is_leaf]
        candidates = candidates[~is_leaf]

    keys = np.concatenate(leaf_keys)
    counts = _run_lengths(keys)
    offsets = np.r_[0, counts.cumsum()]
    rows = (
        centres.to_struct_array().combine_chunks().take(np.concatenate(leaf_candidates))
    )
    candidate_lists = pa.ListArray.from_arrays(offsets, rows)
    index_df = spark.createDataFrame(
        pa.table({"_cube": keys[offsets[:-1]], "_candidates": candidate_lists})
    )
    if len(counts) > _MAX_CUBES_IN_PLAN:
        index_df = materialize(index_df)
    return CubeIndex(broadcast(index_df), tuple(levels), int(counts.max()))


def _subdivide_cubes_local(
    cubes: np.ndarray, candidates: np.ndarray, centre_coords: np.ndarray, level: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each cube into octants and keep the candidates that can be nearest in each."""
    octants = np.array(list(itertools.product((0, 1), repeat=3)))
    cubes = (2 * cubes + octants[:, None]).reshape(-1, 3)
    candidates = np.tile(candidates, 8)
    half_side = _cube_side_km(level) / 2
    midpoints = (2 * cubes + 1) * half_side - _ROOT_KM / 2
    inner_sq, outer_sq = (
        np.square(np.abs(midpoints) + offset).sum(axis=1)
        for offset in (-half_side, half_side)
    )
    on_surface = (inner_sq - _TOLERANCE <= EARTH_RADIUS_KM**2) & (
        EARTH_RADIUS_KM**2 <= outer_sq + _TOLERANCE
    )
    cubes, candidates, midpoints = (
        cubes[on_surface],
        candidates[on_surface],
        midpoints[on_surface],
    )

    dot_products = (midpoints * centre_coords[candidates]).sum(axis=1)
    counts = _run_lengths(_encode_cube_key(level, cubes))
    sort_order = np.lexsort((dot_products, np.repeat(np.arange(len(counts)), counts)))
    nearest = np.repeat(sort_order[counts.cumsum() - 1], counts)
    margin = half_side * np.abs(
        centre_coords[candidates[nearest]] - centre_coords[candidates]
    ).sum(axis=1)
    is_candidate = dot_products[nearest] - dot_products <= margin + _TOLERANCE
    return cubes[is_candidate], candidates[is_candidate]


def build_distributed_index(centres: DataFrame) -> CubeIndex:
    """Build the index in Spark, two levels at a time, for any number of centres."""
    parents = centres.selectExpr(
        "struct(*) AS centre", *[f"0L AS {axis}" for axis in AXES]
    )
    leaves, levels = [], []
    for level in range(1, _MAX_LEVEL + 1, 2):
        candidates = materialize(
            _subdivide_cubes_distributed(
                parents, level, parts_per_side=4 if levels else 2
            )
        )
        counts = materialize(candidates.groupBy("_cube").count())
        candidates = candidates.join(counts, "_cube")
        is_leaf = (col("count") <= _CANDIDATES_PER_CUBE) | lit(level == _MAX_LEVEL)
        leaves.append(candidates.filter(is_leaf))
        levels.append(level)
        if counts.filter(~is_leaf).isEmpty():
            break
        parents = candidates.filter(~is_leaf).drop("_cube", "count")
    cubes, metrics = materialize_with_metrics(
        reduce(DataFrame.unionByName, leaves)
        .groupBy("_cube")
        .agg(sort_array(collect_list("centre")).alias("_candidates")),
        widest=F.max(size("_candidates")),
    )
    return CubeIndex(cubes, tuple(levels), metrics["widest"])


def _subdivide_cubes_distributed(
    parents: DataFrame, level: int, parts_per_side: int
) -> DataFrame:
    """Split each cube into child cubes and keep the candidates that can be nearest in each."""

    def sum_over_axes(template: str) -> Column:
        half_side = f"{_cube_side_km(level) / 2}D"
        midpoints = {
            axis: f"((2 * {axis} + 1) * {half_side} - {_ROOT_KM / 2}D)" for axis in AXES
        }
        terms = [
            template.format(axis=axis, middle=midpoints[axis], half=half_side)
            for axis in AXES
        ]
        return expr(" + ".join(terms))

    children = parents
    for axis in AXES:
        start = col(axis) * parts_per_side
        children = children.withColumn(
            axis, explode(sequence(start, start + parts_per_side - 1))
        )
    inner_sq = sum_over_axes("pow(abs({middle}) - {half}, 2)") - _TOLERANCE
    outer_sq = sum_over_axes("pow(abs({middle}) + {half}, 2)") + _TOLERANCE
    children = children.filter(
        lit(EARTH_RADIUS_KM**2).between(inner_sq, outer_sq)
    ).withColumns(
        {
            "_cube": expr(_encode_cube_key_sql(str(level), *AXES)),
            "closeness": sum_over_axes("{middle} * centre.{axis}"),
        }
    )
    nearest = children.groupBy("_cube").agg(
        F.max(struct("closeness", "centre")).alias("best")
    )
    margin = sum_over_axes("{half} * abs(best.centre.{axis} - centre.{axis})")
    return (
        children.join(materialize(nearest), "_cube")
        .filter(col("best.closeness") - col("closeness") <= margin + _TOLERANCE)
        .drop("best", "closeness")
    )


def _cube_side_km(level: int) -> float:
    return _ROOT_KM / 2**level


def _encode_cube_key(level: int, cubes: np.ndarray) -> np.ndarray:
    """Bit-pack each cube's level and three coordinates into one integer key."""
    return reduce(lambda key, coord: key << _MAX_LEVEL | coord, cubes.T, level)


def _encode_cube_key_sql(level: str, *coords: str) -> str:
    """Return the SQL equivalent of :func:`_encode_cube_key`."""
    return reduce(
        lambda key, coord: f"(shiftleft({key}, {_MAX_LEVEL}) | {coord})", coords, level
    )


def _run_lengths(keys: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True]))
