"""Reverse geocoding: find the nearest city centre for any number of points."""

from __future__ import annotations

from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from waymarts.errors import NoUsableCity
from waymarts.functions.geo import cartesian_km, great_circle_km
from waymarts.operators.cube_index import (
    AXES,
    CubeIndex,
    build_distributed_index,
    build_broadcast_index,
)
from waymarts.sources.schema import require_columns

# The maximum number of centres to index on the driver, and the maximum index size to broadcast.
MAX_LOCAL_CENTRES = 20_000
MAX_BROADCAST_BYTES = 64 * 2**20

# The leading columns of a centre, in tie-break order.
_TIE_BREAK_COLUMNS = ("city_id", "city", "city_lat", "city_lng")
# Distances within this tolerance differ only by floating-point error and count as a tie.
_TIE_TOLERANCE_KM = 1e-11
_MAX_UNROLLED_CANDIDATES = 8


class Gazetteer:
    """A lookup table of city centres, indexed once and used to geocode batch or streaming rows.

    The nearest centre is exact by great-circle distance, with no distance limit. Ties are broken
    by the lowest ``city_id`` and then the lowest name.

    Args:
        cities: Valid rows of ``city_id, city, city_lat, city_lng`` and any additional columns.
        max_broadcast_bytes: The maximum index size to broadcast. A larger index is built in Spark
            and joined without a broadcast hint.
    """

    def __init__(
        self, cities: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ):
        require_columns(cities, _TIE_BREAK_COLUMNS, "the cities")
        cities = cities.select(
            *_TIE_BREAK_COLUMNS, *cities.drop(*_TIE_BREAK_COLUMNS).columns
        )
        self.cities = cities.distinct()
        index = _index(
            _with_cartesian_coords(cities, "city_lat", "city_lng"), max_broadcast_bytes
        )
        self._index, self._distances = _prepare_distances(index)

    def locate(self, points: DataFrame) -> DataFrame:
        """Add the nearest city's record as the struct ``nearest`` to rows with a valid ``lat, lon``."""
        # Exploding a one-element array stops Spark from inlining the search into downstream filters.
        nearest_sql = (
            "slice(_candidates, array_position(_chords, array_min(_chords)), 1)"
        )
        return (
            self._index.lookup(_with_cartesian_coords(points, "lat", "lon"))
            .withColumn("_chords", expr(self._distances))
            .select(*points.columns, expr(f"explode({nearest_sql}) AS nearest"))
        )

    def geocode(self, points: DataFrame, *columns: str) -> DataFrame:
        """Add the nearest ``city`` and, optionally, ``distance_km`` or other city columns."""
        city_columns = [
            (
                great_circle_km(
                    "lat", "lon", "nearest.city_lat", "nearest.city_lng"
                ).alias(name)
                if name == "distance_km"
                else f"nearest.{name}"
            )
            for name in ("city", *columns)
        ]
        return self.locate(points).select(*points.columns, *city_columns)


def _index(centres: DataFrame, max_broadcast_bytes: int) -> CubeIndex:
    head = centres.limit(MAX_LOCAL_CENTRES + 1).toArrow()
    if head.num_rows == 0:
        raise NoUsableCity("the city list has no usable city")
    if head.num_rows <= MAX_LOCAL_CENTRES:
        index = build_broadcast_index(
            centres.sparkSession, _deduplicate_centres(head), max_broadcast_bytes
        )
        if index is not None:
            return index
    deduplicated = centres.groupBy("city_lat", "city_lng").agg(
        F.min(struct("*")).alias("first")
    )
    return build_distributed_index(deduplicated.select("first.*"))


def _deduplicate_centres(centres: pa.Table) -> pa.Table:
    """Sort the centres in tie-break order and keep the first at each position."""
    centres = centres.sort_by([(name, "ascending") for name in _TIE_BREAK_COLUMNS])
    first_indices: dict[tuple[float, float], int] = {}
    positions = zip(centres["city_lat"].to_pylist(), centres["city_lng"].to_pylist())
    for row_index, position in enumerate(positions):
        first_indices.setdefault(position, row_index)
    return centres.take(list(first_indices.values()))


def _with_cartesian_coords(rows: DataFrame, lat_col: str, lon_col: str) -> DataFrame:
    return rows.withColumns(dict(zip(AXES, cartesian_km(lat_col, lon_col).values())))


def _prepare_distances(index: CubeIndex) -> tuple[CubeIndex, str]:
    """Return the prepared index and the SQL for an array of chord distances to its candidates.

    Chord distances rank like great-circle distances but need no trigonometry. A small offset that
    grows with the array position is added to each, so that ties resolve to the first candidate.
    """

    def build_chord_sql(prefix: str, slot: str) -> str:
        squared_distance = " + ".join(
            f"pow({axis} - {prefix}{axis}, 2)" for axis in AXES
        )
        return f"sqrt({squared_distance}) + {slot} * {_TIE_TOLERANCE_KM}D"

    if index.widest > _MAX_UNROLLED_CANDIDATES:
        return (
            index,
            f"transform(_candidates, (centre, slot) -> {build_chord_sql('centre.', 'slot')})",
        )
    # Spark interprets lambdas but compiles arithmetic on plain columns. The code must also stay
    # short, because the JVM does not JIT-compile a generated method of more than 8,000 bytes.
    slots = range(index.widest)
    columns = [
        f"coalesce(get(_candidates, {slot}).{axis}, double('inf')) AS _slot{slot}{axis}"
        for slot in slots
        for axis in AXES
    ]
    chords = ", ".join(build_chord_sql(f"_slot{slot}", str(slot)) for slot in slots)
    return (
        replace(index, cubes=index.cubes.selectExpr("*", *columns)),
        f"array({chords})",
    )
