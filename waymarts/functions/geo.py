"""Geospatial expressions. Coordinates are in degrees and distances are in kilometres."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, lit, nanvl, radians, sin, sqrt

# Spherical Earth radius, and the length of one degree in the planar approximation.
EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = 111.0

Coordinate = Column | str


def _to_columns(*values: Coordinate) -> list[Column]:
    return [col(value) if isinstance(value, str) else value for value in values]


def is_valid_position(lat: Coordinate = "lat", lon: Coordinate = "lon") -> Column:
    """Check that both coordinates are in range; never true if either is null or NaN."""
    # A range filter would be pushed down to Parquet, decoding whole dictionaries to skip nothing.
    return (F.abs(lat) <= 90) & (F.abs(lon) <= 180)


def great_circle_km(
    lat1: Coordinate, lon1: Coordinate, lat2: Coordinate, lon2: Coordinate
) -> Column:
    """Return the haversine distance between two valid positions; null if a coordinate is null."""
    lat1, lon1, lat2, lon2 = _to_columns(lat1, lon1, lat2, lon2)

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    cos_lat_product = cos(radians(lat1)) * cos(radians(lat2))
    hav_angle = haversine(lat2 - lat1) + cos_lat_product * haversine(lon2 - lon1)
    # For antipodal points, rounding can push the value just above 1, where asin returns NaN.
    return 2 * EARTH_RADIUS_KM * nanvl(asin(sqrt(hav_angle)), lit(math.pi / 2))


def planar_km(
    lat1: Coordinate, lon1: Coordinate, lat2: Coordinate, lon2: Coordinate
) -> Column:
    """Return the planar distance, without latitude correction or antimeridian wraparound."""
    lat1, lon1, lat2, lon2 = _to_columns(lat1, lon1, lat2, lon2)
    return KM_PER_DEGREE * sqrt(F.pow(lat2 - lat1, 2) + F.pow(lon2 - lon1, 2))


def cartesian_km(lat: Coordinate = "lat", lon: Coordinate = "lon") -> dict[str, Column]:
    """Convert a position to Earth-centred Cartesian ``x``, ``y`` and ``z`` coordinates.

    Grids over these axes need no special case for the poles or the antimeridian.
    """
    lat, lon = radians(lat), radians(lon)
    xy_radius = EARTH_RADIUS_KM * cos(lat)
    return {
        "x": xy_radius * cos(lon),
        "y": xy_radius * sin(lon),
        "z": EARTH_RADIUS_KM * sin(lat),
    }
