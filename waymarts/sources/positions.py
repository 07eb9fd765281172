"""User positions from sources other than the event log, one row per user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waymarts.functions.geo import is_valid_position
from waymarts.sources.schema import require_columns


def read_positions(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Read ``user_id, lat, lon`` from a Parquet path or an existing DataFrame."""
    df = spark.read.parquet(source) if isinstance(source, str) else source
    require_columns(df, ["user_id", "lat", "lon"], "the positions")
    return df.selectExpr(
        "bigint(user_id) AS user_id", "double(lat) AS lat", "double(lon) AS lon"
    )


def filter_valid_positions(positions: DataFrame) -> DataFrame:
    """Return positions with valid coordinates. Invalid positions are dropped with no fallback."""
    return read_positions(positions.sparkSession, positions).filter(is_valid_position())
