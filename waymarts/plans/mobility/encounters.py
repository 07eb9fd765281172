"""Detect encounters between users with a spatiotemporal self-join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, max_by, sequence, struct

from waymarts.functions.clock import minutes_interval
from waymarts.operators.pairs import canonical_pair, add_column_suffix
from waymarts.operators.proximity import (
    with_cube_key,
    explode_to_candidate_cubes,
    is_within_radius,
    search_extent_km,
)
from waymarts.operators.sequences import time_slice
from waymarts.operators.skew import sample_for_hot_keys, lookup, tiled_join
from waymarts.sources.scratch import materialize

# Message volume is high and matches are rare, so use large cells: few messages are then close
# enough to a boundary to be replicated across it.
_RADII_PER_CUBE = 8
_WINDOWS_PER_SLICE = 3
_CELL_KEY = ["cube", "slice"]

# Approximate message count per user and cell above which the join key excludes self-matches.
HOT_USER_THRESHOLD = 200


def find_encounters(
    track: DataFrame,
    radius_km: float = 0.1,
    window_minutes: int = 10,
    busy_user_messages: int = HOT_USER_THRESHOLD,
) -> DataFrame:
    """Return ``encounters``, ``first_met`` and ``last_met`` per pair ``user_left < user_right``.

    An encounter is two messages from different users within ``radius_km`` and ``window_minutes``
    of each other, timestamped by the later one. Messages are joined on space-time cells, with the
    earlier message replicated to every cell that could contain a later match.
    """
    messages = materialize(track.drop("date"))
    side_km = _RADII_PER_CUBE * search_extent_km(radius_km)
    slice_minutes = _WINDOWS_PER_SLICE * window_minutes
    candidate_slices = sequence(
        time_slice(slice_minutes), time_slice(slice_minutes, "until")
    )
    earlier = explode_to_candidate_cubes(
        messages.withColumn(
            "until", col("datetime") + minutes_interval(window_minutes)
        ).withColumn("slice", explode(candidate_slices)),
        radius_km,
        side_km,
    )
    later = with_cube_key(messages, side_km).withColumn(
        "slice", time_slice(slice_minutes)
    )
    earlier, later = _with_skew_join_key(earlier, later, busy_user_messages)

    join_keys = [*_CELL_KEY, "lane"]
    follows_within_window = expr(
        "user_id_left <> user_id_right AND datetime_right BETWEEN datetime_left AND until_left"
        " AND (datetime_left < datetime_right OR user_id_left < user_id_right)"
    )
    matches = tiled_join(
        add_column_suffix(earlier, "left", join_keys),
        add_column_suffix(later, "right", join_keys),
        join_keys,
        follows_within_window & is_within_radius(radius_km),
    )
    return matches.groupBy(*canonical_pair("user_id_left", "user_id_right")).agg(
        expr("sum(weight_left * weight_right) AS encounters"),
        F.min("datetime_right").alias("first_met"),
        F.max("datetime_right").alias("last_met"),
    )


def _with_skew_join_key(
    earlier: DataFrame, later: DataFrame, threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Add a ``lane`` join key that prevents self-matches for the top hot user in each cell.

    A service account posting from one location would otherwise cause a quadratic number of useless
    self-comparisons. Its ``later`` rows are assigned to lane 1, which only other users probe.
    """
    stride = max(threshold // 10, 1)
    sampled = sample_for_hot_keys(later, _CELL_KEY, stride).groupBy(
        *_CELL_KEY, "user_id"
    )
    estimated_counts = sampled.agg((stride * count("*")).alias("count")).filter(
        col("count") > threshold
    )
    top_user = max_by("user_id", struct("count", "user_id")).alias("busiest")
    hot_users = materialize(estimated_counts.groupBy(*_CELL_KEY).agg(top_user))
    probe_lanes = expr("explode(IF(user_id <> busiest, array(0, 1), array(0))) AS lane")
    assigned_lane = expr("IF(user_id = busiest, 1, 0) AS lane")
    return (
        lookup(earlier, hot_users, _CELL_KEY, "left").select(
            *earlier.columns, probe_lanes
        ),
        lookup(later, hot_users, _CELL_KEY, "left").select(
            *later.columns, assigned_lane
        ),
    )
