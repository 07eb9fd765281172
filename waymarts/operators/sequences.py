"""Skew-resistant window operations over each user's time-ordered rows.

A window partitioned only by user sorts all of a service account's rows on one core. Here each
history is partitioned into short time slices that are processed independently. Only one or two
boundary rows per slice then enter a per-user window, whose size is bounded by the time range rather
than by the user's traffic.

All inputs must have non-null ``user_id`` and ``datetime`` columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    first,
    floor,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    struct,
    when,
)

from waymarts.functions.clock import epoch_seconds

# Balances the slice and boundary windows: a user who sends 250,000 messages a second for a year
# puts a few million rows into each.
SLICE_SECONDS = 10


def time_slice(
    length_minutes: float = SLICE_SECONDS / 60, time_col: str = "datetime"
) -> Column:
    """Return the index of the slice containing a timestamp. It is non-decreasing over time."""
    return floor(epoch_seconds(time_col) / (60 * length_minutes))


def track_order(track: DataFrame) -> list[Column]:
    """Return the sort order of a user's messages. The receipt ``date``, if present, breaks ties."""
    sort_keys = ("datetime", "msg_id", "lat", "lon", "date")
    return [asc_nulls_last(name) for name in sort_keys if name in track.columns]


def with_previous_message(track: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` of the user's prior message, or null if none."""
    row = struct(*columns)
    slice_w = Window.partitionBy("user_id", "_slice").orderBy(*track_order(track))
    # _inside is null for the first and last row of each slice, so they share one window per user.
    # Order them by position in the slice, since a second sort might swap tied rows.
    user_w = Window.partitionBy("user_id", "_inside").orderBy(
        "_slice", isnotnull("previous")
    )
    return (
        track.withColumn("_slice", time_slice())
        .withColumns(
            {
                "previous": lag(row).over(slice_w),
                "_followed": lead("_slice").over(slice_w),
            }
        )
        .withColumn("_inside", when(isnotnull("previous"), col("_followed")))
        .select(
            *track.columns,
            coalesce("previous", lag(row).over(user_w)).alias("previous"),
        )
    )


def collapse_runs(track: DataFrame, column: str) -> DataFrame:
    """Collapse each user's consecutive weighted messages with the same non-null ``column`` value.

    Returns ``user_id, run_no, <column>, first_seen, last_seen, next_seen, messages``. Runs are
    numbered from 1, and ``next_seen`` is the start of the following run.
    """
    value = col(column)
    slice_w = Window.partitionBy("user_id", "slice").orderBy(*track_order(track))
    partial_runs = (
        track.withColumn("slice", time_slice())
        .withColumns(
            {
                "changed": value != lag(value).over(slice_w),
                "next_seen": when(
                    value != lead(value).over(slice_w), lead("datetime").over(slice_w)
                ),
            }
        )
        .withColumn("changes_inside", count_if("changed").over(slice_w))
        .groupBy("user_id", "slice", "changes_inside", column)
        .agg(
            F.min("datetime").alias("first_seen"),
            F.max("datetime").alias("last_seen"),
            F.max("next_seen").alias("next_seen"),
            F.sum("weight").alias("messages"),
        )
    )

    # The first and last partial runs of the slices determine each slice's run number offset.
    is_first = col("changes_inside") == 0
    is_last = isnull("next_seen")
    user_w = Window.partitionBy("user_id", "inside").orderBy("slice", "changes_inside")
    continues_run = value.eqNullSafe(lag(value).over(user_w))
    new_runs = when(is_first, (~continues_run).cast("long")).otherwise(
        col("changes_inside")
    )
    next_run_start = when(
        value != lead(value).over(user_w), lead("first_seen").over(user_w)
    )
    with_offsets = (
        partial_runs.withColumn("inside", when(~is_first & ~is_last, col("slice")))
        .withColumns(
            {"begun": new_runs, "next_seen": coalesce("next_seen", next_run_start)}
        )
        .withColumn("opening_run", when(is_first, F.sum("begun").over(user_w)))
    )
    first_run_no = F.max("opening_run").over(Window.partitionBy("user_id", "slice"))
    return (
        with_offsets.withColumn("run_no", first_run_no + col("changes_inside"))
        .groupBy("user_id", "run_no", column)
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.max("next_seen").alias("next_seen"),
            F.sum("messages").alias("messages"),
        )
    )


def asof_join_last_position(
    probes: DataFrame, track: DataFrame, *columns: str
) -> DataFrame:
    """As-of join each probe row to its user's last known position at or before its timestamp.

    Adds the struct ``seen`` with the ``datetime, lat, lon`` and ``columns`` of the matching track
    message, or null if there is no match. Every probe row produces exactly one output row.
    """
    position = struct("datetime", "lat", "lon", *columns)
    position_rows = track.select(
        "user_id", "datetime", "msg_id", position.alias("seen")
    )
    probe_rows = probes.select("user_id", "datetime", struct("*").alias("probe"))
    slice_w = Window.partitionBy("user_id", "slice").orderBy(
        "datetime", isnotnull("probe"), asc_nulls_last("msg_id"), "seen"
    )
    running_w = slice_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    forward_filled = (
        position_rows.unionByName(probe_rows, allowMissingColumns=True)
        .withColumn("slice", time_slice())
        .select(
            "user_id",
            "slice",
            "probe",
            last("seen", ignorenulls=True).over(running_w).alias("seen"),
            lead("slice").over(slice_w).alias("inside"),
        )
        .filter("probe IS NOT NULL OR inside IS NULL")
    )

    # On each slice's last row, look up the latest position from earlier slices, then propagate it
    # to the rest of the slice.
    preceding_w = (
        Window.partitionBy("user_id", "inside")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_position = when(
        isnull("inside"), last("seen", ignorenulls=True).over(preceding_w)
    )
    fallback = first("before", ignorenulls=True).over(
        Window.partitionBy("user_id", "slice")
    )
    return (
        forward_filled.withColumn("before", prior_position)
        .withColumn("seen", coalesce("seen", fallback))
        .filter(isnotnull("probe"))
        .select("probe.*", "seen")
    )
