"""Channel audience metrics. ``members`` holds distinct, non-null ``channel_id, user_id`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    struct,
)

from waymarts.operators.gazetteer import Gazetteer
from waymarts.operators.pairs import add_column_suffix
from waymarts.operators.ranking import top_n_per_group
from waymarts.operators.skew import lookup, tiled_join
from waymarts.sources.scratch import materialize

# 2^13 registers give a standard error of 1.1%. All members of a very large channel share that
# channel's error, so it must be small for each sketch and not just on average.
_SKETCH_BITS = 13
# Skip the sketch merge for channels that total at most this fraction of a user's largest audience.
_NEGLIGIBLE_SHARE = 0.02


def get_top_channels(
    members: DataFrame, positions: DataFrame, cities: Gazetteer, top_n: int = 10
) -> DataFrame:
    """Return each zone's largest channels, with the zone's share of their geocoded members."""
    user_zones = cities.geocode(positions).selectExpr("user_id", "city AS zone_id")
    # Each window partition has at most one row per zone.
    channel_total = F.sum("subscribers").over(Window.partitionBy("channel_id"))
    audiences = (
        lookup(members, user_zones, ["user_id"])
        .groupBy("zone_id", "channel_id")
        .agg(count("*").alias("subscribers"))
        .withColumn("local_share", col("subscribers") / channel_total)
    )
    top_channels = top_n_per_group(
        audiences, ["zone_id"], [desc("subscribers"), "channel_id"], top_n
    )
    return top_channels.select(
        "zone_id", "place", "channel_id", "subscribers", "local_share"
    )


def channel_overlap(members: DataFrame) -> DataFrame:
    """Compute the shared user count and Jaccard similarity of each pair of overlapping channels.

    The self-join is keyed on the user, so large channels add no skew and every channel pair it
    generates belongs in the result. Users with very many channels are split across multiple tasks.
    """
    members = materialize(members.selectExpr("user_id", "channel_id AS channel"))
    channel_sizes = members.groupBy("channel").agg(count("*").alias("size"))
    members_with_size = materialize(lookup(members, channel_sizes, ["channel"]))
    channel_pairs = tiled_join(
        add_column_suffix(members_with_size, "left", ["user_id"]),
        add_column_suffix(members_with_size, "right", ["user_id"]),
        ["user_id"],
        expr("channel_left < channel_right"),
    )
    return channel_pairs.groupBy("channel_left", "channel_right").agg(
        count("*").alias("shared_users"),
        expr("count(*) / (min(size_left + size_right) - count(*)) AS jaccard"),
    )


def estimate_co_subscriber_reach(members: DataFrame) -> DataFrame:
    """Return each user's number of ``channels`` and approximate distinct co-subscriber count.

    Merging per-channel HyperLogLog sketches avoids generating user pairs. Only a user's major
    channels are merged, once per distinct set of channels, and a single major channel needs no
    sketch. Half of the other members of negligible channels are assumed to be additional users.
    """
    members = materialize(members)
    channel_sizes = members.groupBy("channel_id").agg((count("*") - 1).alias("others"))
    members_with_size = materialize(lookup(members, channel_sizes, ["channel_id"]))
    threshold = (_NEGLIGIBLE_SHARE * F.max("others") / count("*")).alias("floor")
    user_thresholds = members_with_size.groupBy("user_id").agg(threshold)
    flagged_members = materialize(
        lookup(members_with_size, user_thresholds, ["user_id"]).withColumn(
            "major", expr("others > floor")
        )
    )
    user_stats = materialize(
        flagged_members.groupBy("user_id").agg(
            count("*").alias("channels"),
            F.max("others").alias("largest"),
            expr("sum(IF(major, 0, others)) AS negligible"),
            struct(
                expr("sum(IF(major, others, 0)) AS others"),
                expr("bit_xor(IF(major, xxhash64(channel_id), 0)) AS digest"),
            ).alias("majors"),
        )
    )
    multi_major_users = user_stats.filter("majors.others > largest")
    estimates = _estimate_merged_audiences(
        members, flagged_members.filter("major"), multi_major_users
    )
    clamped_estimate = "least(greatest(estimate, largest), majors.others)"
    return lookup(user_stats, estimates, ["majors"], "left").selectExpr(
        "user_id",
        "channels",
        f"{clamped_estimate} + (negligible + 1) DIV 2 AS approx_reach",
    )


def _estimate_merged_audiences(
    members: DataFrame, major_memberships: DataFrame, users: DataFrame
) -> DataFrame:
    """Estimate the co-subscriber count of each distinct channel set as ``majors, estimate``.

    Sketches are merged for one representative user per set.
    """
    representatives = users.groupBy("majors").agg(F.min("user_id").alias("user_id"))
    channels_to_merge = lookup(major_memberships, representatives, ["user_id"]).select(
        "majors", "channel_id"
    )
    sketch = hll_sketch_agg("user_id", _SKETCH_BITS).alias("sketch")
    estimate = hll_sketch_estimate(hll_union_agg("sketch")) - 1
    channel_sketches = lookup(
        channels_to_merge, members.groupBy("channel_id").agg(sketch), ["channel_id"]
    )
    return channel_sketches.groupBy("majors").agg(estimate.alias("estimate"))
