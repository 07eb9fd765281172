"""Per-user channel recommendations.

The model clusters users by their subscriptions and recommends the most popular channels in each
cluster. Training and inference are linear in the number of subscriptions: there is no pairwise
channel comparison, and no user is scored against all channels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    expr,
    least,
    max_by,
    struct,
)

from waymarts.operators.ranking import top_n_per_group, rank_by_count
from waymarts.operators.skew import explode_range, lookup
from waymarts.sources.scratch import materialize, materialize_with_metrics

# Pseudocount added to a channel's member count to shrink its vote for a cluster towards zero.
_SHRINKAGE = 2


def cluster_users_by_channels(members: DataFrame, iterations: int = 3) -> DataFrame:
    """Co-cluster distinct ``channel_id, user_id`` rows and return ``user_id, taste, channels``.

    Two steps alternate: users are assigned a cluster by a weighted vote of their channels, and each
    channel votes for the cluster most over-represented among its members. A channel that all users
    subscribe to has no over-represented cluster, so its vote carries little weight.
    """
    channel_sizes, metrics = materialize_with_metrics(
        members.groupBy("channel_id").agg(count("*").alias("size")), rows=F.sum("size")
    )
    # Initialize each channel as its own cluster, giving mid-sized channels the highest weight.
    initial_weight = least(col("size"), (metrics["rows"] or 0) / col("size"))
    votes = channel_sizes.select(
        "channel_id", col("channel_id").alias("taste"), initial_weight.alias("weight")
    )
    clusters, user_count = _assign_user_clusters(members, votes)
    for _ in range(iterations - 1):
        cluster_sizes = clusters.groupBy("taste").agg(count("*").alias("group_size"))
        member_counts = (
            members.join(clusters, "user_id").groupBy("channel_id", "taste").count()
        )
        excess = col("count") - col("size") * (col("group_size") / user_count)
        # Use integer weights so that totals do not depend on summation order.
        weight = ceil(1e6 * excess / (col("size") + _SHRINKAGE))
        votes = materialize(
            lookup(
                lookup(member_counts, cluster_sizes, ["taste"]),
                channel_sizes,
                ["channel_id"],
            )
            .groupBy("channel_id")
            .agg(F.max(struct(weight.alias("weight"), "taste")).alias("vote"))
            .select("channel_id", "vote.taste", "vote.weight")
        )
        clusters, _ = _assign_user_clusters(members, votes)
    return clusters


def recommend_channels(members: DataFrame, top_n: int = 10) -> DataFrame:
    """Return ``user_id, place, channel_id`` for the ``top_n`` channels each member has not joined.

    Falls back to globally popular channels when a user's cluster has too few candidates.
    """
    members = materialize(members)
    clusters = cluster_users_by_channels(members)
    # Each user gets candidates from two popularity rankings: their cluster's and the global one.
    rankings_sql = "explode(array(struct(false AS overall, taste), struct(true AS overall, 0L AS taste)))"
    user_rankings = clusters.selectExpr(
        "user_id", "channels", f"{rankings_sql} AS chart"
    )
    popularity = materialize(
        members.join(user_rankings, "user_id").groupBy("chart", "channel_id").count()
    )
    ranked = materialize(
        rank_by_count(popularity, "chart", "count", "channel_id", "rank")
    )

    # For a user with k subscriptions, the first k + top_n ranks contain enough new channels.
    candidates = (
        explode_range(user_rankings, col("channels") + top_n, "rank")
        .join(ranked, ["chart", "rank"])
        .groupBy("user_id", "channel_id")
        .agg(
            expr("min(rank) FILTER (WHERE NOT chart.overall) AS group_rank"),
            expr("min(rank) FILTER (WHERE chart.overall) AS overall_rank"),
        )
        .join(members, ["user_id", "channel_id"], "left_anti")
    )
    order_by = [asc_nulls_last("group_rank"), "overall_rank"]
    recommendations = top_n_per_group(candidates, ["user_id"], order_by, top_n)
    return recommendations.select("user_id", "place", "channel_id")


def _assign_user_clusters(
    members: DataFrame, votes: DataFrame
) -> tuple[DataFrame, int]:
    """Return each user's top-voted cluster and channel count, along with the total user count."""
    clusters, metrics = materialize_with_metrics(
        members.join(votes, "channel_id")
        .groupBy("user_id", "taste")
        .agg(F.sum("weight").alias("weight"), count("*").alias("channels"))
        .groupBy("user_id")
        .agg(
            max_by("taste", struct("weight", "taste")).alias("taste"),
            F.sum("channels").alias("channels"),
        ),
        users=count("*"),
    )
    return clusters, metrics["users"]
