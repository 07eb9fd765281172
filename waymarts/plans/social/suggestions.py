"""Ranking, candidate generation and evaluation for friend recommendations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc, expr

from waymarts.concurrency import run_concurrently
from waymarts.operators.events import (
    get_channel_members,
    contact_edges,
    get_weighted_messages,
)
from waymarts.operators.gazetteer import Gazetteer
from waymarts.operators.overlap import UserSets
from waymarts.operators.pairs import PAIR_COLUMNS, symmetrize_pairs, with_edge_flag
from waymarts.operators.proximity import find_user_pairs_within
from waymarts.operators.ranking import top_n_per_group
from waymarts.plans.marts.friends import (
    WITHIN_1_KM,
    ProximityThreshold,
    find_nearby_co_subscribers,
    recommended_pairs,
)
from waymarts.plans.marts.users import get_latest_positions
from waymarts.sources.scratch import materialize


def build_contact_sets(log: DataFrame) -> UserSets:
    """Build the set of contacts for each user."""
    return UserSets(symmetrize_pairs(contact_edges(log)), "other_id")


def build_channel_sets(log: DataFrame) -> UserSets:
    """Build the set of subscribed channels for each user."""
    return UserSets(get_channel_members(log), "channel_id")


def exclude_existing_contacts(pairs: DataFrame, contacts: UserSets) -> DataFrame:
    """Drop the pairs that are already contacts according to :func:`build_contact_sets`."""
    return pairs.join(
        contacts.rows.filter("user < item").toDF(*PAIR_COLUMNS),
        PAIR_COLUMNS,
        "left_anti",
    )


def rank_suggestions(log: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each user's top suggestions by mutual contacts, shared channels, then distance."""
    positions = get_latest_positions(get_weighted_messages(log))
    candidates, contacts = run_concurrently(
        log.sparkSession,
        lambda: find_nearby_co_subscribers(positions, get_channel_members(log)).drop(
            "lat", "lon"
        ),
        lambda: build_contact_sets(log),
    )
    pair_features = contacts.with_shared_count(
        exclude_existing_contacts(candidates, contacts), "mutual_contacts"
    )
    order_by = [
        desc("mutual_contacts"),
        desc("shared_channels"),
        "distance_km",
        "suggested_id",
    ]
    top_suggestions = top_n_per_group(
        symmetrize_pairs(pair_features, "suggested_id"), ["user_id"], order_by, top_n
    )
    return top_suggestions.select(
        "user_id",
        "place",
        "suggested_id",
        "mutual_contacts",
        "shared_channels",
        "distance_km",
    )


def find_second_degree_contacts(log: DataFrame, min_mutual: int = 2) -> DataFrame:
    """Find non-contact pairs with ``min_mutual`` or more mutual contacts; flag co-subscribers."""
    contacts, channels = run_concurrently(
        log.sparkSession,
        lambda: build_contact_sets(log),
        lambda: build_channel_sets(log),
    )
    candidates = contacts.pairs_sharing(min_mutual).toDF(
        *PAIR_COLUMNS, "mutual_contacts"
    )
    return channels.with_shared_count(
        exclude_existing_contacts(candidates, contacts), "channels"
    ).selectExpr(*PAIR_COLUMNS, "mutual_contacts", "channels > 0 AS shares_channel")


def co_subscribers(log: DataFrame, min_shared: int = 3) -> DataFrame:
    """Find pairs with at least ``min_shared`` channels in common, flagging existing contacts."""
    pairs = (
        build_channel_sets(log)
        .pairs_sharing(min_shared)
        .toDF(*PAIR_COLUMNS, "shared_channels")
    )
    return with_edge_flag(pairs, contact_edges(log), "in_contact")


def find_similar_subscribers(
    log: DataFrame, min_jaccard: float = 0.5, min_size: int = 4
) -> DataFrame:
    """Find user pairs whose channel sets have a Jaccard similarity of at least ``min_jaccard``.

    Only users with at least ``min_size`` channels are considered.
    """
    pairs = build_channel_sets(log).similar_pairs(min_jaccard, min_size)
    return pairs.withColumnRenamed("shared", "shared_channels")


def build_recommendation_funnel(
    log: DataFrame, cities: Gazetteer, proximity: ProximityThreshold = WITHIN_1_KM
) -> DataFrame:
    """Count the pairs that pass each filter and the users who get a recommendation, per zone.

    A pair is assigned to the zone of the user with the lower id. Nearby pairs are by far the
    largest stage, so they are counted map-side and never shuffled.
    """
    positions = materialize(get_latest_positions(get_weighted_messages(log)))
    nearby_counts = (
        find_user_pairs_within(positions, proximity.radius_km, metric=proximity.metric)
        .groupBy(col("user_left").alias("user_id"))
        .agg(count("*").alias("nearby"))
    )
    candidates = find_nearby_co_subscribers(
        positions, get_channel_members(log), proximity
    ).select(*PAIR_COLUMNS)
    candidate_stats = (
        symmetrize_pairs(with_edge_flag(candidates, contact_edges(log), "known"))
        .groupBy("user_id")
        .agg(
            expr("count_if(user_id < other_id) AS sharing"),
            expr("count_if(user_id < other_id AND NOT known) AS recommended"),
            expr("bool_or(NOT known) AS served"),
        )
    )
    stages = ("nearby", "sharing", "recommended")
    return (
        cities.geocode(positions)
        .join(nearby_counts, "user_id", "left")
        .join(candidate_stats, "user_id", "left")
        .groupBy(col("city").alias("zone_id"))
        .agg(
            count("*").alias("users"),
            *[expr(f"coalesce(sum({stage}), 0) AS {stage}_pairs") for stage in stages],
            count_if("served").alias("users_served"),
        )
    )


def backtest_recommendations(
    log: DataFrame, cities: Gazetteer, cutoff: date
) -> DataFrame:
    """Compute the per-zone conversion rate of pairs recommended from events before ``cutoff``.

    A pair converts if either user messages the other on or after ``cutoff``.
    """
    before_cutoff = col("date") < cutoff
    pairs = recommended_pairs(log.filter(before_cutoff))
    return (
        cities.geocode(
            with_edge_flag(
                pairs, contact_edges(log.filter(~before_cutoff)), "converted"
            )
        )
        .groupBy(col("city").alias("zone_id"))
        .agg(
            count("*").alias("recommended_pairs"),
            count_if("converted").alias("converted_pairs"),
        )
        .withColumn(
            "conversion_rate", col("converted_pairs") / col("recommended_pairs")
        )
    )
