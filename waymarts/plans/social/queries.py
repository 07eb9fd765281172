"""Contact, channel and suggestion queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waymarts.operators import events
from waymarts.operators.graph import with_shortest_path_length
from waymarts.operators.pairs import PAIR_COLUMNS
from waymarts.plans.marts.friends import recommended_pairs
from waymarts.plans.marts.users import get_home_cities, get_latest_positions
from waymarts.plans.parameters import CONTACT_CUTOFF
from waymarts.plans.social import channels, contacts, reactions, suggestions
from waymarts.plans.tables import Tables


def subscription_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated user-channel subscriptions."""
    return events.subscription_edges(Tables(spark, folder).log())


def contact_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the user pairs with at least one message in either direction."""
    return events.contact_edges(Tables(spark, folder).log())


def contact_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the great-circle and planar distance between each pair of contacts."""
    positions = Tables(spark, folder).positions()
    return contacts.compute_contact_distances(contact_edges(spark, folder), positions)


def contact_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return the connected components of the contact graph."""
    return contacts.components(contact_edges(spark, folder))


def contact_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score each user's influence with PageRank on the directed message graph."""
    return contacts.compute_influence(Tables(spark, folder).log())


def contact_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of users who mostly message one another."""
    return contacts.detect_communities(contact_edges(spark, folder))


def contact_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient.

    These distinguish members of close-knit groups from broadcast accounts.
    """
    return contacts.clustering(contact_edges(spark, folder))


def spread_home_city(spark: SparkSession, folder: str) -> DataFrame:
    """Infer a home city for users with no geotagged messages from their contacts' home cities."""
    log, cities = Tables(spark, folder).open()
    home_cities = get_home_cities(events.get_weighted_messages(log), cities)
    return contacts.infer_home_cities(events.contact_edges(log), home_cities)


def co_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Find user pairs with at least three shared channels, regardless of location."""
    return suggestions.co_subscribers(Tables(spark, folder).log())


def approx_similar_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Find user pairs with similar channel sets. The search is exact, so no pair is missed."""
    return suggestions.find_similar_subscribers(Tables(spark, folder).log())


def ranked_friend_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's top ten friend suggestions, with their ranking features."""
    return suggestions.rank_suggestions(Tables(spark, folder).log())


def mutual_contact_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Find user pairs who never messaged each other but have at least two mutual contacts."""
    return suggestions.find_second_degree_contacts(Tables(spark, folder).log())


def suggestion_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each recommended pair's shortest path length over reciprocal contacts, up to 4."""
    log = Tables(spark, folder).log()
    pairs = recommended_pairs(log).select(*PAIR_COLUMNS)
    return with_shortest_path_length(
        pairs, contacts.find_reciprocal_contacts(log), max_hops=4
    )


def friend_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the pairs that pass each recommendation filter, per zone."""
    return suggestions.build_recommendation_funnel(*Tables(spark, folder).open())


def friend_mart_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Count the pairs recommended as of a past date that later messaged, per zone."""
    return suggestions.backtest_recommendations(
        *Tables(spark, folder).open(), CONTACT_CUTOFF
    )


def top_channels_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's top ten channels by subscribers, with their local subscriber share."""
    log, cities = Tables(spark, folder).open()
    positions = get_latest_positions(events.get_weighted_messages(log))
    return channels.get_top_channels(events.get_channel_members(log), positions, cities)


def channel_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the audience overlap between pairs of channels."""
    return channels.channel_overlap(
        events.get_channel_members(Tables(spark, folder).log())
    )


def approx_co_subscriber_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many other users share a channel with each user."""
    return channels.estimate_co_subscriber_reach(
        events.get_channel_members(Tables(spark, folder).log())
    )


def message_reactions(spark: SparkSession, folder: str) -> DataFrame:
    """Count reactions per author and zone, including how many come from other zones."""
    return reactions.count_reactions_by_author(*Tables(spark, folder).open())
