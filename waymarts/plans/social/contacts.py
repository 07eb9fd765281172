"""Analytics on the contact graph, whose edges connect users linked by a direct message."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from waymarts.operators import graph
from waymarts.operators.components import connected_components
from waymarts.operators.events import get_direct_messages
from waymarts.operators.pairs import PAIR_COLUMNS, canonical_pair, add_column_suffix
from waymarts.operators.proximity import pair_distance
from waymarts.operators.skew import lookup
from waymarts.sources.positions import filter_valid_positions

# Placeholder for users whose home city cannot be inferred.
UNKNOWN_CITY = "Unknown"


def compute_contact_distances(contacts: DataFrame, positions: DataFrame) -> DataFrame:
    """Compute great-circle and planar distances for pairs where both users have valid positions."""
    valid_positions = filter_valid_positions(positions).withColumnRenamed(
        "user_id", "user"
    )
    return (
        contacts.join(add_column_suffix(valid_positions, "left"), "user_left")
        .join(add_column_suffix(valid_positions, "right"), "user_right")
        .select(
            *PAIR_COLUMNS,
            pair_distance().alias("distance_km"),
            pair_distance("planar").alias("planar_km"),
        )
    )


def find_reciprocal_contacts(log: DataFrame) -> DataFrame:
    """Return the pairs ``user_left < user_right`` with messages in both directions."""
    return (
        get_direct_messages(log)
        .groupBy(*canonical_pair("sender_id", "recipient_id"))
        .agg(expr("min(sender_id) < max(sender_id) AS both_wrote"))
        .filter("both_wrote")
        .select(*PAIR_COLUMNS)
    )


def components(contacts: DataFrame) -> DataFrame:
    """Return each user's connected component in the contact graph, and its size."""
    return connected_components(contacts).toDF(
        "user_id", "component_id", "component_size"
    )


def compute_influence(
    log: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each user's PageRank ``score`` and in-degree (``senders``) in the message graph."""
    ranks = graph.page_rank(get_direct_messages(log).distinct(), iterations, damping)
    return ranks.withColumnRenamed("in_degree", "senders")


def detect_communities(contacts: DataFrame, iterations: int = 5) -> DataFrame:
    """Detect communities of users who mostly message one another, using label propagation."""
    labels = graph.propagate_labels(contacts, iterations)
    labels_with_size = lookup(labels, labels.groupBy("label").count(), ["label"])
    return labels_with_size.selectExpr(
        "user_id", "label AS community_id", "count AS community_size"
    )


def clustering(contacts: DataFrame) -> DataFrame:
    """Compute each user's contact count, triangle count and local clustering coefficient."""
    return graph.count_triangles(contacts).selectExpr(
        "user_id",
        "degree AS contacts",
        "triangles",
        "IF(degree > 1, triangles / (double(degree) * (degree - 1) / 2), 0D) AS clustering",
    )


def infer_home_cities(contacts: DataFrame, home_cities: DataFrame) -> DataFrame:
    """Infer missing home cities by propagating known ones through the contact graph."""
    return (
        graph.propagate_seed_labels(
            contacts, home_cities.select("user_id", "home_city")
        )
        .toDF("user_id", "home_city", "round_no")
        .fillna({"home_city": UNKNOWN_CITY})
    )
