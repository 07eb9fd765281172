"""Reaction counts per message author. Reactions have a message id but no user id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, struct, when

from waymarts.functions.geo import is_valid_position
from waymarts.operators.events import reactions, get_weighted_messages
from waymarts.operators.gazetteer import Gazetteer
from waymarts.sources.scratch import materialize


def count_reactions_by_author(log: DataFrame, cities: Gazetteer) -> DataFrame:
    """Count messages, reacted-to messages, reactions and cross-zone reactions per sender and zone.

    When forwarded messages from several senders share an id, reactions are attributed to the
    earliest. Reactions are pre-aggregated by id and city, so viral messages do not skew the join.
    """
    geocoded = cities.geocode(get_weighted_messages(log))
    messages = materialize(
        geocoded.withColumnRenamed("city", "zone_id").drop("date", "lat", "lon")
    )
    earliest = F.min(
        struct(isnull("datetime").alias("undated"), "datetime", "user_id", "zone_id")
    )
    original_messages = messages.groupBy("msg_id").agg(earliest.alias("first"))
    reaction_counts = (
        original_messages.join(_count_reactions_by_city(log, cities), "msg_id")
        .groupBy("msg_id", "first.user_id", "first.zone_id")
        .agg(
            F.sum("count").alias("reactions"),
            expr("sum(IF(city <> first.zone_id, count, 0)) AS outside"),
        )
    )
    return (
        messages.unionByName(reaction_counts, allowMissingColumns=True)
        .groupBy("user_id", "zone_id")
        .agg(
            F.sum("weight").alias("messages"),
            count("reactions").alias("reacted_messages"),
            expr("coalesce(sum(reactions), 0) AS reactions"),
            expr("coalesce(sum(outside), 0) AS outside_reactions"),
        )
    )


def _count_reactions_by_city(log: DataFrame, cities: Gazetteer) -> DataFrame:
    """Return ``msg_id, city, count``, with a null city for reactions without a valid position."""
    has_position = is_valid_position()
    # Use placeholder coordinates for invalid positions to avoid a second scan. Any valid point
    # works, because the resulting city is set to null.
    points = reactions(log).withColumns(
        {"located": has_position}
        | {x: when(has_position, col(x)).otherwise(0.0) for x in ("lat", "lon")}
    )
    city = when(col("located"), col("city")).alias("city")
    return cities.geocode(points).groupBy("msg_id", city).count()
