"""Weekly event counts per zone. A zone is the area nearest to a city and is named after it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from waymarts.functions.clock import week_start
from waymarts.operators.gazetteer import Gazetteer

# Counter column for each event type. week_user counts registrations, not distinct users.
COUNTER_COLUMNS = {
    "message": "week_message",
    "reaction": "week_reaction",
    "subscription": "week_subscription",
    "registration": "week_user",
}
ZONE_MART_SCHEMA = "week timestamp_ntz, zone_id string, " + ", ".join(
    f"{counter} bigint" for counter in COUNTER_COLUMNS.values()
)


def zone_mart(events: DataFrame, cities: Gazetteer) -> DataFrame:
    """Count geotagged events by type, zone and ingestion week.

    Each event contributes its ``weight``, which is negative for a retraction.
    """
    return aggregate_weekly_counters(cities.geocode(events))


def aggregate_weekly_counters(events: DataFrame) -> DataFrame:
    """Compute :func:`zone_mart` for events that already have a ``city`` column."""
    counters = [
        expr(f"sum(IF(event_type = '{event_type}', weight, 0)) AS {counter}")
        for event_type, counter in COUNTER_COLUMNS.items()
    ]
    return events.groupBy(week_start().alias("week"), col("city").alias("zone_id")).agg(
        *counters
    )
