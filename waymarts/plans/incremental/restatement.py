"""Restate stored events and the zone mart after the city list changes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, struct, when

from waymarts.errors import InputError
from waymarts.functions.clock import week_start
from waymarts.operators.events import clean_messages, get_countable_events
from waymarts.operators.gazetteer import Gazetteer
from waymarts.plans.incremental.updates import ZONE_MART
from waymarts.plans.ingest.geocoding import geocode_events
from waymarts.plans.marts.zones import aggregate_weekly_counters
from waymarts.sources.cities import CITY_LIST_COLUMNS, Timezones, get_valid_cities
from waymarts.sources.scratch import materialize_with_metrics
from waymarts.sources.store import Table, StoreUpdate

EVENTS = Table(
    "events",
    "event_type string, user_id bigint, msg_id bigint, datetime timestamp_ntz, date date,"
    " lat double, lon double, city string, distance_km double, local_time timestamp_ntz",
    partition_by="date",
)
ZONE_CHANGES = Table(
    "zone_changes",
    "week timestamp_ntz, old_zone_id string, new_zone_id string, event_count bigint,"
    " mean_km double",
    partition_by="week_of",
    partition_date="date(week)",
)

_CITY_DERIVED_COLUMNS = ("city", "distance_km", "local_time")


@dataclass(frozen=True)
class CityEdits:
    """Edits to the valid cities. Names must match exactly, and unknown names are ignored.

    Attributes:
        removed: The names of the cities to exclude.
        moved: The new ``(lat, lon)`` by city name, applied to every city with that name.
        added: New cities as ``(id, name, lat, lon)``.
    """

    removed: Sequence[str] = ()
    moved: Mapping[str, tuple[float, float]] = field(default_factory=dict)
    added: Sequence[tuple[int, str, float, float]] = ()

    def __post_init__(self) -> None:
        for lat, lon in [*self.moved.values(), *(city[2:] for city in self.added)]:
            if not (abs(lat) <= 90 and abs(lon) <= 180):
                raise InputError(f"a city cannot be put at {lat}, {lon}")

    def apply(self, cities: DataFrame, timezones: Timezones = None) -> Gazetteer:
        """Return the edited gazetteer. Added cities get their time zone from ``timezones``."""
        edited = cities.filter(~col("city").isin(list(self.removed)))
        for name, coords in self.moved.items():
            is_moved = col("city") == name
            for axis, degrees in zip(("city_lat", "city_lng"), coords):
                edited = edited.withColumn(
                    axis, when(is_moved, degrees).otherwise(col(axis))
                )
        for city in self.added:
            new_city = (
                cities.sparkSession.range(1)
                .select(*map(lit, city))
                .toDF(*CITY_LIST_COLUMNS)
            )
            edited = edited.unionByName(get_valid_cities(new_city, timezones))
        return Gazetteer(edited)


def load_geocoded_events(
    update: StoreUpdate, log: DataFrame, cities: Gazetteer
) -> None:
    """Initialize a store with a log's geocoded events and its zone mart."""
    events = geocode_events(
        get_countable_events(log, messages=clean_messages(log)), cities
    )
    update.replace(EVENTS, events)
    update.replace(ZONE_MART, _build_weighted_zone_mart(update.written(EVENTS), lit(1)))


def restate(update: StoreUpdate, cities: Gazetteer) -> None:
    """Re-geocode the stored events and overwrite only the date and week partitions that changed.

    Also rebuilds ``zone_changes``, which counts all events by week, old zone and new zone.
    """
    stored = (
        update.store.read(EVENTS)
        .withColumn("old", struct(*_CITY_DERIVED_COLUMNS))
        .drop(*_CITY_DERIVED_COLUMNS)
    )
    restated = geocode_events(stored, cities).select(
        *EVENTS.schema.names,
        col("old.city").alias("old_city"),
        (struct(*_CITY_DERIVED_COLUMNS) != col("old")).alias("differs"),
    )
    events = update.replace_changed(EVENTS, restated, col("differs"))

    # Both output tables roll up from these weekly totals, so the events are aggregated only once.
    week_date = week_start().cast("date").alias("date")
    totals, metrics = materialize_with_metrics(
        events.groupBy(week_date, "event_type", "old_city", "city").agg(
            count("*").alias("events"), F.sum("distance_km").alias("km")
        ),
        weeks=collect_set(when(col("city") != col("old_city"), col("date"))),
    )
    recomputed = _build_weighted_zone_mart(
        totals.filter(col("date").isin(metrics["weeks"])), col("events")
    )
    update.replace(ZONE_MART, recomputed, metrics["weeks"])
    zone_changes = totals.groupBy(week_start(), "old_city", "city").agg(
        F.sum("events"), F.sum("km") / F.sum("events")
    )
    update.replace(ZONE_CHANGES, zone_changes.toDF(*ZONE_CHANGES.schema.names))


def _build_weighted_zone_mart(events: DataFrame, weight: Column) -> DataFrame:
    return aggregate_weekly_counters(events.withColumn("weight", weight))
