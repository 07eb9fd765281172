"""Incrementally update the stored tables from a delivery (a batch of log rows).

Every public function takes a :class:`~waymarts.sources.store.StoreUpdate` and should be run through
``Store.apply``, which provides exactly-once semantics. The first delivery may be the full log.
After any sequence of deliveries, each table matches a full rebuild from all delivered rows, without
re-reading the raw log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, isnotnull, isnull, lit

from waymarts.functions.ordering import dedup_order
from waymarts.operators.events import (
    MESSAGE_KEY,
    clean_messages,
    get_countable_events,
    first_copies,
    get_weighted_messages,
)
from waymarts.operators.gazetteer import Gazetteer
from waymarts.plans.marts.users import USER_MART_SCHEMA, get_latest_positions, user_mart
from waymarts.plans.marts.zones import COUNTER_COLUMNS, ZONE_MART_SCHEMA, zone_mart
from waymarts.sources.scratch import materialize, materialize_with_metrics
from waymarts.sources.store import Table, StoreUpdate, lookup_by_key

MESSAGES = Table(
    "messages",
    "user_id bigint, msg_id bigint, datetime timestamp_ntz, date date, lat double, lon double,"
    " city string",
    partition_by="date",
)
USER_MART = Table("user_mart", USER_MART_SCHEMA, bucket_by="user_id")
ZONE_MART = Table("zone_mart", ZONE_MART_SCHEMA, "week_of", partition_date="date(week)")
POSITIONS = Table(
    "positions",
    "user_id bigint, lat double, lon double, action string",
    bucket_by="user_id",
)


def merge_messages(update: StoreUpdate, delivery: DataFrame, cities: Gazetteer) -> None:
    """Merge a delivery into the geocoded messages, rewriting only the affected date partitions."""
    if update.is_first:
        update.replace(MESSAGES, cities.geocode(clean_messages(delivery)))
        return
    upserts, metrics = materialize_with_metrics(
        _select_messages_to_upsert(
            materialize(clean_messages(delivery)), update.store.read(MESSAGES)
        ),
        gaining=collect_set("date"),
        losing=collect_set("replaced.date"),
    )
    affected_dates = {*metrics["gaining"], *metrics["losing"]}
    unchanged = update.store.read(MESSAGES, affected_dates).join(
        upserts.filter(isnotnull("replaced")), MESSAGE_KEY, "left_anti"
    )
    geocoded = cities.geocode(upserts.drop("replaced"))
    update.replace(MESSAGES, geocoded.unionByName(unchanged), affected_dates)


def update_user_mart(
    update: StoreUpdate, delivery: DataFrame, cities: Gazetteer
) -> None:
    """Rebuild and upsert the profiles of only those users who sent a message in the delivery."""
    history, incoming = update.remember(
        "user_mart_messages", get_weighted_messages(delivery), "user_id", "datetime"
    )
    if update.is_first:
        update.replace(USER_MART, user_mart(incoming, cities))
        return
    messages = first_copies(
        lookup_by_key(history, incoming, "user_id").unionByName(incoming)
    )
    update.upsert(USER_MART, user_mart(materialize(messages), cities), ["user_id"])


def update_zone_mart(
    update: StoreUpdate, delivery: DataFrame, cities: Gazetteer
) -> None:
    """Add the delivery to the weekly counters, rewriting only the weeks whose counts change.

    When a duplicate supersedes a counted message, the old one is retracted from its week and zone.
    """
    history, incoming = update.remember(
        "zone_mart_messages", get_weighted_messages(delivery), *MESSAGE_KEY, "datetime"
    )
    if update.is_first:
        update.replace(
            ZONE_MART,
            zone_mart(get_countable_events(delivery, messages=incoming), cities),
        )
        return
    upserts = materialize(_select_messages_to_upsert(incoming, history))
    additions = get_countable_events(
        delivery, messages=upserts.select("date", "lat", "lon", "weight")
    )
    retractions = upserts.filter(isnotnull("replaced")).selectExpr(
        "'message'", "replaced.date", "replaced.lat", "replaced.lon", "-1"
    )
    any_nonzero = " OR ".join(f"{counter} <> 0" for counter in COUNTER_COLUMNS.values())
    deltas, metrics = materialize_with_metrics(
        zone_mart(additions.union(retractions), cities).filter(any_nonzero),
        weeks=collect_set(expr(ZONE_MART.partition_date)),
    )
    totals = (
        update.store.read(ZONE_MART, metrics["weeks"])
        .unionByName(deltas)
        .groupBy("week", "zone_id")
        .agg(*[F.sum(counter).alias(counter) for counter in COUNTER_COLUMNS.values()])
    )
    update.replace(ZONE_MART, totals.filter(any_nonzero), metrics["weeks"])


def load_positions(update: StoreUpdate, positions: DataFrame) -> None:
    """Initialize the positions table from ``user_id, lat, lon`` rows without validating them."""
    update.replace(POSITIONS, positions.withColumn("action", lit("kept")))


def upsert_positions(update: StoreUpdate, delivery: DataFrame) -> None:
    """Upsert each sender's latest position in the delivery.

    ``action`` records the outcome of the user's last upsert, or 'kept' if there has been none.
    """
    latest = materialize(get_latest_positions(get_weighted_messages(delivery)))
    existing = update.store.matching(POSITIONS, latest).selectExpr(
        "user_id", "'updated' AS action"
    )
    upserts = latest.join(existing, "user_id", "left").fillna({"action": "inserted"})
    update.upsert(POSITIONS, upserts, ["user_id"])


def _select_messages_to_upsert(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming messages that are new or precede the stored version in deduplication order.

    The ``replaced`` column holds the superseded version, if any.
    """
    existing_versions = (
        lookup_by_key(existing, incoming, *MESSAGE_KEY)
        .groupBy(*MESSAGE_KEY)
        .agg(F.min(dedup_order()).alias("replaced"))
    )
    keyed_upserts = (
        incoming.filter(isnotnull("msg_id"))
        .join(existing_versions, MESSAGE_KEY, "left")
        .filter(isnull("replaced") | (dedup_order() < col("replaced")))
        .select(*incoming.columns, "replaced")
    )
    return keyed_upserts.unionByName(
        incoming.filter(isnull("msg_id")), allowMissingColumns=True
    )
