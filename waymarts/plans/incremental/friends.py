"""Incremental updates and change detection for the friend mart."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, when

from waymarts.concurrency import run_concurrently
from waymarts.functions.ordering import dedup_order, recency_order
from waymarts.operators.events import (
    MESSAGE_COLUMNS,
    MESSAGE_KEY,
    get_channel_members,
    contact_edges,
    first_copies,
    located_messages,
    message_dedup_key,
    get_weighted_messages,
)
from waymarts.operators.gazetteer import Gazetteer
from waymarts.operators.pairs import (
    PAIR_COLUMNS,
    canonical_pair,
    add_column_suffix,
    with_edge_flag,
)
from waymarts.operators.proximity import is_within_radius, join_within
from waymarts.operators.skew import lookup
from waymarts.plans.marts.friends import (
    FRIEND_MART_SCHEMA,
    WITHIN_1_KM,
    ProximityThreshold,
    friend_mart,
    aggregate_matches_by_pair,
)
from waymarts.sources.scratch import materialize
from waymarts.sources.store import Table, StoreUpdate, lookup_by_key

FRIEND_MART = Table("friend_mart", FRIEND_MART_SCHEMA, bucket_by="user_left")
LATEST_MESSAGES = Table(
    "latest_messages",
    "user_id bigint, msg_id bigint, datetime timestamp_ntz, date date, lat double, lon double",
    bucket_by="user_id",
)

_POSITION_COLUMNS = ["user_id", "lat", "lon"]


def update_friend_mart(
    update: StoreUpdate,
    delivery: DataFrame,
    cities: Gazetteer,
    as_of: datetime,
    closeness: ProximityThreshold = WITHIN_1_KM,
) -> None:
    """Recompute pairs for users who moved or subscribed, and remove pairs who exchanged a message.

    Only those users' channels are scanned.
    """
    (latest, moved), (by_user, by_channel, new_members), (contacts, new_contacts) = (
        run_concurrently(
            delivery.sparkSession,
            lambda: _update_latest_messages(update, delivery),
            lambda: _update_memberships(update, get_channel_members(delivery)),
            lambda: update.remember("contacts", contact_edges(delivery), *PAIR_COLUMNS),
        )
    )

    def find_candidate_pairs(members: DataFrame, users: DataFrame) -> DataFrame:
        member_positions = materialize(lookup(members, users, ["user_id"]))
        nearby_pairs = aggregate_matches_by_pair(
            _match_changed_users(member_positions, closeness)
        )
        return nearby_pairs.join(new_contacts, PAIR_COLUMNS, "left_anti")

    if update.is_first:
        pairs = find_candidate_pairs(
            new_members, latest.withColumn("changed", lit(True))
        )
        update.replace(FRIEND_MART, friend_mart(pairs, cities, as_of))
        return

    changed = materialize(moved.union(new_members.select("user_id")).distinct())
    channels = lookup_by_key(by_user, changed, "user_id").union(new_members)
    co_members = materialize(
        lookup_by_key(by_channel, channels, "channel_id").union(new_members).distinct()
    )
    missing_ids = (
        co_members.select("user_id").distinct().join(latest, "user_id", "left_anti")
    )
    positions = (
        update.store.matching(LATEST_MESSAGES, missing_ids)
        .select(*_POSITION_COLUMNS)
        .union(latest)
    )
    users = positions.join(changed.withColumn("changed", lit(True)), "user_id", "left")

    pairs = materialize(find_candidate_pairs(co_members, users))
    eligible = pairs.join(
        lookup_by_key(contacts, pairs, *PAIR_COLUMNS), PAIR_COLUMNS, "left_anti"
    )
    left_user_ids = new_contacts.select("user_left").union(co_members.select("user_id"))
    stored_pairs = update.store.matching(FRIEND_MART, left_user_ids).select(
        *PAIR_COLUMNS
    )
    stale = _find_stale_pairs(stored_pairs, changed, new_contacts)
    update.upsert(
        FRIEND_MART, friend_mart(eligible, cities, as_of), PAIR_COLUMNS, removed=stale
    )


def compute_friend_mart_changes(
    log: DataFrame,
    delivery: DataFrame,
    cities: Gazetteer,
    closeness: ProximityThreshold = WITHIN_1_KM,
) -> DataFrame:
    """Return the recommended pairs that a delivery adds, removes or moves to another zone.

    A removal's ``reason`` is 'messaged' if the two are now in contact, and 'moved' otherwise. The
    search covers only pairs involving a user who moved or subscribed, and pairs who exchanged a
    message. The before and after states share one query plan, distinguished by ``is_after``.
    """
    new_members = get_channel_members(delivery)
    new_contacts = materialize(contact_edges(delivery))
    memberships = (
        get_channel_members(log)
        .withColumn("is_after", expr("explode(array(false, true))"))
        .union(new_members.withColumn("is_after", lit(True)))
        .distinct()
    )
    positions = materialize(_get_positions_before_and_after(log, delivery))
    moved = positions.groupBy(*_POSITION_COLUMNS).count().filter("count = 1")
    changed = moved.select("user_id").union(new_members.select("user_id")).distinct()
    users = positions.join(changed.withColumn("changed", lit(True)), "user_id", "left")
    members = materialize(lookup(memberships, users, ["user_id", "is_after"]))

    columns = [*PAIR_COLUMNS, "is_after", "lat_left AS lat", "lon_left AS lon"]
    matches = _match_changed_users(members, closeness, "is_after").selectExpr(*columns)
    matches = matches.union(
        _find_previous_matches(new_contacts, members, closeness).selectExpr(*columns)
    )
    nearby_pairs = (
        cities.geocode(matches)
        .groupBy(*PAIR_COLUMNS)
        .agg(
            expr("max(city) FILTER (WHERE NOT is_after) AS old_zone_id"),
            expr("max(city) FILTER (WHERE is_after) AS new_zone_id"),
        )
    )
    eligible = nearby_pairs.join(contact_edges(log), PAIR_COLUMNS, "left_anti")
    added = isnull("old_zone_id")
    removed = isnull("new_zone_id")
    return (
        with_edge_flag(eligible, new_contacts, "messaged")
        .withColumn("new_zone_id", expr("IF(messaged, NULL, new_zone_id)"))
        .filter("old_zone_id IS DISTINCT FROM new_zone_id")
        .select(
            *PAIR_COLUMNS,
            when(added, "added")
            .when(removed, "removed")
            .otherwise("rezoned")
            .alias("change"),
            "old_zone_id",
            "new_zone_id",
            when(removed, expr("IF(messaged, 'messaged', 'moved')")).alias("reason"),
        )
    )


def _match_changed_users(
    members: DataFrame, closeness: ProximityThreshold, *extra_keys: str
) -> DataFrame:
    """Return one row per shared channel for nearby pairs with at least one ``changed`` user."""
    # Deduplicate: two changed users match twice, while a changed and an unchanged user match once.
    condition = expr("user_id_left < user_id_right OR changed_right IS NULL")
    changed = members.filter("changed")
    keys = ["channel_id", *extra_keys]
    return join_within(
        changed, members, closeness.radius_km, condition, keys, closeness.metric
    ).select(
        *canonical_pair("user_id_left", "user_id_right"),
        expr("IF(user_id_left < user_id_right, lat_left, lat_right) AS lat_left"),
        expr("IF(user_id_left < user_id_right, lon_left, lon_right) AS lon_left"),
        "distance_km",
        *extra_keys,
    )


def _find_previous_matches(
    pairs: DataFrame, members: DataFrame, closeness: ProximityThreshold
) -> DataFrame:
    """Return one row per shared channel for the ``pairs`` that were nearby before the delivery."""
    join_keys = ["channel_id", "is_after"]
    members_before = members.filter("NOT is_after").withColumnRenamed("user_id", "user")
    left, right = (
        add_column_suffix(members_before, side, join_keys) for side in ("left", "right")
    )
    joined = pairs.join(left, "user_left").join(right, ["user_right", *join_keys])
    return joined.filter(is_within_radius(closeness.radius_km, closeness.metric))


def _get_positions_before_and_after(log: DataFrame, delivery: DataFrame) -> DataFrame:
    """Return ``user_id, is_after, lat, lon``, deduplicating both inputs in a single pass."""
    existing = located_messages(log).withColumn("known", lit(True))
    return (
        existing.union(located_messages(delivery).withColumn("known", lit(False)))
        .groupBy(*message_dedup_key())
        .agg(
            F.min(when(col("known"), dedup_order())).alias("old"),
            F.min(dedup_order()).alias("new"),
        )
        .selectExpr(
            "user_id", "msg_id", "stack(2, false, old, true, new) AS (is_after, kept)"
        )
        .filter(isnotnull("kept"))
        .select("user_id", "msg_id", "is_after", "kept.*")
        .groupBy("user_id", "is_after")
        .agg(F.max(recency_order()).alias("latest"))
        .select("user_id", "is_after", "latest.lat", "latest.lon")
    )


def _find_stale_pairs(
    pairs: DataFrame, changed: DataFrame, new_contacts: DataFrame
) -> DataFrame:
    """Return the ``pairs`` that include a ``changed`` user or appear in ``new_contacts``."""
    for user_col in PAIR_COLUMNS:
        flags = changed.selectExpr(
            f"user_id AS {user_col}", f"true AS {user_col}_changed"
        )
        pairs = pairs.join(flags, user_col, "left")
    flagged = with_edge_flag(pairs, new_contacts, "messaged")
    return flagged.filter("user_left_changed OR user_right_changed OR messaged").select(
        *PAIR_COLUMNS
    )


def _update_memberships(
    update: StoreUpdate, members: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Store memberships. Returns the existing ones sorted by user and by channel, then new ones."""
    by_user, new_members = update.remember(
        "channels_by_user", members, "user_id", "channel_id"
    )
    by_channel, _ = update.remember(
        "users_by_channel", new_members, "channel_id", "user_id", is_stored=True
    )
    return by_user, by_channel, new_members


def _update_latest_messages(
    update: StoreUpdate, delivery: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert each sender's latest clean message. Returns their positions and the users who moved.

    The latest message is either the stored one or the newest incoming one, unless a duplicate may
    supersede either. Only then is the rest of the user's history scanned.
    """
    messages = get_weighted_messages(delivery).drop("weight")
    history, incoming = update.remember(
        "friend_mart_messages", messages, "user_id", "msg_id", "datetime"
    )
    stored = update.store.read(LATEST_MESSAGES)
    latest = materialize(_get_latest_per_user(incoming))
    if not update.is_first:
        stored = materialize(update.store.matching(LATEST_MESSAGES, latest))
        redelivered = stored.join(incoming, MESSAGE_KEY, "left_semi")
        prior_duplicates = lookup_by_key(
            history, _filter_newer_than_stored(latest, stored), "user_id", "msg_id"
        )
        conflicts = redelivered.unionByName(prior_duplicates)
        user_history = lookup_by_key(
            history.unionByName(incoming), conflicts, "user_id"
        )
        candidates = first_copies(latest.unionByName(stored).unionByName(user_history))
        latest = materialize(_get_latest_per_user(candidates))
    update.upsert(LATEST_MESSAGES, latest, ["user_id"])
    return latest.select(*_POSITION_COLUMNS), latest.join(
        stored, _POSITION_COLUMNS, "left_anti"
    ).select("user_id")


def _get_latest_per_user(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each user's latest message. ``extra_cols`` are kept and used as tiebreakers."""
    sort_key = recency_order("date", *extra_cols)
    latest = messages.groupBy("user_id").agg(F.max(sort_key).alias("latest"))
    return latest.select("user_id", "latest.*").select(*MESSAGE_COLUMNS, *extra_cols)


def _filter_newer_than_stored(latest: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``latest`` messages that are newer than their user's ``stored`` message."""
    combined = latest.withColumn("known", lit(False)).unionByName(
        stored.withColumn("known", lit(True))
    )
    return _get_latest_per_user(combined, "known").filter("NOT known")
