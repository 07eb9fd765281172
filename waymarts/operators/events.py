"""Flatten the nested event log.

Each function reads only the payload fields that it needs, and fails if one is missing. Message
bodies, which make up most of the log's size, are never read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from waymarts.functions.geo import is_valid_position
from waymarts.functions.ordering import dedup_order
from waymarts.operators.pairs import canonical_pair
from waymarts.sources.schema import require_columns

# The known values of event_type. Matching is sensitive to case and whitespace.
EVENT_TYPES = ("message", "reaction", "subscription", "registration")

MESSAGE_COLUMNS = ("user_id", "msg_id", "datetime", "date", "lat", "lon")
MESSAGE_KEY = ["msg_id", "user_id"]

# Maps each flattened message column to its source field in the log.
_MESSAGE_FIELDS = {
    "user_id": "event.message_from",
    "peer_id": "event.message_to",
    "msg_id": "event.message_id",
    "datetime": "event.datetime",
    "date": "date",
    "lat": "lat",
    "lon": "lon",
}
_SUBSCRIPTION_FIELDS = {
    "channel_id": "event.subscription_channel",
    "user_id": "event.subscription_user",
}
LOG_FIELDS = ("event_type", *_MESSAGE_FIELDS.values(), *_SUBSCRIPTION_FIELDS.values())


def is_known_type() -> Column:
    """Return true for the four known event types, and false otherwise, including for null."""
    return coalesce(col("event_type").isin(*EVENT_TYPES), lit(False))


def flatten_log(log: DataFrame) -> DataFrame:
    """Flatten the payload's ids and timestamp into columns, omitting the body and keeping all rows."""
    return log.select(
        "date",
        "event_type",
        "event.message_from",
        "event.message_to",
        "event.message_id",
        "event.datetime",
        "event.subscription_channel",
        "event.subscription_user",
        "lat",
        "lon",
    )


def flatten(log: DataFrame) -> DataFrame:
    """Flatten events of known types, keeping duplicates and setting invalid positions to null."""
    require_columns(log, LOG_FIELDS, "the event log")
    is_message = col("event_type") == "message"
    is_subscription = col("event_type") == "subscription"
    has_valid_position = is_valid_position()
    return log.filter(col("event_type").isin(*EVENT_TYPES)).select(
        "event_type",
        when(is_message, col("event.message_from"))
        .when(is_subscription, col("event.subscription_user"))
        .alias("user_id"),
        when(is_message, col("event.message_to")).alias("peer_id"),
        when(is_message, col("event.message_id")).alias("msg_id"),
        when(is_subscription, col("event.subscription_channel")).alias("channel_id"),
        "event.datetime",
        "date",
        when(has_valid_position, col("lat")).alias("lat"),
        when(has_valid_position, col("lon")).alias("lon"),
    )


def located_messages(log: DataFrame) -> DataFrame:
    """Return all messages with a sender and a valid position, including duplicates."""
    return _select_messages(log, MESSAGE_COLUMNS).filter(
        isnotnull("user_id") & is_valid_position()
    )


def clean_messages(log: DataFrame) -> DataFrame:
    """Return the deduplicated messages that the marts count.

    Each has a sender and a valid position. The earliest record per sender and message id is kept.
    Messages without an id are all kept, and are not shuffled.
    """
    messages = located_messages(log)
    deduplicated = first_copies(messages.filter(isnotnull("msg_id"))).drop("weight")
    return deduplicated.union(messages.filter(isnull("msg_id")))


def get_weighted_messages(log: DataFrame) -> DataFrame:
    """Return the clean messages, with identical rows collapsed and counted in ``weight``.

    Use this form for aggregations. It scans the log once and keeps large numbers of duplicates out
    of downstream steps.
    """
    return first_copies(located_messages(log))


def get_track_messages(log: DataFrame) -> DataFrame:
    """Return the weighted messages that have a timestamp. In time order they form a user's track."""
    # Deduplication always prefers a non-null timestamp, so nulls can be filtered out first.
    return first_copies(located_messages(log).filter(isnotnull("datetime")))


def first_copies(messages: DataFrame) -> DataFrame:
    """Deduplicate messages into weighted rows. The input may already have a ``weight`` column.

    An aggregate selects the record to keep, so duplicates are combined before the shuffle.
    """
    received_count = F.sum("weight") if "weight" in messages.columns else count("*")
    return (
        messages.groupBy(*message_dedup_key())
        .agg(F.min(dedup_order()).alias("kept"), received_count.alias("received"))
        .selectExpr(
            *[
                "user_id",
                "msg_id",
                "kept.datetime",
                "kept.date",
                "kept.lat",
                "kept.lon",
            ],
            "IF(msg_id IS NULL, received, 1) AS weight",
        )
    )


def message_dedup_key() -> list[Column]:
    """Return the deduplication key: message id and sender, or all message columns if the id is null."""
    fallback_key = expr("IF(msg_id IS NULL, struct(datetime, date, lat, lon), NULL)")
    return [col("msg_id"), col("user_id"), fallback_key]


def get_countable_events(
    log: DataFrame,
    event_types: Sequence[str] = EVENT_TYPES,
    messages: DataFrame | None = None,
) -> DataFrame:
    """Return the clean messages plus all other events with a valid position, including duplicates.

    The columns are ``event_type`` and those of ``messages``, which defaults to the log's weighted
    messages.
    """
    if not event_types or set(event_types) - set(EVENT_TYPES):
        raise ValueError(
            f"event types must be some of {EVENT_TYPES}, not {event_types}"
        )
    messages = get_weighted_messages(log) if messages is None else messages
    events = messages.selectExpr("'message' AS event_type", "*")
    other_types = [name for name in event_types if name != "message"]
    if other_types:
        events = events.union(
            _select_non_message_events(log, other_types).select(*events.columns)
        )
    return (
        events if "message" in event_types else events.filter("event_type <> 'message'")
    )


def get_direct_messages(log: DataFrame, *columns: str) -> DataFrame:
    """Return ``sender_id, recipient_id`` and ``columns`` for each message between two users.

    Duplicates and messages without a position are included.
    """
    return (
        _select_messages(log, ["user_id", "peer_id", *columns])
        .filter("user_id <> peer_id")
        .withColumnsRenamed({"user_id": "sender_id", "peer_id": "recipient_id"})
    )


def reactions(log: DataFrame) -> DataFrame:
    """Return ``msg_id, lat, lon`` for all reactions with a message id, including duplicates."""
    fields = {"msg_id": "event.message_id", "lat": "lat", "lon": "lon"}
    return _select_events_of_type(log, "reaction", fields).filter(isnotnull("msg_id"))


def contact_edges(log: DataFrame) -> DataFrame:
    """Return the distinct pairs ``user_left < user_right`` with a message in either direction."""
    return (
        get_direct_messages(log)
        .select(*canonical_pair("sender_id", "recipient_id"))
        .distinct()
    )


def subscription_edges(log: DataFrame) -> DataFrame:
    """Return the distinct ``channel_id, user_id`` subscriptions. The channel may be null."""
    edges = _select_events_of_type(log, "subscription", _SUBSCRIPTION_FIELDS)
    return edges.filter(isnotnull("user_id")).distinct()


def get_channel_members(log: DataFrame) -> DataFrame:
    """Return the subscription edges with a non-null channel, since only those can be shared."""
    return subscription_edges(log).filter(isnotnull("channel_id"))


def _select_events_of_type(
    log: DataFrame, event_type: str, fields: dict[str, str]
) -> DataFrame:
    require_columns(log, ["event_type", *fields.values()], "the event log")
    events = log.filter(col("event_type") == event_type)
    return events.selectExpr(*[f"{path} AS {name}" for name, path in fields.items()])


def _select_messages(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    return _select_events_of_type(
        log, "message", {name: _MESSAGE_FIELDS[name] for name in columns}
    )


def _select_non_message_events(log: DataFrame, event_types: Sequence[str]) -> DataFrame:
    required_fields = [
        "event_type",
        "event.subscription_user",
        "event.datetime",
        "date",
        "lat",
        "lon",
    ]
    require_columns(log, required_fields, "the event log")
    return log.filter(
        col("event_type").isin(*event_types) & is_valid_position()
    ).selectExpr(
        "event_type",
        "IF(event_type = 'subscription', event.subscription_user, NULL) AS user_id",
        "CAST(NULL AS BIGINT) AS msg_id",
        "event.datetime",
        "date",
        "lat",
        "lon",
        "1L AS weight",
    )
