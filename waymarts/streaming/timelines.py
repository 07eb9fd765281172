"""Detect city changes, sessions and replies in event time, handling late and duplicate events."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, explode, lag, lit, sequence, when

from waymarts.functions.clock import minutes_interval
from waymarts.functions.ordering import recency_order
from waymarts.operators.events import get_direct_messages, located_messages
from waymarts.operators.gazetteer import Gazetteer
from waymarts.operators.sequences import time_slice
from waymarts.plans.mobility.tracks import moves
from waymarts.sources.store import Store, Table
from waymarts.streaming.settling import WatermarkedStream

_OBSERVATION_COLUMNS = ("msg_id", "datetime", "lat", "lon")
_FINALIZED_OBSERVATIONS = Table(
    "sightings",
    "user_id bigint, msg_id bigint, datetime timestamp_ntz, lat double, lon double",
    bucket_by="user_id",
)


@dataclass(frozen=True)
class CityChanges(WatermarkedStream):
    """Emit a record whenever two consecutive observations of a user are in different cities."""

    cities: Gazetteer
    name = "city_changes"

    def rows(self, log: DataFrame) -> DataFrame:
        return located_messages(log)

    def results(self, rows: DataFrame) -> DataFrame:
        return moves(rows.distinct(), self.cities).selectExpr(
            "user_id",
            "previous.city AS from_city",
            "city AS to_city",
            "previous.datetime AS left_at",
            "datetime AS arrived_at",
        )

    def open_until(self) -> Column:
        return col("arrived_at")

    def pending(self, rows: DataFrame, watermark: Column) -> DataFrame:
        """Keep observations at or after the watermark, and each user's latest one before it."""
        is_recent = col("datetime") >= watermark
        latest = (
            rows.filter(~is_recent)
            .groupBy("user_id")
            .agg(F.max(recency_order()).alias("last"))
        )
        latest = latest.select(
            "user_id", *[f"last.{name}" for name in _OBSERVATION_COLUMNS]
        )
        return rows.filter(is_recent).unionByName(latest)

    def resume(
        self,
        new_df: DataFrame,
        pending_df: DataFrame,
        watermark: Column,
        store: Store,
        update_id: str,
    ) -> DataFrame:
        """Upsert finalized observations into ``store``, and load only those of active users."""
        is_recent = col("datetime") >= watermark
        finalized = pending_df.filter(~is_recent)
        active = new_df.unionByName(pending_df.filter(is_recent))
        store.apply(
            update_id,
            lambda update: update.upsert(
                _FINALIZED_OBSERVATIONS, finalized, ["user_id"]
            ),
        )
        return active.unionByName(store.matching(_FINALIZED_OBSERVATIONS, active))


@dataclass(frozen=True)
class MessageSessions(WatermarkedStream):
    """Sessionize each user's distinct messages, splitting on gaps longer than ``pause_minutes``."""

    cities: Gazetteer
    pause_minutes: int = 30
    name = "sessions"

    def rows(self, log: DataFrame) -> DataFrame:
        """Represent each message as a partial session: first message, end time and message count."""
        return located_messages(log).selectExpr(
            "*", "datetime AS until", "1L AS messages"
        )

    def results(self, rows: DataFrame) -> DataFrame:
        return self.cities.geocode(self._joined(rows)).selectExpr(
            "user_id",
            "datetime AS session_start",
            "until AS session_end",
            "messages",
            "city AS start_city",
        )

    def open_until(self) -> Column:
        return col("session_end") + minutes_interval(self.pause_minutes)

    def pending(self, rows: DataFrame, watermark: Column) -> DataFrame:
        """Keep recent messages, and one row for the pre-watermark part of each open session."""
        is_recent = col("datetime") >= watermark
        is_open = col("until") + minutes_interval(self.pause_minutes) >= watermark
        open_sessions = self._joined(rows.filter(~is_recent)).filter(is_open)
        return rows.filter(is_recent).unionByName(open_sessions)

    def _joined(self, partial_sessions: DataFrame) -> DataFrame:
        """Merge partial sessions into complete sessions.

        Time slices are shorter than the session gap, so partial sessions that start in the same
        slice always belong together. Pre-aggregating them bounds the number of rows per day in
        each user's window partition.
        """

        def merge_sessions(rows: DataFrame, group_key: Column) -> DataFrame:
            return (
                rows.withColumn("group", group_key)
                .groupBy("user_id", "group")
                .agg(
                    F.min("first").alias("first"),
                    F.max("until").alias("until"),
                    F.sum("messages").alias("messages"),
                )
            )

        deduplicated = partial_sessions.distinct().withColumn("first", recency_order())
        slices = merge_sessions(deduplicated, time_slice(self.pause_minutes / 2))
        window = Window.partitionBy("user_id").orderBy("group")
        expires_at = lag("until").over(window) + minutes_interval(self.pause_minutes)
        is_new_session = col("first.datetime") > expires_at
        sessions = merge_sessions(
            slices.withColumn("paused", is_new_session), count_if("paused").over(window)
        )
        first_message_cols = [f"first.{name}" for name in _OBSERVATION_COLUMNS]
        return sessions.select("user_id", *first_message_cols, "until", "messages")


@dataclass(frozen=True)
class MessageReplies(WatermarkedStream):
    """Match each distinct direct message to its first reply within ``wait_minutes``, if any."""

    wait_minutes: int = 60
    name = "replies"

    def rows(self, log: DataFrame) -> DataFrame:
        return get_direct_messages(log, "datetime", "date").withColumnRenamed(
            "datetime", "sent_at"
        )

    def results(self, rows: DataFrame) -> DataFrame:
        """Find replies with a window per conversation and slice, avoiding a quadratic self-join.

        Each message is matched within its own time slice. It is also exploded as a candidate reply,
        with sender and recipient swapped, into every slice that could hold a message it answers.
        """
        timeout = minutes_interval(self.wait_minutes)
        message_slice = time_slice(self.wait_minutes, "sent_at")
        reply_slices = sequence(
            time_slice(self.wait_minutes, "earliest"), message_slice
        )
        messages = rows.distinct()
        originals = messages.select(
            "*", message_slice.alias("slice"), lit(False).alias("is_reply")
        )
        replies = messages.withColumn("earliest", col("sent_at") - timeout).select(
            "recipient_id", "sender_id", "sent_at", explode(reply_slices), lit(True)
        )
        window = (
            Window.partitionBy("sender_id", "recipient_id", "slice")
            .orderBy(desc("sent_at"), "is_reply")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        next_reply = F.min(when(col("is_reply"), col("sent_at"))).over(window)
        replied_at = when(
            col("next_reply") <= col("sent_at") + timeout, col("next_reply")
        )
        return (
            originals.union(replies)
            .withColumn("next_reply", next_reply)
            .filter("NOT is_reply")
            .select(
                "sender_id", "recipient_id", "sent_at", replied_at.alias("replied_at")
            )
        )

    def open_until(self) -> Column:
        return col("sent_at") + minutes_interval(self.wait_minutes)

    def pending(self, rows: DataFrame, watermark: Column) -> DataFrame:
        """Keep messages whose reply window is still open at the watermark."""
        return rows.filter(self.open_until() >= watermark)
