"""Location data retention: erase dormant users from a stored log."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from waymarts.operators.skew import lookup
from waymarts.plans.incremental.updates import POSITIONS, load_positions
from waymarts.sources.events import LOG_SCHEMA, PAYLOAD_SCHEMA
from waymarts.sources.schema import require_columns
from waymarts.sources.scratch import materialize, materialize_with_metrics
from waymarts.sources.store import Table, StoreUpdate

logger = logging.getLogger(__name__)

LOG = Table("log", LOG_SCHEMA.simpleString(), partition_by="date")

_USER_ID_FIELDS = ("message_from", "subscription_user", "message_to")


def load_log_and_positions(
    update: StoreUpdate, log: DataFrame, positions: DataFrame
) -> None:
    """Initialize a store with copies of the nested log and the declared positions."""
    payload_fields = [f"event.{name}" for name in PAYLOAD_SCHEMA.names]
    require_columns(log, [*LOG_SCHEMA.names, *payload_fields], "the event log")
    update.replace(LOG, log)
    load_positions(update, positions)


def erase_dormant_users(update: StoreUpdate, cutoff: date) -> None:
    """Erase users whose last sent message or subscription is dated before ``cutoff``.

    Their log rows and positions are deleted, and the recipient is set to null in messages sent to
    them. Only the affected date partitions and buckets are overwritten, and the old files are not
    retained. User and row counts are logged.
    """
    store = update.store
    mentions = materialize(
        store.read(LOG).groupBy("date", _participants_struct()).count()
    )
    actor_ids = explode(array("parties.message_from", "parties.subscription_user"))
    activity = (
        mentions.withColumn("user_id", actor_ids).groupBy("user_id").agg(F.max("date"))
    )
    dormant, user_metrics = materialize_with_metrics(
        activity.toDF("user_id", "last")
        .dropna()
        .filter(col("last") < cutoff)
        .select("user_id"),
        users=count("*"),
    )
    affected, log_metrics = materialize_with_metrics(
        _filter_dormant_mentions(mentions, dormant),
        dates=collect_set("date"),
        deleted=expr("coalesce(sum(IF(deleted, count, 0)), 0)"),
        changed=expr("coalesce(sum(IF(deleted, 0, count)), 0)"),
    )

    # Delete flags are computed on narrow rows, so message bodies go through at most one join.
    delete_flags = materialize(affected.select("parties", "deleted").distinct())
    log = store.read(LOG, log_metrics["dates"]).select("*", _participants_struct())
    flagged = lookup(log, delete_flags, ["parties"], "left")
    redacted_event = col("event").withField("message_to", lit(None).cast("long"))
    payload = when(isnull("deleted"), col("event")).otherwise(redacted_event)
    retained = flagged.filter("deleted IS NOT TRUE").withColumn("event", payload)
    update.replace(LOG, retained, log_metrics["dates"])

    positions, position_metrics = materialize_with_metrics(
        store.matching(POSITIONS, dormant), rows=count("*")
    )
    update.upsert(POSITIONS, positions.limit(0), ["user_id"], removed=positions)
    logger.info(
        "erasing %d users: %d log rows deleted, %d changed, %d positions deleted",
        user_metrics["users"],
        log_metrics["deleted"],
        log_metrics["changed"],
        position_metrics["rows"],
    )


def _participants_struct() -> Column:
    return struct(*(f"event.{field}" for field in _USER_ID_FIELDS)).alias("parties")


def _filter_dormant_mentions(mentions: DataFrame, dormant: DataFrame) -> DataFrame:
    """Return dormant users' mentions, flagged ``deleted`` if they are the sender or subscriber."""
    for field in _USER_ID_FIELDS:
        dormant_flags = dormant.selectExpr("user_id", f"true AS {field}")
        with_id = mentions.withColumn("user_id", col("parties")[field])
        mentions = lookup(with_id, dormant_flags, ["user_id"], "left")
    flagged = mentions.withColumn(
        "deleted", expr("(message_from OR subscription_user) IS TRUE")
    )
    return flagged.filter("deleted OR message_to").select(
        "date", "parties", "count", "deleted"
    )
