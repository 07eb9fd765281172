"""Queries that run an initial load from the folder's log, then apply a delivery or an edit."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from waymarts.operators.events import flatten_log
from waymarts.operators.gazetteer import Gazetteer
from waymarts.plans.incremental import erasure, friends, restatement, updates
from waymarts.plans.parameters import RETENTION_CUTOFF
from waymarts.plans.tables import Tables
from waymarts.sources.scratch import new_output_path
from waymarts.sources.store import Store, Table, StoreUpdate

CITY_EDITS = restatement.CityEdits(
    removed=["Tarnhollow"],
    moved={"Ondavale": (-27.8, 153.0)},
    added=[(41, "Ashenvoy", -33.95, 150.9)],
)


def merge_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Merge a delivery of late, duplicate and corrected messages into the geocoded messages."""
    return _load_and_update(
        Tables(spark, folder), updates.MESSAGES, updates.merge_messages
    )


def user_mart_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Update a stored user mart, recomputing only the users that the delivery affects."""
    tables = Tables(spark, folder)
    return _load_and_update(
        tables, updates.USER_MART, updates.update_user_mart, timezones=True
    )


def zone_mart_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Update a stored zone mart, overwriting only the weeks that the delivery affects."""
    return _load_and_update(
        Tables(spark, folder), updates.ZONE_MART, updates.update_zone_mart
    )


def positions_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each user's latest position in the delivery into a copy of the stored positions."""
    tables = Tables(spark, folder)
    store = Store(spark, new_output_path(spark, "positions"))
    store.apply(
        "initial", lambda update: updates.load_positions(update, tables.positions())
    )
    store.apply(
        "delivery", lambda update: updates.upsert_positions(update, tables.delivery())
    )
    return store.read(updates.POSITIONS)


def friend_mart_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the recommendations to add, remove or rezone after the delivery."""
    tables = Tables(spark, folder)
    log, cities = tables.open()
    return friends.compute_friend_mart_changes(log, tables.delivery(), cities)


def erase_dormant_users(spark: SparkSession, folder: str) -> DataFrame:
    """Erase users inactive for four weeks from copies of the log and the positions."""
    tables = Tables(spark, folder)
    store = Store(spark, new_output_path(spark, "retained"))
    log, positions = tables.log(), tables.positions()
    store.apply(
        "initial", lambda update: erasure.load_log_and_positions(update, log, positions)
    )
    store.apply(
        "erasure", lambda update: erasure.erase_dormant_users(update, RETENTION_CUTOFF)
    )
    return flatten_log(store.read(erasure.LOG))


def apply_city_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Restate the stored events and zone mart for edited cities, and return the zone changes."""
    tables = Tables(spark, folder)
    store = Store(spark, new_output_path(spark, "restated"))
    log, cities = tables.open(timezones=True)
    edited_cities = CITY_EDITS.apply(cities.cities, tables.read("city_timezones"))
    store.apply(
        "initial", lambda update: restatement.load_geocoded_events(update, log, cities)
    )
    store.apply("edits", lambda update: restatement.restate(update, edited_cities))
    return store.read(restatement.ZONE_CHANGES)


def _load_and_update(
    tables: Tables,
    table: Table,
    update_fn: Callable[[StoreUpdate, DataFrame, Gazetteer], None],
    timezones: bool = False,
) -> DataFrame:
    log, cities = tables.open(timezones)
    store = Store(tables.spark, new_output_path(tables.spark, table.name))
    store.apply("initial", lambda update: update_fn(update, log, cities))
    store.apply("delivery", lambda update: update_fn(update, tables.delivery(), cities))
    return store.read(table)
