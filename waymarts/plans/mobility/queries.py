"""Position, movement and proximity queries over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waymarts.operators.density import cluster_by_density
from waymarts.operators.events import (
    contact_edges,
    get_track_messages,
    get_weighted_messages,
)
from waymarts.operators.neighbours import find_nearest_neighbours
from waymarts.operators.pairs import PAIR_COLUMNS, with_edge_flag
from waymarts.operators.proximity import find_user_pairs_within
from waymarts.plans.marts.users import get_latest_positions
from waymarts.plans.mobility import positions, tracks
from waymarts.plans.mobility.encounters import find_encounters
from waymarts.plans.tables import Tables
from waymarts.sources.scratch import materialize


def resolve_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's declared position and city, falling back to their latest message's."""
    tables = Tables(spark, folder)
    log, cities = tables.open(timezones=True)
    return positions.resolve_positions(
        tables.positions(), get_weighted_messages(log), cities
    )


def fill_missing_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing message and subscription positions from the user's last known position."""
    return positions.fill_missing_positions(*Tables(spark, folder).open())


def city_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's city stays with validity intervals, for point-in-time lookups."""
    log, cities = Tables(spark, folder).open()
    return tracks.city_stays(get_track_messages(log), cities)


def main_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return the city where each user has the most active days, to cross-check their home city."""
    log, cities = Tables(spark, folder).open()
    return tracks.get_main_cities(get_track_messages(log), cities)


def city_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Build the weekly origin-destination matrix of moves and travellers."""
    log, cities = Tables(spark, folder).open()
    return tracks.city_flows(get_track_messages(log), cities)


def frequent_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Find three-city routes shared by many users."""
    return tracks.find_frequent_routes(city_stays(spark, folder))


def user_travel_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's total distance, longest hop and distinct city count."""
    log, cities = Tables(spark, folder).open()
    return tracks.compute_travel_distances(get_track_messages(log), cities)


def impossible_travel(spark: SparkSession, folder: str) -> DataFrame:
    """Find consecutive messages implying impossible speeds (bad GPS fixes or shared accounts)."""
    log, cities = Tables(spark, folder).open()
    return tracks.find_impossible_hops(get_track_messages(log), cities)


def approx_distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate per-zone quantiles of the distance between a user's consecutive messages."""
    log, cities = Tables(spark, folder).open()
    return tracks.compute_hop_quantiles(get_track_messages(log), cities)


def nearby_users(spark: SparkSession, folder: str) -> DataFrame:
    """Find all user pairs whose latest positions are within 1 km of each other."""
    pairs = find_user_pairs_within(
        materialize(_load_latest_positions(spark, folder)), radius_km=1.0
    )
    return pairs.select(*PAIR_COLUMNS, "distance_km")


def nearest_users(spark: SparkSession, folder: str) -> DataFrame:
    """Find each user's five nearest neighbours, so users in sparse areas also get suggestions."""
    return find_nearest_neighbours(_load_latest_positions(spark, folder), count=5)


def position_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster users' latest positions by density, without using the city list."""
    clusters = cluster_by_density(
        _load_latest_positions(spark, folder), radius_km=0.5, min_neighbours=4
    )
    return clusters.withColumnRenamed("cluster_id", "hotspot_id")


def user_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Find user pairs with messages within 100 m and 10 minutes, and flag existing contacts."""
    log = Tables(spark, folder).log()
    return with_edge_flag(
        find_encounters(get_track_messages(log)), contact_edges(log), "in_contact"
    )


def _load_latest_positions(spark: SparkSession, folder: str) -> DataFrame:
    return get_latest_positions(get_weighted_messages(Tables(spark, folder).log()))
