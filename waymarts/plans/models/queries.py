"""Prediction and segmentation queries over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waymarts.operators.events import get_channel_members, get_track_messages
from waymarts.plans.mobility.tracks import compute_travel_distances
from waymarts.plans.models import (
    channels,
    contacts,
    forecast,
    inactivity,
    travel,
    vectors,
)
from waymarts.plans.parameters import BEHAVIOUR_CUTOFF, CONTACT_CUTOFF, FORECAST_CUTOFF
from waymarts.plans.tables import Tables
from waymarts.sources.events import before


def predict_new_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that nearby users not yet in contact will message each other."""
    return contacts.predict_contact_scores(Tables(spark, folder).log(), CONTACT_CUTOFF)


def recommend_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten channels to each subscriber based on past subscriptions."""
    history = before(Tables(spark, folder).log(), BEHAVIOUR_CUTOFF)
    return channels.recommend_channels(get_channel_members(history))


def predict_next_city(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the three cities each user is most likely to visit next."""
    log, cities = Tables(spark, folder).open()
    return travel.predict_next_cities(
        get_track_messages(before(log, BEHAVIOUR_CUTOFF)), cities
    )


def predict_inactive_users(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each user's risk of sending no geotagged message in the next two weeks."""
    return inactivity.predict_inactivity_risk(
        *Tables(spark, folder).open(), BEHAVIOUR_CUTOFF
    )


def forecast_zone_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast daily active senders per zone for the next week."""
    return forecast.forecast_senders(*Tables(spark, folder).open(), FORECAST_CUTOFF)


def segment_users_by_travel(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster users into five mobility segments, from stationary users to frequent travellers."""
    log, cities = Tables(spark, folder).open()
    return travel.cluster_users_by_travel(
        compute_travel_distances(get_track_messages(log), cities)
    )


def learn_user_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute unit-length user embeddings for finding friend candidates beyond the fixed rules."""
    return vectors.compute_user_embeddings(
        vectors.build_user_traits(*Tables(spark, folder).open())
    )
