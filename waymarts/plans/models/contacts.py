"""Link prediction for nearby users who have not yet messaged each other."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, lit

from waymarts.concurrency import run_concurrently
from waymarts.functions.ordering import recency_order
from waymarts.operators.events import contact_edges, get_weighted_messages
from waymarts.operators.pairs import (
    PAIR_COLUMNS,
    symmetrize_pairs,
    add_column_suffix,
    with_edge_flag,
)
from waymarts.operators.proximity import find_user_pairs_within
from waymarts.plans.models.classifier import fit_logistic_regression
from waymarts.plans.social.suggestions import (
    build_contact_sets,
    exclude_existing_contacts,
)
from waymarts.sources.events import before
from waymarts.sources.scratch import materialize

_FEATURES = {
    "distance": "distance_km",
    "mutual_contacts": "ln(1 + mutual)",
    "crowding": "ln(neighbours_left + neighbours_right)",
    "activity": "ln(daily_messages_left + daily_messages_right)",
    "silence": "ln(silent_days_left) + ln(silent_days_right)",
}


def predict_contact_scores(
    log: DataFrame, cutoff: date, horizon_days: int = 14, radius_km: float = 1.0
) -> DataFrame:
    """``user_left, user_right, score`` for the nearby strangers of the log before ``cutoff``.

    The score is the probability of a message within ``horizon_days``. It is learned from the
    strangers of that many days earlier, and from which of them have made contact since.
    """

    def train_model() -> Column:
        training_pairs = _build_candidate_features(
            log, cutoff - timedelta(days=horizon_days), radius_km
        )
        examples = with_edge_flag(
            training_pairs, contact_edges(before(log, cutoff)), "label"
        )
        return fit_logistic_regression(examples, list(_FEATURES), penalty=0.01)

    score, candidates = run_concurrently(
        log.sparkSession,
        train_model,
        lambda: _build_candidate_features(log, cutoff, radius_km),
    )
    return candidates.select(*PAIR_COLUMNS, score.alias("score"))


def _build_candidate_features(
    log: DataFrame, as_of_date: date, radius_km: float
) -> DataFrame:
    """Build point-in-time features for nearby pairs not in contact before ``as_of_date``."""
    history = before(log, as_of_date)
    users = materialize(
        get_weighted_messages(history)
        .withColumn("age", datediff(lit(as_of_date), "date"))
        .groupBy("user_id")
        .agg(
            F.max(recency_order()).alias("latest"),
            F.expr("sum(weight) / max(age) AS daily_messages"),
            F.min("age").alias("silent_days"),
        )
        .select("user_id", "latest.lat", "latest.lon", "daily_messages", "silent_days")
    )
    nearby_pairs = materialize(
        find_user_pairs_within(users.select("user_id", "lat", "lon"), radius_km).select(
            *PAIR_COLUMNS, "distance_km"
        )
    )
    neighbour_counts = (
        symmetrize_pairs(nearby_pairs)
        .groupBy("user_id")
        .agg(count("*").alias("neighbours"))
    )
    user_features = materialize(
        neighbour_counts.join(users, "user_id")
        .drop("lat", "lon")
        .withColumnRenamed("user_id", "user")
    )
    contacts = build_contact_sets(history)
    return (
        contacts.with_shared_count(
            exclude_existing_contacts(nearby_pairs, contacts), "mutual"
        )
        .join(add_column_suffix(user_features, "left"), "user_left")
        .join(add_column_suffix(user_features, "right"), "user_right")
        .selectExpr(
            *PAIR_COLUMNS, *[f"{expr} AS {name}" for name, expr in _FEATURES.items()]
        )
    )
