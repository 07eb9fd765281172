"""Predict which users are about to become inactive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnotnull, lit, when

from waymarts.operators.events import located_messages, get_weighted_messages
from waymarts.operators.gazetteer import Gazetteer
from waymarts.plans.marts.users import get_latest_positions
from waymarts.plans.models.classifier import fit_logistic_regression
from waymarts.sources.events import before
from waymarts.sources.scratch import materialize

# Aggregates over a user's active days, where ``age`` is the number of days before the snapshot.
_FEATURES = {
    "active_days": "ln(count(age))",
    "silence": "ln(min(age))",
    "tenure": "ln(max(age))",
    "last_week": "ln(1 + count_if(age <= 7))",
    "last_two_weeks": "ln(1 + count_if(age <= 14))",
    "last_four_weeks": "ln(1 + count_if(age <= 28))",
    # Expected active days since the user's last activity, given their historical activity rate.
    "missed_days": "ln(1 + min(age) * count(age) / (max(age) - min(age) + 7))",
}


def predict_inactivity_risk(
    log: DataFrame, cities: Gazetteer, cutoff: date, horizon_days: int = 14
) -> DataFrame:
    """``user_id, act_city, risk`` for the senders of the log before ``cutoff``.

    The risk is the probability of no located message within ``horizon_days``. It is learned from
    the users of that many days earlier, and from which of them have been silent since.
    """
    history = before(log, cutoff)
    active_days = materialize(
        located_messages(history)
        .select("user_id", datediff(lit(cutoff), "date").alias("days_back"))
        .distinct()
    )
    risk = fit_logistic_regression(
        _build_feature_snapshot(active_days, horizon_days),
        list(_FEATURES),
        penalty=0.002,
    )
    return (
        cities.geocode(get_latest_positions(get_weighted_messages(history)))
        .join(_build_feature_snapshot(active_days, 0), "user_id")
        .select("user_id", col("city").alias("act_city"), risk.alias("risk"))
    )


def _build_feature_snapshot(active_days: DataFrame, offset_days: int) -> DataFrame:
    """Build features as of ``offset_days`` before the cutoff; ``label`` marks inactivity since."""
    age = col("days_back") - offset_days
    return (
        active_days.withColumn("age", when(age > 0, age))
        .groupBy("user_id")
        .agg(
            *[F.expr(expr).alias(name) for name, expr in _FEATURES.items()],
            F.expr("count(age) = count(*) AS label"),
        )
        .filter(isnotnull("tenure"))
    )
