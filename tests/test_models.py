"""Test that models beat baselines on held-out days, avoid data leakage and handle minimal input."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from functools import partial

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.awkward import copy_with_edge_case_rows
from tests.builders import PERTH, make_log_df, message, write_inputs, subscription
from tests.comparison import assert_same_rows, to_sorted_rows, run_sql
from waymarts.catalog import build_reference_sql
from waymarts.concurrency import run_concurrently
from waymarts.plans.models import queries, vectors
from waymarts.plans.models.forecast import forecast_senders
from waymarts.plans.parameters import BEHAVIOUR_CUTOFF, CONTACT_CUTOFF, FORECAST_CUTOFF
from waymarts.plans.tables import Tables
from waymarts.sources.events import before

CUTOFFS = {
    queries.predict_new_contacts: CONTACT_CUTOFF,
    queries.recommend_channels: BEHAVIOUR_CUTOFF,
    queries.predict_next_city: BEHAVIOUR_CUTOFF,
    queries.predict_inactive_users: BEHAVIOUR_CUTOFF,
    queries.forecast_zone_senders: FORECAST_CUTOFF,
}


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def results(spark, folder, background):
    def run_query(query):
        return query(spark, folder).toArrow()

    models = [*CUTOFFS, queries.segment_users_by_travel]
    return {query: background.submit(run_query, query) for query in models}


def facts(folder, columns, name, first=date.min, until=date.max):
    """Select ``columns`` from the named reference query, run on log dates in ``[first, until)``."""
    date_filter = f"date >= '{first}' AND date < '{until}'"
    return to_sorted_rows(
        run_sql(
            folder, f"SELECT {columns} FROM ({build_reference_sql(name)})", date_filter
        )
    )


def area_under_curve(scores, labels):
    """Return ROC AUC: the probability that a positive outscores a negative, ties counting half."""
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels)
    num_positives = labels.sum()
    return (ranks[labels].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


def group_by_user(rows):
    """Collect the last column per user in rank order. Ranks must start at 1 and have no gaps."""
    values_by_user = defaultdict(list)
    for user, rank, *_, value in sorted(rows):
        assert rank == len(values_by_user[user]) + 1
        values_by_user[user].append(value)
    return values_by_user


def test_contact_scores_rank_future_contacts_higher(results, folder):
    predictions = to_sorted_rows(results[queries.predict_new_contacts].result())
    pairs = [row[:2] for row in predictions]
    scores = [row[2] for row in predictions]
    nearby_pairs, past_contacts = (
        set(facts(folder, "user_left, user_right", name, until=CONTACT_CUTOFF))
        for name in ("nearby_users", "contact_edges")
    )
    assert sorted(pairs) == sorted(nearby_pairs - past_contacts)
    assert all(0 <= score <= 1 for score in scores)
    future_contacts = set(facts(folder, "*", "contact_edges", first=CONTACT_CUTOFF))
    assert area_under_curve(scores, [pair in future_contacts for pair in pairs]) >= 0.6


def test_channel_recommendations_beat_popularity_baseline(results, folder):
    get_edges = partial(facts, folder, "user_id, channel_id", "subscription_edges")
    train = {edge for edge in get_edges(until=BEHAVIOUR_CUTOFF) if edge[1] is not None}
    holdout = set(get_edges(first=BEHAVIOUR_CUTOFF))
    channel_sizes = Counter(channel for _, channel in train)
    popular = sorted(
        channel_sizes, key=lambda channel: (-channel_sizes[channel], channel)
    )[:200]

    recommendations = group_by_user(
        to_sorted_rows(results[queries.recommend_channels].result())
    )
    assert recommendations.keys() == {user for user, _ in train}
    hits = baseline_hits = 0
    for user, channels in recommendations.items():
        assert len(set(channels)) == len(channels) == 10
        assert all(
            channel in channel_sizes and (user, channel) not in train
            for channel in channels
        )
        candidates = [channel for channel in popular if (user, channel) not in train]
        hits += sum((user, channel) in holdout for channel in channels)
        baseline_hits += sum((user, channel) in holdout for channel in candidates[:10])
    assert hits >= 3 * baseline_hits > 0


def test_next_city_predictions_beat_popularity_baseline(results, folder):
    get_stays = partial(facts, folder, "user_id, stay_no, city", "city_stays")
    train = group_by_user(get_stays(until=BEHAVIOUR_CUTOFF))
    holdout = group_by_user(get_stays(first=BEHAVIOUR_CUTOFF))
    visit_counts = Counter(city for history in train.values() for city in history)
    popular = sorted(visit_counts, key=lambda city: (-visit_counts[city], city))

    predictions = to_sorted_rows(results[queries.predict_next_city].result())
    assert {(row[0], row[2]) for row in predictions} == {
        (user, train[user][-1]) for user in train
    }
    hits = baseline_hits = 0
    for user, predicted_cities in group_by_user(predictions).items():
        origin = train[user][-1]
        assert len(set(predicted_cities) - {origin}) == len(predicted_cities) == 3
        actual_city = next((city for city in holdout[user] if city != origin), None)
        hits += actual_city in predicted_cities
        baseline_hits += actual_city in [city for city in popular if city != origin][:3]
    assert hits >= 1.5 * baseline_hits > 0


def test_inactivity_risk_is_discriminative_and_calibrated(results, folder):
    predictions = results[queries.predict_inactive_users].result()
    current_cities = facts(
        folder, "user_id, act_city", "current_city", until=BEHAVIOUR_CUTOFF
    )
    assert_same_rows(predictions.select(["user_id", "act_city"]), current_cities)
    active = set(
        facts(folder, "DISTINCT user_id", "clean_messages", first=BEHAVIOUR_CUTOFF)
    )
    is_inactive = np.array(
        [(user,) not in active for user in predictions["user_id"].to_pylist()]
    )
    risks = predictions["risk"].to_numpy()
    assert area_under_curve(risks, is_inactive) >= 0.8
    assert np.mean((risks - is_inactive) ** 2) < 0.8 * is_inactive.var()


def test_forecast_beats_previous_week_baseline(results, folder):
    get_senders = partial(
        facts, folder, "DISTINCT city, date, user_id", "geocode_messages"
    )
    train = Counter(row[:2] for row in get_senders(until=FORECAST_CUTOFF))
    observed = Counter(row[:2] for row in get_senders())
    days = [FORECAST_CUTOFF + timedelta(days=offset) for offset in range(7)]
    expected = {
        (zone, day, train[zone, day - timedelta(7)])
        for zone, _ in train
        for day in days
    }

    predictions = to_sorted_rows(results[queries.forecast_zone_senders].result())
    assert sorted(row[:3] for row in predictions) == sorted(expected)
    baseline_error, forecast_error = (
        sum(abs(row[i] - observed[row[:2]]) for row in predictions) for i in (2, 3)
    )
    assert forecast_error < baseline_error


def run_forecast(spark, cities, daily_senders: list[int]) -> list[float]:
    rows = [
        message(user, days_ago, None, day=FORECAST_CUTOFF - timedelta(days_ago))
        for days_ago, num_senders in enumerate(reversed(daily_senders), 1)
        for user in range(num_senders)
    ]
    forecast_df = forecast_senders(make_log_df(spark, rows), cities, FORECAST_CUTOFF)
    return [row[3] for row in to_sorted_rows(forecast_df)]


def test_older_history_has_small_effect_on_forecast(spark, cities):
    recent_senders = [20 + day * day % 11 for day in range(56)]
    recent_only_forecast = run_forecast(spark, cities, recent_senders)
    full_history_forecast = run_forecast(spark, cities, [60] * 84 + recent_senders)
    assert full_history_forecast != pytest.approx(recent_only_forecast, rel=0.001)
    assert full_history_forecast == pytest.approx(recent_only_forecast, rel=0.1)


def test_forecast_follows_level_shift_but_ignores_one_day_spike(spark, cities):
    daily_senders = [60] * 112 + [20] * 26 + [200, 20]
    assert run_forecast(spark, cities, daily_senders) == pytest.approx(
        [20] * 7, rel=0.05
    )


def test_segments_explain_most_of_the_variance(results, folder):
    travel = (
        run_sql(folder, build_reference_sql("user_travel_distance"))
        .to_pandas()
        .set_index("user_id")
    )
    log_features = np.log1p(travel)
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    actual = results[queries.segment_users_by_travel].result().to_pandas()
    segments = actual.set_index("user_id")["segment"]
    assert sorted(segments.index) == sorted(travel.index) and set(segments) == set(
        range(5)
    )
    assert (
        actual.groupby("segment")["user_id"].transform("size") == actual["segment_size"]
    ).all()
    residuals = scaled - scaled.groupby(segments).transform("mean")
    assert (residuals**2).sum().sum() <= 0.3 * (scaled**2).sum().sum()
    median_km = travel["total_km"].groupby(segments).median()
    assert median_km.idxmin() == 0 and median_km.idxmax() == 4


def test_embeddings_retrieve_future_contacts(spark, folder):
    log_df, cities = Tables(spark, folder).open()
    embeddings = to_sorted_rows(
        vectors.compute_user_embeddings(
            vectors.build_user_traits(before(log_df, CONTACT_CUTOFF), cities)
        )
    )
    index_by_user = {user: index for index, (user, _) in enumerate(embeddings)}
    matrix = np.array([vector for _, vector in embeddings])
    assert len(index_by_user) == len(embeddings)
    assert np.linalg.norm(matrix, axis=1) == pytest.approx(1, abs=1e-5)

    get_contacts = partial(facts, folder, "*", "contact_edges")
    new_contacts = set(get_contacts()) - set(get_contacts(until=CONTACT_CUTOFF))
    ranks = []
    for user, contact in (
        pair for pair in new_contacts if set(pair) <= index_by_user.keys()
    ):
        similarity = matrix @ matrix[index_by_user[user]]
        ranks.append((similarity > similarity[index_by_user[contact]]).sum())
    # With over 4,000 users, a random top 20 would have a hit rate of about 1 in 200.
    assert np.mean(np.array(ranks) <= 20) >= 0.3


@pytest.mark.parametrize("query", CUTOFFS, ids=lambda query: query.__name__)
def test_holdout_rows_do_not_leak_into_predictions(spark, data_dir, tmp_path, query):
    folders = tmp_path / "whole", tmp_path / "past"
    for folder in folders:
        folder.mkdir()
        copy_with_edge_case_rows(data_dir / "sf0.001", folder)
    log_path = folders[1] / "geo_events.parquet"
    pq.write_table(
        pq.read_table(log_path).filter(pc.field("date") < CUTOFFS[query]), log_path
    )
    runs = [
        partial(lambda folder: query(spark, str(folder)).toArrow(), f) for f in folders
    ]
    full_result, train_only_result = run_concurrently(spark, *runs)
    assert full_result.num_rows > 0
    assert_same_rows(full_result, train_only_result)


@pytest.mark.parametrize("is_empty", [False, True], ids=["two users", "nobody"])
def test_models_handle_minimal_and_empty_input(spark, tmp_path, is_empty):
    rows = [message(user, 1, "2022-04-24", PERTH) for user in (1, 2)]
    rows += [subscription(user, user, "2022-04-24") for user in (1, 2)]
    write_inputs(tmp_path, [] if is_empty else rows)
    row_counts = {
        queries.predict_new_contacts: 1,
        queries.recommend_channels: 2,
        queries.predict_next_city: 6,
        queries.predict_inactive_users: 2,
        queries.forecast_zone_senders: 7,
        queries.segment_users_by_travel: 2,
        queries.learn_user_vectors: 2,
    }
    outputs = run_concurrently(
        spark, *[partial(query, spark, str(tmp_path)) for query in row_counts]
    )
    for result_df, count in zip(outputs, row_counts.values()):
        actual = result_df.toArrow().to_pandas()
        assert len(actual) == (0 if is_empty else count) and not actual.isna().any(
            axis=None
        )
