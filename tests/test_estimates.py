"""Check that samples and sketches stay within their error bounds relative to exact results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from tests.awkward import copy_with_edge_case_rows
from tests.builders import make_log_df, message
from tests.comparison import to_sorted_rows, run_sql
from waymarts.catalog import build_reference_sql
from waymarts.operators import sampling
from waymarts.operators.events import clean_messages
from waymarts.plans.ingest import queries as ingest
from waymarts.plans.mobility.queries import approx_distance_quantiles
from waymarts.plans.social.queries import approx_co_subscriber_reach
from waymarts.plans.tables import Tables
from waymarts.plans.zones.queries import approx_heavy_senders, approx_zone_audience


@pytest.fixture(scope="module")
def folder(data_dir, tmp_path_factory):
    """Return a directory of tables large enough that the sketches are no longer exact."""
    tables_dir = tmp_path_factory.mktemp("tables")
    copy_with_edge_case_rows(data_dir / "sf0.1", tables_dir)
    return str(tables_dir)


def query_exact_rows(folder, columns, query_name, sql_suffix=""):
    return to_sorted_rows(
        run_sql(
            folder,
            f"SELECT {columns} FROM ({build_reference_sql(query_name)}) {sql_suffix}",
        )
    )


@pytest.fixture(scope="module")
def messages(folder):
    return query_exact_rows(folder, "*", "clean_messages")


def assert_sample_size(sample_size, total, fraction):
    assert (
        abs(sample_size - fraction * total)
        <= 5 * math.sqrt(fraction * (1 - fraction) * total) + 1
    )


def test_message_sample_is_uniform_and_deterministic(spark, folder, messages):
    sample = to_sorted_rows(ingest.sample_messages(spark, folder))
    assert Counter(sample) <= Counter(messages)
    assert_sample_size(len(sample), len(messages), 0.01)
    for column_index, num_groups in [(0, 1), (3, 60)]:
        sample_counts = Counter(row[column_index] for row in sample)
        for value, total in Counter(row[column_index] for row in messages).most_common(
            num_groups
        ):
            assert_sample_size(sample_counts[value], total, 0.01)

    repartitioned_df = Tables(spark, folder).log().repartition(3, "lon")
    assert to_sorted_rows(sampling.sample_messages(repartitioned_df, 0.01)) == sample
    assert (
        to_sorted_rows(sampling.sample_messages(repartitioned_df, 0.01, seed=1))
        != sample
    )


def test_duplicate_messages_are_sampled_independently(spark):
    duplicates_df = make_log_df(spark, [message(1, None)] * 5000)
    assert_sample_size(sampling.sample_messages(duplicates_df, 0.1).count(), 5000, 0.1)


def test_user_sample_contains_complete_histories(spark, folder, messages):
    sample = to_sorted_rows(ingest.sample_user_histories(spark, folder))
    sampled_users = {row[0] for row in sample}
    assert sample == [row for row in messages if row[0] in sampled_users]
    assert_sample_size(len(sampled_users), len({row[0] for row in messages}), 0.1)

    smaller_sample = to_sorted_rows(
        clean_messages(sampling.sample_log(Tables(spark, folder).log(), 0.05))
    )
    smaller_sample_users = {row[0] for row in smaller_sample}
    assert set() < smaller_sample_users < sampled_users
    assert smaller_sample == [row for row in messages if row[0] in smaller_sample_users]


def test_approx_zone_audience(spark, folder):
    senders = defaultdict(list)
    columns = "date_trunc('week', date)::TIMESTAMP, city, user_id"
    for week, zone, user in query_exact_rows(folder, columns, "geocode_messages"):
        for key in [(week, zone), (week, None), (None, zone), (None, None)]:
            senders[key].append(user)
    actual = to_sorted_rows(approx_zone_audience(spark, folder))
    assert Counter(row[:2] for row in actual) == Counter(senders.keys())
    for week, zone, count, estimate in actual:
        assert count == len(senders[week, zone])
        assert estimate == pytest.approx(len(set(senders[week, zone])), rel=0.05, abs=2)


def test_approx_distance_quantiles(spark, folder):
    sql_suffix = "WHERE step > 1 GROUP BY city"
    distances = dict(
        query_exact_rows(
            folder, "city, list(hop_km ORDER BY hop_km)", "track_steps", sql_suffix
        )
    )
    actual = to_sorted_rows(approx_distance_quantiles(spark, folder))
    assert sorted(row[:2] for row in actual) == [
        (z, p) for z in sorted(distances) for p in (50, 90, 99)
    ]
    for zone, percentile, count, estimate in actual:
        assert count == len(distances[zone])
        min_rank = max(math.floor(count * (percentile - 0.5) / 100), 1)
        max_rank = min(math.ceil(count * (percentile + 0.5) / 100), count)
        assert (
            distances[zone][min_rank - 1] - 1e-9
            <= estimate
            <= distances[zone][max_rank - 1] + 1e-9
        )


def test_approx_heavy_senders(spark, folder):
    sql_suffix = f"JOIN ({build_reference_sql('nearest_city')}) USING (lat, lon)"
    message_counts = Counter(
        query_exact_rows(folder, "city, user_id", "located_messages", sql_suffix)
    )
    zone_totals = Counter(zone for zone, _ in message_counts.elements())
    actual = {
        row[:2]: row[2:] for row in to_sorted_rows(approx_heavy_senders(spark, folder))
    }
    assert {
        key
        for key, count in message_counts.items()
        if count >= 0.02 * zone_totals[key[0]]
    } <= actual.keys()
    for (zone, user), (total, estimate) in actual.items():
        assert total == zone_totals[zone] and message_counts[zone, user] >= 0.01 * total
        assert abs(estimate - message_counts[zone, user]) <= 0.01 * total


def test_approx_co_subscriber_reach(spark, folder):
    subscribers = defaultdict(set)
    channels = defaultdict(set)
    for channel, user in query_exact_rows(
        folder, "*", "subscription_edges", "WHERE channel_id IS NOT NULL"
    ):
        subscribers[channel].add(user)
        channels[user].add(channel)
    actual = to_sorted_rows(approx_co_subscriber_reach(spark, folder))
    assert sorted(row[:2] for row in actual) == sorted(
        (u, len(c)) for u, c in channels.items()
    )
    for user, _, estimate in actual:
        exact_reach = (
            len(set().union(*(subscribers[channel] for channel in channels[user]))) - 1
        )
        assert estimate == pytest.approx(exact_reach, rel=0.05, abs=2)
