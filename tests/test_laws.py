"""Reconcile queries that compute the same metric in different ways, including on edge-case rows."""

from __future__ import annotations

import re

import duckdb
import pytest

from tests.awkward import copy_with_edge_case_rows
from waymarts.catalog import discover_queries

INVARIANTS = {
    "a move ends every stay but the last": (
        "SELECT sum(moves) FROM city_flows",
        "SELECT count(*) - count(DISTINCT user_id) FROM city_stays",
    ),
    "stays hold the whole track": (
        "SELECT user_id, sum(messages), count(DISTINCT city) FROM city_stays GROUP BY 1",
        "SELECT user_id, messages, city_count FROM user_travel_distance",
    ),
    "everybody is new once": (
        "SELECT sum(new_users) FROM zone_weekly_users",
        "SELECT count(*) FROM user_mart",
    ),
    "cohorts are made of home cities": (
        "SELECT home_city, sum(cohort_size) FROM cohort_retention WHERE weeks_since = 0 GROUP BY 1",
        "SELECT home_city, count(*) FROM user_mart GROUP BY 1",
    ),
    "history rows give the travel array": (
        """SELECT user_id,
            flatten(list(repeat([city], messages) ORDER BY datetime, msg_id, lat, lon))
        FROM travel_history GROUP BY 1""",
        "SELECT user_id, travel_array FROM user_mart",
    ),
    "the last population is the latest zones": (
        "SELECT zone_id, users FROM zone_daily_population QUALIFY date = max(date) OVER ()",
        "SELECT zone_id, count(*) FROM latest_zone GROUP BY 1",
    ),
    "weekly totals are the zone mart": (
        """SELECT * EXCLUDE (grain) FROM zone_period_totals
        WHERE grain = 'week' AND zone_id IS NOT NULL""",
        "SELECT * REPLACE (week::DATE AS week) FROM zone_mart",
    ),
    "the funnel ends in the friend mart": (
        "SELECT zone_id, recommended_pairs FROM friend_funnel WHERE recommended_pairs > 0",
        "SELECT zone_id, count(*) FROM friend_mart GROUP BY 1",
    ),
    "every message has one author and zone": (
        "SELECT sum(messages) FROM message_reactions",
        "SELECT sum(week_message) FROM zone_mart",
    ),
}


@pytest.fixture(scope="module")
def results(spark, background, data_dir, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("tables")
    copy_with_edge_case_rows(data_dir / "sf0.001", tables_dir)
    query_names = sorted(set(re.findall(r"FROM (\w+)", str(INVARIANTS))))
    tables = background.map(
        lambda name: discover_queries()[name](spark, str(tables_dir)).toArrow(),
        query_names,
    )
    with duckdb.connect() as connection:
        for name, table in zip(query_names, tables):
            connection.register(name, table)
        yield connection


@pytest.mark.parametrize("law", INVARIANTS)
def test_invariant_holds(results, law):
    left_rows, right_rows = (
        sorted(results.sql(query).fetchall()) for query in INVARIANTS[law]
    )
    assert left_rows and left_rows == right_rows
