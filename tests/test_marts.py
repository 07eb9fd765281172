"""Tests for the three marts on a hand-computed example, and for the refresh that writes them."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_rows
from tests.builders import (
    ADELAIDE,
    MELBOURNE,
    NEWCASTLE,
    NULL_POSITION,
    PERTH,
    SYDNEY,
    parse_utc,
    event,
    frame,
    make_log_df,
    message,
    write_inputs,
    subscription,
)
from tests.comparison import assert_same_rows, to_sorted_rows
from waymarts.errors import HistoryTooLongError, InputError, NoUsableCity, RefreshError
from waymarts.functions.clock import utc_now
from waymarts.operators.events import get_weighted_messages
from waymarts.plans.marts import jobs, users
from waymarts.plans.marts.friends import ProximityThreshold
from waymarts.plans.marts.refresh import MartRefresh
from waymarts.plans.marts.users import LONG_HISTORY_THRESHOLD, user_mart
from waymarts.sources.events import write_log

# 2022-05-01 is a Sunday. User 10 is 0.92 km east of user 1 (1.11 km by the planar metric),
# and user 9 is 1.0008 km north (0.999 km by the planar metric).
EXAMPLE = [
    message(1, 1, "2022-05-01 08:00", MELBOURNE),
    message(1, 2, "2022-05-01 09:00", MELBOURNE),
    message(1, 3, "2022-05-02 10:00", SYDNEY),
    message(2, 4, "2022-05-01 11:00", (-33.8638, 151.2093)),
    message(10, 5, "2022-05-01 12:00", (-33.8688, 151.2193)),
    message(9, 6, "2022-05-01 13:00", (-33.8598, 151.2093)),
    message(2, 7, "2022-05-01 14:00", NULL_POSITION, to=1),
    message(None, 8, "2022-05-01 15:00", to=2),
    subscription(1, 100),
    subscription(2, 100),
    subscription(9, 100),
    subscription(10, 100, place=NULL_POSITION),
    subscription(2, 200),
    subscription(9, 200),
    subscription(9, 200),
    event("reaction"),
    event("registration", place=PERTH),
]
AS_OF = parse_utc("2022-05-03")
SUMMARY = [("friend_mart", 2, 1, 4), ("user_mart", 4, 1, 6), ("zone_mart", 4, 3, 14)]


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("example"), EXAMPLE)


def test_user_mart(spark, inputs, tmp_path):
    assert_same_rows(
        jobs.publish_user_mart(spark, inputs, str(tmp_path)),
        [
            (
                1,
                "Sydney",
                "Melbourne",
                3,
                [*["Melbourne"] * 2, "Sydney"],
                parse_utc("2022-05-02 20:00"),
            ),
            (2, "Sydney", "Sydney", 1, ["Sydney"], parse_utc("2022-05-01 21:00")),
            (9, "Sydney", "Sydney", 1, ["Sydney"], parse_utc("2022-05-01 23:00")),
            (10, "Sydney", "Sydney", 1, ["Sydney"], parse_utc("2022-05-01 22:00")),
        ],
    )


@pytest.mark.parametrize(
    "long_history", [LONG_HISTORY_THRESHOLD, 0], ids=["whole", "in pieces"]
)
def test_user_mart_orders_ties_and_null_timestamps(spark, cities, long_history):
    rows = [
        message(1, 5, None, PERTH),
        message(1, None, "2022-05-01 10:00", NEWCASTLE),
        message(1, None, "2022-05-01 10:00", NEWCASTLE),
        message(1, 9, "2022-05-01 10:00", SYDNEY),
        message(1, 8, "2022-05-01 10:00", MELBOURNE),
        message(1, 8, "2022-05-03 10:00", ADELAIDE),
        message(2, 2, None, PERTH),
        message(2, 1, None, SYDNEY),
        message(3, None, None, ADELAIDE),
        message(3, 2**63 - 1, None, SYDNEY),
        message(3, -1, None, PERTH),
    ]
    history = ["Melbourne", "Sydney", "Newcastle", "Newcastle", "Perth"]
    assert to_sorted_rows(
        user_mart(get_weighted_messages(make_log_df(spark, rows)), cities, long_history)
    ) == [
        (1, "Newcastle", "Melbourne", 5, history, None),
        (2, "Perth", "Sydney", 2, ["Sydney", "Perth"], None),
        (3, "Adelaide", "Perth", 3, ["Perth", "Sydney", "Adelaide"], None),
    ]


def test_user_mart_is_independent_of_input_order_and_history_splitting(spark, cities):
    rows = generate_edge_case_rows(3, 400)
    reordered_df = make_log_df(spark, rows[::-1]).repartition(5, "lat")
    assert_same_rows(
        user_mart(get_weighted_messages(reordered_df), cities, long_history=5),
        user_mart(get_weighted_messages(make_log_df(spark, rows)), cities),
    )


def test_daily_user_mart_overwrites_only_its_partition(spark, cities, tmp_path):
    write_log(make_log_df(spark, EXAMPLE), f"{tmp_path}/log")
    for day in ("2022-05-01", "2022-05-02", "2022-05-02", "2022-05-09"):
        jobs.publish_user_mart_for_day(
            spark, f"{tmp_path}/log/date={day}", cities, f"{tmp_path}/m"
        )
    mart_df = spark.read.parquet(f"{tmp_path}/m").filter("user_id = 1")
    assert to_sorted_rows(mart_df.select("act_city", "travel_count", "date")) == [
        ("Melbourne", 2, date(2022, 5, 1)),
        ("Sydney", 1, date(2022, 5, 2)),
    ]


def test_zone_mart(spark, inputs, tmp_path):
    assert to_sorted_rows(jobs.publish_zone_mart(spark, inputs, str(tmp_path))) == [
        (parse_utc("2022-04-25"), "Melbourne", 2, 0, 0, 0),
        (parse_utc("2022-04-25"), "Perth", 0, 0, 0, 1),
        (parse_utc("2022-04-25"), "Sydney", 3, 1, 6, 0),
        (parse_utc("2022-05-02"), "Sydney", 1, 0, 0, 0),
    ]


def test_zone_mart_restricted_to_one_day_city_and_event_type(spark, inputs, tmp_path):
    restricted_inputs = replace(
        inputs, last_day=date(2022, 5, 1), allowed_cities=["Sydney"]
    )
    mart_df = jobs.publish_zone_mart(
        spark, restricted_inputs, str(tmp_path), ["message"]
    )
    assert to_sorted_rows(mart_df) == [(parse_utc("2022-04-25"), "Sydney", 5, 0, 0, 0)]
    with pytest.raises(ValueError, match="event types"):
        jobs.publish_zone_mart(spark, inputs, str(tmp_path), ["Message"])


@pytest.mark.parametrize(
    ("metric", "pairs"),
    [("great_circle", [(1, 10), (2, 9)]), ("planar", [(1, 9), (2, 9)])],
)
def test_friend_mart(spark, inputs, tmp_path, caplog, metric, pairs):
    caplog.set_level("INFO", "waymarts")
    threshold = ProximityThreshold(metric=metric)
    mart_df = jobs.publish_friend_mart(
        spark, inputs, str(tmp_path), AS_OF, closeness=threshold
    )
    assert to_sorted_rows(mart_df) == [
        (*pair, AS_OF, "Sydney", parse_utc("2022-05-03 10:00")) for pair in pairs
    ]
    assert "wrote 2 rows" in caplog.text


def test_friend_mart_uses_provided_positions(spark, inputs, tmp_path):
    rows = [(1, *PERTH), (2, *PERTH), (9, *PERTH), (10, 999.0, 999.0)]
    positions_df = frame(spark, rows, "user_id int, lat double, lon double")
    mart_df = jobs.publish_friend_mart(
        spark, inputs, str(tmp_path), positions=positions_df
    )
    pairs_df = mart_df.select("user_left", "user_right", "zone_id")
    assert to_sorted_rows(pairs_df) == [(1, 9, "Perth"), (2, 9, "Perth")]
    [(processed_at,)] = to_sorted_rows(mart_df.select("processed_dttm").distinct())
    assert (
        timedelta()
        <= utc_now().replace(tzinfo=None) - processed_at
        < timedelta(minutes=10)
    )


def test_job_without_valid_cities_preserves_existing_output(spark, inputs, tmp_path):
    (tmp_path / "earlier").touch()
    with pytest.raises(NoUsableCity):
        jobs.publish_user_mart(
            spark, replace(inputs, allowed_cities=["sydney"]), str(tmp_path)
        )
    assert (tmp_path / "earlier").exists()


@pytest.mark.parametrize(
    "output", ["", "geo_events.parquet/", "x/../geo_cities.parquet/part"]
)
def test_rejects_output_path_overlapping_input(spark, tmp_path, output):
    local_inputs = write_inputs(tmp_path, EXAMPLE)
    with pytest.raises(InputError, match="overlaps"):
        jobs.publish_zone_mart(spark, local_inputs, f"file://{tmp_path}/{output}")
    with pytest.raises(InputError, match="overlaps"):
        MartRefresh(local_inputs, f"{tmp_path}/{output}").run(spark)
    assert local_inputs.log(spark).count() == len(EXAMPLE)


def test_refresh_overwrites_marts_even_with_empty_input(spark, inputs, tmp_path):
    root = str(tmp_path / "marts")
    assert to_sorted_rows(MartRefresh(inputs, root).run(spark)) == SUMMARY
    schemas = {
        mart: spark.read.parquet(f"{root}/{mart}").dtypes for mart, *_ in SUMMARY
    }

    summary_df = MartRefresh(write_inputs(tmp_path / "empty", []), root).run(spark)
    assert to_sorted_rows(summary_df) == [(mart, 0, 0, 0) for mart in schemas]
    assert {
        mart: spark.read.parquet(f"{root}/{mart}").dtypes for mart in schemas
    } == schemas


def test_travel_history_can_be_written_to_separate_table(spark, inputs, tmp_path):
    assert (
        to_sorted_rows(
            MartRefresh(inputs, str(tmp_path), separate_history=True).run(spark)
        )
        == SUMMARY
    )
    assert "travel_array" not in spark.read.parquet(f"{tmp_path}/user_mart").columns
    history_df = spark.read.parquet(f"{tmp_path}/travel_history").filter("user_id = 1")
    visits = [row[-2:] for row in to_sorted_rows(history_df)]
    assert visits == [("Melbourne", 1), ("Melbourne", 1), ("Sydney", 1)]


def test_history_over_array_limit_fails_before_writing(
    spark, inputs, tmp_path, monkeypatch
):
    monkeypatch.setattr(users, "MAX_ARRAY_MESSAGES", 2)
    with pytest.raises(
        HistoryTooLongError, match="user 1 has 3 messages.*--separate-history"
    ):
        jobs.publish_user_mart(spark, inputs, f"{tmp_path}/mart")
    assert not (tmp_path / "mart").exists()


def test_retry_builds_only_incomplete_marts(spark, inputs, tmp_path):
    def fail_on_friend_mart(mart):
        if mart == "friend_mart":
            raise OSError("no space left")

    refresh = MartRefresh(inputs, str(tmp_path), AS_OF, run_id="monday")
    with pytest.raises(RefreshError) as exc_info:
        refresh.run(spark, fail_on_friend_mart)
    assert (
        exc_info.value.failed == "friend_mart"
        and exc_info.value.stored[0] == "user_mart"
    )

    # Simulate partial output from an interrupted write.
    (tmp_path / "friend_mart").mkdir()
    (tmp_path / "friend_mart" / "part-0.parquet").write_bytes(b"cut short")
    built = []
    retry_summary_df = refresh.run(spark, built.append)
    assert built == ["friend_mart"] and to_sorted_rows(retry_summary_df) == SUMMARY

    built.clear()
    next_summary_df = replace(refresh, run_id="tuesday").run(spark, built.append)
    assert (
        built[0] == "user_mart"
        and len(built) == 3
        and to_sorted_rows(next_summary_df) == SUMMARY
    )


@pytest.mark.parametrize(
    "rows", [[*EXAMPLE, *generate_edge_case_rows(1, 100)] * 2, []], ids=["odd", "empty"]
)
def test_prepared_refresh_cleans_messages_once_across_retries(
    spark, tmp_path, writes, rows
):
    def stop_after_user_mart(mart):
        if mart != "user_mart":
            raise InterruptedError

    refresh = MartRefresh(
        write_inputs(tmp_path / "in", rows), f"{tmp_path}/retried", AS_OF, "monday"
    )
    built = []
    with refresh.prepare(spark) as prepared:
        with pytest.raises(RefreshError):
            refresh.run(spark, stop_after_user_mart, prepared)
        retry_summary_df = refresh.run(spark, built.append, prepared)
        [cleaned_path] = [
            Path(path) for path, plan in writes if "message_id:bigint" in plan
        ]
        assert cleaned_path.exists()
    assert sorted(built) == ["friend_mart", "zone_mart"] and not cleaned_path.exists()

    assert_same_rows(
        retry_summary_df, replace(refresh, output_root=f"{tmp_path}/whole").run(spark)
    )
    for mart, *_ in SUMMARY:
        mart_dfs = [
            spark.read.parquet(f"{tmp_path}/{root}/{mart}")
            for root in ("retried", "whole")
        ]
        assert_same_rows(*mart_dfs)
