"""Erasing dormant users, and restating stored tables after the cities were edited."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    MELBOURNE,
    NEWCASTLE,
    PERTH,
    SYDNEY,
    parse_utc,
    distance_km,
    event,
    frame,
    make_log_df,
    message,
    subscription,
)
from tests.comparison import assert_same_rows, to_sorted_rows
from waymarts.errors import InputError, NoUsableCity
from waymarts.plans.incremental import erasure, restatement
from waymarts.plans.incremental.restatement import CityEdits
from waymarts.plans.incremental.updates import POSITIONS, ZONE_MART
from waymarts.sources.store import Store, Table

DORMANT = 7001
LATER_DORMANT = 7002
ACTIVE = 7003
RECIPIENT = 7004


def interrupt_after_first_table(store, monkeypatch, update_id, change):
    write = Table.write

    def write_and_stop(*arguments):
        write(*arguments)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "write", write_and_stop)
        store.apply(update_id, change)


def test_no_file_keeps_a_trace_of_an_erased_user(spark, tmp_path, monkeypatch, caplog):
    caplog.set_level(logging.INFO, erasure.__name__)
    untouched = [
        message(ACTIVE, 1, "2022-04-02", to=RECIPIENT),
        event("reaction", "2022-04-02", message="A body") | {"event": None},
        subscription(LATER_DORMANT, 1, "2022-04-24"),
        event("ping", "2022-05-09", subscription_user=ACTIVE, message="A body"),
    ]
    erased = [
        message(DORMANT, 2, "2022-04-01"),
        subscription(DORMANT, 1, "2022-04-23"),
    ] * 2
    log = make_log_df(
        spark,
        [*untouched, *erased, message(LATER_DORMANT, 3, "2022-04-23", to=DORMANT)],
    )
    declared = [(user, *PERTH) for user in (DORMANT, RECIPIENT)]
    positions = frame(spark, declared, "user_id long, lat double, lon double")
    store = Store(spark, str(tmp_path))
    store.apply(
        "load", partial(erasure.load_log_and_positions, log=log, positions=positions)
    )
    other_dates = list(tmp_path.glob("log/date=2022-04-02/*.parquet"))

    def all_content() -> str:
        return str(
            [pq.read_table(file).to_pylist() for file in tmp_path.rglob("*.parquet")]
        )

    erase = partial(erasure.erase_dormant_users, cutoff=date(2022, 4, 24))
    interrupt_after_first_table(store, monkeypatch, "april", erase)
    for update_id in ("april", "again"):
        store.apply(update_id, erase)
        remaining = make_log_df(
            spark, [*untouched, message(LATER_DORMANT, 3, "2022-04-23")]
        )
        assert_same_rows(store.read(erasure.LOG), remaining)
        assert to_sorted_rows(store.read(POSITIONS).select("user_id")) == [(RECIPIENT,)]
    assert "1 users: 4 log rows deleted, 1 changed, 1 positions deleted" in caplog.text
    assert other_dates and all(file.exists() for file in other_dates)
    assert str(DORMANT) not in all_content() and str(LATER_DORMANT) in all_content()

    store.apply("may", partial(erase, cutoff=date(2022, 5, 1)))
    assert str(LATER_DORMANT) not in all_content()


def test_restated_tables_equal_a_fresh_build(spark, cities, tmp_path, monkeypatch):
    suburb = (-33.8, 151.0)
    rows = [
        message(1, 1, "2022-04-04", PERTH),
        message(1, 2, place=MELBOURNE),
        message(1, 3),
    ]
    log = make_log_df(spark, [*rows, *[event("reaction", place=suburb)] * 2])
    edits = CityEdits(
        ["Melbourne", "perth"], {"Adelaide": MELBOURNE}, [(9, "Suburb", *suburb)]
    )
    edited = edits.apply(cities.cities, {"Suburb": "Australia/Darwin"})
    store = Store(spark, f"{tmp_path}/old")
    fresh = Store(spark, f"{tmp_path}/fresh")
    store.apply(
        "load", partial(restatement.load_geocoded_events, log=log, cities=cities)
    )
    fresh.apply(
        "load", partial(restatement.load_geocoded_events, log=log, cities=edited)
    )
    far_away = list(tmp_path.glob("old/*/*=2022-04-04/*.parquet"))

    restate = partial(restatement.restate, cities=edited)
    interrupt_after_first_table(store, monkeypatch, "edits", restate)
    store.apply("edits", restate)
    assert to_sorted_rows(store.read(restatement.ZONE_CHANGES)) == [
        (parse_utc("2022-04-25"), "Melbourne", "Adelaide", 1, 0.0),
        (parse_utc("2022-04-25"), "Sydney", "Suburb", 2, 0.0),
        (parse_utc("2022-04-25"), "Sydney", "Sydney", 1, 0.0),
        (parse_utc("2022-04-04"), "Perth", "Perth", 1, 0.0),
    ]
    twice = edits.apply(edited.cities, {"Suburb": "Australia/Darwin"})
    store.apply("again", partial(restate, cities=twice))
    for table in (restatement.EVENTS, ZONE_MART):
        assert_same_rows(store.read(table), fresh.read(table))
    assert len(far_away) == 2 and all(file.exists() for file in far_away)


def test_loading_and_restating_make_no_working_copy_of_the_events(
    spark, cities, tmp_path, writes
):
    log = make_log_df(spark, [message(1, 1), message(1, 2, place=PERTH)])
    edited = CityEdits(removed=["Sydney"]).apply(cities.cities)
    store = Store(spark, str(tmp_path))
    store.apply(
        "load", partial(restatement.load_geocoded_events, log=log, cities=cities)
    )
    store.apply("edits", partial(restatement.restate, cities=edited))
    staged = store.staging_folder(restatement.EVENTS)
    geocoded_into = [path for path, plan in writes if "BroadcastHashJoin" in plan]
    assert geocoded_into == [store.folder(restatement.EVENTS), staged]
    # Once for both summaries, and once to put the changed dates in place.
    scans = [line for _, plan in writes for line in plan.splitlines() if staged in line]
    assert len(scans) == 2 and "EqualTo(date,2022-05-01)" in scans[1]


EDGE_CASE_ROWS = [
    *[message(1, 1), message(1, None), event("reaction", None)] * 2,
    message(None, 2),
    message(1, 3, place=(None, None)),
    event(None),
    subscription(None, None, place=NEWCASTLE),
    message(2, 4, place=PERTH) | {"date": None},
]
EDGE_CASE_CHANGES = {
    (parse_utc("2022-04-25"), "Sydney", "Newcastle", 5): distance_km(SYDNEY, NEWCASTLE),
    (parse_utc("2022-04-25"), "Newcastle", "Newcastle", 1): 0.0,
    (None, "Perth", "Perth", 1): 0.0,
}


@pytest.mark.parametrize(
    ("rows", "changes"), [(EDGE_CASE_ROWS, EDGE_CASE_CHANGES), ([], {})]
)
def test_restating_repeated_incomplete_or_no_rows(
    spark, cities, tmp_path, rows, changes
):
    load = partial(restatement.load_geocoded_events, log=make_log_df(spark, rows))
    edited = CityEdits(removed=["Sydney"]).apply(cities.cities)
    store = Store(spark, f"{tmp_path}/old")
    fresh = Store(spark, f"{tmp_path}/fresh")
    store.apply("early", partial(restatement.restate, cities=cities))
    assert store.read(restatement.EVENTS).isEmpty()
    store.apply("load", partial(load, cities=cities))
    store.apply("edits", partial(restatement.restate, cities=edited))
    found = {
        row[:-1]: row.mean_km for row in store.read(restatement.ZONE_CHANGES).collect()
    }
    assert found == pytest.approx(changes)
    fresh.apply("load", partial(load, cities=edited))
    for table in (restatement.EVENTS, ZONE_MART):
        assert_same_rows(store.read(table), fresh.read(table))


def test_edits_must_leave_a_city_on_the_globe(cities):
    with pytest.raises(NoUsableCity):
        CityEdits(removed=[row.city for row in cities.cities.collect()]).apply(
            cities.cities
        )
    with pytest.raises(InputError, match="cannot be put"):
        CityEdits(moved={"Sydney": SYDNEY[::-1]})
