"""Streaming results are independent of micro-batch boundaries and batch replays."""

from __future__ import annotations

import random
import shutil
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.awkward import generate_edge_case_rows
from tests.builders import MELBOURNE, PERTH, parse_utc, make_log_table, message
from tests.comparison import TABLES, assert_matches_sql, to_sorted_rows
from waymarts.catalog import build_reference_sql
from waymarts.plans.parameters import AS_OF
from waymarts.plans.tables import Tables
from waymarts.sources.events import stream_log
from waymarts.streaming import marts
from waymarts.streaming.load import zone_load
from waymarts.streaming.timelines import CityChanges, MessageReplies, MessageSessions

ORDER_INDEPENDENT_JOBS = {
    "stream_geocode_events": marts.geocoded_events,
    "stream_current_city": marts.current_cities,
    "stream_zone_mart": marts.zone_mart,
    "stream_friend_mart": lambda log, cities, root: marts.friend_mart(
        log, cities, root, AS_OF
    ),
}
DATE_ORDERED_JOBS = {
    "stream_zone_load": zone_load,
    "stream_city_changes": lambda log, cities, root: CityChanges(cities).job(log, root),
    "stream_message_sessions": lambda log, cities, root: MessageSessions(cities).job(
        log, root
    ),
    "stream_message_replies": lambda log, cities, root: MessageReplies().job(log, root),
}
ROWS = generate_edge_case_rows(5, 3000)


@pytest.fixture(scope="module")
def folder(data_dir, tmp_path_factory):
    """Copy the sample tables, replacing the event log with the edge-case rows."""
    tables_dir = tmp_path_factory.mktemp("tables")
    for name in TABLES:
        shutil.copyfile(
            data_dir / "sf0.001" / f"{name}.parquet", tables_dir / f"{name}.parquet"
        )
    pq.write_table(make_log_table(ROWS), tables_dir / "geo_events.parquet")
    return tables_dir


class FileStreamSource:
    """A streaming source backed by a directory of Parquet event log files."""

    def __init__(self, spark, path):
        self.inbox = path / "inbox"
        self.root = str(path / "root")
        self.inbox.mkdir()
        self.log = stream_log(spark, str(self.inbox))

    def add(self, rows):
        pq.write_table(
            make_log_table(rows),
            self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet",
        )


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path)


def with_injected_failures(build_job, pending_failures: set[int]):
    """Build a job that fails once on selected batches, between the sink write and the commit."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def patched_foreach_batch(writer, sink):
        def failing_sink(batch_df, batch_id):
            sink(batch_df, batch_id)
            if batch_id in pending_failures:
                pending_failures.remove(batch_id)
                raise RuntimeError("crashed before the commit")

        pending_failures.update({0, 2})
        return original_foreach_batch(writer, failing_sink)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataStreamWriter, "foreachBatch", patched_foreach_batch)
        return build_job()


def make_micro_batches(in_date_order: bool) -> list[list[dict]]:
    """Split the rows into micro-batches.

    Date-ordered batches are split within dates that still receive late rows from one busy midnight.
    """
    rows = random.Random(1).sample(ROWS, len(ROWS))
    if not in_date_order:
        return [rows[:1500], rows[1500:3000], rows[3000:]]
    rows.sort(key=lambda row: row["date"])
    dates = [row["date"] for row in rows]
    boundaries = [
        0,
        *(dates.index(date(2022, 5, day)) + 20 for day in (2, 3, 4)),
        len(rows),
    ]
    return [rows[start:end] for start, end in zip(boundaries, boundaries[1:])]


@pytest.fixture(scope="module")
def runs(spark, folder, background, tmp_path_factory):
    """Return a future of each job's final table, restarting after every batch and failure."""
    cities = Tables(spark, str(folder)).cities(timezones=True)

    def run_job(name, job, source, pending_failures):
        for rows in make_micro_batches(name in DATE_ORDERED_JOBS):
            source.add(rows)
            try:
                job.catch_up()
            except StreamingQueryException as exc:
                assert "crashed before the commit" in str(exc)
                job.catch_up()
        assert not pending_failures
        return job.read()

    futures = {}
    for name, build_job in (ORDER_INDEPENDENT_JOBS | DATE_ORDERED_JOBS).items():
        source, pending_failures = (
            FileStreamSource(spark, tmp_path_factory.mktemp(name)),
            set(),
        )
        job = with_injected_failures(
            partial(build_job, source.log, cities, source.root), pending_failures
        )
        futures[name] = background.submit(run_job, name, job, source, pending_failures)
    return futures


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_JOBS | DATE_ORDERED_JOBS)
def test_matches_reference_sql_across_batches_and_failures(runs, folder, name):
    assert_matches_sql(runs[name].result(), folder, build_reference_sql(name))


def test_appends_city_change_once_finalized(spark, cities, feed):
    job = CityChanges(cities).job(feed.log, feed.root)

    def run_and_read_sink():
        job.catch_up()
        changes_df = spark.read.parquet(f"{feed.root}/city_changes")
        return to_sorted_rows(
            changes_df.selectExpr("string(part)", "from_city", "to_city")
        )

    feed.add(
        [message(1, 1, "2022-05-01 08:00"), message(1, 3, "2022-05-01 10:00", PERTH)]
    )
    assert run_and_read_sink() == [("open", "Sydney", "Perth")]
    late_message = message(1, 2, "2022-05-01 09:00", MELBOURNE, day="2022-05-03")
    feed.add([late_message, message(2, 1, "2022-05-04 00:00")])
    assert run_and_read_sink() == [
        ("1", "Melbourne", "Perth"),
        ("1", "Sydney", "Melbourne"),
    ]


def test_session_spans_multiple_batches(cities, feed):
    job = MessageSessions(cities).job(feed.log, feed.root)
    for days in ([1, 2, 3, 4], [5], [6]):
        times = [
            f"2022-05-0{d} {h:02}:{m:02}"
            for d in days
            for h in range(24)
            for m in (0, 30)
        ]
        feed.add([message(1, None, time, PERTH) for time in times])
        job.catch_up()
    assert to_sorted_rows(job.read()) == [
        (1, parse_utc("2022-05-01"), parse_utc("2022-05-06 23:30"), 288, "Perth")
    ]


def test_rejects_log_out_of_date_order(feed):
    job = MessageReplies().job(feed.log, feed.root)
    feed.add([message(1, 1, "2022-05-09", to=2)])
    job.catch_up()
    feed.add([message(2, 1, "2022-05-01", to=1)])
    with pytest.raises(StreamingQueryException, match="out of date order"):
        job.catch_up()
