"""Check that stored tables match a full rebuild after incremental batches, replays and failures."""

from __future__ import annotations

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import udf

from tests.awkward import generate_edge_case_rows
from tests.builders import (
    MELBOURNE,
    PERTH,
    SYDNEY,
    parse_utc,
    event,
    frame,
    make_log_df,
    message,
    subscription,
)
from tests.comparison import assert_same_rows, to_sorted_rows
from waymarts.errors import InputError
from waymarts.functions.ordering import recency_order
from waymarts.operators.events import (
    clean_messages,
    get_countable_events,
    first_copies,
    get_weighted_messages,
)
from waymarts.operators.proximity import join_within
from waymarts.plans.incremental import friends, updates
from waymarts.plans.incremental.friends import FRIEND_MART, update_friend_mart
from waymarts.plans.marts.friends import friend_mart, recommended_pairs
from waymarts.plans.marts.users import user_mart
from waymarts.plans.marts.zones import zone_mart
from waymarts.sources.store import Store, Table, StoreUpdate, lookup_by_key

AS_OF = parse_utc("2022-05-24")

# Map each table to its incremental update and to its full rebuild from the complete log.
INCREMENTAL_UPDATES = {
    updates.MESSAGES: updates.merge_messages,
    updates.USER_MART: updates.update_user_mart,
    updates.ZONE_MART: updates.update_zone_mart,
    FRIEND_MART: lambda update, log, cities: update_friend_mart(
        update, log, cities, AS_OF
    ),
}
REBUILDS = {
    updates.MESSAGES: lambda log, cities: cities.geocode(clean_messages(log)),
    updates.USER_MART: lambda log, cities: user_mart(
        get_weighted_messages(log), cities
    ),
    updates.ZONE_MART: lambda log, cities: zone_mart(get_countable_events(log), cities),
    FRIEND_MART: lambda log, cities: friend_mart(recommended_pairs(log), cities, AS_OF),
}

# The delta moves message 2 to an earlier week, emptying its original date and week partitions.
LOG = [
    message(1, 1, "2022-04-04 10:00"),
    message(1, 2, "2022-05-02 10:00"),
    message(1, None, "2022-04-25 10:00"),
]
DELTA_ROWS = [
    message(1, 1, "2022-05-20 10:00", PERTH),
    message(1, 2, "2022-04-25 09:00", MELBOURNE),
    message(1, None, "2022-04-25 10:00"),
    event("reaction", "2022-04-25 10:00"),
]


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


@pytest.fixture
def deliver(spark, store, cities):
    def apply_batch(table, batch_id, rows):
        log_df = make_log_df(spark, rows)
        return store.apply(
            batch_id, lambda update: INCREMENTAL_UPDATES[table](update, log_df, cities)
        )

    return apply_batch


@pytest.mark.parametrize("table", INCREMENTAL_UPDATES, ids=lambda table: table.name)
def test_incremental_updates_match_full_rebuild(spark, store, deliver, cities, table):
    batches = [
        generate_edge_case_rows(1, 300),
        generate_edge_case_rows(2, 200),
        [],
        generate_edge_case_rows(3, 100),
    ]
    for index, rows in enumerate(batches):
        assert deliver(table, f"d{index}", rows)
    assert not deliver(table, "d1", batches[1])
    rebuilt_df = REBUILDS[table](make_log_df(spark, sum(batches, [])), cities)
    assert_same_rows(store.read(table), rebuilt_df)


@pytest.mark.parametrize(
    "table", [updates.MESSAGES, updates.ZONE_MART], ids=lambda t: t.name
)
def test_store_recovers_from_interrupted_updates(
    spark, store, deliver, cities, tmp_path, monkeypatch, table
):
    def interrupt_after_staging(rows):
        def stage_then_fail(update):
            INCREMENTAL_UPDATES[table](update, make_log_df(spark, rows), cities)
            raise InterruptedError

        return stage_then_fail

    with pytest.raises(InterruptedError):
        store.apply("log", interrupt_after_staging(LOG))
    assert store.read(table).isEmpty()
    deliver(table, "log", LOG)
    unaffected_files = sorted((tmp_path / table.name).glob("*=2022-04-04/*.parquet"))
    with pytest.raises(InterruptedError):
        store.apply("delivery", interrupt_after_staging(DELTA_ROWS))

    original_write = Table.write

    def truncate_partitions_then_fail(self, rows, folder, partitions):
        original_write(self, rows.limit(0), folder, partitions)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "write", truncate_partitions_then_fail)
        deliver(table, "delivery", DELTA_ROWS)
    deliver(table, "delivery", DELTA_ROWS)

    assert_same_rows(
        store.read(table), REBUILDS[table](make_log_df(spark, LOG + DELTA_ROWS), cities)
    )
    assert unaffected_files and all(file.exists() for file in unaffected_files)


# Forty pairs of co-located users, each pair subscribed to its own channel.
USER_PAIR_ROWS = [
    row
    for user in range(80)
    for row in (message(user, 1), subscription(user, user // 2))
]


@pytest.fixture
def searched(monkeypatch):
    """Record the query and candidate user IDs of each radius search."""
    searches = []

    def spy_join_within(query_df, candidates_df, *args):
        searches.append(
            [{row.user_id for row in df.collect()} for df in (query_df, candidates_df)]
        )
        return join_within(query_df, candidates_df, *args)

    monkeypatch.setattr(friends, "join_within", spy_join_within)
    return searches


@pytest.mark.parametrize(
    "table", [updates.USER_MART, FRIEND_MART], ids=lambda table: table.name
)
def test_single_user_batch_rewrites_one_bucket(
    spark, store, deliver, cities, tmp_path, table
):
    move_rows = [message(7, 2, "2022-05-02", PERTH)]
    deliver(table, "log", USER_PAIR_ROWS)
    files_before = set(tmp_path.glob("[a-z]*/bucket=*/*.parquet"))
    deliver(table, "move", move_rows)
    changed_buckets = {
        file.parent
        for file in files_before ^ set(tmp_path.glob("[a-z]*/bucket=*/*.parquet"))
    }
    assert len(files_before) >= 8 and 0 < len(changed_buckets) == len(
        {bucket.parent for bucket in changed_buckets}
    )
    assert_same_rows(
        store.read(table),
        REBUILDS[table](make_log_df(spark, USER_PAIR_ROWS + move_rows), cities),
    )


def test_radius_search_is_limited_to_channels_of_moved_users(deliver, searched):
    deliver(FRIEND_MART, "log", USER_PAIR_ROWS)
    deliver(
        FRIEND_MART,
        "move",
        [message(7, 2, "2022-05-02", PERTH), message(9, 2, "2022-05-02")],
    )
    assert searched[-1] == [{7}, {6, 7}]


def test_friend_update_scans_batch_once_per_entity_type(
    spark, store, cities, tmp_path, writes
):
    make_log_df(spark, USER_PAIR_ROWS).write.parquet(f"{tmp_path}/arrivals")
    batch_df = spark.read.parquet(f"{tmp_path}/arrivals")
    for index in range(3):
        writes.clear()
        store.apply(
            f"d{index}",
            partial(INCREMENTAL_UPDATES[FRIEND_MART], log=batch_df, cities=cities),
        )
        # One scan each for messages, contacts and subscriptions.
        assert sum(plan.count(f"{tmp_path}/arrivals") for _, plan in writes) == 3


def test_history_rows_are_computed_once(spark, store, writes):
    call_count = spark.sparkContext.accumulator(0)

    @udf("long")
    def count_calls(value):
        call_count.add(1)
        return value

    df = spark.range(100).select(count_calls("id").alias("id"))
    for index in range(3):
        store.apply(f"u{index}", lambda update: update.remember("numbers", df, "id"))
    assert call_count.value == 300
    assert not any(
        "rangepartitioning" in plan for _, plan in writes
    ), "a merge samples its rows"


def test_history_preserves_null_and_duplicate_ids_across_empty_updates(spark, store):
    edge_case_rows = [(None, 1), (None, None), (7, None), (7, 1), (7, 1), (-2, 3)]
    batches = [[], edge_case_rows, [], edge_case_rows, edge_case_rows]

    def append_and_verify(update, index):
        batch_df = frame(spark, batches[index], "id long, n long")
        history_df, appended_df = update.remember("numbers", batch_df, "id", "n")
        expected_history = sum(batches[:index], [])
        assert_same_rows(appended_df, batch_df)
        assert_same_rows(history_df, expected_history)
        matched_df = lookup_by_key(history_df, spark.range(7, 9), "id")
        assert_same_rows(matched_df, [row for row in expected_history if row[0] == 7])

    for index in range(len(batches)):
        store.apply(f"u{index}", partial(append_and_verify, index=index))


def test_history_files_are_sorted_and_split_skewed_key(
    spark, store, tmp_path, settings
):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"})
    skewed_df = spark.range(0, 40_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, id, 0) AS id", "-id AS n"
    )
    store.apply(
        "first", lambda update: update.remember("numbers", skewed_df, "id", "n")
    )
    file_tables = [
        pq.read_table(file)
        for file in tmp_path.glob("_history/numbers/first/*.parquet")
    ]
    assert sum(map(len, file_tables)) == 40_000
    assert all(
        table == table.sort_by([("id", "ascending"), ("n", "ascending")])
        for table in file_tables
    )
    assert max(map(len, file_tables)) < 10_000


def test_deduplicates_only_latest_message_candidates(deliver, monkeypatch):
    compared_keys = set()

    def spy_first_copies(messages_df):
        compared_keys.update(to_sorted_rows(messages_df.select("user_id", "msg_id")))
        return first_copies(messages_df)

    def make_messages(user, *days):
        return [message(user, day, f"2022-05-0{day}") for day in days]

    monkeypatch.setattr(friends, "first_copies", spy_first_copies)
    deliver(
        FRIEND_MART,
        "log",
        [row for user in (1, 2, 3) for row in make_messages(user, 1, 2, 3)],
    )
    deliver(
        FRIEND_MART,
        "more",
        [
            *make_messages(1, 4, 5, 6),
            *make_messages(2, 1, 2),
            message(3, 3, "2022-04-01"),
        ],
    )
    assert compared_keys == {(1, 3), (1, 6), (2, 2), (2, 3), (3, 1), (3, 2), (3, 3)}


def test_latest_messages_handle_duplicates_and_nulls(spark, store, deliver):
    initial_rows = [
        message(user, day, f"2022-05-0{day}") for user in range(1, 6) for day in (1, 2)
    ]
    initial_rows += [message(6, 1, None), message(7, None), message(None, 1)]
    delta_rows = [
        # The newest row is a late duplicate, which masks a new message from user 1.
        *(message(user, 1, "2022-05-09", PERTH) for user in (1, 2)),
        message(1, 3, "2022-05-03", MELBOURNE),
        message(3, 2, "2022-04-01", PERTH),
        message(4, 2, "2022-05-02"),
        message(5, 2, None, PERTH),
        message(6, 1, "2022-05-04", PERTH),
        message(7, None, place=PERTH),
        message(8, None, None),
        message(9, 1, place=(None, None)),
    ]
    batches = [
        initial_rows,
        delta_rows * 2,
        [],
        [message(1, 3, "2022-04-02"), *initial_rows],
    ]
    for index, rows in enumerate(batches):
        deliver(FRIEND_MART, f"d{index}", rows)
        messages_df = get_weighted_messages(
            make_log_df(spark, sum(batches[: index + 1], []))
        )
        latest_df = messages_df.groupBy("user_id").agg(
            F.max(recency_order("date")).alias("latest")
        )
        stored_df = store.read(friends.LATEST_MESSAGES)
        assert_same_rows(
            stored_df,
            latest_df.select("user_id", "latest.*").select(*stored_df.columns),
        )


def test_friend_mart_changes_search_only_around_changed_users(spark, cities, searched):
    delta_rows = [
        message(1, 2, "2022-05-02", to=0),
        message(3, 2, "2022-05-02", PERTH),
        *(message(user, 2, "2022-05-02", MELBOURNE) for user in (4, 5)),
        subscription(6, 4),
    ]
    changes_df = friends.compute_friend_mart_changes(
        make_log_df(spark, USER_PAIR_ROWS), make_log_df(spark, delta_rows), cities
    )
    assert to_sorted_rows(changes_df) == [
        (0, 1, "removed", "Sydney", None, "messaged"),
        (2, 3, "removed", "Sydney", None, "moved"),
        (4, 5, "rezoned", "Sydney", "Melbourne", None),
        (6, 8, "added", None, "Sydney", None),
        (6, 9, "added", None, "Sydney", None),
    ]
    assert [query_users for query_users, _ in searched] == [{3, 4, 5, 6}]


def test_history_compaction_limits_directories_without_data_loss(
    spark, store, tmp_path
):
    def append_and_verify(update, index, interrupt=False):
        history_df, _ = update.remember(
            "numbers", spark.range(index, index + 1, 1, 1), "id"
        )
        if interrupt:
            raise InterruptedError
        assert sorted(row.id for row in history_df.collect()) == list(range(index))
        if index == 49:
            assert to_sorted_rows(
                lookup_by_key(history_df, spark.range(3, 60, 40), "id")
            ) == [(3,), (43,)]

    for index in range(50):
        if index % 16 == 0:
            with pytest.raises(InterruptedError):
                store.apply(
                    "stopped", partial(append_and_verify, index=-1, interrupt=True)
                )
        assert store.apply(f"u{index}", partial(append_and_verify, index=index))
    assert not store.apply("u20", partial(append_and_verify, index=20))
    assert len(list((tmp_path / "_history" / "numbers").iterdir())) == 7


def test_store_preserves_initial_bucket_count(spark, tmp_path):
    table = Table("numbers", "id bigint, n int", bucket_by="id")
    for n, num_buckets in enumerate([3, 50]):
        store = Store(spark, str(tmp_path), num_buckets)
        df = spark.range(20).selectExpr("id", f"{n} AS n")
        store.apply(
            f"u{n}", partial(StoreUpdate.upsert, table=table, rows=df, key=["id"])
        )
    assert_same_rows(store.read(table), [(row_id, 1) for row_id in range(20)])
    assert len(list(tmp_path.glob("numbers/bucket=*"))) == 3


def test_store_rejects_legacy_journal_layout(spark, tmp_path):
    (tmp_path / "_journal").mkdir()
    (tmp_path / "_journal" / "log.applied").touch()
    with pytest.raises(InputError, match="older layout"):
        Store(spark, str(tmp_path))


def test_recommendation_is_added_updated_and_removed(store, deliver):
    steps = [
        ([message(1, 1), message(2, 1), subscription(1, 5)], []),
        ([subscription(2, 5)], ["Sydney"]),
        ([message(2, 2, "2022-05-02", PERTH)], []),
        # A duplicate with an earlier timestamp reverts the move.
        ([message(2, 2, "2022-04-01", PERTH)], ["Sydney"]),
        ([message(user, 3, "2022-05-03", MELBOURNE) for user in (1, 2)], ["Melbourne"]),
        ([message(2, 4, None, (None, None), to=1)], []),
    ]
    for index, (rows, expected_zones) in enumerate(steps):
        deliver(FRIEND_MART, f"d{index}", rows)
        stored_df = store.read(FRIEND_MART).select("user_left", "user_right", "zone_id")
        assert to_sorted_rows(stored_df) == [
            (1, 2, zone) for zone in expected_zones
        ], f"after delivery {index}"


def test_positions_are_updated_inserted_or_kept(spark, store):
    rows = [(1, None, None), (2, 999.0, None)]
    positions_df = frame(spark, rows, "user_id long, lat double, lon double")
    batch_df = make_log_df(spark, [message(1, 1), message(3, 1, place=PERTH)])
    store.apply("initial", lambda update: updates.load_positions(update, positions_df))
    for _ in range(2):
        store.apply(
            "delivery", lambda update: updates.upsert_positions(update, batch_df)
        )
        assert to_sorted_rows(store.read(updates.POSITIONS)) == [
            (1, *SYDNEY, "updated"),
            (2, 999.0, None, "kept"),
            (3, *PERTH, "inserted"),
        ]


def test_store_rejects_path_traversal_in_update_id(store):
    with pytest.raises(ValueError, match="folder name"):
        store.apply("../elsewhere", lambda update: None)
