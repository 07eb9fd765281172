"""Tests for the physical plan properties that the jobs need in order to scale."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr

from waymarts.catalog import discover_queries
from waymarts.operators import events, sampling
from waymarts.operators.skew import lookup
from waymarts.plans.ingest.geocoding import assign_nearest_allowed_city, geocode_events
from waymarts.plans.marts.friends import friend_mart, recommended_pairs
from waymarts.plans.marts.users import user_mart
from waymarts.plans.marts.zones import zone_mart
from waymarts.plans.mobility.tracks import city_flows
from waymarts.plans.parameters import AS_OF
from waymarts.plans.tables import Tables
from waymarts.sources.events import read_log, write_log
from waymarts.sources.scratch import materialize

BUILDERS = {
    "user_mart": lambda log_df, cities: user_mart(
        events.get_weighted_messages(log_df), cities
    ),
    "zone_mart": lambda log_df, cities: zone_mart(
        events.get_countable_events(log_df), cities
    ),
    "friend_mart": lambda log_df, cities: friend_mart(
        recommended_pairs(log_df), cities, AS_OF
    ),
    "events": lambda log_df, cities: geocode_events(
        events.get_countable_events(log_df), cities
    ).dropna(),
    "allowed": lambda log_df, cities: assign_nearest_allowed_city(
        events.clean_messages(log_df), cities, ["Sydney"]
    ),
    "flows": lambda log_df, cities: city_flows(
        events.get_track_messages(log_df), cities
    ),
}

# Each scan reads only the event type and fields it needs. Where messages with a null ID must
# remain separate rows, they get their own scan, since they then need no shuffle.
LOG_SCANS = {
    "user_mart": 1,
    "current_city": 1,
    "zone_mart": 2,
    "friend_mart": 3,
    "friend_mart_stored_positions": 2,
    "refresh_marts": 4,
    "refresh_marts_restart": 8,
    "clean_messages": 2,
    "geocode_events": 3,
    "subscription_edges": 1,
    "contact_edges": 1,
    "nearby_users": 1,
    "co_subscribers": 2,
    "approx_distance_quantiles": 1,
}


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    return Tables(spark, str(data_dir / "sf0.001")).open(timezones=True)


@pytest.fixture
def explain(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": 2000})

    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("name", BUILDERS)
def test_plans_use_equi_joins_and_jit_compilable_code(sample, explain, settings, name):
    settings({"spark.sql.adaptive.enabled": False})
    df = BUILDERS[name](*sample)
    forbidden = (
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow|SinglePartition"
    )
    plan = explain(df)
    assert not re.search(forbidden, plan)
    assert "message:string" not in plan, "message bodies are read"
    assert not re.search(
        r"DataFilters: \[[^]]*COS", plan
    ), "a grid key is computed twice"
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
    assert 0 < max(map(int, method_sizes)) < 8000


@pytest.mark.parametrize("name", LOG_SCANS)
def test_log_scan_count_per_query(spark, data_dir, settings, monkeypatch, name):
    settings({"spark.sql.maxMetadataStringLength": 2000})
    executed_plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        executed_plans.append(
            writer._df._jdf.queryExecution().executedPlan().toString()
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    materialize(discover_queries()[name](spark, str(data_dir / "sf0.001")))
    assert "".join(executed_plans).count("geo_events.parquet") == LOG_SCANS[name]


def test_geocoding_does_not_shuffle(sample, explain):
    log_df, cities = sample
    assert "hashpartitioning" not in explain(
        cities.geocode(events.located_messages(log_df))
    )


def test_scan_uses_predicate_pushdown_and_pruning(spark, sample, explain, tmp_path):
    write_log(sample[0].where("date >= '2022-05-20'"), str(tmp_path))
    log_df = read_log(spark, str(tmp_path), first_day=date(2022, 5, 21))
    plan = explain(events.contact_edges(log_df))
    assert re.search(r"PartitionFilters: \[[^]]*>= 2022-05-21", plan)
    assert "EqualTo(event_type,message)" in plan
    assert (
        "struct<event:struct<message_from:bigint,message_to:bigint>,event_type:string>"
        in plan
    )


def test_users_are_sampled_before_the_shuffle(sample, explain):
    plan = explain(
        sampling.sample_by_key(events.clean_messages(sample[0]), ["user_id"], 0.1)
    )
    assert plan.index("Exchange") < plan.index("xxhash64")


def test_lookup_uses_skew_join_when_broadcast_is_disabled(spark, explain, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )
    df = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, id, 0) AS key", "id"
    )
    with_counts_df = lookup(df, df.groupBy("key").count(), ["key"])
    totals_df = with_counts_df.groupBy("key").agg(expr("sum(id / count)"))
    assert len(totals_df.collect()) == 13_334
    assert "skew=true" in explain(totals_df)
