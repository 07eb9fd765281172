"""Test that skew-handling operators return complete results and spread hot keys over partitions."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from tests.builders import frame
from tests.comparison import assert_same_rows, to_sorted_rows
from waymarts.operators import skew
from waymarts.operators.quantiles import DEFAULT_NUM_BINS, compute_exact_percentiles
from waymarts.operators.ranking import rank_by_count


@pytest.mark.parametrize("broadcast_bytes", ["10m", -1])
def test_tiled_join_is_complete_and_balances_partitions(
    spark, settings, broadcast_bytes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    rows = (
        [("hot", n) for n in range(300)]
        + [("warm", n) for n in range(30)]
        + [("cold", 1)]
    )
    left_df = frame(spark, [*rows, ("left only", 1), (None, 1)], "key string, a int")
    right_df = frame(spark, [*rows, (None, 1)], "key string, b int")
    joined_df = skew.tiled_join(
        left_df, right_df, ["key"], expr("a <= b"), tile_side=10
    )

    actual = to_sorted_rows(joined_df.withColumn("task", spark_partition_id()))
    expected = [
        (key, a, b)
        for key, a in rows
        for right_key, b in rows
        if key == right_key and a <= b
    ]
    assert Counter(row[:3] for row in actual) == Counter(expected)
    assert max(Counter(row[3] for row in actual).values()) < len(actual) / 3


def test_tiled_join_has_no_limit_on_hot_key_count(spark):
    df = spark.range(25_000 * 8).selectExpr("id DIV 8 AS key", "id")
    joined_df = skew.tiled_join(
        df, df.toDF("key", "other"), ["key"], lit(True), tile_side=1
    )
    grouped = joined_df.withColumn("task", spark_partition_id()).groupBy("key")
    stats_df = grouped.agg(
        count("*").alias("pairs"), expr("min(task) < max(task) AS spread")
    )
    assert stats_df.filter("pairs = 64 AND spread").count() > 24_900


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="different types"):
        skew.lookup(
            frame(spark, [(1,)], "key int"), frame(spark, [(1,)], "key long"), ["key"]
        )


def test_explode_range_spans_multiple_blocks(spark):
    df = frame(spark, [("none", 0), ("one", 1), ("many", 25_001)], "key string, n int")
    exploded_df = skew.explode_range(df, col("n"), "number").drop("n")
    assert_same_rows(
        exploded_df, [("one", 1), *(("many", number) for number in range(1, 25_002))]
    )


def test_ranks_are_consecutive_and_ordered_by_descending_count(spark):
    rng = random.Random(1)
    rows = [(item % 3 == 0, item, rng.choice([1, 1, 1, 2, 9])) for item in range(3000)]
    df = frame(spark, rows, "kind boolean, item long, n long")
    actual = to_sorted_rows(rank_by_count(df, "kind", "n", "item", "rank"))
    for kind, size in [(True, 1000), (False, 2000)]:
        ranks, counts = zip(
            *sorted((row[3], row[2]) for row in actual if row[0] == kind)
        )
        assert ranks == tuple(range(1, size + 1))
        assert list(counts) == sorted(counts, reverse=True)


@pytest.mark.parametrize("bins", [DEFAULT_NUM_BINS, 16])
def test_exact_percentiles(spark, bins):
    rng = random.Random(2)
    groups = {
        "single": [4.0],
        "equal": [2.5] * 40,
        "twenty": [float(n) for n in range(20)],
        "outlier": [rng.random() * 1e-3 for _ in range(500)] + [0.0] * 200 + [20_000.0],
    }
    rows = [
        (name, *entry)
        for name, values in groups.items()
        for entry in Counter(values).items()
    ]
    percentiles = [0, 50, 95, 100]
    expected = [
        (
            name,
            percentile,
            sorted(values)[max(math.ceil(len(values) * percentile / 100), 1) - 1],
        )
        for name, values in groups.items()
        for percentile in percentiles
    ]
    df = frame(spark, rows, "name string, km double, weight long")
    assert_same_rows(
        compute_exact_percentiles(df, "name", "km", percentiles, bins), expected
    )
