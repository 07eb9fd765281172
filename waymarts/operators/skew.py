"""Skew-resistant joins and explodes that stay balanced even when one key has most of the rows.

Adaptive query execution (AQE) splits a join partition that is large in bytes, which is enough when
each row has few matches (:func:`lookup`). It cannot detect a small partition that fans out into a
huge one inside a task, so the other operators here salt their keys explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from waymarts.sources.scratch import materialize_with_metrics

# A hot key is split into tiles of about this many rows from each side.
TILE_SIDE = 1_000

_SAMPLES_PER_STRIP = 25
_NUMBERS_PER_BLOCK = 10_000


def get_task_count(rows: DataFrame) -> int:
    """Return the task count for a stage whose input size is a poor estimate of its cost."""
    spark = rows.sparkSession
    aqe_initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(aqe_initial or spark.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def sample_for_hot_keys(rows: DataFrame, keys: Sequence[str], stride: int) -> DataFrame:
    """Sample about one row in ``stride`` to detect hot keys. Affects partitioning, never results.

    Rows are sampled by their non-key columns, so Spark computes the keys only for sampled rows.
    """
    non_key_cols = [name for name in rows.columns if name not in keys]
    return rows.filter(xxhash64(*non_key_cols) % stride == 0)


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a lookup ``table`` with few rows per key.

    Spark does not split a hot key if an aggregate before or after the join shares its shuffle. A
    redundant join key forces a separate shuffle. Spark then knows the table's actual size, and
    either broadcasts it or splits the hot keys.
    """
    _require_same_key_types(rows, table, keys)
    left, right = (df.withColumn("_route", F.hash(*keys)) for df in (rows, table))
    return left.join(right, [*keys, "_route"], how).drop("_route")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Run a many-to-many inner join on ``keys`` and ``condition``, splitting hot keys into tiles.

    Hot keys are salted on both sides, and each combination of left and right salt (a tile) gets
    its own join key. Every pair of rows is still compared exactly once. Both sides are read twice,
    so they should be cheap to compute, and they may share only the key columns.
    """
    _require_same_key_types(left, right, keys)
    num_tasks = get_task_count(left)
    stride = max(tile_side // _SAMPLES_PER_STRIP, 1)
    left_sample = sample_for_hot_keys(left, keys, stride).selectExpr(
        *keys, "true AS _left"
    )
    sample = left_sample.union(
        sample_for_hot_keys(right, keys, stride).selectExpr(*keys, "false")
    )
    estimated_counts = sample.groupBy(*keys).agg(
        expr(f"1 + {stride} * count_if(_left) AS _lefts"),
        expr(f"1 + {stride} * count_if(NOT _left) AS _rights"),
    )
    hot_keys, metrics = materialize_with_metrics(
        estimated_counts.filter(f"double(_lefts) * _rights > {tile_side**2}"),
        keys=F.count("*"),
    )
    if not metrics["keys"]:
        left, right = (df.repartition(num_tasks, *keys) for df in (left, right))
        return left.join(right.hint("merge"), list(keys)).filter(condition)

    def num_salts_expr(count_col: str) -> str:
        return f"int(least(ceil(coalesce({count_col}, 1) / {tile_side}), {num_tasks}))"

    def assign_tiles(rows: DataFrame, own_col: str, other_col: str) -> DataFrame:
        salted = lookup(rows, hot_keys, keys, "left").select(
            *rows.columns,
            pmod(F.hash(*rows.columns), expr(num_salts_expr(own_col))).alias(own_col),
            expr(
                f"explode(sequence(0, {num_salts_expr(other_col)} - 1)) AS {other_col}"
            ),
        )
        tile_key = xxhash64(*keys, "_lefts", "_rights").alias("_tile")
        return salted.select(tile_key, *rows.columns).repartition(
            num_tasks, "_tile", *keys
        )

    right_tiles = assign_tiles(right, "_rights", "_lefts").hint("merge")
    joined = assign_tiles(left, "_lefts", "_rights").join(right_tiles, ["_tile", *keys])
    return joined.filter(condition).drop("_tile")


def explode_range(rows: DataFrame, count: Column, index_col: str) -> DataFrame:
    """Repeat each row ``count`` times, adding a 1-based index in ``index_col``.

    The range is first split into blocks and repartitioned, so many tasks share a huge count.
    """
    block_starts = sequence(lit(1).cast("long"), "_count", lit(_NUMBERS_PER_BLOCK))
    blocks = (
        rows.withColumn("_count", count.cast("long"))
        .filter("_count > 0")
        .withColumn("_start", explode(block_starts))
    )
    indices = sequence(
        "_start", least("_count", col("_start") + _NUMBERS_PER_BLOCK - 1)
    )
    repartitioned = blocks.repartition(get_task_count(rows), *blocks.columns)
    return repartitioned.select(*rows.columns, explode(indices).alias(index_col))


def _require_same_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> None:
    """Equal values of different types hash differently, and would silently fail to meet."""
    for key in keys:
        types = {df.schema[key].dataType.simpleString() for df in (left, right)}
        if len(types) > 1:
            raise TypeError(f"the join key {key} has different types: {sorted(types)}")
