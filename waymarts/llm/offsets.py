"""Row numbering and running totals over groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from waymarts.operators.skew import explode_range, get_task_count
from waymarts.sources.scratch import materialize

_SLICES_PER_TASK = 4


def with_shuffle_hash(rows: DataFrame, seed: int) -> DataFrame:
    """Add ``lot``, a seeded hash of each row's ``key`` that differs even between duplicate rows."""
    numbered = explode_range(
        rows.groupBy(*rows.columns).count(), col("count"), "repeat"
    )
    return numbered.select(
        *rows.columns, xxhash64(lit(seed), "key", "repeat").alias("lot")
    )


def exclusive_running_sum(
    weight: Column, partition_by: Sequence[str], order_by: Sequence[str | Column]
) -> Column:
    """Sum ``weight`` over the preceding rows of a window partition, which must fit in one task."""
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(weight).over(window), lit(0))


def with_row_index(
    rows: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add a zero-based row index using a distributed sort. ``order_by`` must not have ties."""
    id_cols = {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
    sorted_rows = materialize(rows.sort(*order_by).withColumns(id_cols))
    partition_stats = sorted_rows.groupBy("part").agg(
        count("*").alias("rows"), F.min("serial").alias("first")
    )
    offset = (exclusive_running_sum(col("rows"), [], ["part"]) - col("first")).alias(
        "shift"
    )
    joined = sorted_rows.join(partition_stats.select("part", offset), "part")
    return joined.select(
        *rows.columns, (col("serial") + col("shift")).alias(output_col)
    )


def with_cumulative_offsets(
    rows: DataFrame, group_col: str, weight: Column, output_col: str
) -> DataFrame:
    """Add the exclusive running sum of ``weight`` within each group, ordered by ``lot``.

    The leading bits of ``lot`` split each group into even buckets. Rows are summed within their
    bucket, and only the bucket totals are combined per group. ``rows`` is read twice.
    """
    bits = (_SLICES_PER_TASK * get_task_count(rows)).bit_length()
    bucket = shiftright("lot", 64 - bits).alias("part")
    bucketed = rows.withColumn("slice", struct(col(group_col).alias("group"), bucket))
    bucket_totals = bucketed.groupBy("slice").agg(F.sum(weight).alias("total"))
    bucket_offsets = bucket_totals.select(
        "slice",
        exclusive_running_sum(col("total"), ["slice.group"], ["slice.part"]).alias(
            "slice_start"
        ),
    )
    offset = col("slice_start") + exclusive_running_sum(
        weight, ["slice"], ["lot", "key"]
    )
    return bucketed.join(bucket_offsets, "slice").select(
        *rows.columns, offset.alias(output_col)
    )
