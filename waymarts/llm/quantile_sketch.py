"""A mergeable quantile sketch, stored as a DataFrame of counts per logarithmic bucket.

Sketches are merged by summing counts, so the result does not depend on how rows are partitioned or
batched. Quantiles have a relative error of at most 0.5%, and values up to a billion need fewer than
3,000 buckets. See Masson, Rim and Lee, "DDSketch", VLDB 2019.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expm1,
    log1p,
    size,
    sort_array,
    struct,
)

from waymarts.llm.expressions import prefix_scan

# The ratio between the centres of adjacent buckets.
BUCKET_GROWTH_FACTOR = 1.01
# Offset added to values before taking the logarithm, so zero needs no special bucket.
ORIGIN = 1e-3


def sketch(rows: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of a non-negative column, returning ``<group_cols>, bucket, count``."""
    bucket = F.round(
        log1p(col(value_col) / ORIGIN) / math.log(BUCKET_GROWTH_FACTOR)
    ).cast("int")
    return rows.groupBy(*group_cols, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge finer-grained or unioned sketches into one sketch per group."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return ``<group_cols>, count`` and a column for each of the named ``quantiles`` in [0, 1]."""
    sorted_buckets = sort_array(collect_list(struct("bucket", "count"))).alias(
        "buckets"
    )
    histograms = (
        merge(sketches, group_cols)
        .groupBy(*group_cols)
        .agg(F.sum("count").alias("count"), sorted_buckets)
    )

    def estimate(q: float) -> Column:
        index = size(
            F.filter("running", lambda cum_count: cum_count / col("count") < q)
        )
        return ORIGIN * expm1(
            col("buckets")[index]["bucket"] * math.log(BUCKET_GROWTH_FACTOR)
        )

    cumulative = histograms.withColumn(
        "running", prefix_scan(col("buckets.count"), lambda a, b: a + b)
    )
    return cumulative.select(
        *group_cols,
        "count",
        *(estimate(q).alias(name) for name, q in quantiles.items()),
    )
