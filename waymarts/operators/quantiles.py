"""Exact percentiles of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from waymarts.sources.scratch import materialize, materialize_with_metrics

DEFAULT_NUM_BINS = 4_096


def compute_exact_percentiles(
    rows: DataFrame,
    key: str,
    value: str,
    percentiles: Sequence[int],
    bins: int = DEFAULT_NUM_BINS,
) -> DataFrame:
    """Return each group's value at rank ``ceil(n * percent / 100)`` as ``<key>, percent, <value>``.

    Each row represents ``weight`` equal, finite values. Each pass builds a histogram with map-side
    aggregation and narrows the search to the bin containing the target rank, until that bin has one
    distinct value. This usually takes two to four passes, so ``rows`` should be cheap to read.
    """
    bin_aggs = [
        F.sum("weight").alias("n"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    ]
    search_ranges = materialize(
        rows.groupBy(key)
        .agg(*bin_aggs)
        .withColumn("percent", explode(lit(list(percentiles))))
        .withColumn("place", expr("greatest((n * percent + 99) DIV 100, 1)"))
    )
    # Once few enough values remain, each distinct value gets its own bin.
    bin_expr = f"IF(n <= {bins}, {value}, floor(try_divide({value} - low, high - low) * {bins}))"
    cumulative_window = Window.partitionBy(key, "percent").orderBy("bin")
    rank_in_bin = col("place") - (F.sum("n").over(cumulative_window) - col("n"))
    while True:
        search_ranges, metrics = materialize_with_metrics(
            rows.join(search_ranges, key)
            .filter(f"{value} BETWEEN low AND high")
            .groupBy(key, "percent", "place", expr(bin_expr).alias("bin"))
            .agg(*bin_aggs)
            .withColumn("place", rank_in_bin)
            .filter("place BETWEEN 1 AND n")
            .drop("bin"),
            unfinished=expr("count_if(low < high)"),
        )
        if not metrics["unfinished"]:
            return search_ranges.select(key, "percent", col("low").alias(value))
