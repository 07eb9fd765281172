"""Top-N and ranking operators that avoid shuffling a whole table or a hot key to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, pmod, row_number

_TIE_BUCKETS = 256


def top_n(rows: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, with a 1-based rank in ``place``."""
    top_rows = rows.orderBy(*order_by).limit(n)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so a skewed group is never shuffled in full.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", rank).filter(col("place") <= n)


def rank_by_count(
    rows: DataFrame, key: str, count_col: str, item: str, rank_col: str
) -> DataFrame:
    """Rank each group's items from 1 by descending count, without sorting a group in one task.

    Items are ranked within small hash buckets of equal count, and a running total of bucket sizes
    gives each bucket its offset. Ties are broken in an arbitrary but deterministic order.
    """
    bucketed = rows.withColumn("_class", pmod(F.hash(item), lit(_TIE_BUCKETS)))
    bucket_keys = [key, count_col, "_class"]
    preceding_buckets = (
        Window.partitionBy(key)
        .orderBy(desc(count_col), "_class")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .agg(count("*").alias("_items"))
        .withColumn(
            "_offset", coalesce(F.sum("_items").over(preceding_buckets), lit(0))
        )
    )
    rank = col("_offset") + row_number().over(
        Window.partitionBy(*bucket_keys).orderBy(item)
    )
    return bucketed.join(offsets, bucket_keys).select(
        *rows.columns, rank.alias(rank_col)
    )
