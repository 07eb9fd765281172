"""Overlap counts and similarity joins on users' sets, such as their channels or contacts.

Sets are stored as rows of ``user_id, item``, never as arrays, so a user can have any number of
items. An item can belong to any fraction of the users without all of them being paired.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    pmod,
    when,
)

from waymarts.operators.pairs import PAIR_COLUMNS, canonical_pair, add_column_suffix
from waymarts.operators.skew import tiled_join
from waymarts.sources.scratch import materialize

# Items of equal frequency are hashed across this many ranks.
_TIE_RANKS = 16
_ITEM_BIT = "shiftleft(1L, pmod(hash(item), 64))"


class UserSets:
    """One set of items per user.

    Args:
        rows: Distinct, non-null pairs of ``user_id`` and item.
        item_col: The name of the item column.

    Attributes:
        rows: The sets as a materialized table of ``user, item``.
    """

    def __init__(self, rows: DataFrame, item_col: str):
        self.rows = materialize(
            rows.selectExpr("user_id AS user", f"{item_col} AS item")
        )

    @cached_property
    def _summaries(self) -> DataFrame:
        """Each set's size, and a 64-bit mask in which each of its items is hashed to one bit."""
        mask = expr(f"bit_or({_ITEM_BIT}) AS mask")
        return materialize(
            self.rows.groupBy("user").agg(count("*").alias("size"), mask)
        )

    def with_shared_count(self, pairs: DataFrame, name: str) -> DataFrame:
        """Add the number of shared items, 0 if none, to distinct user pairs as column ``name``."""
        summarised = pairs
        for side in ("left", "right"):
            summarised = summarised.join(
                add_column_suffix(self._summaries, side), f"user_{side}", "left"
            )
        return self._count_shared(summarised, pairs.columns).withColumnRenamed(
            "shared", name
        )

    def pairs_sharing(self, min_overlap: int) -> DataFrame:
        """Return ``user_left < user_right, shared`` for sets sharing at least ``min_overlap`` items."""
        if min_overlap < 1:
            raise ValueError(f"pairs must share at least one item, not {min_overlap}")
        threshold = lit(min_overlap)
        pairs = self._matching_pairs(
            threshold, threshold, lambda overlap: overlap >= threshold
        )
        return pairs.select(*PAIR_COLUMNS, "shared")

    def similar_pairs(self, min_jaccard: float, min_size: int = 1) -> DataFrame:
        """Return ``user_left < user_right, shared, jaccard`` where ``jaccard >= min_jaccard``."""
        if not 0 < min_jaccard <= 1:
            raise ValueError(
                f"the similarity must be above 0 and at most 1, not {min_jaccard}"
            )

        def jaccard(overlap: Column) -> Column:
            return overlap / (col("size_left") + col("size_right") - overlap)

        def get_min_overlap(other_size: Column) -> Column:
            overlap = (col("size") + other_size) * min_jaccard / (1 + min_jaccard)
            return when(col("size") >= min_size, ceil(overlap - 1e-9))

        min_other_size = greatest(col("size") * min_jaccard, lit(min_size))
        pairs = self._matching_pairs(
            get_min_overlap(col("size")),
            get_min_overlap(min_other_size),
            lambda n: jaccard(n) >= min_jaccard,
        )
        return pairs.select(
            *PAIR_COLUMNS, "shared", jaccard(col("shared")).alias("jaccard")
        )

    def _matching_pairs(
        self,
        min_overlap_smaller: Column,
        min_overlap_larger: Column,
        is_match: Callable[[Column], Column],
    ) -> DataFrame:
        """Return the pairs whose overlap satisfies ``is_match``, given each set's minimum overlap.

        The minimum may be higher for the smaller set of a pair (``min_overlap_smaller``) than for
        the larger (``min_overlap_larger``). See Xiao, Wang, Lin and Yu, "Efficient similarity joins
        for near duplicate detection", WWW 2008.

        Two filters prune the candidates without false negatives. If two users share ``n`` items,
        the rarest of these is not among the ``n - 1`` most frequent of either, so those items are
        excluded from the join (prefix filtering). Each bit in which two masks differ implies an
        item that only one of the users has, which bounds their overlap (bitmap filtering).
        """
        prefixes = self._rare_items(min_overlap_smaller, min_overlap_larger)
        max_overlap = expr(
            "least(size_left, size_right,"
            " (size_left + size_right - bit_count(mask_left ^ mask_right)) DIV 2)"
        )
        smaller_first = expr(
            "size_left < size_right OR size_left = size_right AND user_left < user_right"
        )
        candidates = tiled_join(
            add_column_suffix(
                prefixes.filter("in_short_prefix").drop("in_short_prefix"),
                "left",
                ["item"],
            ),
            add_column_suffix(prefixes.drop("in_short_prefix"), "right", ["item"]),
            ["item"],
            smaller_first & is_match(max_overlap),
        )
        size_cols = ["size_left", "size_right"]
        overlaps = self._count_shared(
            candidates.drop("item").distinct(), [*PAIR_COLUMNS, *size_cols]
        )
        return overlaps.filter(is_match(col("shared"))).select(
            *canonical_pair(*PAIR_COLUMNS), *size_cols, "shared"
        )

    def _rare_items(
        self, min_overlap_smaller: Column, min_overlap_larger: Column
    ) -> DataFrame:
        """Return each set's prefix, dropping up to ``min_overlap_larger - 1`` most frequent items.

        ``in_short_prefix`` flags the items that remain when up to ``min_overlap_smaller - 1`` are
        dropped instead.
        """
        rank = count("*") * _TIE_RANKS + pmod(F.hash("item"), lit(_TIE_RANKS))
        ranks = materialize(self.rows.groupBy("item").agg(rank.alias("rank")))
        ranked = self.rows.join(ranks, "item")
        # The window runs over a user's distinct ranks, which are few even for a very large set.
        cumulative_count = F.sum("count").over(
            Window.partitionBy("user").orderBy(desc("rank"))
        )
        is_short_prefix_rank = col("this_popular") >= min_overlap_smaller
        cutoffs = (
            ranked.groupBy("user", "rank")
            .count()
            .withColumn("this_popular", cumulative_count)
            .join(self._summaries, "user")
            .filter(col("this_popular") >= min_overlap_larger)
            .groupBy("user", "size", "mask")
            .agg(
                F.max("rank").alias("cut"),
                F.max(when(is_short_prefix_rank, col("rank"))).alias("short_cut"),
            )
        )
        prefixes = ranked.join(materialize(cutoffs), "user").filter("rank <= cut")
        in_short_prefix = expr("rank <= short_cut AS in_short_prefix")
        return materialize(
            prefixes.select("item", "user", "size", "mask", in_short_prefix)
        )

    def _count_shared(
        self, summarised_pairs: DataFrame, columns: list[str]
    ) -> DataFrame:
        """Count shared items by looking up the smaller set's items in the larger set.

        This avoids expanding the larger set. Items whose bit is not in its mask skip the lookup.
        """
        left_is_smaller = "coalesce(size_left, 0) <= coalesce(size_right, 0)"
        oriented = summarised_pairs.selectExpr(
            *columns,
            f"IF({left_is_smaller}, user_left, user_right) AS smaller",
            f"IF({left_is_smaller}, user_right, user_left) AS larger",
            "mask_left & mask_right AS common_bits",
        )
        maybe_shared = expr(f"user = smaller AND (common_bits & {_ITEM_BIT}) <> 0")
        larger_items = self.rows.selectExpr("user AS larger", "item", "true AS held")
        return (
            oriented.join(self.rows, maybe_shared, "left")
            .join(larger_items, ["larger", "item"], "left")
            .groupBy(*columns)
            .agg(count("held").alias("shared"))
        )
