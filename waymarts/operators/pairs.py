"""Helpers for tables with one row per user pair, where ``user_left < user_right``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, least, lit

PAIR_COLUMNS = ["user_left", "user_right"]


def canonical_pair(a: str, b: str) -> list[Column]:
    """Return the lower of two id columns as ``user_left`` and the higher as ``user_right``."""
    return [least(a, b).alias("user_left"), greatest(a, b).alias("user_right")]


def add_column_suffix(
    rows: DataFrame, suffix: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Suffix every column not in ``exclude``, to disambiguate the two sides of a self-join."""
    return rows.toDF(
        *[name if name in exclude else f"{name}_{suffix}" for name in rows.columns]
    )


def symmetrize_pairs(pairs: DataFrame, other_col: str = "other_id") -> DataFrame:
    """Emit each pair in both directions as ``user_id, <other_col>``, keeping its other columns."""
    stack_expr = f"stack(2, user_left, user_right, user_right, user_left) AS (user_id, {other_col})"
    return pairs.selectExpr(stack_expr, *pairs.drop(*PAIR_COLUMNS).columns)


def with_edge_flag(pairs: DataFrame, edges: DataFrame, name: str) -> DataFrame:
    """Add a boolean column ``name`` indicating whether each pair exists in ``edges``."""
    joined = pairs.join(
        edges.select(*PAIR_COLUMNS, lit(True).alias(name)), PAIR_COLUMNS, "left"
    )
    return joined.fillna({name: False})
