"""Sort keys for selecting the first or latest row deterministically, regardless of input order.

Each key is a struct, so ``min`` and ``max`` select a row with map-side aggregation, and that
row's fields can be read back from the key. Structs sort nulls first; an is-null flag before a
nullable field gives NULLS LAST ordering.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, struct


def _nulls_last(col_name: str) -> list[Column]:
    return [isnull(col_name).alias(f"no_{col_name}"), col(col_name)]


def dedup_order(*extra_cols: Column | str) -> Column:
    """Build the sort key for deduplicating a message. The row with the minimum key is kept."""
    return struct(*_nulls_last("datetime"), "date", "lat", "lon", *extra_cols)


def history_order(*extra_cols: Column | str) -> Column:
    """Build the sort key for a user's messages: time, id and position, null timestamps last."""
    return struct(
        *_nulls_last("datetime"), *_nulls_last("msg_id"), "lat", "lon", *extra_cols
    )


def recency_order(*extra_cols: Column | str, leading: str | None = None) -> Column:
    """Like :func:`history_order` with null timestamps first, so the maximum key is the latest.

    If given, the ``leading`` column takes precedence over the timestamp.
    """
    leading_cols = [leading] if leading else []
    return struct(
        *leading_cols, "datetime", *_nulls_last("msg_id"), "lat", "lon", *extra_cols
    )
