"""Deterministic hash-based sampling. Results depend on row values, never on row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnull,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from waymarts.operators.events import (
    MESSAGE_COLUMNS,
    MESSAGE_KEY,
    first_copies,
    located_messages,
)
from waymarts.operators.skew import explode_range

DEFAULT_SEED = 42


def sample_by_key(
    rows: DataFrame,
    keys: Sequence[Column | str],
    fraction: float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Keep all rows for about ``fraction`` of the keys. A smaller fraction yields a subset."""
    return rows.filter(_is_sampled(keys, fraction, seed))


def sample_log(log: DataFrame, fraction: float, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample about ``fraction`` of the users, with all their rows, and of the anonymous rows."""
    anonymous_key = xxhash64("event.datetime", "date", "lat", "lon")
    sampling_key = coalesce(
        "event.message_from", "event.subscription_user", anonymous_key
    )
    return sample_by_key(log, [sampling_key], fraction, seed)


def sample_messages(
    log: DataFrame, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each of a log's clean messages with probability ``fraction``.

    Messages with an id are sampled by key before deduplication. Identical messages without an id
    are indistinguishable; of ``n`` such rows, ``n * fraction`` are kept, using stochastic rounding
    for the fractional part.
    """
    has_no_id = isnull("msg_id")
    messages = located_messages(log).filter(
        has_no_id | _is_sampled(MESSAGE_KEY, fraction, seed)
    )
    size = floor(col("weight") * fraction + _uniform_hash(MESSAGE_COLUMNS, seed))
    sampled = explode_range(
        first_copies(messages), when(has_no_id, size).otherwise(1), "repeat"
    )
    return sampled.select(*MESSAGE_COLUMNS)


def _is_sampled(keys: Sequence[Column | str], fraction: float, seed: int) -> Column:
    if not 0 <= fraction <= 1:
        raise ValueError(f"a fraction must be from 0 to 1, not {fraction}")
    return _uniform_hash(keys, seed) < fraction


def _uniform_hash(columns: Sequence[Column | str], seed: int) -> Column:
    """Hash ``columns`` and ``seed`` to a deterministic pseudorandom value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(2**53)
