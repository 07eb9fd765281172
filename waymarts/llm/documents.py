"""Helpers for reading document tables and joining operator results back to the input rows.

Operators work on narrow rows that carry a :func:`row_key` instead of the text. They never add
columns to their input, which avoids column name collisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, xxhash64

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_TYPE = "struct<doc_id long, digest long>"


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Return the text column cast to string, with nulls replaced by empty strings."""
    return coalesce(col(column).cast("string"), lit("")).alias(column)


def row_key() -> Column:
    """Return a ``struct<doc_id, digest>`` key that identifies rows despite null or duplicate ids.

    Only rows that are equal in every column share a key.
    """
    other_columns = to_json(struct("*").dropFields("text"))
    # Match the type of a key read back from storage. Casting in a join would add a shuffle.
    return struct(doc_id(), xxhash64("text", other_columns)).cast(KEY_TYPE).alias("key")


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Return ``key, row``: each document's row key and its full row as a struct."""
    return documents.select(row_key(), struct("*").alias("row"))


def join_document_rows(results: DataFrame, documents: DataFrame) -> DataFrame:
    """Join ``results`` to ``documents`` on ``key``, adding the original row as the struct ``row``.

    The texts are shuffled once, and duplicate rows are dropped before the shuffle.
    """
    return results.join(to_keyed_rows(documents).dropDuplicates(["key"]), "key")
