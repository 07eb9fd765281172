"""Helpers for operators that process Arrow batches on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# Approximate amount of text a task processes at a time, which bounds its memory usage.
CHUNK_BYTES = 4 << 20
# Estimated size of a document, excluding its text.
ROW_OVERHEAD_BYTES = 256

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_CONVERSION_BATCH_ROWS = 256


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at ``CHUNK_BYTES``, unless the session sets its own limit.

    Each task holds several off-heap copies of a batch, and the default limit is 64 MB per batch.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dictionaries, converting each batch in small slices."""
    for batch in batches:
        for start in range(0, batch.num_rows, _CONVERSION_BATCH_ROWS):
            yield from batch.slice(start, _CONVERSION_BATCH_ROWS).to_pylist()


def to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from tuples that match ``schema``."""
    columns = [[row[i] for row in rows] for i in range(len(schema))]
    return pa.record_batch(columns, schema=schema)


def row_bytes(text: bytes) -> int:
    """Estimate a document's size in bytes, including row overhead so empty documents count too."""
    return len(text) + ROW_OVERHEAD_BYTES


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[list[dict]]:
    """Group rows with binary ``text`` into chunks, yielding each once it reaches ``target_bytes``.

    Rows are never split, and the last chunk may be smaller.
    """
    chunk, buffered_bytes = [], 0
    for row in iter_rows(batches):
        chunk.append(row)
        buffered_bytes += row_bytes(row["text"])
        if buffered_bytes >= target_bytes:
            yield chunk
            chunk, buffered_bytes = [], 0
    if chunk:
        yield chunk


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (lengths.cumsum() - lengths), lengths
    )
