"""Pack documents into training sequences so that lexically similar ones share a context window.

A first pass computes BM25 statistics over all documents. A single shuffle then orders the documents
by a MinHash of their words, to co-locate related ones, and range-partitions them evenly by bytes.
Each task splits its partition into shards of bounded size and builds an inverted index per shard.
The first document in a window is its seed, and the seed's nearest unused neighbours in the shard
fill the window. The last one is split at the window boundary and its remainder seeds the next
window, so only the last sequence of each task needs padding.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from waymarts.llm.batches import (
    CHUNK_BYTES,
    ROW_OVERHEAD_BYTES,
    to_record_batch,
    iter_text_chunks,
    limit_arrow_batch_size,
)
from waymarts.llm.bm25 import CorpusStatistics, InvertedIndex, TermCounts
from waymarts.llm.documents import doc_id, text_or_empty
from waymarts.llm.tokens import Encoder

TASK_BYTES = 160 << 20

_INTEGER_COLUMNS = (
    "doc_id",
    "occurrence",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
)
_PIECE_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in _INTEGER_COLUMNS),
        ("score", pa.float64()),
        ("ids", pa.binary()),
    ]
)
# Size of the id range reserved for each task's sequences and documents.
_IDS_PER_TASK = 1 << 32


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    window: int = 2_048,
    shard_bytes: int = CHUNK_BYTES,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Tokenize documents and split them into pieces that fill sequences of ``window`` tokens.

    Each piece holds ``length`` token ``ids`` (32-bit little-endian) from position ``start`` of a
    document with ``doc_tokens`` tokens, the last being ``end_id``. It is placed at ``offset`` in
    sequence ``sequence_id``; sequence ids are unique but not consecutive. ``score`` is the BM25
    score the document was selected with, or null for the first document of a shard.

    Null text is treated as empty and encodes to just ``end_id``. Long texts span several sequences.
    Every row is packed, including duplicate rows and null or duplicate ids, and ``occurrence``
    distinguishes them. Score ties are broken by order within the shard, and duplicate texts share
    a window only if their shard has nothing else left. Other columns are ignored. Empty input gives
    empty output.

    The result does not depend on how ``documents`` is partitioned, unless the duplicates of one row
    exceed half of ``task_bytes``. Each partition then salts its own duplicates across the tasks.
    """
    if min(window, shard_bytes, task_bytes) < 1:
        raise ValueError("window, shard_bytes and task_bytes must be positive")
    limit_arrow_batch_size(documents.sparkSession)
    sc = documents.sparkSession.sparkContext
    texts = documents.select(doc_id(), text_or_empty().cast("binary").alias("text"))
    # Broadcasts do not ship class definitions, so broadcast the fields as a dict.
    corpus = sc.broadcast(vars(CorpusStatistics.gather(texts)))
    tokenizer_config = sc.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    total_bytes = int(corpus.value["bytes_before"][-1])
    parallelism = min(sc.defaultParallelism, total_bytes // shard_bytes)
    tasks = max(math.ceil(total_bytes / task_bytes), parallelism, 1)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_config.value, end_id)
        packer = _Packer(encoder, CorpusStatistics(**corpus.value), window)
        return map(packer.pack, iter_text_chunks(batches, shard_bytes))

    hashed = texts.withColumn("lot", xxhash64("doc_id", "text"))
    return (
        hashed.mapInArrow(
            partial(
                _route,
                corpus=corpus,
                tasks=tasks,
                floods=_find_hot_keys(hashed, task_bytes // 2),
            ),
            "doc_id long, text binary, lot long, signature long, task int",
        )
        .repartitionById(tasks, "task")
        .sortWithinPartitions("signature", "lot")
        .mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))
    )


def _find_hot_keys(df: DataFrame, min_bytes: int) -> list[int]:
    """Return row hashes whose duplicates exceed ``min_bytes``, at most one per that many bytes."""
    total_bytes = F.sum(length("text").cast("long") + ROW_OVERHEAD_BYTES)
    flagged = df.groupBy("lot").agg(
        ((count("*") > 1) & (total_bytes > min_bytes)).alias("floods")
    )
    return [row.lot for row in flagged.where("floods").collect()]


def _salt_hot_key(row_hash: int, hot_key_counts: dict[int, int]) -> int:
    """Return a distinct salted hash for each occurrence of a hot key. Other keys are unchanged.

    Duplicate rows are interchangeable, so a retried task sends the same rows to the same partitions
    regardless of input order.
    """
    if row_hash not in hot_key_counts:
        return row_hash
    hot_key_counts[row_hash] += 1
    salted_key = struct.pack(
        "<3q", row_hash, TaskContext.get().partitionId(), hot_key_counts[row_hash]
    )
    return int.from_bytes(xxhash.xxh64_digest(salted_key), "big", signed=True)


def _route(
    batches: Iterable[pa.RecordBatch],
    corpus: Broadcast[dict],
    tasks: int,
    floods: Sequence[int],
) -> Iterator[pa.RecordBatch]:
    """Assign documents to tasks. Those with the same lowest term share a range sized by their bytes.

    Row hashes spread documents over that range, so a large group of duplicates is split across as
    many tasks as it fills. ``floods`` lists the hot keys to salt.
    """
    byte_offsets = corpus.value["bytes_before"]
    hot_key_counts = dict.fromkeys(floods, 0)
    for chunk in iter_text_chunks(batches):
        doc_ids, texts = ([row[name] for row in chunk] for name in ("doc_id", "text"))
        row_hashes = [_salt_hot_key(row["lot"], hot_key_counts) for row in chunk]
        terms = TermCounts(texts)
        min_terms = terms.lowest()
        range_bytes = byte_offsets[min_terms + 1] - byte_offsets[min_terms]
        positions = (
            byte_offsets[min_terms]
            + (np.array(row_hashes) / 2.0**64 + 0.5) * range_bytes
        )
        task_ids = np.minimum(positions / byte_offsets[-1] * tasks, tasks - 1).astype(
            np.int32
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "text": pa.array(texts, pa.binary()),
                "lot": pa.array(row_hashes, pa.int64()),
                "signature": terms.signatures(),
                "task": task_ids,
            }
        )


class _Packer:
    """Packs the shards of one task. A partially filled window carries over to the next shard."""

    def __init__(self, encoder: Encoder, corpus: CorpusStatistics, window: int):
        self._encoder = encoder
        self._corpus = corpus
        self._window = window
        self._ids_packed = self._documents_packed = 0

    def pack(self, shard: list[dict]) -> pa.RecordBatch:
        texts = [row["text"] for row in shard]
        encoded = self._encoder.encode(texts)
        base_id = shard[0]["task"] * _IDS_PER_TASK
        pieces = []
        for doc_idx, score in self._greedy_order(texts, list(map(len, encoded))):
            token_ids = encoded[doc_idx].astype("<u4")
            start = 0
            doc_fields = (shard[doc_idx]["doc_id"], base_id + self._documents_packed)
            while start < len(token_ids):
                sequence_idx, offset = divmod(self._ids_packed + start, self._window)
                piece = token_ids[start : start + self._window - offset]
                position_fields = (
                    start,
                    len(piece),
                    len(token_ids),
                    base_id + sequence_idx,
                    offset,
                )
                pieces.append((*doc_fields, *position_fields, score, piece.tobytes()))
                start += len(piece)
            self._ids_packed += len(token_ids)
            self._documents_packed += 1
        return to_record_batch(pieces, _PIECE_SCHEMA)

    def _greedy_order(
        self, texts: Sequence[bytes], lengths: Sequence[int]
    ) -> list[tuple[int, float | None]]:
        """Return document indices in packing order, each with its BM25 score against its seed."""
        index = InvertedIndex(texts, self._corpus)
        first_index: dict[bytes, int] = {}
        text_ids = np.array(
            [first_index.setdefault(text, i) for i, text in enumerate(texts)]
        )
        unused = np.ones(len(texts), bool)
        order = [(0, None)]
        offset = self._ids_packed % self._window
        while len(order) < len(texts):
            last_idx, _ = order[-1]
            unused[last_idx] = False
            if (
                len(order) == 1
                or offset == 0
                or offset + lengths[last_idx] > self._window
            ):
                scores = index.search(last_idx)
                priorities = np.where(unused, scores, -np.inf)
            offset = (offset + lengths[last_idx]) % self._window
            priorities[last_idx] = -np.inf
            priorities[unused & (text_ids == text_ids[last_idx])] = -1.0
            best_idx = int(priorities.argmax())
            order.append((best_idx, float(scores[best_idx])))
        return order
