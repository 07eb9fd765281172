"""Store token ids as one Zstandard frame per document, compressed with a shared dictionary.

Separate frames let a reader fetch a document with one small read. Short frames compress poorly on
their own; a dictionary trained on serialised id arrays compensates for this. A dataset contains:

- ``dictionary.zdict``: the shared dictionary;
- ``data/part-*.tokens``: a header with the id width and the dictionary's SHA-256, followed by
  frames of little-endian ids, in ascending ``doc_id`` order across all files;
- ``index``: a Parquet table of ``doc_id, start, n_tokens, file, offset, length``. It is written
  last, so its presence marks the dataset as complete.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import struct
from collections.abc import Iterable, Iterator
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from waymarts.llm import storage
from waymarts.llm.batches import (
    CHUNK_BYTES,
    to_record_batch,
    iter_rows,
    iter_text_chunks,
    limit_arrow_batch_size,
)
from waymarts.llm.documents import doc_id, text_or_empty
from waymarts.llm.offsets import exclusive_running_sum
from waymarts.llm.tokens import Encoder
from waymarts.sources.files import FilePath
from waymarts.sources.scratch import materialize

FILE_TEXT_BYTES = 160 << 20
DICTIONARY_BYTES = 110 << 10
# The dictionary targets short documents, so it is trained only on texts up to this size.
SHORT_TEXT_BYTES = 4 << 10

_MAGIC = b"TOKZSTD1"
# Magic number, bytes per id, and the SHA-256 of the dictionary.
_HEADER_FORMAT = "<8sB32s"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_MIN_SAMPLES = 16
_IDS_PER_READ = 1 << 20
_INDEX_SCHEMA = pa.schema(
    {"doc_id": "int64", "file": "string"}
    | dict.fromkeys(["offset", "length", "start_in_file", "n_tokens"], "int64")
)
_DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": "int64", "start": "int64", "n_tokens": "int64", "ids": "binary"}
)


def write_token_files(
    documents_df: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    end_id: int,
    max_training_docs: int = 4_000,
    level: int = 3,
    file_text_bytes: int = FILE_TEXT_BYTES,
) -> None:
    """Tokenize each text, append ``end_id``, and write the ids to ``folder``, which must be empty.

    The dictionary is trained on at most ``max_training_docs`` short documents, sampled by hash.
    If the sample is too small to train on, its raw ids are used as the dictionary.

    Null text is treated as empty and yields only the end id. Long texts still use a single frame.
    Every row is written, including duplicates. Null document ids sort first, and ties are broken
    by a hash of the text. Other columns are ignored. Empty input produces an empty dataset.
    """
    if min(max_training_docs, file_text_bytes) < 1:
        raise ValueError("training_documents and file_text_bytes must be positive")
    spark = documents_df.sparkSession
    root = storage.require_empty_folder(spark, folder)
    limit_arrow_batch_size(spark)
    texts_df = documents_df.select(
        doc_id(), text_or_empty().cast("binary").alias("text")
    )
    sample, total_bytes = _sample_and_estimate_size(texts_df, max_training_docs)

    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    dictionary = _train_dictionary(
        Encoder(tokenizer_json, end_id).encode(sample), level
    )
    with storage.create(f"{root}/dictionary.zdict") as file:
        file.write(dictionary)
    broadcast = spark.sparkContext.broadcast((tokenizer_json, dictionary))

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer_json, dictionary = broadcast.value
        return _write_file(
            batches, root, Encoder(tokenizer_json, end_id), dictionary, level
        )

    parallelism = min(spark.sparkContext.defaultParallelism, total_bytes // CHUNK_BYTES)
    n_files = max(math.ceil(total_bytes / file_text_bytes), parallelism, 1)
    # Salt with the source partition id so heavily duplicated rows can be split across files.
    sort_cols = [col("doc_id"), xxhash64("text"), col("origin")]
    salted_df = texts_df.withColumn("origin", spark_partition_id())
    sorted_df = salted_df.repartitionByRange(n_files, *sort_cols).sortWithinPartitions(
        *sort_cols
    )
    entries_df = materialize(
        sorted_df.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA))
    )
    _index(entries_df).write.parquet(f"{folder}/index")


def read_token_files(
    spark: SparkSession, folder: str, where: Column | str = "true"
) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` for the documents whose index rows match ``where``.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian 32-bit ids.
    Only matching frames are read. A corrupt frame or a mismatched dictionary raises an error.
    """
    root = FilePath(spark, folder).uri()
    with storage.open_random_access(f"{root}/dictionary.zdict") as file:
        dictionary = file.read()

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name, entries in itertools.groupby(
            iter_rows(batches), itemgetter("file")
        ):
            yield from _read_file(f"{root}/data/{file_name}", entries, dictionary)

    index_df = spark.read.parquet(f"{folder}/index").where(where)
    partitioned_df = storage.partition_by_file(
        index_df, f"{folder}/data", ["file", "offset"]
    )
    return partitioned_df.mapInArrow(
        read_partition, from_arrow_schema(_DOCUMENT_SCHEMA)
    )


def _sample_and_estimate_size(df: DataFrame, n_samples: int) -> tuple[list[bytes], int]:
    """Sample up to ``n_samples`` distinct short texts and estimate total bytes in one aggregation.

    Unsampled texts are summed as a single group, and duplicates cannot dominate the sample.
    """
    bucket = pmod(xxhash64("doc_id", "text"), lit(max(df.count(), 1)))
    sampled = when(
        (bucket < n_samples) & (F.length("text") <= SHORT_TEXT_BYTES), col("text")
    )
    sizes_df = df.groupBy(sampled.alias("chosen")).agg(
        F.sum(F.length("text")).alias("size")
    )
    rows = sizes_df.sort(isnotnull("chosen"), xxhash64("chosen")).take(n_samples + 1)
    sample = [row.chosen for row in rows if row.chosen is not None]
    return sample[:n_samples], sum(row.size for row in rows)


def _train_dictionary(token_arrays: list[np.ndarray], level: int) -> bytes:
    samples = [ids.tobytes() for ids in token_arrays]
    content = b"".join(samples)
    if len(samples) < _MIN_SAMPLES or len(content) <= DICTIONARY_BYTES:
        return content[-DICTIONARY_BYTES:]
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=200, d=6, level=level
    ).as_bytes()


def _write_file(
    batches: Iterable[pa.RecordBatch],
    root: str,
    encoder: Encoder,
    dictionary: bytes,
    level: int,
) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(
        level,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    file_name = storage.part_name(".tokens")
    offset = _HEADER_BYTES
    start = 0
    with storage.create(f"{root}/data/{file_name}") as file:
        dictionary_hash = hashlib.sha256(dictionary).digest()
        file.write(
            struct.pack(_HEADER_FORMAT, _MAGIC, encoder.dtype.itemsize, dictionary_hash)
        )
        for chunk in iter_text_chunks(batches):
            entries = []
            for row, ids in zip(chunk, encoder.encode([row["text"] for row in chunk])):
                length = file.write(compressor.compress(ids.tobytes()))
                entries.append(
                    (row["doc_id"], file_name, offset, length, start, len(ids))
                )
                offset, start = offset + length, start + len(ids)
            yield to_record_batch(entries, _INDEX_SCHEMA)


def _index(entries_df: DataFrame) -> DataFrame:
    """Convert file-relative token offsets to global offsets using per-file token totals."""
    totals_df = entries_df.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    offsets_df = totals_df.select(
        "file", exclusive_running_sum(col("total"), [], ["file"]).alias("before")
    )
    index_df = entries_df.join(offsets_df, "file").selectExpr(
        "doc_id",
        "before + start_in_file AS start",
        "n_tokens",
        "file",
        "offset",
        "length",
    )
    return index_df.sortWithinPartitions("start")


def _read_file(
    uri: str, entries: Iterable[dict], dictionary: bytes
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    with storage.open_random_access(uri) as file:
        magic, width, dictionary_hash = struct.unpack(
            _HEADER_FORMAT, file.read_at(_HEADER_BYTES, 0)
        )
        if (magic, dictionary_hash) != (_MAGIC, hashlib.sha256(dictionary).digest()):
            raise ValueError(f"{uri} was not written with the dictionary beside it")
        for group in _coalesce_reads(entries):
            file.seek(group[0]["offset"])
            frames = pa.BufferReader(file.read(sum(entry["length"] for entry in group)))
            rows = []
            for entry in group:
                serialised = decompressor.decompress(frames.read(entry["length"]))
                ids = np.frombuffer(serialised, f"<u{width}").astype("<u4")
                rows.append((entry["doc_id"], entry["start"], len(ids), ids.tobytes()))
            yield to_record_batch(rows, _DOCUMENT_SCHEMA)


def _coalesce_reads(entries: Iterable[dict]) -> Iterator[list[dict]]:
    """Group contiguous frames into single reads, each with a bounded number of token ids."""
    group, prev_end = [], 0
    for entry in entries:
        if group and (
            entry["offset"] != prev_end
            or entry["start"] - group[0]["start"] >= _IDS_PER_READ
        ):
            yield group
            group = []
        group.append(entry)
        prev_end = entry["offset"] + entry["length"]
    if group:
        yield group
