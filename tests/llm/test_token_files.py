"""Test that token files round-trip token IDs in order and are readable without this library."""

from __future__ import annotations

import hashlib
import shutil
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    Document,
    to_multiset,
    generate_documents,
    table,
)
from waymarts.errors import InputError
from waymarts.llm.token_files import read_token_files, write_token_files
from waymarts.llm.tokens import get_tokenizer_path

TOKENIZER = get_tokenizer_path("word_bpe_49k.json")
CORPUS = [*EDGE_CASE_DOCUMENTS, *reversed(generate_documents(1_200))]


def reference_token_ids(
    documents: list[Document], end_id: int = 1
) -> list[tuple[int | None, bytes]]:
    tokenizer = Tokenizer.from_file(str(TOKENIZER))
    encodings = tokenizer.encode_batch(
        [d.text or "" for d in documents], add_special_tokens=False
    )
    serialised = [
        np.array([*encoding.ids, end_id], "<u4").tobytes() for encoding in encodings
    ]
    return [(document.doc_id, ids) for document, ids in zip(documents, serialised)]


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("tokens") / "with spaces é"
    documents_df = table(spark, CORPUS, clashing=True)
    write_token_files(
        documents_df, str(folder), TOKENIZER, end_id=1, file_text_bytes=400_000
    )
    return folder


def test_round_trip_returns_all_rows_in_doc_id_order(spark, dataset):
    rows = read_token_files(spark, str(dataset)).sort("start").collect()
    assert to_multiset((row.doc_id, row.ids) for row in rows) == to_multiset(
        reference_token_ids(CORPUS)
    )
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows])[:-1],
    ]
    assert all(4 * row.n_tokens == len(row.ids) for row in rows)
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids[:3] == [None] * 3 and doc_ids[3:] == sorted(doc_ids[3:])
    assert len(list(dataset.glob("data/part-*.tokens"))) > 2


def test_reads_selected_documents_via_index(spark, dataset):
    selected_df = read_token_files(spark, str(dataset), "doc_id IN (7, 900)").select(
        "doc_id", "ids"
    )
    assert to_multiset(selected_df) == to_multiset(
        reference_token_ids([d for d in CORPUS if d.doc_id in (7, 900)])
    )


def test_frames_are_standard_zstd_and_dictionary_improves_short_frame_compression(
    dataset,
):
    dict_bytes = (dataset / "dictionary.zdict").read_bytes()
    zstd_dict = zstandard.ZstdCompressionDict(dict_bytes)
    short_entries = [
        e for e in pq.read_table(dataset / "index").to_pylist() if e["n_tokens"] < 150
    ]
    size_without_dict = 0
    for entry in short_entries:
        content = (dataset / "data" / entry["file"]).read_bytes()
        frame = content[entry["offset"] : entry["offset"] + entry["length"]]
        token_bytes = zstandard.ZstdDecompressor(zstd_dict).decompress(frame)
        assert content[9:41] == hashlib.sha256(dict_bytes).digest()
        assert len(token_bytes) == 2 * entry["n_tokens"]
        size_without_dict += len(
            zstandard.ZstdCompressor(write_checksum=True).compress(token_bytes)
        )
    assert (
        zstd_dict.dict_id()
        and sum(entry["length"] for entry in short_entries) < 0.85 * size_without_dict
    )


def test_detects_dictionary_mismatch(spark, dataset, tmp_path):
    dataset_copy = shutil.copytree(dataset, tmp_path / "copy")
    # Deliberately corrupted for the test.
    (dataset_copy / "dictionary.zdict").write_bytes(b"another dictionary")
    with pytest.raises(PythonException, match="not written with the dictionary"):
        read_token_files(spark, str(dataset_copy)).collect()


@pytest.mark.parametrize(
    "documents", [[], [Document(1, None)], generate_documents(3)], ids=["0", "1", "3"]
)
def test_round_trip_with_too_few_training_samples_and_ids_over_16_bits(
    spark, tmp_path, documents
):
    write_token_files(table(spark, documents), str(tmp_path), TOKENIZER, end_id=70_000)
    tokens_df = read_token_files(spark, str(tmp_path)).select("doc_id", "ids")
    assert to_multiset(tokens_df) == to_multiset(reference_token_ids(documents, 70_000))


def test_heavily_duplicated_rows_are_split_across_files(spark, tmp_path):
    duplicates_df = spark.range(0, 4_000, 1, 16).selectExpr(
        "7 AS doc_id", "repeat('word ', 20) AS text"
    )
    write_token_files(
        duplicates_df, str(tmp_path), TOKENIZER, end_id=1, file_text_bytes=100_000
    )
    rows_per_file = Counter(pq.read_table(tmp_path / "index")["file"].to_pylist())
    assert len(rows_per_file) == 4 and max(rows_per_file.values()) <= 1_500
    offsets_df = read_token_files(spark, str(tmp_path)).select("start")
    assert to_multiset(offsets_df) == to_multiset((21 * i,) for i in range(4_000))


def test_rejects_non_empty_output_directory(spark, dataset):
    with pytest.raises(InputError, match="not empty"):
        write_token_files(table(spark, []), str(dataset), TOKENIZER, end_id=1)
