"""Test that the built-in queries cover every input ID and return flat, stable schemas."""

from __future__ import annotations

import pytest

from waymarts.llm import queries

COLUMNS = {
    queries.near_duplicate_groups: "doc_id bigint, fingerprint string, component_id bigint",
    queries.secret_findings: (
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, "
        "spans string"
    ),
    queries.document_shards: (
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
        "grown_shard int"
    ),
    queries.quality_verdicts: (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean, outliers string"
    ),
    queries.source_mix: (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint, source string"
    ),
    queries.packed_sequences: (
        "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
        "sequence_id bigint, offset bigint, score double"
    ),
    queries.stored_token_ids: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    queries.archived_pages: (
        "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
        "refers_to bigint"
    ),
}


@pytest.mark.parametrize("query", COLUMNS, ids=lambda query: query.__name__)
def test_query_returns_expected_schema_and_all_ids(spark, data_dir, query):
    result_df = query(spark, f"{data_dir}/sf0.001")
    assert ", ".join(map(" ".join, result_df.dtypes)) == COLUMNS[query]
    id_col = result_df.columns[0]
    table_name = {"doc_id": "documents", "page_id": "pages"}[id_col]
    source_df = spark.read.parquet(f"{data_dir}/sf0.001/{table_name}.parquet")
    assert {row[id_col] for row in result_df.collect()} == {
        row[id_col] for row in source_df.collect()
    }
