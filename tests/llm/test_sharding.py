"""Test that k-d tree shards cover all rows, are balanced by size and are clustered by metadata."""

from __future__ import annotations

import zlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import expr

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    Document,
    to_multiset,
    documents_in,
    generate_documents,
    generate_text,
    table,
)
from waymarts.llm.sharding import assign_shards, shard_documents


def group_by_shard(assignment_df) -> dict[int, list]:
    shards = defaultdict(list)
    for row in assignment_df.collect():
        shards[row.shard].append(row)
    for rows in shards.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return shards


@pytest.mark.parametrize("count", [1, 8, 150])
def test_shard_sizes_are_balanced_despite_skew_from_duplicates(spark, count):
    documents = [*generate_documents(800), *[Document(5, generate_text(5))] * 400]
    shards = group_by_shard(assign_shards(table(spark, documents), shards=count))
    shard_sizes = [sum(row.size for row in shards[shard]) for shard in range(count)]
    max_doc_size = max(len(document.text) for document in documents) + 1
    assert sum(shard_sizes) == sum(len(document.text) + 1 for document in documents)
    assert all(
        abs(size - sum(shard_sizes) / count) <= max_doc_size for size in shard_sizes
    )


def test_uniform_grid_splits_into_quadrants_of_target_size(spark):
    grid_df = spark.range(400).selectExpr(
        "id AS doc_id",
        "'123456789' AS text",
        "id % 20 AS x",
        "date_add(DATE '2024-01-01', int(id DIV 20)) AS day",
    )
    shards = group_by_shard(
        assign_shards(grid_df, target_bytes=1_000, dimensions=["x", "day"])
    )
    assert {row.doc_id: shard for shard, rows in shards.items() for row in rows} == {
        i: 2 * (i % 20 >= 10) + (i >= 200) for i in range(400)
    }


def test_splits_at_byte_weighted_median(spark):
    documents = [
        Document(i, "x" * size) for i, size in enumerate([9, 9, 9, 9, 9, 19, 29, 39])
    ]
    shards = group_by_shard(
        assign_shards(table(spark, documents), shards=2, dimensions=["n_chars"])
    )
    assert {row.doc_id for row in shards[1]} == {6, 7}


def test_edge_case_rows_are_assigned_independently_of_input_order(spark):
    corpus = [*generate_documents(40), *EDGE_CASE_DOCUMENTS]
    edge_case_doubles = expr(
        "double(element_at(array('NaN', 'Infinity', '1'), 1 + length(text) % 3))"
    )
    documents_df = table(spark, corpus, clashing=True).withColumn(
        "x", edge_case_doubles
    )
    options = {"shards": 4, "dimensions": ["x", "lang", "size", "doc_id"]}
    assignment_df = assign_shards(documents_df, **options)
    encoded_docs = [
        (document.doc_id, (document.text or "").encode()) for document in corpus
    ]
    assert set(group_by_shard(assignment_df)) <= set(range(4))
    assert to_multiset(
        assignment_df.select("doc_id", "size", "text_crc32")
    ) == to_multiset(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded_docs
    )
    assert to_multiset(
        assign_shards(documents_df.repartition(3), **options)
    ) == to_multiset(assignment_df)
    sharded_df = shard_documents(documents_df, assignment_df).select("row.*")
    assert sharded_df.columns == documents_df.columns and documents_in(
        sharded_df
    ) == to_multiset(corpus)


@pytest.mark.parametrize("rows", [0, 1])
def test_fewer_documents_than_shards(spark, rows):
    assert (
        assign_shards(table(spark, generate_documents(rows)), shards=8).count() == rows
    )
