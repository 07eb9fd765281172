"""Test that each corpus pipeline stage transforms the previous stage's output."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    Document,
    documents_in,
    generate_documents,
    generate_text,
    table,
    split_words,
)
from waymarts.sources.scratch import materialize

LONG_TEXT = generate_text(50, 3_000)
# This is a fake credential, used only for testing.
DOCUMENT_WITH_SECRET = Document(503, f"{generate_text(503)} password: hunter2hunter2")
INJECTED_DOCUMENTS = [
    Document(500, generate_text(500).upper()),
    Document(501, LONG_TEXT),
    Document(502, f"{LONG_TEXT} more"),
    DOCUMENT_WITH_SECRET,
]


def run_stages(spark, docs_df) -> list:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(docs_df := materialize(stage(spark, docs_df, "unused")))
    return results


def test_applies_every_stage_to_corpus_with_edge_cases(spark):
    docs_df = table(
        spark,
        [*generate_documents(120), *INJECTED_DOCUMENTS, *EDGE_CASE_DOCUMENTS],
        clashing=True,
    )
    *intermediate_dfs, segments_df = run_stages(spark, docs_df)
    assert all(df.dtypes == docs_df.dtypes for df in intermediate_dfs)
    filtered, deduplicated, redacted, mixed = map(documents_in, intermediate_dfs)

    too_short = [
        document
        for document in EDGE_CASE_DOCUMENTS
        if len(split_words(document.text)) < 10
    ]
    assert documents_in(docs_df) - filtered == Counter(
        [INJECTED_DOCUMENTS[0], *too_short]
    )
    assert Counter(row[0] for row in (filtered - deduplicated).elements()) == {
        502: 1,
        1011: 2,
        1014: 1,
    }
    assert list(deduplicated - redacted) == [DOCUMENT_WITH_SECRET]
    assert list(redacted - deduplicated) == [
        DOCUMENT_WITH_SECRET._replace(text=f"{generate_text(503)} [REDACTED]")
    ]
    assert set(mixed) <= set(redacted) and max(mixed.values()) == 3
    assert Counter(
        segment.doc_id for segment in segments_df.filter("start = 0").collect()
    ) == Counter(row[0] for row in mixed.elements())


@pytest.mark.parametrize(
    "documents", [[], [Document(1, None)]], ids=["no rows", "none kept"]
)
def test_empty_or_fully_filtered_input_returns_no_rows(spark, tmp_path, documents):
    table(spark, documents).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
