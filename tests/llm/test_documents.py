"""Test that per-document results join back to their rows with only one shuffle of the text."""

from __future__ import annotations

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    Document,
    to_multiset,
    documents_in,
    get_physical_plan,
    table,
)
from waymarts.llm.documents import row_key, join_document_rows
from waymarts.sources.scratch import materialize


def test_materialized_keys_join_back_with_one_shuffle_per_side(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    corpus = [
        *EDGE_CASE_DOCUMENTS,
        Document(1, "a", "en", None),
        Document(1, "a", None, "en"),
    ]
    docs_df = table(spark, corpus, clashing=True)
    joined_df = join_document_rows(
        materialize(docs_df.select(row_key())), docs_df
    ).select("row.*")
    assert get_physical_plan(joined_df).count("Exchange") == 2
    assert documents_in(joined_df) == to_multiset(corpus)
