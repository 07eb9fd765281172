"""Test that fingerprint decoding (peeling) matches a direct diff of the paragraph sets."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql.functions import array, col, explode, left, lit

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, to_multiset, get_physical_plan, table
from waymarts.llm.fingerprints import (
    WIDTH,
    compare_versions,
    fingerprint,
    fingerprint_changes,
)


def reference_digests(text: str | None) -> set[int]:
    paragraphs = {line.strip(" \t\v\f\r") for line in (text or "").split("\n")} - {""}
    hashes = (
        xxhash.xxh64(paragraph.encode(), 42).intdigest() for paragraph in paragraphs
    )
    return {value - 2**64 * (value >> 63) for value in hashes}


def reference_changes(
    old: str | None, new: str | None
) -> tuple[list[int], list[int], float]:
    a = reference_digests(old)
    b = reference_digests(new)
    return sorted(a - b), sorted(b - a), len(a & b) / len(a | b) if a | b else 1.0


def make_paragraphs(numbers) -> str:
    return "\n".join(f"Paragraph {number}." for number in numbers)


ONE_EDIT = (
    make_paragraphs(range(5_000)),
    make_paragraphs([*range(2_000), -1, *range(2_001, 5_000)]),
)
REWRITTEN = (make_paragraphs(range(3_000)), make_paragraphs(range(2_900, 6_000)))
REORDERED = ("One\nTwo\nOne", "  Two \r\n\n\nOne")


@pytest.fixture(scope="module")
def compared(spark) -> dict:
    rng = random.Random(0)

    def sample_paragraphs() -> str:
        return make_paragraphs(rng.sample(range(60), rng.randint(0, 50)))

    pairs = [ONE_EDIT, REWRITTEN, REORDERED, (None, ""), (None, "New"), ("Old", None)]
    pairs += [(sample_paragraphs(), sample_paragraphs()) for _ in range(300)]
    rows = [(i, *pair) for i, pair in enumerate(pairs)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, revised string")
    return {
        pairs[row.doc_id]: row
        for row in compare_versions(docs_df, ["revised"]).collect()
    }


def test_diffs_and_jaccard_similarity_match_reference(compared):
    for pair, row in compared.items():
        assert tuple(row.versions.revised.changes)[:3] == reference_changes(*pair)


def test_only_large_diffs_require_wider_fingerprints(compared):
    assert compared[ONE_EDIT].versions.revised.changes.width == WIDTH
    assert compared[REWRITTEN].versions.revised.changes.width > 1_000
    assert len(compared[ONE_EDIT].fingerprint) < 1_000


def test_fingerprints_match_iff_paragraph_sets_match(compared):
    for (old, new), row in compared.items():
        fingerprints_match = row.fingerprint == row.versions.revised.fingerprint
        assert fingerprints_match == (reference_digests(old) == reference_digests(new))


def test_decodes_small_diffs_from_stored_fingerprints(spark):
    pairs_df = spark.createDataFrame(
        [ONE_EDIT, ("", ""), REWRITTEN], "old string, new string"
    )
    old, new = col("old"), col("new")
    stored_df = pairs_df.select(
        fingerprint(old), fingerprint(new), fingerprint(new, 16)
    )
    stored_df = spark.createDataFrame(
        stored_df.collect(), "old string, new string, wider string"
    )
    exploded_df = stored_df.select("old", explode(array("new", "wider")).alias("new"))
    changes = [
        row[0] for row in exploded_df.select(fingerprint_changes(old, new)).collect()
    ]
    assert tuple(changes[0])[:3] == reference_changes(*ONE_EDIT)
    assert tuple(changes[2])[:3] == ([], [], 1.0)
    assert changes[4] is None and changes[1::2] == [None] * 3


def test_compares_edge_case_rows_without_shuffle_or_python_udf(spark):
    docs_df = table(spark, EDGE_CASE_DOCUMENTS, clashing=True)
    result_df = compare_versions(
        docs_df.withColumn("row", left("text", lit(400))), ["row"]
    )
    assert to_multiset(
        result_df.select("doc_id", "versions.row.changes.likeness")
    ) == to_multiset(
        (d.doc_id, reference_changes(d.text, (d.text or "")[:400])[2])
        for d in EDGE_CASE_DOCUMENTS
    )
    assert "Exchange" not in get_physical_plan(
        result_df
    ) and "Python" not in get_physical_plan(result_df)


def test_empty_input_returns_no_fingerprints(spark):
    assert compare_versions(table(spark, []), ["lang"]).count() == 0
