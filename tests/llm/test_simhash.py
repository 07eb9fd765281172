"""Test SimHash near-duplicate groups against brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    Document,
    to_multiset,
    documents_in,
    generate_documents,
    generate_text,
    table,
    split_words,
)
from waymarts.llm.simhash import SimHash, find_close_pairs


def reference_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    num_shingles = max(len(words) - shingle_size + 1, 1) if words else 0
    hashes = [
        xxhash.xxh64(b" ".join(words[i : i + shingle_size]), 42).intdigest()
        for i in range(num_shingles)
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > num_shingles
    )


def reference_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return set(components.values())


def reference_duplicate_groups(fingerprints, radius: int) -> set[frozenset]:
    pairs = itertools.combinations(set(fingerprints), 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius]
    return reference_components(fingerprints, edges)


def generate_similar_fingerprints(
    count: int, num_variable_bits: int, max_flips: int, seed: int
) -> list[int]:
    """Generate signed near-duplicate fingerprints by flipping random bits of one base value."""
    rng = random.Random(seed)
    base = rng.getrandbits(64)
    variable_bits = [63, *rng.sample(range(63), num_variable_bits)]
    fingerprints = {
        base
        ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, max_flips)))
        for _ in range(count)
    }
    return [fp - 2**64 * (fp >> 63) for fp in fingerprints]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_pair_search_matches_brute_force_per_bucket(radius):
    fingerprints = (generate_similar_fingerprints(500, 20, 9, radius) * 2)[:450]
    bucket_ends = [1, 3, 64, 65, 128, 400, 450]
    expected = {
        (i, j)
        for start, end in zip([0, *bucket_ends], bucket_ends)
        for i, j in itertools.combinations(range(start, end), 2)
        if ((fingerprints[i] ^ fingerprints[j]) % 2**64).bit_count() <= radius
    }
    actual = list(
        zip(*find_close_pairs(np.array(fingerprints), np.array(bucket_ends), radius))
    )
    assert len(actual) == len(expected) and set(actual) == expected


@pytest.mark.parametrize("max_bucket", [16, 4_096])
def test_splitting_oversized_buckets_preserves_components(spark, settings, max_bucket):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    fingerprints = generate_similar_fingerprints(
        900, 22, 7, seed=1
    ) + generate_similar_fingerprints(100, 60, 30, seed=2)
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = SimHash(max_bucket=max_bucket).links(fingerprints_df).collect()
    expected = reference_duplicate_groups(fingerprints, 2)
    assert (
        reference_components(fingerprints, edges) == expected
        and 50 < len(expected) < len(fingerprints) - 200
    )


@pytest.fixture(scope="module")
def corpus() -> list[Document]:
    original = generate_text(7, 2_000)
    near_duplicates = [Document(500 + i, f"{original} ending{i}") for i in range(12)]
    uppercase_doc = Document(600, generate_text(3, 131).upper())
    return [
        *generate_documents(30),
        *near_duplicates,
        uppercase_doc,
        Document(None, generate_text(4, 168)),
        *EDGE_CASE_DOCUMENTS,
    ]


@pytest.fixture(scope="module")
def expected(corpus) -> list[tuple[Document, int, frozenset, int | None]]:
    """Return each document with its fingerprint, duplicate group and the group's minimum ID."""
    fingerprints = [reference_fingerprint(document.text) for document in corpus]
    groups = {
        fp: members
        for members in reference_duplicate_groups(fingerprints, 2)
        for fp in members
    }

    def get_min_id(members: frozenset) -> int | None:
        doc_ids = [d.doc_id for d, fp in zip(corpus, fingerprints) if fp in members]
        return min((doc_id for doc_id in doc_ids if doc_id is not None), default=None)

    return [
        (d, fp, groups[fp], get_min_id(groups[fp]))
        for d, fp in zip(corpus, fingerprints)
    ]


def test_components_match_brute_force(spark, corpus, expected):
    rows = SimHash().components(table(spark, corpus, clashing=True)).collect()
    assert to_multiset(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    ) == to_multiset(
        (document.doc_id, fp, min_id) for document, fp, _, min_id in expected
    )
    component_ids = {row.doc_id: row.component_id for row in rows}
    assert (component_ids[511], component_ids[600], component_ids[1003]) == (
        500,
        3,
        1001,
    )


def test_deduplicate_keeps_one_row_per_group_and_preserves_columns(
    spark, corpus, expected
):
    documents_df = table(spark, corpus, clashing=True)
    deduplicated_df = SimHash().deduplicate(documents_df)
    representatives = {
        group: d for d, _, group, min_id in expected if d.doc_id == min_id
    }
    assert deduplicated_df.columns == documents_df.columns
    assert documents_in(deduplicated_df) == to_multiset(representatives.values())


@pytest.mark.parametrize("size", [1, 5])
def test_fingerprints_match_reference_for_custom_shingle_sizes(spark, size):
    documents = [
        Document(1, "Three short words"),
        Document(2, generate_text(2)),
        Document(3, "a b"),
    ]
    rows = SimHash(shingle_words=size).fingerprints(table(spark, documents)).collect()
    assert {row.key.doc_id: row.fingerprint % 2**64 for row in rows} == {
        document.doc_id: reference_fingerprint(document.text, size)
        for document in documents
    }


def test_empty_input_has_no_components(spark):
    assert SimHash().components(table(spark, [])).count() == 0


def test_rejects_infeasible_max_bucket_size():
    with pytest.raises(ValueError, match="cannot always be divided"):
        SimHash(max_distance=5, max_bucket=16)
