"""Test source mixing against iterative references for apportionment and target redistribution."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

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
from waymarts.llm.mixing import Mixture, sainte_lague

CORPUS = [
    *generate_documents(300),
    *EDGE_CASE_DOCUMENTS,
    Document(2000, generate_text(1, 30), source="Zines"),
    Document(2001, None, source="empty"),
    *[Document(2002, generate_text(2, 50), source="copies")] * 150,
]


def reference_sainte_lague(votes: list[float], total_seats: int) -> list[int]:
    seats = [0] * len(votes)
    for _ in range(total_seats):
        seats[max(range(len(votes)), key=lambda i: votes[i] / (2 * seats[i] + 1))] += 1
    return seats


def reference_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped_weights.values()
        )
        targets = {
            source: scale * weight for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped_weights
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return {source: (capped | targets)[source] for source in weights}
        capped |= newly_capped


def total_by_source(pairs) -> Counter:
    totals = Counter()
    for source, amount in pairs:
        totals[source] += amount
    return totals


@pytest.fixture(scope="module")
def plan(spark) -> list:
    return Mixture((5, 2, 1)).plan(table(spark, CORPUS, clashing=True)).collect()


@pytest.fixture(scope="module")
def targets() -> dict:
    sizes = total_by_source((d.source, len(split_words(d.text))) for d in CORPUS)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    return reference_targets(
        sizes, dict(zip(sorted_sources, itertools.cycle((5, 2, 1))))
    )


@pytest.mark.parametrize("seed", range(3))
def test_sainte_lague_matches_sequential_reference(spark, seed):
    rng = random.Random(seed)
    votes = [0.0, 6.0, 6.0, 18.0, *(rng.lognormvariate(0, 3) for _ in range(seed * 12))]
    seat_totals = [0, 1, 2, 3, 7, 7, 40, 1_001]
    parties_df = spark.createDataFrame(
        list(enumerate(votes)), "party int, votes double"
    )
    assert to_multiset(
        sainte_lague(parties_df, seat_totals, len(votes), sum(votes))
    ) == to_multiset(
        (index, party, seats)
        for index, total_seats in enumerate(seat_totals)
        for party, seats in enumerate(reference_sainte_lague(votes, total_seats))
    )


def test_plan_meets_targets_capped_at_three_epochs(plan, targets):
    assert to_multiset(
        (row.doc_id, row.source, row.size) for row in plan
    ) == to_multiset((d.doc_id, d.source, len(split_words(d.text))) for d in CORPUS)
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert (targets["Zines"], targets["empty"]) == (90, 0)
    sampled_words = total_by_source((row.source, row.taken) for row in plan)
    assert all(
        abs(sampled_words[source] - target) <= 64 for source, target in targets.items()
    )
    assert all(0 <= row.taken <= 3 * row.size for row in plan)


def test_each_shard_gets_its_allocated_blocks_per_source(plan, targets):
    num_blocks = round(sum(targets.values()) / 64)
    max_words = {row.source: 3 * row.source_size for row in plan}
    for shard in range(8):
        allocated_blocks = reference_sainte_lague(
            list(targets.values()), num_blocks * (shard + 1) // 8
        )
        cumulative_words = total_by_source(
            (row.source, draw.words)
            for row in plan
            for draw in row.draws
            if draw.shard <= shard
        )
        for source, count in zip(targets, allocated_blocks):
            assert cumulative_words[source] == min(64 * count, max_words[source])
    assert all(d.first_word + d.words <= row.size for row in plan for d in row.draws)


def test_sampling_depends_on_seed_not_row_order_or_partitioning(spark, plan):
    shuffled_df = table(spark, reversed(CORPUS), clashing=True).repartition(5)

    def sample_with_seed(seed: int) -> Counter:
        return to_multiset(
            Mixture((5, 2, 1), seed=seed).plan(shuffled_df).select("doc_id", "taken")
        )

    assert (
        sample_with_seed(0)
        == to_multiset((row.doc_id, row.taken) for row in plan)
        != sample_with_seed(1)
    )


def test_resamples_whole_rows_by_named_source_weights(spark):
    docs_df = table(spark, CORPUS, clashing=True)
    mixed_df = Mixture({"books": 3, "copies": 1, None: 9}, share=0.1).apply(docs_df)
    rows = documents_in(mixed_df)
    word_counts = total_by_source(
        (row[3], len(split_words(row[1]))) for row in rows.elements()
    )
    remaining_words = 0.1 * sum(len(split_words(d.text)) for d in CORPUS) - 360
    assert mixed_df.columns == docs_df.columns and set(rows) <= set(CORPUS)
    assert word_counts == pytest.approx(
        {None: 360, "books": 0.75 * remaining_words, "copies": remaining_words / 4},
        abs=150,
    )


def test_handles_distinct_source_per_document(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    documents = [
        Document(i, "word " * (i * i % 97), source=f"site {i:04}") for i in range(2_000)
    ]
    sizes = {document.source: len(split_words(document.text)) for document in documents}
    expected = reference_targets(sizes, dict(zip(sizes, itertools.cycle((5, 2, 1)))))
    plan = Mixture((5, 2, 1), block_words=1).plan(table(spark, documents)).collect()
    assert {row.source: row.target for row in plan} == pytest.approx(expected)
    assert sum(row.taken for row in plan) == sum(sizes.values())
    assert all(abs(row.taken - row.target) < 1 for row in plan)


def test_samples_nothing_from_empty_input_or_empty_texts(spark):
    assert Mixture((1,)).apply(table(spark, [])).count() == 0
    plan_df = Mixture((1,)).plan(table(spark, [Document(1, None), Document(2, "")]))
    assert to_multiset(plan_df.select("doc_id", "target", "taken")) == to_multiset(
        [(1, 0.0, 0), (2, 0.0, 0)]
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        Mixture({"web": -1})
