"""Test that sequence packing is lossless, fills context windows and groups documents by BM25."""

from __future__ import annotations

import math
import pickle
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    Document,
    to_multiset,
    generate_documents,
    generate_text,
    table,
    make_texts_df,
)
from waymarts.llm.bm25 import K1, B, CorpusStatistics, InvertedIndex
from waymarts.llm.packing import pack_documents
from waymarts.llm.tokens import get_tokenizer_path

TOKENIZER = get_tokenizer_path("byte_bpe_50k.json")
TOPICS = (
    "flour oven butter sugar dough yeast crust bake knead salt",
    "orbit comet planet star galaxy lunar solar rocket nebula dust",
    "judge court trial jury appeal verdict lawyer bail witness oath",
)


def group_contiguous_pieces(segments, key: str, offset_col: str) -> list[list]:
    """Group segments by document or sequence, asserting that each group is contiguous."""
    groups = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment[offset_col]):
        assert segment[offset_col] == sum(
            previous.length for previous in groups[segment[key]]
        )
        groups[segment[key]].append(segment)
    return [groups[group_id] for group_id in sorted(groups)]


def on_topic(doc_id: int) -> str:
    return " ".join(
        random.Random(doc_id).choices(TOPICS[doc_id % 3].split(), k=12 + doc_id % 9)
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 20_000, "task_bytes": 150_000}])
def test_packing_is_lossless_and_fills_sequences(spark, sizes):
    corpus = [*generate_documents(300), *EDGE_CASE_DOCUMENTS]
    docs_df = table(spark, corpus, clashing=True)
    packed_df = pack_documents(docs_df, TOKENIZER, end_id=1, window=512, **sizes)
    segments = packed_df.collect()

    tokenizer = Tokenizer.from_file(str(TOKENIZER))
    expected = [(d.doc_id, [*tokenizer.encode(d.text or "").ids, 1]) for d in corpus]
    assert to_multiset(
        (
            group[0].doc_id,
            group[0].doc_tokens,
            b"".join(segment.ids for segment in group),
        )
        for group in group_contiguous_pieces(segments, "occurrence", "start")
    ) == to_multiset(
        (doc_id, len(ids), np.array(ids, "<u4").tobytes()) for doc_id, ids in expected
    )

    sequence_lengths = [
        sum(s.length for s in group)
        for group in group_contiguous_pieces(segments, "sequence_id", "offset")
    ]
    num_tasks = len({segment.sequence_id >> 32 for segment in segments})
    assert (
        max(sequence_lengths) == 512
        and sum(length < 512 for length in sequence_lengths) <= num_tasks
    )
    repacked_df = pack_documents(
        docs_df.repartition(3), TOKENIZER, end_id=1, window=512, **sizes
    )
    assert to_multiset(repacked_df) == to_multiset(segments)


def test_bm25_scores_use_global_corpus_statistics(spark):
    texts = [f"{on_topic(i)}, The rare{i // 2}!" for i in range(90)] + [""]
    corpus_stats = CorpusStatistics.gather(
        make_texts_df(spark, texts).select(col("text").cast("binary")).repartition(3)
    )
    term_counts = [
        Counter(text.lower().replace(",", "").replace("!", "").split())
        for text in texts
    ]
    mean_length = sum(counts.total() for counts in term_counts) / len(texts)

    def compute_bm25(term: str, doc_counts: Counter) -> float:
        doc_freq = sum(term in counts for counts in term_counts)
        idf = math.log(1 + (len(texts) - doc_freq + 0.5) / (doc_freq + 0.5))
        saturation = K1 * (1 - B + B * doc_counts.total() / mean_length)
        return idf * doc_counts[term] * (K1 + 1) / (doc_counts[term] + saturation)

    index = InvertedIndex([text.encode() for text in texts[40:]], corpus_stats)
    for query_idx in (0, 7, 50):
        expected = [
            sum(compute_bm25(term, counts) for term in term_counts[40 + query_idx])
            for counts in term_counts[40:]
        ]
        assert index.search(query_idx) == pytest.approx(expected, rel=1e-5)


def test_packs_same_topic_documents_consecutively(spark):
    docs_df = make_texts_df(spark, map(on_topic, range(150)))
    segments = pack_documents(docs_df, TOKENIZER, end_id=1, window=128).collect()
    topic_sets = [
        {s.doc_id % 3 for s in sequence}
        for sequence in group_contiguous_pieces(segments, "sequence_id", "offset")
    ]
    assert len(topic_sets) > 15 and sum(len(topics) > 1 for topics in topic_sets) <= 2


def test_packs_duplicates_into_separate_sequences(spark):
    docs_df = table(spark, [Document(i, generate_text(i, 15)) for i in range(100)] * 2)
    segments = pack_documents(docs_df, TOKENIZER, end_id=1, window=256).collect()
    for sequence in group_contiguous_pieces(segments, "sequence_id", "offset")[:-2]:
        assert len({segment.doc_id for segment in sequence}) == len(sequence)


def test_balances_heavily_duplicated_text_across_tasks(spark):
    duplicates = [Document(i, generate_text(0, 30)) for i in range(2_000)]
    packed_df = pack_documents(
        table(spark, duplicates), TOKENIZER, end_id=1, task_bytes=200_000
    )
    docs_per_task = Counter(
        segment.occurrence >> 32 for segment in packed_df.filter("start = 0").collect()
    )
    assert len(docs_per_task) >= 4 and max(docs_per_task.values()) < 1.3 * min(
        docs_per_task.values()
    )


@pytest.mark.parametrize("text", [generate_text(0, 30), None], ids=["words", "null"])
def test_balances_heavily_duplicated_row_across_tasks(spark, text):
    docs_df = table(spark, [*generate_documents(20), *[Document(None, text)] * 4_000])
    packed_df = pack_documents(docs_df, TOKENIZER, end_id=1, task_bytes=200_000)
    segments = packed_df.filter("start = 0").collect()
    assert Counter(segment.doc_id for segment in segments) == Counter(
        [*range(20), *[None] * 4_000]
    )
    docs_per_task = Counter(segment.occurrence >> 32 for segment in segments)
    assert len(docs_per_task) >= 4 and max(docs_per_task.values()) < 1.3 * min(
        docs_per_task.values()
    )
    assert to_multiset(packed_df.filter("start = 0")) == to_multiset(segments)


def test_broadcasts_do_not_require_library_on_executors(spark, monkeypatch):
    payloads = []
    original_broadcast = spark.sparkContext.broadcast

    def record_broadcast(value):
        payloads.append(pickle.dumps(value))
        return original_broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", record_broadcast)
    pack_documents(make_texts_df(spark, ["Some words"]), TOKENIZER, end_id=1)
    assert payloads and not any(b"waymarts" in payload for payload in payloads)


@pytest.mark.parametrize("texts", [[], [None, "", "..."]], ids=["no rows", "no words"])
def test_handles_input_without_indexable_terms(spark, texts):
    assert pack_documents(
        make_texts_df(spark, texts), TOKENIZER, end_id=1
    ).count() == len(texts)
