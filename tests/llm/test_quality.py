"""Test quality metrics against a Python reference, and thresholds per language and source."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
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
from waymarts.llm import quantile_sketch
from waymarts.llm.quality import QualityRules

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def generate_markup(seed: int) -> str:
    """Generate text with a symbol after every third word."""
    return " ".join(
        word + "#" * (i % 3 == 0) for i, word in enumerate(generate_text(seed).split())
    )


def test_metrics_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "ab ", "a\n", "\n", " \n", "<é> ", "😀\t", "a\r\n"]
    random_texts = ["".join(rng.choices(fragments, k=n % 90)) for n in range(400)]
    text_at_repeat_limit = f"a b c d e {generate_text(1, 40)} a b c d e"
    texts = [*random_texts, text_at_repeat_limit, "a a a a a", "a a a a a a"]
    documents = [
        *(Document(i, text) for i, text in enumerate(texts)),
        *EDGE_CASE_DOCUMENTS,
    ]
    quality_df = QualityRules().judge(table(spark, documents, clashing=True))
    assert to_multiset(quality_df.select("doc_id", *METRIC_COLUMNS)) == to_multiset(
        (document.doc_id, *reference_metrics(document.text)) for document in documents
    )
    assert reference_metrics(text_at_repeat_limit)[-2:] == (10, False)
    assert quality_df.filter("kept IS NULL OR (base_failed AND kept)").isEmpty()


def test_outlier_thresholds_depend_on_language_and_source(spark):
    documents = [
        *(Document(i, generate_text(i), "en", "news") for i in range(200)),
        *(Document(i, generate_markup(i), "en", None) for i in range(200, 260)),
        *(Document(i, generate_markup(i), "de", "wiki") for i in range(260, 500)),
        Document(-1, generate_markup(0), "en", "news"),
        Document(-2, generate_markup(0), "en", None),
        Document(-3, generate_markup(0), "en", "tiny source"),
        Document(-4, generate_markup(0), "de", "tiny source"),
        Document(-5, generate_text(0).upper(), None, "news"),
        Document(
            -6, " ".join(f"{word} {word}" for word in generate_text(0, 8).split())
        ),
        Document(-7, generate_text(0, 1_500).replace(" ", "_" * 20), "en", "news"),
    ]
    quality_df = QualityRules().judge(table(spark, documents))
    assert {
        row.doc_id: row.outliers for row in quality_df.filter("NOT kept").collect()
    } == {
        -1: ["symbols"],
        -3: ["symbols"],
        -5: ["capitals"],
        -6: ["doubled_words"],
        -7: ["word_length", "non_letters"],
    }


def test_short_texts_have_higher_noise_tolerance(spark):
    def generate_noisy_text(num_lines: int) -> str:
        return generate_text(0, 12 * num_lines).replace(".", " & #")

    documents = [
        *generate_documents(90),
        *(Document(-n, generate_noisy_text(n)) for n in (1, 20)),
    ]
    rejected_df = QualityRules().judge(table(spark, documents)).filter("NOT kept")
    assert to_multiset(rejected_df.select("doc_id")) == to_multiset([(-20,)])


def test_filter_preserves_valid_rows_with_null_or_duplicate_ids(spark):
    invalid_docs = [
        Document(None, generate_markup(1)),
        Document(1012, generate_markup(2)),
        Document(5, "Too short."),
    ]
    valid_docs = [
        *generate_documents(90),
        *(d for d in EDGE_CASE_DOCUMENTS if len(split_words(d.text)) > 100),
    ]
    documents_df = table(
        spark,
        [*generate_documents(90), *EDGE_CASE_DOCUMENTS, *invalid_docs],
        clashing=True,
    )
    filtered_df = QualityRules().filter(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert documents_in(filtered_df) == to_multiset(valid_docs)


def test_small_corpus_uses_only_base_rules(spark):
    documents_df = table(
        spark,
        [
            Document(1, generate_text(1)),
            Document(2, generate_markup(2)),
            Document(3, None),
        ],
    )
    quality_df = QualityRules().judge(documents_df)
    assert to_multiset(quality_df.select("doc_id", "kept")) == to_multiset(
        [(1, True), (2, True), (3, False)]
    )


def test_filter_handles_empty_input(spark):
    assert QualityRules().filter(table(spark, [])).count() == 0


def test_classification_agrees_with_sample_labels(spark, data_dir):
    documents_df, labels_df = (
        spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet")
        for name in ("documents", "labels")
    )
    quality_df = (
        QualityRules()
        .judge(documents_df)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    counts = to_multiset(quality_df.select("quality", "kept"))
    assert counts[1, False] <= 0.01 * counts[1, True]
    assert counts[0, True] <= 0.1 * counts[0, False]


def test_merged_sketches_match_global_sketch_and_are_accurate(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 3_000), np.zeros(1_000))
    df = spark.createDataFrame([("all", i % 7, float(v)) for i, v in enumerate(values)])
    df = df.toDF("name", "part", "value")
    partial_sketches = quantile_sketch.sketch(df, ["name", "part"], "value")
    global_sketch = quantile_sketch.sketch(df, ["name"], "value")
    assert to_multiset(
        quantile_sketch.merge(partial_sketches, ["name"])
    ) == to_multiset(global_sketch)

    quantiles = {"zero": 0.1, "median": 0.5, "high": 0.99, "top": 1.0}
    [estimates] = quantile_sketch.estimate_quantiles(
        partial_sketches, ["name"], quantiles
    ).collect()
    assert estimates["count"] == len(values)
    for name, quantile in quantiles.items():
        exact = np.quantile(values, quantile, method="inverted_cdf")
        assert estimates[name] == pytest.approx(exact, rel=0.0051)
