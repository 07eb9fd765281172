"""Test secret scanning against Python regexes and brute-force sliding-window entropy.

All credentials in this file are fake test data.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    Document,
    to_multiset,
    documents_in,
    get_physical_plan,
    table,
    make_texts_df,
)
from waymarts.llm import spans
from waymarts.llm.secret_scan import (
    BASE32,
    BASE64,
    FORMAT_RULES,
    HEXADECIMAL,
    AllowList,
    SecretScanner,
    max_window_entropy,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RANDOM_KEY = "q7Zk2LmX9vB4nR8tYw1Ps6Gd"


def plain_base(text: str) -> list[tuple[str, int, int]]:
    matches = [
        *(
            ("assign", m)
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 12
        ),
        *(("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18),
        *(("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16),
    ]
    return sorted(((kind, *m.span()) for kind, m in matches), key=lambda span: span[1])


def spans_to_tuples(span_rows) -> list[tuple[str, int, int]]:
    return [(span.kind, span.start, span.end) for span in span_rows]


def run_entropy_scan(spark, texts, scanner=SecretScanner()) -> list[list[str]]:
    """Return the substrings flagged by the entropy scan for each text."""
    rows = scanner.find(make_texts_df(spark, texts)).sort("doc_id").collect()
    return [
        [text[span.start : span.end] for span in row.spans if span.kind == "entropy"]
        for text, row in zip(texts, rows)
    ]


def test_format_rules_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "secret",
        "toKen",
        "=",
        " = ",
        ": ",
    ]
    fragments += [
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "é",
        "AKIA",
        "Q7ZK2LM",
        "0badc0de",
        "x.y/z_",
        "123456",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    texts.append("é 00c0ffee00c0ffee0 " * 20_000)
    rows = SecretScanner().find(make_texts_df(spark, texts)).sort("doc_id").collect()
    assert [spans_to_tuples(row.base_spans) for row in rows] == list(
        map(plain_base, texts)
    )
    assert {span.kind for row in rows for span in row.base_spans} == {
        "assign",
        "access",
        "hex",
    }
    assert all(set(row.base_spans) <= set(row.spans) for row in rows)


@pytest.mark.parametrize("window", [1, 5, 20])
def test_incremental_entropy_matches_brute_force(spark, window):
    def compute_entropy(substring: str) -> float:
        return -sum(
            n / window * math.log2(n / window) for n in Counter(substring).values()
        )

    rng = random.Random(window)
    values = ["".join(rng.choices(BASE64.alphabet[:n], k=n + 3)) for n in range(1, 67)]
    entropy_df = make_texts_df(spark, values).select(
        "text", max_window_entropy(col("text"), BASE64.alphabet, window)
    )
    for value, max_entropy in entropy_df.collect():
        windows = [value[i : i + window] for i in range(len(value) - window + 1)]
        assert max_entropy == (
            pytest.approx(max(map(compute_entropy, windows)), abs=1e-9)
            if windows
            else None
        )


@pytest.mark.parametrize(
    "characters", [HEXADECIMAL, BASE32, BASE64], ids=["16", "32", "64"]
)
def test_entropy_scan_has_high_recall_on_random_keys(spark, characters):
    rng = random.Random(1)
    keys = ["".join(rng.choices(characters.alphabet, k=32)) for _ in range(200)]
    findings = run_entropy_scan(spark, [f"use {key} here" for key in keys])
    assert sum(matches == [key] for matches, key in zip(findings, keys)) >= 194


def test_sliding_window_detects_key_in_low_entropy_padding(spark):
    padded_key = "A" * 100_000 + RANDOM_KEY + "0" * 300
    assert run_entropy_scan(spark, [padded_key, "Aa1" * 200]) == [[padded_key], []]


def test_allow_list_suppresses_only_entropy_findings(spark):
    false_positives = [
        "AbstractSingletonProxyFactoryBean2",
        "the_quick_brown_fox_jumps_over",
        "src/main/java/org/QuickBrownFox",
        f"https://cdn.test/lib.js sha384-{RANDOM_KEY}",
        f"checksum: {RANDOM_KEY}",
        f"data:image/png;base64,{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
    ]
    assert not any(run_entropy_scan(spark, false_positives))
    assert all(
        run_entropy_scan(
            spark, false_positives, SecretScanner(allow_list=AllowList((), ()))
        )
    )
    [row] = (
        SecretScanner()
        .find(make_texts_df(spark, ["commit 0a1b2c3d4e5f60718293"]))
        .collect()
    )
    assert spans_to_tuples(row.spans) == [("hex", 7, 27)]


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    secret_doc = Document(1, f'😀 token = "0a1b2c3d4e5f60718293" and {RANDOM_KEY}')
    documents_df = table(
        spark, [secret_doc, secret_doc, *EDGE_CASE_DOCUMENTS], clashing=True
    )
    redacted_df = SecretScanner().redact(documents_df)
    expected_doc = secret_doc._replace(text='😀 [REDACTED]" and [REDACTED]')
    assert redacted_df.columns == documents_df.columns
    assert documents_in(redacted_df) == to_multiset(
        [expected_doc, expected_doc, *EDGE_CASE_DOCUMENTS]
    )
    assert redacted_df.filter("NOT n_chars <=> length(text)").isEmpty()


def test_report_counts_and_lists_spans_without_shuffle_or_python_udf(spark):
    documents_df = make_texts_df(spark, ["secret:00c0ffee00c0ffee", None])
    report_df = spans.summarise_findings(
        SecretScanner().find(documents_df), FORMAT_RULES
    )
    expected_spans = "assign:0:23,hex:7:23"
    spans_hash, empty_hash = (
        hashlib.sha256(value.encode()).hexdigest() for value in (expected_spans, "")
    )
    assert to_multiset(report_df) == to_multiset(
        [(0, 1, 0, 1, spans_hash, expected_spans), (1, 0, 0, 0, empty_hash, "")]
    )
    assert "Exchange" not in get_physical_plan(
        report_df
    ) and "Python" not in get_physical_plan(report_df)


def test_find_handles_empty_input(spark):
    assert SecretScanner().find(table(spark, [])).count() == 0
