"""Test PII detection: strict rules against reference regexes, boosted trees on held-out sentences.

All names, addresses and numbers in this module are synthetic.
"""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql.functions import array, col, floor

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    Document,
    to_multiset,
    documents_in,
    get_physical_plan,
    table,
    make_texts_df,
)
from waymarts.llm.boosted_trees import BoostedTrees
from waymarts.llm.personal_data import PersonalDataModel, calibrate_thresholds

LABELLED_SCHEMA = "text string, labels array<struct<kind string, start int, end int>>"
# (sentence template, value format, PII kind or None if the value is not PII)
SENTENCE_TEMPLATES = [
    ("please call {} soon", "###-555-####", "phone"),
    ("my mobile is {}", "###555####", "phone"),
    ("order {} has shipped", "###555####", None),
    ("we counted {} stars", "##########", None),
    ("her SSN is {}.", "#########", "ssn"),
    ("and {} was listed", "1##-##-####", "ssn"),
    ("invoice {} is due", "#########", None),
    ("he was born {} in Perth", "19##-0#-1#", "birthdate"),
    ("it opened {} in Perth", "19##-0#-1#", None),
    ("write to {} today", "kim## [at] mail [dot] org", "email"),
    ("look {} now", "here## at this.Thing", None),
]


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    ]
    return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


def plain_base(text: str) -> list[tuple[str, int, int]]:
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda v: 9 <= len(extract_digits(v)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def spans_to_tuples(spans) -> list[tuple[str, int, int]]:
    return [(span.kind, span.start, span.end) for span in spans]


def generate_labelled_sentences(
    count: int, seed: int, opening: str = ""
) -> list[tuple[str, list]]:
    rng, rows = random.Random(seed), []
    for template, value_format, kind in rng.choices(SENTENCE_TEMPLATES, k=count):
        value = re.sub("#", lambda _: str(rng.randrange(10)), value_format)
        start = len(opening) + template.index("{")
        labels = [(kind, start, start + len(value))] if kind else []
        rows.append((opening + template.format(value), labels))
    return rows


@pytest.fixture(scope="module")
def model(spark) -> PersonalDataModel:
    rows = [*generate_labelled_sentences(800, seed=0), (None, None), ("1234567", None)]
    return PersonalDataModel.fit(spark.createDataFrame(rows, LABELLED_SCHEMA), trees=5)


def test_strict_rules_match_reference_regexes(spark, model):
    rng = random.Random(0)
    parts = [
        "kim",
        "@",
        "mail.org",
        ".",
        ".",
        "-",
        " ",
        "+",
        "+1 (",
        ") ",
        "_",
        "😀",
        "\n",
        "1",
    ]
    parts += [
        "25",
        "256",
        "007",
        "0" * 12,
        "10.0",
        "4111 1111 1111 1111",
        "555-0100",
        "9" * 11,
    ]
    texts = ["".join(rng.choices(parts, k=70)) for _ in range(500)]
    rows = model.find(make_texts_df(spark, texts)).sort("doc_id").collect()
    assert [spans_to_tuples(row.base_spans) for row in rows] == list(
        map(plain_base, texts)
    )
    assert len({span.kind for row in rows for span in row.base_spans}) == 4
    assert all(set(row.base_spans) <= set(row.spans) for row in rows)


def test_long_repetitive_text_avoids_stack_overflow_and_quadratic_time(spark, model):
    texts = ["a" * 500_000, "7" * 200_000, "1 " * 100_000, "a@b" + ".c" * 100_000]
    rows = model.find(make_texts_df(spark, texts)).sort("doc_id").collect()
    assert [spans_to_tuples(row.base_spans) for row in rows] == [
        [],
        [],
        [],
        [("email", 0, 200_003)],
    ]


def test_context_disambiguates_overlapping_candidates_in_held_out_text(spark, model):
    texts, labels = zip(
        *generate_labelled_sentences(400, seed=1, opening="Étant donné 😀, ")
    )
    rows = model.find(make_texts_df(spark, texts)).sort("doc_id").collect()
    assert not any(row.base_spans for row in rows)
    assert (
        sum(
            spans_to_tuples(row.spans) == expected
            for row, expected in zip(rows, labels)
        )
        >= 392
    )


def test_redaction_changes_only_personal_data(spark, model):
    text = "Mail kim@mail.test or call 212-555-0100 about order 2125550100."
    docs_df = table(spark, [Document(None, text), *EDGE_CASE_DOCUMENTS], clashing=True)
    redacted_df = model.redact(docs_df, "*")
    expected_doc = Document(None, "Mail * or call * about order 2125550100.")
    assert redacted_df.columns == docs_df.columns
    assert documents_in(redacted_df) == to_multiset(
        [expected_doc, *EDGE_CASE_DOCUMENTS]
    )
    assert not re.search("Exchange|Python|UDF", get_physical_plan(redacted_df))


def test_model_round_trips_through_json(model):
    assert PersonalDataModel.from_json(model.to_json()) == model


def test_thresholds_minimize_misclassification_cost_per_kind(spark):
    rows = [("a", True, 4.0), ("a", False, 3.0), ("a", True, 2.0), ("a", False, 1.0)]
    rows += [("never", False, 5.0), ("always", True, -1.0)]
    scored_df = spark.createDataFrame(rows, "kind string, label boolean, score double")
    assert calibrate_thresholds(scored_df, miss_cost=2.0) == {"a": 1.5, "always": -1.0}
    assert calibrate_thresholds(scored_df, miss_cost=1.0) == {"a": 3.5, "always": -1.0}


def test_boosted_trees_sql_classifies_xor_pattern(spark):
    x, y = col("id") % 10, floor(col("id") / 10)
    features = array(x, y).cast("array<double>").alias("features")
    grid_df = spark.range(100).select(features, ((x > 2) != (y > 6)).alias("label"))
    classifier = BoostedTrees.fit(grid_df, trees=3, depth=2)
    assert len(classifier.trees) == 3
    assert grid_df.filter(f"({classifier.sql('features')} > 0) <> label").isEmpty()


def test_untrained_model_applies_only_strict_rules(spark):
    untrained_model = PersonalDataModel.fit(spark.createDataFrame([], LABELLED_SCHEMA))
    [row] = untrained_model.find(
        make_texts_df(spark, ["call 212-555-0100 or 10.0.0.1"])
    ).collect()
    assert spans_to_tuples(row.spans) == [("ip", 21, 29)]
    assert untrained_model.find(table(spark, [])).count() == 0
