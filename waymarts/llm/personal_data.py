"""Detect personal data (PII) using strict rules and boosted trees over loosely matched candidates.

The strict rules match PII identifiable by format alone: email and IP addresses, card numbers that
pass the Luhn check and international phone numbers. High-recall generators also propose anything
that might be PII, so one run of digits can be a phone, card and social security number candidate at
once. Boosted trees score each candidate on format and context features, and a per-kind threshold,
calibrated on held-out examples, selects the ones to redact.

Detection, including tree scoring, uses built-in expressions on single rows, so there is no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    desc,
    exists,
    expr,
    forall,
    inline,
    lead,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from waymarts.llm.boosted_trees import BoostedTrees
from waymarts.llm.documents import doc_id, text_or_empty
from waymarts.llm.expressions import constant, sorted_distinct
from waymarts.llm.spans import (
    REDACTION_MARKER,
    Rule,
    find_spans,
    matches,
    redact_rows,
    match_to_span,
)
from waymarts.sources.scratch import materialize

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "birthdate")


def _digits(match: Column) -> Column:
    return regexp_replace(match["value"], "[^0-9]", "")


def _has_valid_octets(match: Column) -> Column:
    octets = split(match["value"], r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _is_card_number(match: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(split(reverse(_digits(match)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda total, term: total + term)
    return when(length(_digits(match)).between(12, 19), checksum % 10 == 0).otherwise(
        False
    )


def _has_valid_phone_length(match: Column) -> Column:
    return length(_digits(match)).between(9, 15)


# The lookbehinds and possessive quantifiers do not affect what matches. They keep matching linear
# and stack depth constant on long runs of letters or digits.
STRICT_RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Rule("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _has_valid_octets),
    Rule("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _has_valid_phone_length),
)


@dataclass(frozen=True)
class CandidateGenerator:
    """A PII kind's loose ``pattern``, typical format (``usual``) and context words (``cues``)."""

    kind: str
    pattern: str
    usual: str
    cues: str


_AT = r"(?:\x20?@\x20?|\x20?[(\[]at[)\]]\x20?|\x20at\x20)"
_DOT = r"(?:\.|\[\.\]|\x20?[(\[]dot[)\]]\x20?|\x20dot\x20)"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?<![\w.%+-])[\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++",
        usual=rf"(?:@|[(\[]at[)\]]|\x20at\x20(?=.*dot)).*{_DOT}[a-z]{{2,4}}$",
        cues="e-?mail|mail|write|contact|courriel|correo",
    ),
    CandidateGenerator(
        "ip",
        rf"(?<![0-9])[0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}){{3}}(?![0-9])",
        usual=r"^(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:[^0-9]+|$)){4}$",
        cues="ip|address|host|client|login|adresse",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}(?![\w:])",
        usual=r"^\p{XDigit}{4}(?:.*::|(?::\p{XDigit}+){7})",
        cues="ip|ipv6|address|host|client|login|adresse",
    ),
    CandidateGenerator(
        "card",
        r"(?<![0-9])[0-9](?:[\x20.-]?[0-9]){12,18}(?![0-9])",
        usual=r"^[3-6][0-9]{3}(?:[\x20.-][0-9]{4,6}){2,3}$",
        cues="card|visa|mastercard|amex|kreditkarte|carte|tarjeta",
    ),
    CandidateGenerator(
        "phone",
        r"(?<![0-9])\+?\(?[0-9](?:[\x20()./-]{0,2}[0-9]){6,14}(?![0-9])",
        usual=r"^(?:\+.*|\([0-9]{2,4}\).*|(?:[0-9]{3}[.-]){2}[0-9]{4}|0[0-9](?:.[0-9]{2}){4})$",
        cues="(?:tele)?phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono",
    ),
    CandidateGenerator(
        "ssn",
        r"(?<![0-9])[0-9]{3}[\x20-]?[0-9]{2}[\x20-]?[0-9]{4}(?![0-9])",
        usual=r"^[0-8][0-9]{2}-[0-9]{2}-[0-9]{4}$",
        cues="ssn|social security|taxpayer",
    ),
    CandidateGenerator(
        "iban",
        r"(?<![A-Z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[0-9]{1,3})?",
        usual=r"^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|NL|NO|PL|PT|SE).{13,}$",
        cues="iban|account|bank|konto|compte|cuenta",
    ),
    CandidateGenerator(
        "birthdate",
        r"(?<![0-9])(?:(?:[0-9]{1,2}[./-]){2}[0-9]{4}|[0-9]{4}(?:-[0-9]{2}){2})(?![0-9])",
        usual=r"19[0-9]{2}|20[01][0-9]",
        cues="born|birth|birthday|dob|geboren|naissance|nacimiento",
    ),
)

# Keywords and units that indicate a number is not PII.
_NON_PII_CUES = (
    "order|invoice|isbn|serial|tracking|ticket|version|build|part|sku|total|section"
)
_UNITS = r"^\x20?(?:[%€]|(?i:usd|eur|kg|km|ms|bytes|people|views)\b)"


@dataclass(frozen=True)
class PersonalDataModel:
    """A PII detector made of boosted trees and a decision threshold per kind.

    Each row is scanned independently and in full, so duplicate rows and null or duplicate ids each
    get their own result, and empty input gives empty output. Null or empty text has no spans.
    Thresholds are inclusive, and candidates of a kind without a threshold are never selected.
    """

    trees: BoostedTrees
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_candidates: int = 100_000,
        miss_cost: float = 2.0,
        trees: int = 12,
        depth: int = 4,
    ) -> PersonalDataModel:
        """Train on rows of ``text`` and ``labels``, an array of ``struct<kind, start, end>``.

        A candidate is positive if it exactly matches a label. At most ``max_candidates`` are
        sampled by hash. Candidates from a quarter of the texts are held out to calibrate
        minimum-cost thresholds, where a false negative costs ``miss_cost`` false positives. A model
        trained on no examples selects no candidates.
        """
        candidates = labelled.select(text_or_empty(), "labels").select(
            xxhash64("text").alias("lot"), "labels", inline(_candidates(col("text")))
        )

        def matches_candidate(label: Column) -> Column:
            same_kind, same_start, same_end = (
                label[x] == col("span")[x] for x in ("kind", "start", "end")
            )
            return same_kind & same_start & same_end

        label = coalesce(exists("labels", matches_candidate), lit(False)).alias("label")
        examples = candidates.select("lot", "span", "features", label)
        sample = materialize(examples.orderBy("lot", "span").limit(max_candidates))
        is_holdout = pmod("lot", lit(4)) == 0
        model = BoostedTrees.fit(sample.filter(~is_holdout), trees, depth)
        scored = sample.filter(is_holdout).selectExpr(
            "span.kind", "label", f"{model.sql('features')} AS score"
        )
        return cls(model, calibrate_thresholds(scored, miss_cost))

    @classmethod
    def from_json(cls, text: str) -> PersonalDataModel:
        """Deserialize a model from the output of :meth:`to_json`."""
        data = json.loads(text)
        return cls(BoostedTrees.from_dict(data["trees"]), data["thresholds"])

    def to_json(self) -> str:
        """Serialize the trees and thresholds to JSON so the model can be reused across jobs."""
        return json.dumps(asdict(self))

    def find(self, documents: DataFrame) -> DataFrame:
        """Detect PII in each document, returning ``doc_id, base_spans, spans``.

        ``base_spans`` holds the strict rule matches, and ``spans`` adds the selected candidates.
        Other columns are ignored. See :mod:`waymarts.llm.spans` for the span schema.
        """
        return self._findings(documents).drop("row")

    def redact(self, documents: DataFrame, marker: str = REDACTION_MARKER) -> DataFrame:
        """Replace PII with ``marker``, preserving all rows and columns of ``documents``."""
        return redact_rows(self._findings(documents), marker)

    def _findings(self, documents: DataFrame) -> DataFrame:
        annotated = documents.select(
            struct("*").alias("row"), doc_id(), text_or_empty()
        ).withColumns(
            {
                "base_spans": find_spans(col("text"), STRICT_RULES, KINDS),
                "candidates": _candidates(col("text")),
                "thresholds": constant(dict(self.thresholds), "map<string, double>"),
            }
        )
        meets_threshold = f"{self.trees.sql('one.features')} >= try_element_at(thresholds, one.span.kind)"
        selected = expr(f"filter(candidates, one -> {meets_threshold}).span")
        spans = sorted_distinct(concat("base_spans", selected)).alias("spans")
        return annotated.select("row", "doc_id", "base_spans", spans)


def calibrate_thresholds(scored: DataFrame, miss_cost: float) -> dict[str, float]:
    """Find the minimum-cost threshold for each ``kind`` from rows of ``score`` and ``label``.

    Each threshold is the midpoint between the lowest selected score and the next one below it. Cost
    ties go to the highest threshold, and a kind is omitted if selecting nothing is cheapest.
    """
    score_window = Window.partitionBy("kind").orderBy(desc("score"))
    cost_saved = F.sum(when(col("label"), miss_cost).otherwise(-1.0))
    next_score = coalesce(lead("score").over(score_window), col("score"))
    cutoffs = scored.groupBy("kind", "score").agg(cost_saved.alias("saved"))
    cutoffs = cutoffs.select(
        "kind",
        F.sum("saved").over(score_window).alias("saved"),
        ((col("score") + next_score) / 2).alias("threshold"),
    )
    best = (
        cutoffs.filter("saved > 0")
        .groupBy("kind")
        .agg(F.max(struct("saved", "threshold")))
    )
    return {kind: cutoff.threshold for kind, cutoff in best.collect()}


def _candidates(text: Column) -> Column:
    """Return the candidates from all generators as an array of ``struct<span, features>``."""

    def generate_candidates(generator: CandidateGenerator) -> Column:
        return transform(
            matches(text, generator.pattern),
            lambda match: struct(
                match_to_span(match, generator.kind, KINDS).alias("span"),
                match.alias("match"),
                match["value"].rlike(generator.usual).alias("usual"),
                _has_preceding_cue(match, generator.cues).alias("announced"),
            ),
        )

    return transform(
        concat(*map(generate_candidates, CANDIDATE_GENERATORS)),
        lambda c: struct(
            c["span"].alias("span"), _extract_features(c).alias("features")
        ),
    )


def _extract_features(candidate: Column) -> Column:
    match = candidate["match"]
    value = candidate["match"]["value"]
    format_features = [
        *(candidate["span"]["kind"] == kind for kind in KINDS),
        candidate["usual"],
        length(value),
        length(_digits(match)),
        regexp_count(value, lit(r"\w+")),
        value.rlike("^[+0(]"),
        _is_card_number(match),
    ]
    context_features = [
        candidate["announced"],
        _has_preceding_cue(match, _NON_PII_CUES),
        match["before"].rlike(r"(?:[\p{L}$€£#]|\w[./-])\z"),
        match["after"].rlike(r"^(?:\p{L}|[./-]\w)"),
        match["after"].rlike(_UNITS),
    ]
    return array(
        *(feature.cast("double") for feature in format_features + context_features)
    )


def _has_preceding_cue(match: Column, cues: str) -> Column:
    """Check whether any of ``cues`` occurs within the four words before a match."""
    return match["before"].rlike(rf"(?iU)\b(?:{cues})\b(?:\W++\w++){{0,3}}\W*+\z")
