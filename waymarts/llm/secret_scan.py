"""Credential detection using known formats and sliding-window entropy.

The format rules match assignments, access key ids and hexadecimal strings. The entropy scan detects
keys of unknown format: it slides a window over each run of characters from one class, and reports
the run if any window reaches that class's entropy threshold and the run is not allow-listed.

Only row-level built-in expressions are used, so there is no shuffle.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    get,
    instr,
    least,
    length,
    lit,
    regexp_extract,
    split,
    struct,
    transform,
    when,
)

from waymarts.llm.documents import doc_id, text_or_empty
from waymarts.llm.expressions import constant, let, sorted_distinct
from waymarts.llm.spans import REDACTION_MARKER, Rule, find_spans, redact_rows

KINDS = ("assign", "access", "hex", "entropy")

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def _has_long_value(match: Column) -> Column:
    return length(regexp_extract(match["value"], _ASSIGNMENT_PATTERN, 2)) >= 12


# The span of an assignment covers its name as well as its value.
FORMAT_RULES = (
    Rule("assign", _ASSIGNMENT_PATTERN, _has_long_value),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet and its entropy threshold, in bits per character over a sliding ``window``."""

    alphabet: str
    min_entropy: float
    window: int = 20


# Random 20-character strings in these alphabets have about 3.35, 3.8 and 4.05 bits per character.
HEXADECIMAL = CharacterClass(string.hexdigits, 3.0)
BASE32 = CharacterClass(string.ascii_uppercase + "234567", 3.5)
BASE64 = CharacterClass(string.ascii_letters + string.digits + "+/_-", 3.75)


@dataclass(frozen=True)
class AllowList:
    """False-positive patterns for a match (``values``) and its preceding text (``lead_ins``)."""

    values: Sequence[str] = (
        # Numbers and dates.
        r"^[0-9_/+-]++$",
        # Words, names and paths in lower case, upper case and camel case.
        r"^[A-Z]?[a-z_/+-]++[0-9]{0,4}$",
        r"^[A-Z_/+-]++[0-9]{0,4}$",
        r"^(?:[A-Za-z][a-z]{2,}+|[0-9]{0,4}[_/+-](?:[a-z]{1,2}(?![a-z]))?|[0-9]{1,4}$)++$",
        # UUIDs, integrity hashes and placeholders.
        r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
        r"^sha(?:256|384|512)-",
        r"(?i:example|sample|dummy|placeholder|changeme|abcdefgh|12345678)",
    )
    lead_ins: Sequence[str] = (
        r"(?i:commit|checksum|digest|etag|md5|sha-?(?:1|256|384|512))\W{1,4}\z",
        r"base64,\z",
    )

    def allows(self, match: Column) -> Column:
        """Return whether the match's value or preceding text is allow-listed."""

        def matches_any(field: str, patterns: Sequence[str]) -> Column:
            return match[field].rlike("|".join(patterns)) if patterns else lit(False)

        return matches_any("value", self.values) | matches_any("before", self.lead_ins)


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets with the format rules and an entropy scan over ``classes``.

    ``allow_list`` suppresses only entropy findings.

    Each row is scanned independently and in full, including duplicate rows and rows with null or
    duplicate ids. Empty input produces empty output, and null or empty text has no spans. Entropy
    thresholds are inclusive, and spans with the same start are ordered as in :data:`KINDS`.
    """

    classes: Sequence[CharacterClass] = (HEXADECIMAL, BASE32, BASE64)
    allow_list: AllowList = AllowList()

    def find(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id, base_spans, spans`` for each document.

        ``base_spans`` holds the format rule matches, and ``spans`` adds the entropy findings.
        Other input columns are ignored. See :mod:`waymarts.llm.spans` for the span schema.
        """
        return self._findings(documents).drop("row")

    def redact(self, documents: DataFrame, marker: str = REDACTION_MARKER) -> DataFrame:
        """Replace every detected secret with ``marker``, preserving all rows and columns."""
        return redact_rows(self._findings(documents), marker)

    def _findings(self, documents: DataFrame) -> DataFrame:
        text = col("text")
        entropy_spans = [find_spans(text, [self._rule(c)], KINDS) for c in self.classes]
        return (
            documents.select(struct("*").alias("row"), doc_id(), text_or_empty())
            .withColumn("base_spans", find_spans(text, FORMAT_RULES, KINDS))
            .withColumn("spans", sorted_distinct(concat("base_spans", *entropy_spans)))
            .drop("text")
        )

    def _rule(self, char_class: CharacterClass) -> Rule:
        def is_likely_secret(match: Column) -> Column:
            max_entropy = max_window_entropy(
                match["value"], char_class.alphabet, char_class.window
            )
            return ~self.allow_list.allows(match) & (
                max_entropy >= char_class.min_entropy
            )

        pattern = f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
        return Rule("entropy", pattern, is_likely_secret)


def max_window_entropy(value: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over a sliding ``window``.

    The entropy is ``log2(window) - mass / window``, where ``mass`` sums ``c * log2(c)`` over the
    window's character counts. Each step updates two counts and adjusts the mass by two precomputed
    deltas. ``value`` must contain only characters from ``alphabet``. Returns null if it is shorter
    than the window.
    """
    masses = [count * math.log2(count or 1) for count in range(window + 1)]
    deltas = constant(
        [curr - prev for prev, curr in zip(masses, masses[1:])], "array<double>"
    )
    initial_state = struct(
        array_repeat(lit(0), len(alphabet)).alias("counts"),
        lit(0.0).alias("mass"),
        lit(None).cast("double").alias("least_mass"),
    )

    def update_count(counts: Column, symbol: Column, increment: int) -> Column:
        before = F.slice(counts, 1, symbol)
        after = F.slice(counts, symbol + 2, len(alphabet))
        return concat(before, array(counts[symbol] + increment), after)

    def compute_min_mass(symbols: Column) -> Column:
        def slide_window(state: Column, position: Column) -> Column:
            incoming = symbols[position]
            outgoing = get(symbols, position - window)

            def add_incoming(counts: Column) -> Column:
                removed_mass = coalesce(deltas[counts[outgoing]], lit(0.0))
                mass = state["mass"] - removed_mass + deltas[counts[incoming]]
                min_mass = when(
                    position >= window - 1, least(state["least_mass"], mass)
                )
                return struct(
                    update_count(counts, incoming, 1).alias("counts"),
                    mass.alias("mass"),
                    min_mass.alias("least_mass"),
                )

            decremented = when(
                position >= window, update_count(state["counts"], outgoing, -1)
            )
            return let(decremented.otherwise(state["counts"]), add_incoming)

        positions = transform(symbols, lambda _, position: position)
        return aggregate(positions, initial_state, slide_window)["least_mass"]

    symbols = transform(split(value, ""), lambda char: instr(lit(alphabet), char) - 1)
    return math.log2(window) - let(symbols, compute_min_mass) / window
