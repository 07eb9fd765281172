"""Finding, listing and blanking out spans of a text, with built-in functions only.

A span is a ``struct<start, rank, end, kind>``. Positions count code points from 0, and the end is
exclusive. ``rank`` orders the kinds, so spans sort by their start and then by their kind.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    get,
    greatest,
    left,
    lit,
    regexp_extract_all,
    right,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from waymarts.llm.expressions import let, prefix_scan

CONTEXT_CHARS = 40
REDACTION_MARKER = "[REDACTED]"


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of span, and a test that each of its :func:`matches` must pass."""

    kind: str
    pattern: str
    test: Callable[[Column], Column] | None = None

    def matches(self, text: Column) -> Column:
        """The matches that pass. One that fails is not tried again from a later position."""
        found = matches(text, self.pattern)
        return F.filter(found, lambda match: self.test(match)) if self.test else found


def matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches as ``struct<start, end, value, before, after>``.

    ``before`` and ``after`` are the nearest characters, up to the neighbouring match. Positions
    are running sums over the matches and the gaps between them, so the text is read only twice.
    """

    def locate(found: Column, gaps: Column) -> Column:
        strides = transform(found, lambda value, i: F.length(gaps[i]) + F.length(value))
        return transform(
            prefix_scan(strides, lambda a, b: a + b),
            lambda end, i: struct(
                (end - F.length(found[i])).alias("start"),
                end.alias("end"),
                found[i].alias("value"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def if_any(found: Column) -> Column:
        located = let(split(text, pattern), lambda gaps: locate(found, gaps))
        return when(size(found) > 0, located).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), if_any)


def match_to_span(match: Column, kind: str, kinds: Sequence[str]) -> Column:
    """A match as a span, ranked by the place of its ``kind`` among ``kinds``."""
    return struct(
        match["start"].alias("start"),
        lit(kinds.index(kind)).alias("rank"),
        match["end"].alias("end"),
        lit(kind).alias("kind"),
    )


def find_spans(text: Column, rules: Sequence[Rule], kinds: Sequence[str]) -> Column:
    """The spans of all ``rules``, in order. Those of different rules may overlap."""

    def spans(rule: Rule) -> Column:
        return transform(
            rule.matches(text), lambda match: match_to_span(match, rule.kind, kinds)
        )

    return sort_array(concat(*map(spans, rules)))


def summarise_findings(findings: DataFrame, base_rules: Sequence[Rule]) -> DataFrame:
    """A flat form of ``doc_id, base_spans, spans`` that is safe to share, as it holds no text.

    It counts the spans of each base rule as ``n_<kind>``, lists all ``spans`` as ``kind:start:end``
    joined by commas, and has the SHA-256 of that listing of the base spans as ``base_sha256``.
    """

    def count(rule: Rule) -> Column:
        own = F.filter("base_spans", lambda span: span["kind"] == rule.kind)
        return size(own).cast("long").alias(f"n_{rule.kind}")

    def listing(spans: str) -> Column:
        described = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(described, ",")

    return findings.select(
        "doc_id",
        *map(count, base_rules),
        sha2(listing("base_spans"), 256).alias("base_sha256"),
        listing("spans").alias("spans"),
    )


def redact(text: Column, spans: Column, marker: str = REDACTION_MARKER) -> Column:
    """``text`` with one ``marker`` in place of each run of overlapping or touching sorted spans."""

    def rewrite(characters: Column, reach: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def up_to(span: Column, i: Column) -> Column:
            covered = coalesce(get(reach, i - 1), lit(0))
            opens_run = (i == 0) | (span["start"] > covered)
            return when(opens_run, concat(between(covered, span["start"]), lit(marker)))

        rest = between(element_at(reach, -1), size(characters))
        return concat_ws("", transform(spans, up_to), rest)

    ends_so_far = prefix_scan(spans["end"], greatest)
    redacted = let(
        split(text, ""), lambda chars: let(ends_so_far, lambda r: rewrite(chars, r))
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def redact_rows(findings: DataFrame, marker: str = REDACTION_MARKER) -> DataFrame:
    """The structs ``row`` with their ``spans`` redacted, and any ``n_chars`` brought up to date."""
    rewritten = findings.select(
        "row",
        redact(col("row.text").cast("string"), col("spans"), marker).alias("text"),
        (size("spans") > 0).alias("changed"),
    )
    row = col("row").withField("text", col("text"))
    fields = findings.schema["row"].dataType
    if "n_chars" in fields.names:
        length = F.length("text").cast(fields["n_chars"].dataType)
        n_chars = when(col("changed"), length).otherwise(col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    return rewritten.select(row.alias("row")).select("row.*")
