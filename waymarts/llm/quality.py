"""Document quality filters with adaptive thresholds per language and source.

A fixed threshold tuned for English news rejects German compound words or programming forums.
Instead, a quantile sketch of each signal is built per language and source, and outlier bounds are
derived from its quartiles and joined back to the documents. Two base rules always apply: a document
must have at least ten words, and at most 20% of them may be in repeated phrases.

Only built-in functions are used. The text is scanned once, and only the metrics are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    map_from_entries,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from waymarts.llm import quantile_sketch
from waymarts.llm.documents import WORD_PATTERN, to_keyed_rows, row_key, text_or_empty
from waymarts.llm.expressions import constant, let
from waymarts.operators.skew import lookup
from waymarts.sources.scratch import materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
PHRASE_WORDS = 5
# Ratios are noisy below this word count, so the outlier margin scales with their standard error.
MIN_STABLE_WORDS = 100


@dataclass(frozen=True)
class Signal:
    """A SQL ``formula`` over the columns of :func:`measure`, where high values mean low quality.

    Some signals are zero for most documents, which makes the interquartile range (IQR) zero, so
    ``min_spread`` sets a minimum IQR. If ``two_sided`` is set, low outliers are flagged too.
    """

    name: str
    formula: str
    min_spread: float
    two_sided: bool = False


SIGNALS = (
    Signal("word_length", "word_chars / n_words", 0.5, two_sided=True),
    Signal("symbols", "n_symbols / n_words", 0.02),
    Signal("duplicate_lines", "n_dup_lines / n_lines", 0.1),
    Signal("doubled_words", "n_doubled_words / n_words", 0.025),
    Signal("capitals", "n_capitals / word_chars", 0.03),
    Signal("non_letters", "n_non_letters / word_chars", 0.06),
)


@dataclass(frozen=True)
class QualityRules:
    """Applies the base rules and flags signals more than ``tolerance`` IQRs beyond their quartiles.

    A language and source group with fewer than ``min_documents`` falls back to the merged sketch of
    its language, then of the corpus. If the corpus is also too small, only the base rules apply.

    Every row is evaluated, even if its id is null or duplicated, and duplicate rows all count in
    the sketches. A null language or source forms its own group. Null or empty text has no words and
    fails, and long text is never truncated. Bounds are inclusive. Empty input produces empty
    output. Other columns do not affect the result.
    """

    signals: Sequence[Signal] = SIGNALS
    tolerance: float = 6.0
    min_documents: int = 50

    def judge(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, the :func:`measure` columns, ``outliers`` by name, and ``kept``."""
        metrics = materialize(measure(documents))
        bounds_df = materialize(self.fences(self.sketches(metrics)))
        joined = lookup(metrics, bounds_df, ["group"], "left")
        margin_scale = sqrt(MIN_STABLE_WORDS / least("n_words", lit(MIN_STABLE_WORDS)))

        def flag_outlier(signal: Signal) -> Column:
            bounds = col("fences")[signal.name]
            value = expr(signal.formula)
            margin = bounds["margin"] * margin_scale
            is_outlier = value > bounds["upper"] + margin
            if signal.two_sided:
                is_outlier |= value < bounds["lower"] - margin
            return when(~col("base_failed") & is_outlier, signal.name)

        outliers = array_compact(array(*map(flag_outlier, self.signals)))
        flagged = joined.select(
            "key.doc_id", *metrics.columns, outliers.alias("outliers")
        )
        return flagged.withColumn("kept", ~col("base_failed") & (size("outliers") == 0))

    def filter(self, documents: DataFrame) -> DataFrame:
        """Return the rows of ``documents`` that pass every rule, preserving all columns."""
        rejected = materialize(
            self.judge(documents).filter("NOT kept").select("key").distinct()
        )
        return (
            to_keyed_rows(documents).join(rejected, "key", "left_anti").select("row.*")
        )

    def sketches(self, metrics: DataFrame) -> DataFrame:
        """Return ``group, signal, bucket, count`` for the documents that pass the base rules.

        Sketches from separate batches can be unioned into a sketch of the combined data.
        """
        values = [
            struct(
                lit(signal.name).alias("signal"), expr(signal.formula).alias("value")
            )
            for signal in self.signals
        ]
        signals = metrics.filter("NOT base_failed").select(
            "group", inline(array(*values))
        )
        return quantile_sketch.sketch(signals, ["group", "signal"], "value")

    def fences(self, sketches: DataFrame) -> DataFrame:
        """Compute the outlier bounds for each group, returning ``group, fences``.

        ``fences`` maps each signal to its ``lower`` and ``upper`` quartiles and a ``margin``.
        """
        sketches = materialize(sketches.withColumn("language", struct("group.lang")))

        def estimate_quartiles(name: str, *group_cols: str) -> DataFrame:
            estimates = quantile_sketch.estimate_quantiles(
                sketches, group_cols, {"lower": 0.25, "upper": 0.75}
            )
            reliable = when(
                col("count") >= self.min_documents, struct("lower", "upper")
            )
            return estimates.select(*group_cols, reliable.alias(name))

        quartiles = estimate_quartiles("own", "group", "language", "signal")
        for name, join_keys in (
            ("of_language", ["language", "signal"]),
            ("of_corpus", ["signal"]),
        ):
            quartiles = lookup(
                quartiles, estimate_quartiles(name, *join_keys), join_keys
            )
        stats = quartiles.withColumn(
            "usual", coalesce("own", "of_language", "of_corpus")
        )
        min_iqrs = constant(
            {s.name: s.min_spread for s in self.signals}, "map<string, double>"
        )
        iqr = greatest(col("usual.upper") - col("usual.lower"), min_iqrs[col("signal")])
        entry = struct("signal", col("usual").withField("margin", self.tolerance * iqr))
        return stats.groupBy("group").agg(
            map_from_entries(collect_list(entry)).alias("fences")
        )


def measure(documents: DataFrame) -> DataFrame:
    """Compute quality metrics over each document's full text and apply the base rules.

    Returns the row's ``key``, its ``group`` (language and source), and:

    - ``n_words`` and ``word_chars``: the number of words and of code points in them;
    - ``n_symbols`` (any of ``#*$%&|<>``), ``n_capitals`` and ``n_non_letters`` within those words;
    - ``n_lines``: lines containing a word, and ``n_dup_lines``: duplicates of an earlier line;
    - ``n_repeat_words``: words in any five-word phrase that occurs more than once;
    - ``n_doubled_words``: words equal to the preceding word;
    - ``base_failed``: whether the document fails a base rule.
    """
    group = struct(
        *(col(name).cast("string").alias(name) for name in ("lang", "source"))
    )
    tokenized = documents.select(
        row_key(), group.alias("group"), text_or_empty()
    ).withColumns(
        {
            "words": regexp_extract_all("text", lit(WORD_PATTERN), 0),
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    exprs = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(r"[#*$%&|<>]")),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_non_letters": regexp_count("text", lit(r"[^\p{L}\x20\x09-\x0D\p{M}]")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_doubled_words": size(
            F.filter("words", lambda word, i: word == get("words", i - 1))
        ),
        "n_repeat_words": _count_repeated_phrase_words(col("words")),
    }
    metrics = tokenized.select(
        "key", "group", *(v.cast("long").alias(k) for k, v in exprs.items())
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return metrics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def _count_repeated_phrase_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    N-grams are compared by 64-bit hash. The sort is skipped unless a hash set finds a duplicate.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_ngrams, i + offset)["hash"] for offset in (-1, 1)
            )
            return (ngram["hash"] == prev_hash) | (ngram["hash"] == next_hash)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        span_lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(PHRASE_WORDS)),
        )
        return aggregate(span_lengths, lit(0), lambda acc, x: acc + x)

    def count_repeated_words(hashes: Column) -> Column:
        ngrams = transform(
            hashes, lambda h, i: struct(h.alias("hash"), i.alias("start"))
        )
        num_covered = let(
            let(sort_array(ngrams), find_duplicate_starts), count_covered_words
        )
        return when(size(array_distinct(hashes)) < size(hashes), num_covered).otherwise(
            0
        )

    hashes = transform(
        sequence(lit(0), size(words) - PHRASE_WORDS),
        lambda start: xxhash64(*(words[start + i] for i in range(PHRASE_WORDS))),
    )
    return when(
        size(words) > PHRASE_WORDS, let(hashes, count_repeated_words)
    ).otherwise(0)
