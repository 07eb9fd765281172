"""Document fingerprints for finding the paragraphs that differ between two versions.

A fingerprint is an invertible Bloom lookup table (IBLT) of a text's paragraph digests. Each digest
is added to one cell in each of three subtables. Subtracting two IBLTs cancels any number of shared
paragraphs, and the rest are decoded by repeatedly peeling pure cells. If too many paragraphs
differ, decoding fails and the comparison is retried with wider tables. See Eppstein,
Goodrich, Uyeda and Varghese, "What's the difference?", SIGCOMM 2011.

A paragraph is a non-blank line with surrounding whitespace trimmed. Order and duplicates are
ignored. Everything is a built-in expression over a single row, so there is no shuffle. An IBLT is
stored sparsely, as a sorted array of its non-empty cells, so unused width costs nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
)

from waymarts.llm.documents import doc_id, text_or_empty
from waymarts.llm.expressions import let

HASH_COUNT = 3
# Cells per subtable of a stored fingerprint, enough to decode about a dozen differences.
WIDTH = 8

_WIDENING_BITS = 2
_MAX_ATTEMPTS = 20
_MAX_PEEL_ROUNDS = 32
_CELL_FIELDS = ("cell", "count", "digest", "check")


def compare_versions(
    documents: DataFrame, version_cols: Sequence[str], width: int = WIDTH
) -> DataFrame:
    """Fingerprint each ``text`` and compare it with the texts in ``version_cols``.

    Returns ``doc_id, text, fingerprint`` and ``versions``, a struct with one field per version
    column. Each field holds that version's ``text``, ``fingerprint`` and :func:`changes`.

    There is one output row per input row, including duplicate rows and null or duplicate ids, so
    empty input gives empty output. Null text is treated as empty, and two empty texts have a
    similarity of 1. Fingerprint size is bounded even for long texts. Other columns are ignored.
    """

    def compare_version(version_col: str) -> Column:
        text = text_or_empty(version_col)
        return struct(
            text.alias("text"),
            fingerprint(text, width).alias("fingerprint"),
            changes(text_or_empty(), text, width).alias("changes"),
        ).alias(version_col)

    return documents.select(
        doc_id(),
        text_or_empty(),
        fingerprint(text_or_empty(), width).alias("fingerprint"),
        struct(*map(compare_version, version_cols)).alias("versions"),
    )


def paragraph_digests(text: Column) -> Column:
    """Return the XXH64 hash of each distinct paragraph."""
    lines = transform(split(text, "\n"), lambda line: btrim(line, lit(" \t\v\f\r")))
    return array_distinct(
        transform(array_remove(lines, ""), lambda line: xxhash64(line))
    )


def fingerprint(text: Column, width: int = WIDTH) -> Column:
    """Serialize the text's IBLT as its width, then ``cell:count:digest:check`` entries in hex."""
    cells = transform(
        _build_iblt(paragraph_digests(text), lit(width)),
        lambda cell: concat_ws(":", *(F.hex(cell[field]) for field in _CELL_FIELDS)),
    )
    return concat_ws(",", lit(str(width)), cells)


def fingerprint_changes(old: Column, new: Column) -> Column:
    """Compute :func:`changes` from two stored fingerprints, without the texts.

    Returns null if the widths differ or there are too many differences; those cases need the texts.
    """
    old_width, new_width = (
        substring_index(fp, ",", 1).cast("long") for fp in (old, new)
    )
    diff = let(
        _parse_fingerprint(old),
        lambda cells: let(
            old_width, lambda w: _decode(cells, _parse_fingerprint(new), w)
        ),
    )
    return when(old_width == new_width, diff)


def changes(old: Column, new: Column, width: int = WIDTH) -> Column:
    """Diff two texts by paragraph, returning ``struct<removed, added, likeness, width>``.

    ``removed`` and ``added`` are the sorted digests of the paragraphs found in only one text.
    ``likeness`` is the Jaccard similarity of the two paragraph sets, or 1 if both are empty.
    ``width`` is the first IBLT width that decoded successfully.
    """

    def reconcile(before: Column, after: Column) -> Column:
        def try_decode(result: Column, w: Column) -> Column:
            return coalesce(
                result,
                let(
                    _build_iblt(before, w),
                    lambda t: _decode(t, _build_iblt(after, w), w),
                ),
            )

        widths = array(
            *(lit(width << _WIDENING_BITS * k) for k in range(_MAX_ATTEMPTS))
        )
        # An IBLT cannot decode more digests than it has cells.
        viable_widths = F.filter(
            widths, lambda w: HASH_COUNT * w >= F.abs(size(before) - size(after))
        )
        null_result = lit(None).cast(
            "struct<removed array<long>, added array<long>, likeness double, width long>"
        )
        return aggregate(viable_widths, null_result, try_decode)

    return let(
        paragraph_digests(old),
        lambda a: let(paragraph_digests(new), lambda b: reconcile(a, b)),
    )


def _decode(old: Column, new: Column, width: Column) -> Column:
    """Subtract two IBLTs and decode the difference by peeling. Return null if any cells remain."""
    empty = array().cast("array<long>")

    def make_state(
        cells: Column, removed: Column, added: Column, stuck: Column
    ) -> Column:
        fields = {"cells": cells, "removed": removed, "added": added, "stuck": stuck}
        return struct(*(value.alias(name) for name, value in fields.items()))

    def peel(state: Column, _: Column) -> Column:
        def update_state(removed: Column, added: Column) -> Column:
            entries = [
                state["cells"],
                _entries(removed, -1, width),
                _entries(added, 1, width),
            ]
            return make_state(
                _sum_by_cell(concat(*entries)),
                concat(state["removed"], removed),
                concat(state["added"], added),
                size(removed) + size(added) == 0,
            )

        removed, added = (
            _get_pure_cell_digests(state["cells"], count) for count in (1, -1)
        )
        next_state = let(removed, lambda a: let(added, lambda b: update_state(a, b)))
        return when(state["stuck"] | (size(state["cells"]) == 0), state).otherwise(
            next_state
        )

    def finalize(state: Column) -> Column:
        old_count = (
            aggregate(old["count"], lit(0.0), lambda acc, x: acc + x) / HASH_COUNT
        )
        shared_count = old_count - size(state["removed"])
        jaccard = coalesce(
            try_divide(shared_count, old_count + size(state["added"])), lit(1.0)
        )
        digests = [sort_array(state[side]).alias(side) for side in ("removed", "added")]
        result = struct(*digests, jaccard.alias("likeness"), width.alias("width"))
        return when(size(state["cells"]) == 0, result)

    negated = transform(new, lambda cell: cell.withField("count", -cell["count"]))
    initial_state = make_state(
        _sum_by_cell(concat(old, negated)), empty, empty, lit(False)
    )
    return aggregate(
        sequence(lit(1), lit(_MAX_PEEL_ROUNDS)), initial_state, peel, finalize
    )


def _get_pure_cell_digests(cells: Column, count: int) -> Column:
    """Return the digests of pure (single-entry) cells. The checksum rejects false positives."""
    pure_cells = F.filter(
        cells, lambda c: (c["count"] == count) & (c["check"] == _checksum(c["digest"]))
    )
    return array_distinct(pure_cells["digest"])


def _build_iblt(digests: Column, width: Column) -> Column:
    return _sum_by_cell(_entries(digests, 1, width))


def _entries(digests: Column, count: int, width: Column) -> Column:
    def make_entry(digest: Column, subtable: int) -> Column:
        cell_index = subtable * width + pmod(xxhash64(lit(subtable), digest), width)
        return _make_cell(
            cell_index, lit(count).cast("long"), digest, _checksum(digest)
        )

    return flatten(
        transform(
            digests, lambda d: array(*(make_entry(d, i) for i in range(HASH_COUNT)))
        )
    )


def _sum_by_cell(entries: Column) -> Column:
    """Aggregate entries by cell, dropping cells whose entries cancel out."""

    def merge(a: Column, b: Column) -> Column:
        digest, checksum = (
            a[field].bitwiseXOR(b[field]) for field in ("digest", "check")
        )
        return _make_cell(a["cell"], a["count"] + b["count"], digest, checksum)

    def reduce_by_cell(ordered: Column) -> Column:
        def sum_groups(ends: Column) -> Column:
            def sum_group(end: Column, k: Column) -> Column:
                start = coalesce(get(ends, k - 1) + 1, lit(0))
                return aggregate(
                    F.slice(ordered, start + 1, end - start), ordered[end], merge
                )

            return transform(ends, sum_group)

        def mark_group_end(entry: Column, i: Column) -> Column:
            return when(~entry["cell"].eqNullSafe(get(ordered, i + 1)["cell"]), i)

        return let(
            F.filter(transform(ordered, mark_group_end), lambda end: end.isNotNull()),
            sum_groups,
        )

    cells = let(sort_array(entries), reduce_by_cell)
    return F.filter(
        cells, lambda c: (c["count"] != 0) | (c["digest"] != 0) | (c["check"] != 0)
    )


def _parse_fingerprint(serialized: Column) -> Column:
    def parse_cell(fields: Column) -> Column:
        return _make_cell(
            *(conv(fields[i], 16, -10).cast("long") for i in range(len(_CELL_FIELDS)))
        )

    cells = F.filter(split(serialized, ","), lambda _, i: i > 0)
    return transform(transform(cells, lambda text: split(text, ":")), parse_cell)


def _make_cell(*values: Column) -> Column:
    return struct(*(value.alias(field) for field, value in zip(_CELL_FIELDS, values)))


def _checksum(digest: Column) -> Column:
    return xxhash64(digest)
