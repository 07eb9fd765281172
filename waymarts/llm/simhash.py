"""Near-duplicate detection with SimHash fingerprints, compared 64 at a time using bit slicing.

By the pigeonhole principle, two fingerprints within Hamming distance ``r`` match on at least one of
any ``r + 1`` disjoint sets of bits. Distinct fingerprints are therefore bucketed by each set, and
oversized buckets are split recursively on their remaining bits. This bounds bucket size without
missing any match. Each task emits a spanning forest instead of all matching pairs, and the forests
are then merged into connected components.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    isnull,
    lit,
    struct,
)

from waymarts.llm.batches import concatenated_ranges
from waymarts.llm.documents import KEY_TYPE, row_key, text_or_empty, join_document_rows
from waymarts.llm.expressions import constant
from waymarts.operators.components import connected_components, label_local_components
from waymarts.operators.skew import lookup
from waymarts.sources.scratch import materialize, materialize_with_metrics

HASH_SEED = 42

_BUCKET_COLUMNS = ["mask", "bits"]
_MEMBER_COLUMNS = [*_BUCKET_COLUMNS, "fingerprint"]
_ALL_LANES = ~np.uint64(0)
_PRUNE_INTERVAL_PLANES = 8
_SHINGLE_BATCH_SIZE = np.iinfo(np.uint16).max


@dataclass(frozen=True)
class SimHash:
    """Clusters documents by linking fingerprints within Hamming distance ``max_distance``.

    ``max_bucket`` bounds the work and memory of a task and has no effect on the result.

    Every shingle contributes to the fingerprint regardless of text length, and tied bits are 0.
    Null or empty text has fingerprint zero, which is matched like any other. Each row is a separate
    document, including duplicate rows and rows with null or duplicate ids. Empty input produces
    empty output. Other columns do not affect matching.
    """

    shingle_words: int = 3
    max_distance: int = 2
    max_bucket: int = 4_096

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.max_distance < 0:
            raise ValueError(
                "shingle_words must be positive, and max_distance not negative"
            )
        if self.max_bucket < 2**self.max_distance:
            raise ValueError(
                "buckets of 2 ** max_distance fingerprints cannot always be divided"
            )

    def components(self, documents: DataFrame) -> DataFrame:
        """Return ``key, doc_id, fingerprint, component_id, keeper`` for every document.

        ``component_id`` is the smallest id in the connected component, or null if all its ids are
        null. ``keeper`` is the key of that canonical document. Fingerprints are signed longs.
        """
        fingerprints = materialize(self.fingerprints(documents))
        joined = lookup(fingerprints, self._keepers(fingerprints), ["fingerprint"])
        return joined.selectExpr(
            "key",
            "key.doc_id",
            "fingerprint",
            "keeper.doc_id AS component_id",
            "keeper",
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each component, preserving all columns."""
        canonical_keys = (
            self._keepers(self.fingerprints(documents))
            .selectExpr("keeper AS key")
            .distinct()
        )
        return join_document_rows(canonical_keys, documents).select("row.*")

    def fingerprints(self, documents: DataFrame) -> DataFrame:
        """Return ``key, fingerprint``, using the bitwise majority of the shingles' XXH64 hashes."""
        texts = documents.select(
            row_key(), text_or_empty().cast("binary").alias("text")
        )
        return texts.mapInArrow(
            partial(_fingerprint_batches, shingle_words=self.shingle_words),
            f"key {KEY_TYPE}, fingerprint long",
        )

    def links(self, distinct_df: DataFrame) -> DataFrame:
        """Return edges ``a, b`` that span each component of the distinct ``fingerprint`` values."""
        buckets = self._buckets(distinct_df).repartition(*_BUCKET_COLUMNS)
        sorted_df = buckets.sortWithinPartitions(*_MEMBER_COLUMNS).select(
            *_MEMBER_COLUMNS
        )
        return sorted_df.mapInArrow(
            partial(_build_spanning_forests, radius=self.max_distance), "a long, b long"
        )

    def _keepers(self, fingerprints: DataFrame) -> DataFrame:
        """Map each ``fingerprint`` to ``keeper``, the key of its component's canonical document.

        Duplicate fingerprints are aggregated map-side before any shuffle.
        """
        sort_key = struct(isnull("key.doc_id").alias("anonymous"), "key")
        distinct_df = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("claim"))
        )
        components = connected_components(
            materialize(self.links(distinct_df).distinct())
        )
        members = materialize(
            distinct_df.join(components, col("fingerprint") == col("node"))
        )
        canonical = members.groupBy("component").agg(F.min("claim").alias("best"))
        overrides = lookup(members, canonical, ["component"]).select(
            "fingerprint", "best"
        )
        return distinct_df.join(overrides, "fingerprint", "left").select(
            "fingerprint", coalesce("best.key", "claim.key").alias("keeper")
        )

    def _buckets(self, distinct_df: DataFrame) -> DataFrame:
        """Bucket fingerprints by mask and masked bits, returning ``mask, bits, fingerprint``."""
        pending = distinct_df.select("fingerprint", lit(0).cast("long").alias("mask"))
        masks, completed = [0], []
        while True:
            refined = {
                mask: _refine_mask(mask, self.max_distance + 1) for mask in masks
            }
            next_masks = constant(refined, "map<string, array<long>>")[
                col("mask").cast("string")
            ]
            buckets = pending.select("fingerprint", explode(next_masks).alias("mask"))
            buckets = buckets.withColumn("bits", expr("fingerprint & mask"))
            oversized, metrics = materialize_with_metrics(
                buckets.groupBy(*_BUCKET_COLUMNS)
                .count()
                .filter(col("count") > self.max_bucket),
                masks=collect_set("mask"),
            )
            if not (masks := metrics["masks"]):
                return reduce(DataFrame.unionByName, completed, buckets)
            completed.append(lookup(buckets, oversized, _BUCKET_COLUMNS, "left_anti"))
            pending = materialize(
                lookup(buckets, oversized, _BUCKET_COLUMNS, "left_semi").distinct()
            )


def find_close_pairs(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs ``i < j`` in the same bucket within Hamming distance ``radius``.

    Fingerprints are bit-sliced: plane ``b`` packs bit ``b`` of each block of 64 fingerprints into
    the lanes of one word. Each probe is compared with a block plane by plane, and mismatches are
    accumulated in carry-save counters with one word per binary digit. The counters are biased to
    overflow as soon as the distance exceeds the radius, and a block is pruned once all its lanes
    have overflowed.
    """
    bits = _unpack_bits(fingerprints).T
    planes = np.packbits(
        np.pad(bits, [(0, 0), (0, -len(fingerprints) % 64)]), 1, "little"
    )
    planes = np.ascontiguousarray(planes).view("<u8")
    probe, block, active = _get_probe_block_pairs(bucket_ends)

    digits = radius.bit_length()
    bias = 2**digits - 1 - radius
    counters = [
        np.full(len(probe), _ALL_LANES * (bias >> digit & 1)) for digit in range(digits)
    ]
    for bit, plane in enumerate(planes):
        carry = plane[block] ^ (_ALL_LANES * bits[bit][probe])
        for digit, counter in enumerate(counters):
            counters[digit], carry = counter ^ carry, counter & carry
        active &= ~carry
        if (bit + 1) % _PRUNE_INTERVAL_PLANES == 0:
            idx = np.flatnonzero(active)
            probe, block, active, *counters = (
                x[idx] for x in (probe, block, active, *counters)
            )

    pair_idx, lane = np.nonzero(_unpack_bits(active))
    return probe[pair_idx], 64 * block[pair_idx] + lane


def _get_probe_block_pairs(
    bucket_ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair each probe with every block that contains later members of its bucket.

    Returns the probe indices, block indices and lane masks selecting those members.
    """
    ends = np.repeat(bucket_ends, np.diff(bucket_ends, prepend=0))
    probe = np.flatnonzero(np.arange(1, len(ends) + 1) < ends)
    first_block = (probe + 1) // 64
    num_blocks = (ends[probe] - 1) // 64 - first_block + 1
    probe = np.repeat(probe, num_blocks)
    block = concatenated_ranges(first_block, num_blocks)
    lanes_before = np.maximum(probe + 1 - 64 * block, 0).astype(np.uint64)
    lanes_after = np.maximum(64 * (block + 1) - ends[probe], 0).astype(np.uint64)
    return probe, block, (_ALL_LANES << lanes_before) & (_ALL_LANES >> lanes_after)


def _build_spanning_forests(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for nodes, bucket_ends in _rebatch_by_bucket(batches):
        roots = nodes[
            label_local_components(
                len(nodes), *find_close_pairs(nodes, bucket_ends, radius)
            )
        ]
        yield pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def _rebatch_by_bucket(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Align sorted batches to bucket boundaries, yielding fingerprints and bucket end offsets."""
    remainder = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([remainder, [column.to_numpy() for column in batch.columns]])
        bucket_ends = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1
        last_end = bucket_ends.max(initial=0)
        remainder = rows[:, last_end:]
        if last_end:
            yield rows[2, :last_end], bucket_ends
    if remainder.size:
        yield remainder[2], np.array([remainder.shape[1]])


def _refine_mask(mask: int, num_parts: int) -> list[int]:
    """Extend ``mask`` by each of ``num_parts`` disjoint sets of its unset bits, as signed longs."""
    unset_bits = [
        1 << bit if bit < 63 else -1 << bit for bit in range(64) if not mask >> bit & 1
    ]
    return sorted(
        {mask | sum(unset_bits[part::num_parts]) for part in range(num_parts)}
    )


def _fingerprint_batches(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        simhashes = [
            _compute_fingerprint(text.as_py(), shingle_words) for text in batch["text"]
        ]
        yield pa.record_batch(
            {"key": batch["key"], "fingerprint": pa.array(simhashes, pa.int64())}
        )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    # On bytes, lower() affects only A-Z, and split() splits only on ASCII whitespace.
    words = text.lower().split()
    shifted = [words[offset:] for offset in range(min(shingle_words, len(words)))]
    hashes = map(
        xxhash.xxh64_intdigest,
        map(b" ".join, zip(*shifted)),
        itertools.repeat(HASH_SEED),
    )
    num_shingles = len(shifted[-1]) if words else 0
    bit_counts = np.zeros(64, np.int64)
    for _ in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        hash_batch = np.fromiter(
            itertools.islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64
        )
        bit_counts += _unpack_bits(hash_batch).sum(axis=0, dtype=np.uint16)
    return (
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").view("<i8").item()
    )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )
