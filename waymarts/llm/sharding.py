"""Size-balanced sharding that co-locates similar documents using a k-d tree over their metadata.

Each node is split along its widest dimension at the byte-weighted median. All nodes of a level are
split together using histograms aggregated map-side, so no task has to hold an entire node. The text
is scanned once, and the tree is built from a narrow materialized table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    crc32,
    expr,
    floor,
    get,
    lit,
    octet_length,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    unix_seconds,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from waymarts.llm.documents import row_key, text_or_empty, join_document_rows
from waymarts.llm.expressions import constant
from waymarts.llm.offsets import with_cumulative_offsets, with_shuffle_hash
from waymarts.sources.scratch import RollingCheckpoint, materialize_with_metrics

DIMENSIONS = ("lang", "source", "n_chars")
TARGET_BYTES = 1 << 30

# A coordinate is a position along a dimension followed by the row's shuffle hash (``lot``). The
# hash breaks ties so equal values can be split, e.g. when one source spans several shards.
_POSITION_BITS = 24
_TIEBREAK_BITS = 38
_HISTOGRAM_BINS = 4_096


def assign_shards(
    documents: DataFrame,
    target_bytes: int = TARGET_BYTES,
    shards: int | None = None,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Assign each document to a shard, returning ``key, doc_id, size, text_crc32, shard, slot``.

    A document's size is its UTF-8 text length in bytes plus one. Nodes are split down to
    ``target_bytes``, or into ``shards`` equal parts if given. Each split is within half a document
    of its target. ``slot`` is the row's zero-based position in its shard, in pseudo-random order.

    Numeric and temporal dimensions preserve their order. Other types are ordered by hash, and nulls
    sort first. If dimensions are equally wide, the first is split. Null text is treated as empty.
    Every row is assigned, including duplicate rows and rows with null or duplicate ids. Documents
    are never split, so an oversized one overfills its shard and may leave others empty. Empty input
    produces empty output.
    """
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError(
            "sharding needs a dimension, and a positive size or number of shards"
        )
    metadata = documents.select(
        row_key(),
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        array(*(_to_numeric(documents, name) for name in dimensions)).alias("values"),
    )
    values = [col("values")[axis] for axis in range(len(dimensions))]
    materialized, stats = materialize_with_metrics(
        with_shuffle_hash(metadata, seed=0),
        bytes=coalesce(F.sum("size"), lit(0)),
        lows=array(*map(F.min, values)),
        highs=array(*map(F.max, values)),
    )
    point = array(*map(_scale_coordinate, values, stats["lows"], stats["highs"]))
    points = materialized.withColumns({"point": point, "shard": lit(0)}).drop("values")
    checkpoint = RollingCheckpoint(documents.sparkSession)

    # A node's id is its first shard id. ``leaf_counts`` maps it to the number of shards below it.
    leaf_counts = {0: shards or math.ceil(stats["bytes"] / target_bytes)}
    while leaf_counts := {
        node: count for node, count in leaf_counts.items() if count > 1
    }:
        points = checkpoint.store(_split_nodes(points, leaf_counts, len(dimensions)))
        left_counts = {node: count // 2 for node, count in leaf_counts.items()}
        leaf_counts = left_counts | {
            node + n: leaf_counts[node] - n for node, n in left_counts.items()
        }

    assignments = with_cumulative_offsets(points, "shard", lit(1), "slot")
    return assignments.select(
        "key", "key.doc_id", "size", "text_crc32", "shard", "slot"
    )


def shard_documents(documents: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return ``shard, slot, row`` for a ``partitionBy`` write, with each full row as a struct."""
    return join_document_rows(assignments, documents).select("shard", "slot", "row")


def _to_numeric(documents: DataFrame, name: str) -> Column:
    column = documents[name]
    data_type = documents.schema[name].dataType
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return unix_seconds(column.cast("timestamp")).cast("double")
    if isinstance(data_type, NumericType):
        return when(F.abs(column.cast("double")) < math.inf, column.cast("double"))
    return when(column.isNotNull(), xxhash64(column).cast("double"))


def _scale_coordinate(value: Column, low: float | None, high: float | None) -> Column:
    """Min-max scale ``value`` so dimension widths are comparable, then append the tiebreak bits."""
    low, high = low or 0.0, high or 0.0
    scaled = (value - low) / (high - low or 1.0)
    position = coalesce(1 + floor(scaled * (2**_POSITION_BITS - 2)), lit(0))
    return shiftleft(position, _TIEBREAK_BITS) + shiftrightunsigned(
        "lot", 64 - _TIEBREAK_BITS
    )


def _split_nodes(
    points: DataFrame, leaf_counts: dict[int, int], num_axes: int
) -> DataFrame:
    """Reassign the rows above each node's weighted median to its right child.

    Only one row per node is collected to the driver.
    """
    coordinates = [col("point")[axis] for axis in range(num_axes)]
    node_stats = (
        points.filter(_lookup_by_node(leaf_counts).isNotNull())
        .groupBy("shard")
        .agg(
            F.sum("size"),
            array(*map(F.min, coordinates)),
            array(*map(F.max, coordinates)),
        )
    )
    split_axes, searches = {}, {}
    for node, size, lows, highs in node_stats.collect():
        widths = [
            (high >> _TIEBREAK_BITS) - (low >> _TIEBREAK_BITS)
            for low, high in zip(lows, highs)
        ]
        axis = split_axes[node] = widths.index(max(widths))
        # An odd shard count cannot be halved, so shift the split off the median proportionally.
        searches[node] = (
            lows[axis],
            highs[axis],
            size * (leaf_counts[node] // 2) // leaf_counts[node],
        )

    projected = points.withColumn(
        "along", col("point")[_lookup_by_node(split_axes).cast("int")]
    )
    is_right = col("along") > _lookup_by_node(
        _find_weighted_split_points(projected, searches)
    )
    right_child = _lookup_by_node(
        {node: node + count // 2 for node, count in leaf_counts.items()}
    )
    shard = when(is_right, right_child.cast("int")).otherwise(col("shard"))
    return projected.withColumn("shard", shard).drop("along")


def _find_weighted_split_points(
    points: DataFrame, searches: dict[int, tuple[int, int, int]]
) -> dict[int, int]:
    """Find the ``along`` value at which each node's cumulative size reaches a target byte offset.

    ``searches`` maps each node to ``(low, high, byte_offset)``. Each pass narrows the range to the
    histogram bin containing that offset, until the bin holds a single document. That document is
    assigned to the side that holds most of its bytes.
    """
    splits = {}
    while searches:
        low, high, byte_offset = (
            _lookup_by_node({node: search[i] for node, search in searches.items()})
            for i in range(3)
        )
        histogram = (
            points.select(
                "shard", "size", "along", low.alias("low"), high.alias("high")
            )
            .filter("along BETWEEN low AND high")
            .groupBy(
                "shard",
                expr(f"(along - low) DIV ((high - low) DIV {_HISTOGRAM_BINS} + 1)"),
            )
            .agg(
                *map(
                    expr,
                    ("min(along) AS low", "max(along) AS high", "sum(size) AS size"),
                )
            )
        )
        bins = sort_array(collect_list(struct("low", "high", "size")))
        target_bins = histogram.groupBy("shard").agg(
            _find_bin_for_byte(bins, byte_offset).alias("bin")
        )
        searches = {}
        for row in target_bins.select("shard", "bin.*").collect():
            if row.low < row.high:
                searches[row.shard] = (row.low, row.high, row.within)
            else:
                splits[row.shard] = (
                    row.low if 2 * row.within >= row.size else row.low - 1
                )
    return splits


def _find_bin_for_byte(sorted_bins: Column, byte_offset: Column) -> Column:
    """Return the bin containing ``byte_offset``, with the offset into that bin as ``within``."""

    def advance(acc: Column, next_bin: Column) -> Column:
        remaining = acc["within"] - acc["size"]
        return when(remaining >= 0, next_bin.withField("within", remaining)).otherwise(
            acc
        )

    initial = expr("struct(0L AS low, 0L AS high, 0L AS size)").withField(
        "within", byte_offset
    )
    return aggregate(sorted_bins, initial, advance)


def _lookup_by_node(values: dict[int, int]) -> Column:
    """Return the value for each row's node, or null. The table has at most one entry per shard."""
    table = [values.get(node) for node in range(max(values, default=0) + 1)]
    return get(constant(table, "array<long>"), col("shard"))
