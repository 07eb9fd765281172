"""Block multiplication of the sparse user-trait matrix, designed to minimise vector shuffles.

A vector is much larger than a matrix entry, so entries are partitioned into blocks by user. Each
block receives or emits one vector per user or trait, regardless of how many entries reference it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, collect_set, count, explode, expr

from waymarts.operators.skew import lookup
from waymarts.sources.scratch import materialize, materialize_with_metrics

# Approximate maximum entries per block. A task holds one block and at most one vector per entry.
BLOCK_ENTRIES = 1_000_000

# Users whose entries exceed this fraction of a block are salted across several blocks.
_HOT_KEY_SHARE = 0.05
_BATCH_ROWS = 10_000


class TraitMatrix:
    """A sparse matrix of user-trait weights that can be multiplied by user or trait vectors.

    Products take and return one row per user or trait, with its ``vector`` and the ``blocks`` that
    contain its entries. Sums are accumulated in double precision, then rounded to single precision.

    Args:
        traits: Rows of ``user_id, trait, weight``. Duplicates are summed and rows with nulls are
            dropped.
        dimensions: The length of the vectors.
        block_entries: The target entries per block. Affects partitioning only, not the results.
    """

    def __init__(
        self, traits: DataFrame, dimensions: int, block_entries: int = BLOCK_ENTRIES
    ):
        traits = traits.selectExpr(
            "user_id", "trait", "double(weight) AS weight"
        ).dropna()
        traits, metrics = materialize_with_metrics(traits, entries=count("*"))
        parallelism = traits.sparkSession.sparkContext.defaultParallelism
        self._block_count = max(
            parallelism, math.ceil(metrics["entries"] / block_entries)
        )
        self._dimensions = dimensions
        entries = _with_blocks(
            traits, self._block_count, math.ceil(block_entries * _HOT_KEY_SHARE)
        )
        self._entries = entries.repartitionById(self._block_count, "block")
        blocks = collect_set("block").alias("blocks")
        self._sides = {
            key: materialize(entries.groupBy(key).agg(blocks))
            for key in ("user_id", "trait")
        }

    def project(self, vector: Column) -> DataFrame:
        """Return each user's weighted sum of ``vector``, an expression over the ``trait`` column.

        The expression is evaluated after repartitioning, which avoids shuffling the input vectors.
        """
        block_vectors = self._send(self._sides["trait"]).withColumn("vector", vector)
        return self._product(block_vectors, "trait", "user_id")

    def to_traits(self, user_vectors: DataFrame) -> DataFrame:
        """Return the weighted sum of user vectors for each trait."""
        return self._product(self._send(user_vectors), "user_id", "trait")

    def to_users(self, trait_vectors: DataFrame) -> DataFrame:
        """Return the weighted sum of trait vectors for each user."""
        return self._product(self._send(trait_vectors), "trait", "user_id")

    def _send(self, rows: DataFrame) -> DataFrame:
        replicated = rows.withColumn("block", explode("blocks")).drop("blocks")
        return replicated.repartitionById(self._block_count, "block")

    def _product(
        self, block_vectors: DataFrame, source_key: str, target_key: str
    ) -> DataFrame:
        dims = range(self._dimensions)
        sums = [
            expr(f"sum(factor * coalesce(total[{n}], lone[{n}])) AS sum_{n}")
            for n in dims
        ]
        vector = array(*[expr(f"float(sum_{n})") for n in dims])
        # Terms are already aggregated per block, so map-side aggregation would only widen the rows.
        terms = _compute_block_contributions(
            self._entries, block_vectors, source_key, target_key
        ).repartition(target_key)
        # Force a sort-merge join: the key-to-blocks table compresses so well on disk that Spark
        # would broadcast it even when it is large.
        summed = (
            terms.groupBy(target_key)
            .agg(*sums)
            .join(self._sides[target_key].hint("merge"), target_key)
        )
        return summed.select(target_key, "blocks", vector.alias("vector"))


def _with_blocks(traits: DataFrame, block_count: int, rows_per_salt: int) -> DataFrame:
    """Add a ``block`` column, salting hot users into one block per ``rows_per_salt`` rows."""
    hot_users = materialize(
        traits.groupBy("user_id").count().filter(col("count") > rows_per_salt)
    )
    salt = f"coalesce(pmod(xxhash64(trait), ceil(count / {rows_per_salt})), 0)"
    block = f"int(pmod(hash(user_id) + {salt}, {block_count})) AS block"
    return lookup(traits, hot_users, ["user_id"], "left").selectExpr(
        *traits.columns, block
    )


def _compute_block_contributions(
    entries: DataFrame, block_vectors: DataFrame, source_key: str, target_key: str
) -> DataFrame:
    """Compute each block's contribution per target key: ``factor`` times ``total`` or ``lone``.

    Most target keys have a single entry in a block. For those, the source vector is passed through
    as ``lone``, which is as accurate as a double-precision ``total`` at half the size.
    """

    def multiply_block(block: pa.Table, sources: pa.Table) -> pa.Table:
        source_indices = pc.index_in(block[source_key], sources[source_key]).to_numpy()
        weights = block["weight"].to_numpy()
        targets = block[target_key].combine_chunks()
        vectors = sources["vector"].combine_chunks()
        target_indices = targets.dictionary_encode().indices.to_numpy()
        is_singleton = np.bincount(target_indices)[target_indices] == 1
        singleton_terms = {
            target_key: targets.filter(is_singleton),
            "factor": weights[is_singleton],
            "lone": vectors.take(source_indices[is_singleton]),
        }

        repeated_targets = targets.filter(~is_singleton).dictionary_encode()
        target_indices = repeated_targets.indices.to_numpy()
        source_indices = source_indices[~is_singleton]
        weights = weights[~is_singleton]
        components = vectors.flatten().to_numpy().reshape(len(vectors), -1).T
        sums = np.empty((len(repeated_targets.dictionary), len(components)))
        for dim, component in enumerate(components):
            sums[:, dim] = np.bincount(
                target_indices, weights * component.take(source_indices)
            )
        offsets = np.arange(0, sums.size + 1, len(components), dtype=np.int32)
        summed_terms = {
            target_key: repeated_targets.dictionary,
            "factor": np.ones(len(sums)),
            "total": pa.ListArray.from_arrays(offsets, sums.ravel()),
        }
        terms = pa.concat_tables(
            [pa.table(singleton_terms), pa.table(summed_terms)],
            promote_options="default",
        )
        return pa.Table.from_batches(terms.to_batches(_BATCH_ROWS))

    key_type = dict(entries.dtypes)[target_key]
    vector_type = dict(block_vectors.dtypes)["vector"]
    schema = f"{target_key} {key_type}, factor double, lone {vector_type}, total array<double>"
    return (
        entries.groupBy("block")
        .cogroup(block_vectors.groupBy("block"))
        .applyInArrow(multiply_block, schema)
    )
