"""User embeddings that capture similarity in contacts, channels and locations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr

from waymarts.operators.events import (
    get_channel_members,
    contact_edges,
    get_weighted_messages,
)
from waymarts.operators.gazetteer import Gazetteer
from waymarts.operators.pairs import symmetrize_pairs
from waymarts.operators.skew import lookup
from waymarts.plans.models.trait_matrix import BLOCK_ENTRIES, TraitMatrix
from waymarts.sources.scratch import RollingCheckpoint, materialize

# Neighbourhoods are grid cells about 3 km wide.
_CELLS_PER_DEGREE = 32
_RANK_TOLERANCE = 1e-12


def build_user_traits(log: DataFrame, cities: Gazetteer) -> DataFrame:
    """Build ``user_id, trait, weight`` from users' channels, contacts, zones and neighbourhoods.

    Users are included in their own contact traits, so two contacts always have traits in common.
    A location is weighted by the square root of the share of the user's messages sent from it.
    """
    channel_traits = get_channel_members(log).selectExpr(
        "user_id", "xxhash64('channel', channel_id)", "1D"
    )
    contact_traits = (
        symmetrize_pairs(contact_edges(log))
        .selectExpr("user_id", "explode(array(user_id, other_id)) AS person")
        .selectExpr("user_id", "xxhash64('person', person)", "1D")
        .distinct()
    )
    cell = f"floor(lat * {_CELLS_PER_DEGREE}), floor(lon * {_CELLS_PER_DEGREE})"
    location_counts = materialize(
        cities.geocode(get_weighted_messages(log))
        .withColumn(
            "trait", expr(f"explode(array(xxhash64('zone', city), xxhash64({cell})))")
        )
        .groupBy("user_id", "trait")
        .agg(F.sum("weight").alias("count"))
    )
    user_totals = location_counts.groupBy("user_id").agg(
        expr("sum(count) / 2 AS messages")
    )
    location_traits = lookup(location_counts, user_totals, ["user_id"]).selectExpr(
        "user_id", "trait", "sqrt(count / messages) AS weight"
    )
    return location_traits.union(channel_traits).union(contact_traits)


def compute_user_embeddings(
    traits: DataFrame,
    dimensions: int = 32,
    iterations: int = 3,
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Compute ``user_id, vector``: unit vectors whose dot product measures trait similarity.

    The embeddings approximate the leading singular vectors of the degree-normalised user-trait
    matrix, using randomised subspace iteration (Halko, Martinsson and Tropp, 2011). The matrix is
    multiplied in blocks of up to about ``block_entries`` entries, regardless of user or trait skew.
    """
    matrix = TraitMatrix(_normalise_by_degree(traits), dimensions, block_entries)
    dim_columns = [f"axis_{dim}" for dim in range(dimensions)]
    checkpoint = RollingCheckpoint(traits.sparkSession)
    random_vector = array(
        *[expr(f"xxhash64(trait, '{name}') / 9e18") for name in dim_columns]
    )
    user_vectors = checkpoint.store(matrix.project(random_vector))
    for _ in range(iterations):
        user_vectors = checkpoint.store(matrix.to_users(matrix.to_traits(user_vectors)))
    dim_exprs = [f"vector[{dim}] AS {name}" for dim, name in enumerate(dim_columns)]
    return _whiten_and_normalise(
        user_vectors.selectExpr("user_id", *dim_exprs), dim_columns
    )


def _normalise_by_degree(traits: DataFrame) -> DataFrame:
    """Divide each weight by the square roots of its user's and its trait's total weight."""
    traits = materialize(traits)
    normalised = traits
    for key in ("user_id", "trait"):
        degrees = traits.groupBy(key).agg(F.sum("weight").alias("mass"))
        normalised = lookup(normalised, degrees, [key]).selectExpr(
            "user_id", "trait", "weight / sqrt(mass) AS weight"
        )
    return normalised


def _whiten_and_normalise(user_vectors: DataFrame, dim_columns: list[str]) -> DataFrame:
    """Whiten the vectors so that no direction dominates, then L2-normalise each row."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = np.column_stack(batch.columns).astype(float)
            yield pa.record_batch(
                {"cell": range(len(dim_columns) ** 2), "sum": (block.T @ block).ravel()}
            )

    gram = np.zeros((len(dim_columns), len(dim_columns)))
    partial_sums = user_vectors.select(*dim_columns).mapInArrow(
        compute_partial_gram, "cell long, sum double"
    )
    for flat_index, total in partial_sums.groupBy("cell").sum("sum").collect():
        gram.flat[flat_index] = total
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    rank_mask = eigenvalues > _RANK_TOLERANCE * eigenvalues.max()
    whitening = (
        eigenvectors[:, rank_mask] / np.sqrt(eigenvalues[rank_mask])
    ) @ eigenvectors[:, rank_mask].T

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = np.column_stack(batch.columns[1:]) @ whitening
            block /= np.maximum(
                np.linalg.norm(block, axis=1, keepdims=True), np.finfo(float).tiny
            )
            offsets = np.arange(0, block.size + 1, len(dim_columns), dtype=np.int32)
            vectors = pa.ListArray.from_arrays(
                offsets, block.astype(np.float32).ravel()
            )
            yield pa.record_batch({"user_id": batch["user_id"], "vector": vectors})

    return user_vectors.select("user_id", *dim_columns).mapInArrow(
        transform_batches, "user_id long, vector array<float>"
    )
