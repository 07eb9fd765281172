"""Mix sources to target weights using Sainte-Laguë apportionment.

The mixture is a sequence of fixed-size word blocks, split into shards. Each block is assigned to
the source with the highest quotient ``target / (2 * blocks so far + 1)``, which gives every shard a
whole number of blocks per source and keeps any range of shards close to the target weights. A
source fills its blocks from its documents in a seeded order, starting a new epoch when exhausted.

Only built-in functions are used. Planning reads the texts once and does not shuffle them. Large
sources are summed in buckets, and sources are never collected, so there can be any number of them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from waymarts.llm.documents import (
    WORD_PATTERN,
    row_key,
    text_or_empty,
    join_document_rows,
)
from waymarts.llm.expressions import constant, count_at_most
from waymarts.llm.offsets import (
    with_row_index,
    with_cumulative_offsets,
    with_shuffle_hash,
)
from waymarts.operators.skew import lookup
from waymarts.sources.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class Mixture:
    """A data mixture that samples ``share`` times the corpus word count, split by ``weights``.

    ``weights`` maps sources to weights, and unlisted sources are excluded. A sequence is instead
    assigned round-robin to the sources in code point order, nulls last. Each source is capped at
    ``max_epochs`` passes, and any shortfall is redistributed to the other sources by weight.

    Every row is a separate document, including duplicate rows and null or duplicate ids. A null
    source is treated as its own source. Null or empty text has size 0 and is never sampled. Tied
    quotients go to the source that sorts first. A long text spans multiple blocks. Empty input
    gives empty output. The sample depends on ``seed`` and on a hash of all columns, but not on
    row order or partitioning.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 64
    shards: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.share < 0:
            raise ValueError(
                "weights are needed, and neither they nor the share may be negative"
            )
        if min(self.max_epochs, self.block_words, self.shards) < 1:
            raise ValueError("max_epochs, block_words and shards must be at least 1")

    def plan(self, documents: DataFrame) -> DataFrame:
        """Return ``key, doc_id, source, size, source_size, target, taken, draws`` per document.

        Sizes are word counts. ``draws`` lists the word ranges sampled from the document, as
        ``struct<epoch, shard, first_word, words>``, and ``taken`` is their total word count.
        """
        # Wrap the source in a struct to make the join key null-safe.
        source_key = struct(col("source").cast("string").alias("source")).alias(
            "origin"
        )
        size = (
            regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
        )
        doc_sizes = materialize(
            with_shuffle_hash(documents.select(row_key(), source_key, size), self.seed)
        )
        quotas = self._quotas(
            doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
        )
        doc_offsets = with_cumulative_offsets(
            doc_sizes, "origin", col("size"), "position"
        )
        doc_draws = lookup(doc_offsets, quotas, ["origin"]).withColumn(
            "draws", self._draws()
        )
        sampled_words = expr(
            "aggregate(draws.words, 0L, (total, words) -> total + words) AS taken"
        )
        return doc_draws.select(
            "key",
            "key.doc_id",
            "origin.source",
            "size",
            "source_size",
            "target",
            sampled_words,
            "draws",
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the full rows of ``documents``, each repeated as often as the plan samples it.

        Each source's last block may end mid-document; that document is rounded to whole copies.
        """
        copies = expr("int((2 * taken + size) DIV greatest(2 * size, 1))")
        sampled_keys = self.plan(documents).select(
            explode(array_repeat("key", copies)).alias("key")
        )
        return join_document_rows(sampled_keys, documents).select("row.*")

    def _quotas(self, sources: DataFrame) -> DataFrame:
        """Add ``target`` and ``shard_ends``, the source's cumulative block count by shard."""
        targets, totals = materialize_with_metrics(
            self._targets(sources), words=F.sum("target"), sources=count("*")
        )
        # Round to whole words first so floating-point summation order cannot change the result.
        num_blocks = round(round(totals["words"] or 0) / self.block_words)
        house_sizes = [
            num_blocks * (shard + 1) // self.shards for shard in range(self.shards)
        ]
        votes = targets.selectExpr("place AS party", "target AS votes")
        seats = sainte_lague(
            votes, house_sizes, totals["sources"], totals["words"] or 0
        )
        shard_ends = sort_array(collect_list("seats")).alias("shard_ends")
        quotas = seats.groupBy(col("party").alias("place")).agg(shard_ends)
        return materialize(targets.join(quotas, "place"))

    def _targets(self, sources: DataFrame) -> DataFrame:
        """Allocate the word budget by weighted water-filling, capping sources at ``max_epochs``."""
        indexed = with_row_index(
            materialize(sources), [col("origin.source").asc_nulls_last()], "place"
        )
        weighted, totals = materialize_with_metrics(
            indexed.withColumn("weight", self._weight()), words=F.sum("source_size")
        )
        capacity = self.max_epochs * col("source_size")
        level = 0.0
        while True:
            is_capped = (col("weight") > 0) & (capacity <= level * col("weight"))
            capped_words, uncapped_weight = weighted.agg(
                F.sum(when(is_capped, capacity).otherwise(0)),
                F.sum(when(~is_capped, col("weight"))),
            ).first()
            next_level = (
                (self.share * totals["words"] - capped_words) / uncapped_weight
                if uncapped_weight
                else 0.0
            )
            if next_level <= level:
                return weighted.withColumn(
                    "target", least(capacity, level * col("weight"))
                )
            level = next_level

    def _weight(self) -> Column:
        if not isinstance(self.weights, Mapping):
            index = (col("place") % len(self.weights)).cast("int")
            return constant(list(self.weights), "array<double>")[index]
        weight_map = {
            name: weight for name, weight in self.weights.items() if name is not None
        }
        source = col("origin.source")
        source_weight = try_element_at(
            constant(weight_map, "map<string, double>"), source
        )
        return coalesce(
            source_weight, when(source.isNull(), self.weights.get(None)), lit(0.0)
        )

    def _draws(self) -> Column:
        """Intersect a document's word range in each epoch with the blocks of each shard."""
        shard_ends = col("shard_ends")

        def find_shard(offset: Column) -> Column:
            return least(
                count_at_most(shard_ends, offset / self.block_words),
                lit(self.shards - 1),
            )

        def get_epoch_draws(epoch: Column) -> Column:
            doc_start = epoch * col("source_size") + col("position")
            doc_end = doc_start + col("size")

            def get_shard_draw(shard: Column) -> Column:
                overlap_start = greatest(
                    doc_start, get(shard_ends, shard - 1) * self.block_words
                )
                overlap_end = least(doc_end, shard_ends[shard] * self.block_words)
                return struct(
                    epoch.alias("epoch"),
                    shard.alias("shard"),
                    (overlap_start - doc_start).alias("first_word"),
                    (overlap_end - overlap_start).alias("words"),
                )

            return transform(
                sequence(find_shard(doc_start), find_shard(doc_end)), get_shard_draw
            )

        epochs = sequence(lit(0), lit(self.max_epochs - 1))
        return F.filter(
            flatten(transform(epochs, get_epoch_draws)), lambda draw: draw["words"] > 0
        )


def sainte_lague(
    votes: DataFrame, house_sizes: Sequence[int], num_parties: int, total_votes: float
) -> DataFrame:
    """Apportion seats, returning ``house, party, seats``, where ``house`` indexes ``house_sizes``.

    ``votes`` has ``num_parties`` rows of ``party, votes`` that sum to ``total_votes``. Rounding
    moves each party by at most half a seat, so its seat count is bounded by its shares of houses
    ``num_parties / 2`` seats smaller and larger. Only the quotients between those bounds are
    ranked, which is a few per party regardless of house size. Ties go to the lower ``party``.
    """
    share = col("votes") / (total_votes or 1)
    lower_bound = floor(greatest(col("size") - num_parties / 2, lit(0)) * share)
    upper_bound = ceil((col("size") + num_parties / 2) * share) + 1
    sizes = constant(list(house_sizes), "array<long>")
    candidate_seats = (
        votes.select("*", posexplode(sizes).alias("house", "size"))
        .withColumn("sure", lower_bound)
        .withColumn("seat", explode(sequence(col("sure") + 1, upper_bound)))
    )
    quotient = col("votes") / (2 * col("seat") - 1)
    ranked = with_row_index(
        candidate_seats, ["house", quotient.desc(), "party", "seat"], "rank"
    )
    cutoff_rank = expr(
        "min(rank) + min(size) - sum(IF(seat = sure + 1, sure, 0)) AS first_loser"
    )
    ranked_with_cutoff = lookup(
        ranked, ranked.groupBy("house").agg(cutoff_rank), ["house"]
    )
    seats = expr("min(sure) + count_if(rank < first_loser) AS seats")
    return ranked_with_cutoff.groupBy("house", "party").agg(seats)
