"""BM25 over hashed terms, with corpus-wide statistics and a per-shard inverted index."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymarts.llm.batches import concatenated_ranges, row_bytes, iter_text_chunks

# Words are hashed to this many bits, which bounds the statistics at a few megabytes.
TERM_BITS = 20
TERMS = 1 << TERM_BITS
# BM25 parameters: term frequency saturation and document length normalization.
K1 = 1.2
B = 0.75

# Postings for terms in more than this fraction of a shard's documents are stored as dense rows.
_DENSE_FRACTION = 1 / 16
# Translation table: lowercases letters, keeps digits and non-ASCII bytes, and zeroes the rest.
_WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0 for b in range(256)
).lower()
_SIGNATURE_TERMS = 3
_TOTALS = ("frequency", "documents", "words", "bytes")


class TermCounts:
    """Sparse term frequencies: distinct ``terms`` and their ``counts``, sorted by text and term.

    Text ``i`` has the entries from ``bounds[i]`` to ``bounds[i + 1]``, and ``lengths[i]`` words.
    """

    def __init__(self, texts: Sequence[bytes]):
        data = np.frombuffer(
            b" ".join([b"", *texts, b""]).translate(_WORD_BYTES), np.uint8
        )
        word_starts = np.flatnonzero((data[:-1] == 0) & (data[1:] != 0))
        # Hash each word by summing a random value for each of its byte bigrams.
        bigram_hashes = np.random.RandomState(0).randint(
            2**32, size=2**16, dtype=np.uint32
        )
        bigram_hashes[0] = 0
        bigrams = np.ndarray(len(data) - 1, "<u2", data, strides=1)
        term_ids = np.add.reduceat(
            bigram_hashes[bigrams], word_starts, dtype=np.uint32
        ) >> (32 - TERM_BITS)

        text_ends = np.cumsum([len(text) + 1 for text in texts])
        self.lengths = np.diff(word_starts.searchsorted(text_ends), prepend=0)
        doc_prefixes = np.repeat(np.arange(len(texts)) << TERM_BITS, self.lengths)
        doc_term_keys, self.counts = np.unique(
            doc_prefixes | term_ids, return_counts=True
        )
        self.owners = doc_term_keys >> TERM_BITS
        self.terms = doc_term_keys & (TERMS - 1)
        self.bounds = self.owners.searchsorted(np.arange(len(texts) + 1))

    def lowest(self, rank: int = 0) -> np.ndarray:
        """Return each text's term hash at ``rank`` (0 is the smallest), or 0 if it has too few.

        This is a MinHash: two texts share a minimum with probability equal to their Jaccard
        similarity.
        """
        indices = self.bounds[:-1] + rank
        return np.append(self.terms, 0)[
            np.where(indices < self.bounds[1:], indices, -1)
        ]

    def signatures(self) -> np.ndarray:
        """Pack each text's smallest term hashes into a sort key that clusters similar texts."""
        ranks = reversed(range(_SIGNATURE_TERMS))
        return sum(self.lowest(rank) << (TERM_BITS * i) for i, rank in enumerate(ranks))


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide statistics shared by all shards.

    ``bytes_before[t]`` is the total size of the documents whose minimum term hash is below ``t``.
    """

    idf: np.ndarray
    mean_length: float
    bytes_before: np.ndarray

    @classmethod
    def gather(cls, texts_df: DataFrame) -> CorpusStatistics:
        """Compute statistics over the binary ``text`` column, pre-aggregating per partition.

        At most :data:`TERMS` rows are collected to the driver.
        """
        schema = ", ".join(f"{name} long" for name in ("term", *_TOTALS))
        partial_df = texts_df.select("text").mapInArrow(_count_terms, schema)
        totals_df = partial_df.groupBy("term").agg(
            *(F.sum(name).alias(name) for name in _TOTALS)
        )
        table = totals_df.toArrow()
        num_docs, num_words = (
            pc.sum(table[name]).as_py() or 1 for name in ("documents", "words")
        )
        idf = np.zeros(TERMS, np.float32)
        sizes = np.zeros(TERMS + 1, np.int64)
        for batch in table.to_batches():
            terms = batch["term"].to_numpy()
            doc_freq = batch["frequency"].to_numpy()
            idf[terms] = np.log1p((num_docs - doc_freq + 0.5) / (doc_freq + 0.5))
            sizes[terms + 1] = batch["bytes"]
        return cls(idf, num_words / num_docs, sizes.cumsum(out=sizes))


class InvertedIndex:
    """Posting lists for one shard, with a precomputed BM25 score per term and document."""

    def __init__(self, texts: Sequence[bytes], corpus: CorpusStatistics):
        term_counts = TermCounts(texts)
        saturation = K1 * (1 - B + B * term_counts.lengths / corpus.mean_length)
        tf_weights = (
            term_counts.counts
            * (K1 + 1)
            / (term_counts.counts + saturation[term_counts.owners])
        )
        scores = corpus.idf[term_counts.terms] * tf_weights

        sorted_keys = np.sort(term_counts.terms << 32 | np.arange(len(scores)))
        order = sorted_keys & 0xFFFFFFFF
        is_list_start = np.diff(sorted_keys >> 32, prepend=-1) != 0
        self._documents = term_counts.owners[order]
        self._scores = scores[order]
        self._list_starts = np.flatnonzero(is_list_start)
        self._list_lengths = np.diff(self._list_starts, append=len(order))
        self._bounds = term_counts.bounds
        self._lists = np.empty_like(order)
        self._lists[order] = is_list_start.cumsum() - 1

        self._is_dense = self._list_lengths > _DENSE_FRACTION * len(texts)
        self._row = self._is_dense.cumsum() - 1
        self._rows = np.zeros((self._is_dense.sum(), len(texts)), np.float32)
        dense_idx = np.flatnonzero(self._is_dense[self._lists])
        self._rows[self._row[self._lists[dense_idx]], term_counts.owners[dense_idx]] = (
            scores[dense_idx]
        )

    def search(self, query_idx: int) -> np.ndarray:
        """Score every document, using the distinct terms of document ``query_idx`` as the query."""
        list_ids = self._lists[self._bounds[query_idx] : self._bounds[query_idx + 1]]
        is_dense = self._is_dense[list_ids]
        dense_scores = self._rows[self._row[list_ids[is_dense]]].sum(axis=0)
        sparse_ids = list_ids[~is_dense]
        postings = concatenated_ranges(
            self._list_starts[sparse_ids], self._list_lengths[sparse_ids]
        )
        return dense_scores + np.bincount(
            self._documents[postings], self._scores[postings], len(dense_scores)
        )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-term document frequencies and totals for one partition.

    Document, word and byte totals are grouped by each document's minimum term hash.
    """
    totals = np.zeros((len(_TOTALS), TERMS), np.int64)
    doc_freq, doc_counts, word_counts, byte_counts = totals
    for chunk in iter_text_chunks(batches):
        texts = [row["text"] for row in chunk]
        term_counts = TermCounts(texts)
        min_hashes = term_counts.lowest()
        np.add.at(doc_freq, term_counts.terms, 1)
        np.add.at(doc_counts, min_hashes, 1)
        np.add.at(word_counts, min_hashes, term_counts.lengths)
        np.add.at(byte_counts, min_hashes, list(map(row_bytes, texts)))
    seen_terms = np.flatnonzero(doc_freq + doc_counts)
    yield pa.record_batch(
        {"term": seen_terms} | {n: row[seen_terms] for n, row in zip(_TOTALS, totals)}
    )
