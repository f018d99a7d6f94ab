"""BM25 retrieval using corpus-wide statistics and a per-shard inverted index."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.llm import ragged
from hearthline.llm.batches import map_batches, iter_text_slices
from hearthline.llm.words import Words, slot_counts

# Words are hashed to terms, so the statistics have a fixed size for any corpus.
TERM_BITS = 20

# Standard BM25 defaults for k1 and b.
_BM25_K1 = 1.2
_BM25_B = 0.75

# A term in more than this fraction of a shard's documents has its postings stored as a dense row.
_DENSE_TERM_FRACTION = 1 / 16


class Postings(NamedTuple):
    """The BM25 ``weight`` of each ``term`` in each document ``row``, sorted by row and term."""

    row: np.ndarray
    term: np.ndarray
    weight: np.ndarray


def _count_terms(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    words = Words(texts)
    return words.counts, *slot_counts(
        ragged.row_indices(words.counts), words.hashes(), TERM_BITS
    )


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus size and the document frequency of each term."""

    documents: int
    words: int
    bytes: int
    frequencies: np.ndarray

    @classmethod
    def of(cls, texts_df: DataFrame) -> CorpusStatistics:
        """Compute statistics over the binary ``text`` column, pre-aggregating in each task."""
        vocab_size = 2**TERM_BITS

        def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            counts = np.zeros(vocab_size + 3, np.int64)
            for _, texts in iter_text_slices(batches):
                doc_lengths, _, terms, _ = _count_terms(texts)
                np.add.at(counts, terms, 1)
                counts[vocab_size:] += (
                    len(texts),
                    doc_lengths.sum(),
                    sum(map(len, texts)),
                )
            yield [np.flatnonzero(counts), counts[counts > 0]]

        partial_counts_df = map_batches(
            texts_df.select("text"), count_partition, "counter int, n bigint"
        )
        totals = (
            partial_counts_df.groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
        )
        counts = np.zeros(vocab_size + 3, np.int64)
        counts[totals["counter"].to_numpy()] = totals["n"].to_numpy()
        return cls(
            *counts[vocab_size:].tolist(), counts[:vocab_size].astype(np.float32)
        )

    def postings(self, texts: list[bytes]) -> Postings:
        """Compute BM25-weighted postings for a subset of the corpus."""
        doc_lengths, rows, terms, tf = _count_terms(texts)
        idf = np.log((self.documents + 1) / (self.frequencies[terms] + 0.5))
        relative_lengths = doc_lengths * (self.documents / max(1, self.words))
        length_norm = _BM25_K1 * (1 - _BM25_B + _BM25_B * relative_lengths)
        return Postings(
            rows, terms, idf * (_BM25_K1 + 1) * tf / (tf + length_norm[rows])
        )


class InvertedIndex:
    """Posting lists for ``size`` documents, which also serve as the queries."""

    def __init__(self, postings: Postings, size: int) -> None:
        # Sorting terms with their indices packed into the low bits is much faster than argsort.
        packed = np.sort(postings.term << 32 | np.arange(len(postings.term)))
        order = packed & (2**32 - 1)
        self._starts = np.flatnonzero(np.diff(packed >> 32, prepend=-1))
        self._lengths = np.diff(self._starts, append=len(order))
        self._rows = postings.row[order]
        self._weights = postings.weight[order]
        self._lists = np.empty(len(order), np.int64)
        self._lists[order] = ragged.row_indices(self._lengths)
        self._offsets = np.searchsorted(postings.row, np.arange(size + 1))

        dense_ids = np.flatnonzero(self._lengths > max(1, size * _DENSE_TERM_FRACTION))
        entries = ragged.concat_ranges(
            self._starts[dense_ids], self._lengths[dense_ids]
        )
        self._dense = np.zeros((len(dense_ids), size), np.float32)
        coords = ragged.row_indices(self._lengths[dense_ids]), self._rows[entries]
        self._dense[coords] = self._weights[entries]
        self._dense_row = np.full(len(self._starts), -1)
        self._dense_row[dense_ids] = np.arange(len(dense_ids))

    def scores(self, query_row: int) -> np.ndarray:
        """Score every document against the distinct terms of document ``query_row``."""
        list_ids = self._lists[self._offsets[query_row] : self._offsets[query_row + 1]]
        dense_rows = self._dense_row[list_ids]
        sparse_ids = list_ids[dense_rows < 0]
        entries = ragged.concat_ranges(
            self._starts[sparse_ids], self._lengths[sparse_ids]
        )
        scores = np.bincount(
            self._rows[entries], self._weights[entries], self._dense.shape[1]
        )
        return scores + self._dense[dense_rows[dense_rows >= 0]].sum(axis=0)
