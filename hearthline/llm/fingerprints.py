"""Document fingerprints using consistent weighted sampling (Ioffe, 2010).

Each text is treated as a weighted bag of words. Each sample selects one word and a quantised level
below that word's weight, using random numbers that depend only on the word and the sample index.
Two texts match on a sample with probability equal to their generalised Jaccard similarity: the sum
of the element-wise minimum weights divided by the sum of the element-wise maximum weights.

Identical bags of words have identical fingerprints. Null texts and texts without words get an
all-zero fingerprint. Rows are processed independently, regardless of id, and without a shuffle.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.llm import ragged
from hearthline.llm.batches import apply_to_texts
from hearthline.llm.words import Words, mix64, slot_counts

NUM_SAMPLES = 128

# Each sample is stored as 16 bits, so two different samples collide with probability 1/65,536.
_SAMPLE_BYTES = 2
_TERM_BITS = 42
_NUM_QUANTILES = 2**16
_TERM_BATCH_SIZE = 2**16
_SAMPLE_BATCH_SIZE = 64
_TERM_DRAW_BATCH_SIZE = 200
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def term_weight(count: np.ndarray) -> np.ndarray:
    """Return the log-scaled term frequency, which keeps common words from dominating."""
    return 1 + np.log(count)


class _FingerprintSampler:
    def __init__(self, num_samples: int, seed: int) -> None:
        self._salts = mix64(
            mix64(np.arange(1, num_samples + 1, dtype=np.uint64)) + np.uint64(seed)
        )
        # Precompute quantiles of the gamma distribution (shape 2) by inverting its CDF.
        grid = np.linspace(0, 4, 2**18) ** 2
        probabilities = (np.arange(_NUM_QUANTILES) + 0.5) / _NUM_QUANTILES
        gamma = np.interp(probabilities, 1 - (1 + grid) * np.exp(-grid), grid)
        self._gamma = gamma.astype(np.float32)
        self._log_gamma = np.log(gamma).astype(np.float32)

    def _costs(
        self, terms: np.ndarray, log_weights: np.ndarray, salts: np.ndarray
    ) -> np.ndarray:
        """Return the cost of the quantised weight level drawn for each (term, sample) pair."""
        # Terms and salts are already hashed, so a partial mix is enough to randomise each pair.
        bits = terms[:, None] ^ salts
        bits *= _HASH_MULTIPLIER
        bits ^= bits >> 32
        bits *= _HASH_MULTIPLIER
        draws = bits.astype("<u8", copy=False)[..., None].view("<u2")
        step = self._gamma.take(draws[..., 3])
        offset = draws[..., 1] * np.float32(1 / _NUM_QUANTILES)
        level = np.floor(log_weights[:, None] / step + offset)
        return self._log_gamma.take(draws[..., 2]) - step * (level - offset + 1)

    def _least_costs(
        self, terms: np.ndarray, counts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return the minimum cost per document and sample, drawing each (term, count) pair once."""
        dedup_keys = terms ^ counts.view(np.uint64)
        _, first_idx, inverse = np.unique(
            dedup_keys, return_index=True, return_inverse=True
        )
        terms = terms[first_idx]
        log_weights = np.log(term_weight(counts[first_idx])).astype(np.float32)
        min_costs = np.empty((len(sizes), len(self._salts)), np.float32)
        for sample_start in range(0, len(self._salts), _SAMPLE_BATCH_SIZE):
            sample_batch = slice(sample_start, sample_start + _SAMPLE_BATCH_SIZE)
            salts = self._salts[sample_batch]
            costs = np.empty((len(terms), len(salts)), np.float32)
            for start in range(0, len(terms), _TERM_DRAW_BATCH_SIZE):
                term_batch = slice(start, start + _TERM_DRAW_BATCH_SIZE)
                costs[term_batch] = self._costs(
                    terms[term_batch], log_weights[term_batch], salts
                )
            for row, (start, stop) in enumerate(
                pairwise(ragged.row_offsets(sizes).tolist())
            ):
                min_costs[row, sample_batch] = costs.take(
                    inverse[start:stop], axis=0
                ).min(axis=0)
        return min_costs

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        words = Words(texts)
        rows, slots, counts = slot_counts(
            ragged.row_indices(words.counts), words.hashes(), _TERM_BITS
        )
        terms = mix64(slots.view(np.uint64))
        min_costs = np.full((len(texts), len(self._salts)), np.inf, np.float32)
        for start in range(0, len(rows), _TERM_BATCH_SIZE):
            term_batch = slice(start, start + _TERM_BATCH_SIZE)
            batch_rows, sizes = np.unique(rows[term_batch], return_counts=True)
            batch_costs = self._least_costs(
                terms[term_batch], counts[term_batch], sizes
            )
            min_costs[batch_rows] = np.minimum(min_costs[batch_rows], batch_costs)
        # A cost depends only on the sample, term and level, so it identifies the selected pair.
        hashes = mix64(min_costs.view(np.uint32).astype(np.uint64)) * np.isfinite(
            min_costs
        )
        return [
            signature.tobytes() for signature in hashes.astype(f">u{_SAMPLE_BYTES}")
        ]


def fingerprint(
    text: Column | str = "text", num_samples: int = NUM_SAMPLES, seed: int = 0
) -> Column:
    """Return a binary fingerprint of the full text, with two bytes per sample.

    Words are runs of letters, digits and non-ASCII characters. Only A to Z are lowercased.
    """
    return apply_to_texts(_FingerprintSampler(num_samples, seed), text, "binary")


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching samples in two fingerprints, or null if either is null."""
    size = F.lit(_SAMPLE_BYTES)
    positions = F.sequence(F.lit(1), F.length(left), size)
    matches = F.filter(
        positions,
        lambda pos: F.substring(left, pos, size) == F.substring(right, pos, size),
    )
    return F.when(F.isnotnull(right), F.array_size(matches) / F.array_size(positions))


def fingerprint_documents(
    docs: DataFrame, num_samples: int = NUM_SAMPLES, seed: int = 0
) -> DataFrame:
    """Return ``docs`` with the ``fingerprint`` column added or replaced."""
    return docs.withColumn("fingerprint", fingerprint("text", num_samples, seed))
