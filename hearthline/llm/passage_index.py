"""Prefix-filtered set containment join between passages and same-length sliding windows of text.

Each passage is represented as a set of shingles. A window's *containment* is the fraction of those
shingles it includes. A window that matches ``k`` of ``n`` shingles must include at least one of any
``n - k + 1``, so only the rarest ``n - k + 1`` (the passage's prefix) are indexed. Words and
shingles are dictionary-encoded rather than hashed, so there are no collisions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import repeat
from typing import NamedTuple

import numpy as np

from hearthline.llm import ragged
from hearthline.llm.words import ALPHANUMERIC_TABLE

_UNKNOWN, _BOUNDARY = -1, -2
_BOUNDARY_SENTINEL = b"|"
_POSITION_BATCH_SIZE = 2**19


def _tokenize_with_sentinels(texts: Sequence[bytes]) -> list[bytes]:
    """Tokenize texts into one word list, with a boundary sentinel before and after each text."""
    normalized = (text.translate(ALPHANUMERIC_TABLE) for text in texts)
    return (b" %s " % _BOUNDARY_SENTINEL).join([b"", *normalized, b""]).split()


class EncodedTexts(NamedTuple):
    """Dictionary-encoded texts: each position has a word ID and one shingle ID per width.

    Words and shingles that appear in no passage have negative IDs. Text ``i`` lies between the
    sentinel positions ``marks[i]`` and ``marks[i + 1]``.
    """

    words: np.ndarray
    marks: np.ndarray
    shingles: np.ndarray


class Shingler:
    """Assigns IDs to the shingles of the given passages and looks them up in other texts.

    A shingle is ``width`` consecutive words, or the whole passage if it is shorter.
    """

    def __init__(self, passages: Sequence[bytes], width: int) -> None:
        vocabulary = dict.fromkeys(_tokenize_with_sentinels(passages))
        word_to_id = {word: word_id for word_id, word in enumerate(vocabulary)}
        self._numbers = word_to_id | {_BOUNDARY_SENTINEL: _BOUNDARY}
        word_ids = self._number_words(passages)
        word_counts = np.diff(np.flatnonzero(word_ids == _BOUNDARY)) - 1
        self.widths = np.unique(np.minimum(word_counts, width))

        # Each n-gram is keyed by the IDs of its leading (n-1)-gram and its last word.
        self._known, ngram_ids = [], word_ids
        for offset in range(1, self.widths[-1]):
            positions, keys = self._extended(ngram_ids, word_ids, offset)
            self._known.append(np.unique(keys))
            ngram_ids = self._looked_up(positions, keys, offset, len(word_ids))
        ngram_counts = np.array([len(word_to_id), *map(len, self._known)])[
            self.widths - 1
        ]
        *self._bases, self.count = ragged.row_offsets(ngram_counts)

    def code(self, texts: Sequence[bytes]) -> EncodedTexts:
        """Encode texts as word IDs and shingle IDs."""
        word_ids = self._number_words(texts)
        ids_by_width = [word_ids]
        for offset in range(1, self.widths[-1]):
            positions, keys = self._extended(ids_by_width[-1], word_ids, offset)
            ids_by_width.append(self._looked_up(positions, keys, offset, len(word_ids)))
        layers = np.stack([ids_by_width[width - 1] for width in self.widths])
        shingles = np.where(
            layers >= 0, layers + np.array(self._bases)[:, None], _UNKNOWN
        )
        return EncodedTexts(word_ids, np.flatnonzero(word_ids == _BOUNDARY), shingles)

    def _number_words(self, texts: Sequence[bytes]) -> np.ndarray:
        return np.fromiter(
            map(self._numbers.get, _tokenize_with_sentinels(texts), repeat(_UNKNOWN)),
            np.int64,
        )

    def _extended(
        self, ngram_ids: np.ndarray, word_ids: np.ndarray, offset: int
    ) -> tuple:
        positions = np.flatnonzero(
            (ngram_ids[:-offset] >= 0) & (word_ids[offset:] >= 0)
        )
        return (
            positions,
            ngram_ids[positions] * len(self._numbers) + word_ids[positions + offset],
        )

    def _looked_up(
        self, positions: np.ndarray, keys: np.ndarray, offset: int, size: int
    ) -> np.ndarray:
        ngram_ids = np.full(size, _UNKNOWN)
        ngram_ids[positions] = ragged.find_sorted(self._known[offset - 1], keys)
        return ngram_ids


class Matches(NamedTuple):
    """Matching windows: words ``[start, stop)`` of text ``row`` match ``passage``."""

    row: np.ndarray
    passage: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    containment: np.ndarray
    verbatim: np.ndarray


class _Candidates(NamedTuple):
    """Candidate windows around each occurrence of a prefix ``shingle``.

    The windows start in ``[first, last]``, and their shingles start before ``stop``.
    """

    passage: np.ndarray
    shingle: np.ndarray
    first: np.ndarray
    last: np.ndarray
    stop: np.ndarray

    def where(self, condition: np.ndarray) -> _Candidates:
        return _Candidates(*(field[condition] for field in self))


class PassageIndex:
    """Inverted index of passage prefixes for a minimum containment of ``threshold``.

    ``frequencies`` holds the corpus frequency of each shingle in ``shingler``.
    """

    def __init__(
        self,
        passages: Sequence[bytes],
        shingler: Shingler,
        frequencies: np.ndarray,
        threshold: float,
    ) -> None:
        self._shingler = shingler
        # Unknown shingles (ID -1) index the appended last entry, so they stay unknown.
        self._ranks = np.append(
            np.argsort(np.argsort(frequencies, kind="stable")), _UNKNOWN
        )
        encoded = self._code(passages)
        self._words = encoded.words
        self._starts = encoded.marks[:-1] + 1
        self._sizes = np.diff(encoded.marks) - 1
        self._layers = np.searchsorted(
            shingler.widths, np.minimum(self._sizes, shingler.widths[-1])
        )
        self._lengths = self._sizes - shingler.widths[self._layers] + 1

        passage_ids = ragged.row_indices(self._lengths)
        shingles = encoded.shingles[
            self._layers[passage_ids], ragged.concat_ranges(self._starts, self._lengths)
        ]
        self._members = np.unique(passage_ids * shingler.count + shingles)
        self._set_sizes = np.bincount(self._members // shingler.count)
        self._needed = (
            np.ceil(np.round(threshold * self._set_sizes, 9)).clip(1).astype(np.int64)
        )

        set_starts = ragged.row_offsets(self._set_sizes)[:-1]
        prefixes = self._members[
            ragged.concat_ranges(set_starts, self._set_sizes - self._needed + 1)
        ]
        passage, shingle = np.divmod(prefixes, shingler.count)
        self._postings = passage[np.argsort(shingle, kind="stable")]
        self._posted = np.bincount(shingle, minlength=shingler.count + 1)
        self._posting_starts = ragged.row_offsets(self._posted)

    def search(self, texts: Sequence[bytes]) -> Iterator[Matches]:
        """Yield, in batches, all windows that meet the containment threshold for a passage.

        A text shorter than the passage is treated as a single window. A window is emitted once
        per occurrence of the rarest shingle it shares with the passage.
        """
        encoded = self._code(texts)
        layers, positions = np.nonzero(self._posted[encoded.shingles])
        shingles = encoded.shingles[layers, positions]
        batch_size = max(1, _POSITION_BATCH_SIZE // (2 * self._lengths.max()))
        for batch in ragged.batch_slices(self._posted[shingles], batch_size):
            candidates = self._joined(encoded, positions[batch], shingles[batch])
            yield self._verified(encoded, self._within_bounds(encoded, candidates))

    def _code(self, texts: Sequence[bytes]) -> EncodedTexts:
        """Encode texts, replacing each shingle ID with its frequency rank (rarest first)."""
        encoded = self._shingler.code(texts)
        return encoded._replace(shingles=self._ranks[encoded.shingles])

    def _joined(
        self, encoded: EncodedTexts, positions: np.ndarray, shingles: np.ndarray
    ) -> _Candidates:
        counts = self._posted[shingles]
        passage = self._postings[
            ragged.concat_ranges(self._posting_starts[shingles], counts)
        ]
        position = np.repeat(positions, counts)
        n_shingles = self._lengths[passage]
        n_words = self._sizes[passage]
        next_boundary = np.searchsorted(encoded.marks, position)
        text_start = encoded.marks[next_boundary - 1] + 1
        text_end = encoded.marks[next_boundary]
        first = np.maximum(text_start, position - n_shingles + 1)
        last = np.minimum(position, np.maximum(text_start, text_end - n_words))
        stop = np.minimum(last, text_end - n_words) + n_shingles
        return _Candidates(passage, np.repeat(shingles, counts), first, last, stop)

    def _surroundings(
        self, encoded: EncodedTexts, candidates: _Candidates
    ) -> tuple[np.ndarray, ...]:
        candidate_idx = ragged.row_indices(candidates.stop - candidates.first)
        position = ragged.concat_ranges(
            candidates.first, candidates.stop - candidates.first
        )
        return (
            candidate_idx,
            position,
            encoded.shingles[self._layers[candidates.passage][candidate_idx], position],
        )

    def _within_bounds(
        self, encoded: EncodedTexts, candidates: _Candidates
    ) -> _Candidates:
        # Length filter: the text must have enough shingles to reach the minimum overlap.
        candidates = candidates.where(
            candidates.stop - candidates.first >= self._needed[candidates.passage]
        )
        # Positional filter: a match is attributed to its rarest shingle, so the rest must rank after it.
        candidate_idx, _, shingle = self._surroundings(encoded, candidates)
        max_overlap = np.bincount(
            candidate_idx[shingle >= candidates.shingle[candidate_idx]],
            minlength=len(candidates.passage),
        )
        return candidates.where(max_overlap >= self._needed[candidates.passage])

    def _overlaps(self, encoded: EncodedTexts, candidates: _Candidates) -> np.ndarray:
        """Count distinct passage shingles per window, or 0 if any is rarer than the candidate's."""
        candidate_idx, position, shingle = self._surroundings(encoded, candidates)
        keys = candidates.passage[candidate_idx] * self._shingler.count + shingle
        shared = np.flatnonzero(
            (shingle >= 0) & (ragged.find_sorted(self._members, keys) >= 0)
        )
        shared = shared[np.lexsort((shingle[shared], candidate_idx[shared]))]
        candidate_idx = candidate_idx[shared]
        position = position[shared]
        shingle = shingle[shared]

        # Avoid double counting: skip windows that also include the shingle's previous occurrence.
        begin = np.maximum(
            candidates.first[candidate_idx],
            position - self._lengths[candidates.passage][candidate_idx] + 1,
        )
        repeated = np.flatnonzero(
            (np.diff(candidate_idx) == 0) & (np.diff(shingle) == 0)
        )
        begin[repeated + 1] = np.maximum(begin[repeated + 1], position[repeated] + 1)
        end = np.minimum(position, candidates.last[candidate_idx]) + 1
        offsets = ragged.row_offsets(candidates.last - candidates.first + 1)
        shift = (offsets[:-1] - candidates.first)[candidate_idx]

        def count_per_window(mask: np.ndarray) -> np.ndarray:
            start_counts, end_counts = (
                np.bincount(
                    (bound + shift)[mask & (begin < end)], minlength=offsets[-1] + 1
                )
                for bound in (begin, end)
            )
            return np.cumsum(start_counts - end_counts)[:-1]

        is_rarer = shingle < candidates.shingle[candidate_idx]
        return np.where(count_per_window(is_rarer) > 0, 0, count_per_window(~is_rarer))

    def _verified(self, encoded: EncodedTexts, candidates: _Candidates) -> Matches:
        n_windows = candidates.last - candidates.first + 1
        passage = np.repeat(candidates.passage, n_windows)
        start = ragged.concat_ranges(candidates.first, n_windows)
        overlap = self._overlaps(encoded, candidates)
        is_match = overlap >= self._needed[passage]
        passage = passage[is_match]
        start = start[is_match]
        overlap = overlap[is_match]

        row = np.searchsorted(encoded.marks, start) - 1
        size = np.minimum(self._sizes[passage], encoded.marks[row + 1] - start)
        verbatim = (overlap == self._set_sizes[passage]) & (
            size == self._sizes[passage]
        )
        n_compared = size * verbatim
        passage_words = self._words[
            ragged.concat_ranges(self._starts[passage], n_compared)
        ]
        window_words = encoded.words[ragged.concat_ranges(start, n_compared)]
        verbatim[ragged.row_indices(n_compared)[passage_words != window_words]] = False
        start = start - encoded.marks[row] - 1
        containment = overlap / self._set_sizes[passage]
        return Matches(row, passage, start, start + size, containment, verbatim)
