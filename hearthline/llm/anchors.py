"""Content-defined anchors (minimizers), which select the same positions in identical passages.

A *window* is a fixed number of consecutive tokens, either bytes or words. Among the suffixes that
start in a window and whose fixed-length prefix fits inside it, the window's *anchor* is the
leftmost one with the smallest prefix hash. Identical windows therefore have anchors with the same
prefix at the same offset, and adjacent windows usually share an anchor.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple, Protocol

import numpy as np

from hearthline.llm import ragged
from hearthline.llm.words import WHITESPACE_TABLE, Words

_BLOCK_WINDOWS = 2**15
_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64(2**32 - 1)
_SPACES = re.compile(rb"  +")


class TokenSequence(Protocol):
    """Texts concatenated into one token sequence. Text ``i`` starts at ``offsets[i]``."""

    offsets: np.ndarray

    def __init__(self, texts: Sequence[bytes]) -> None: ...

    def codes(self) -> np.ndarray:
        """Return an unsigned integer code per token. Equal tokens have equal codes."""

    def cut(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Yield the text of each token range, normalized so that equal ranges give equal bytes."""


class ByteSequence:
    """Texts as sequences of bytes."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self._data = b"".join(texts)
        self.offsets = ragged.row_offsets([len(text) for text in texts])

    def codes(self) -> np.ndarray:
        """Return the raw byte values."""
        return np.frombuffer(self._data, np.uint8)

    def cut(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Yield the bytes of each range."""
        return (
            self._data[start:stop]
            for start, stop in zip(starts.tolist(), stops.tolist())
        )


class WordSequence:
    """Texts as sequences of words, split on ASCII whitespace."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self._words = Words(texts, WHITESPACE_TABLE)
        self.offsets = self._words.offsets

    def codes(self) -> np.ndarray:
        """Return the hash of each word."""
        return self._words.hashes()

    def cut(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Yield the words of each range, separated by single spaces."""
        bounds = zip(
            self._words.starts[starts].tolist(), self._words.ends[stops - 1].tolist()
        )
        return (_SPACES.sub(b" ", self._words.data[start:end]) for start, end in bounds)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor. Each window is in exactly one run.

    A run covers the windows of text ``row`` that start at token positions ``[first, stop)``.
    Its anchor is ``lead`` tokens after ``first``, and ``prefix`` is the anchor's prefix hash.
    """

    row: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    lead: np.ndarray
    prefix: np.ndarray


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _iter_anchor_changes(
    codes: np.ndarray, window_size: int, prefix_length: int
) -> Iterator[np.ndarray]:
    """Yield the window start, anchor position and prefix hash wherever the anchor changes."""
    size = _BLOCK_WINDOWS + window_size
    powers = _powers(_HASH_BASE, size + 1)[1:]
    inverse_powers = _powers(pow(_HASH_BASE, -1, 2**64), size)
    positions = np.arange(size, dtype=np.uint64)
    last_anchor = -1
    for offset in range(0, len(codes) - window_size + 1, _BLOCK_WINDOWS):
        block = codes[offset : offset + size - 1]
        prefix_sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * powers[: len(block)], out=prefix_sums[1:])
        hashes = prefix_sums[prefix_length:] - prefix_sums[:-prefix_length]
        hashes *= inverse_powers[: len(hashes)]
        # Pack the position into the low bits so the minimum hash also carries its position.
        packed = hashes & ~_POSITION_MASK | positions[: len(hashes)]
        minima = _sliding_minimum(packed, window_size - prefix_length + 1)
        run_starts = np.flatnonzero(np.concatenate([[True], minima[1:] != minima[:-1]]))
        anchors = (minima[run_starts] & _POSITION_MASK).view(np.int64)
        changes = np.stack(
            [run_starts + offset, anchors + offset, hashes[anchors].view(np.int64)]
        )
        yield changes[:, changes[1] != last_anchor]
        last_anchor = changes[1, -1]


def find_anchor_runs(
    tokens: TokenSequence, window_size: int, prefix_length: int
) -> AnchorRuns:
    """Find anchor runs for windows contained in one text. Positions are global across texts."""
    changes = _iter_anchor_changes(tokens.codes(), window_size, prefix_length)
    change_starts, anchors, prefix_hashes = np.concatenate(
        [np.empty((3, 0), np.int64), *changes], axis=1
    )
    starts = tokens.offsets[:-1]
    stops = tokens.offsets[1:] - window_size + 1
    bounds = np.unique(np.concatenate([change_starts, starts, stops[stops > starts]]))
    rows = np.searchsorted(starts, bounds, "right") - 1
    valid_idx = np.flatnonzero(bounds < stops[rows])
    run_starts = bounds[valid_idx]
    change_idx = np.searchsorted(change_starts, run_starts, "right") - 1
    return AnchorRuns(
        rows[valid_idx],
        run_starts,
        bounds[valid_idx + 1],
        anchors[change_idx] - run_starts,
        prefix_hashes[change_idx],
    )
