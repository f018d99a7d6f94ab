"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh64_intdigest

from hearthline.llm import ragged

_SPACE = ord(" ")

# Translation tables for ``bytes.translate`` that map every delimiter to a space.
# Split on ASCII whitespace and leave words unchanged.
WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
# Split on non-alphanumeric ASCII characters and lowercase A-Z.
ALPHANUMERIC_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class Words:
    """The words in a batch of texts, in order. The words of text ``i`` start at ``offsets[i]``.

    Each word is the slice ``data[start:end]``.
    """

    def __init__(
        self, texts: Sequence[bytes], byte_table: bytes = ALPHANUMERIC_TABLE
    ) -> None:
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(byte_table)
        in_word = np.frombuffer(self.data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        text_starts = ragged.row_offsets([len(text) + 1 for text in texts])
        self.offsets = np.searchsorted(self.starts, text_starts)
        self.counts = np.diff(self.offsets)

    def heads(self, size: int) -> np.ndarray:
        """Return up to ``size`` leading bytes (at most 8) of each word, packed into a uint64."""
        sizes = np.minimum(self.ends - self.starts, size)
        return self._eight_bytes(self.starts) & _LOW_BYTE_MASKS[sizes]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, deterministic across processes."""
        lengths = self.ends - self.starts
        hashes = mix64(self.heads(8))
        long_idx = np.flatnonzero(lengths > 8)
        tails = self._eight_bytes(self.ends[long_idx] - 8)
        hashes[long_idx] = mix64(
            mix64(hashes[long_idx] ^ tails) + lengths[long_idx].astype(np.uint64)
        )
        xxhash_idx = long_idx[lengths[long_idx] > 16]
        bounds = zip(self.starts[xxhash_idx].tolist(), self.ends[xxhash_idx].tolist())
        hashes[xxhash_idx] = [
            xxh64_intdigest(self.data[start:end]) for start, end in bounds
        ]
        return hashes

    def _eight_bytes(self, byte_offsets: np.ndarray) -> np.ndarray:
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)[byte_offsets]


def slot_counts(
    rows: np.ndarray, hashes: np.ndarray, slot_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed bag-of-words counts as (row, slot, count) arrays, sorted by row and slot."""
    slots = (hashes >> (64 - slot_bits)).view(np.int64)
    packed_keys, counts = np.unique(rows << slot_bits | slots, return_counts=True)
    return packed_keys >> slot_bits, packed_keys & (2**slot_bits - 1), counts
