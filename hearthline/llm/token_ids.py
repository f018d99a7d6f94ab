"""Encode texts as token ids from a ``tokenizers`` vocabulary.

A byte-level tokenizer pre-tokenizes text with a fixed regex and encodes each part independently.
This module splits texts at positions where that regex always splits, and caches the token ids of
the resulting chunks, which are mostly words. The ids match those from encoding the whole text, at
a fraction of the cost. Texts are passed unsplit to other tokenizers.
"""

from __future__ import annotations

import json
import os
from array import array
from codecs import charmap_decode
from collections.abc import Iterable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from hearthline.llm import ragged
from hearthline.llm.batches import values_of

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_MAX_CACHED_CHUNKS = 600_000
_MAX_CACHED_CHUNK_LENGTH = 32
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}

# Below this code point (Latin, Greek, Cyrillic), all Unicode versions agree on what is a letter.
_STABLE_LETTER_LIMIT = "\u0530"

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 and up.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _UNPRINTABLE_BYTES.index(b) if b in _UNPRINTABLE_BYTES else b)
    for b in range(256)
)


def _find_safe_split_points(data: bytes) -> np.ndarray:
    """Return a mask over ``data[1:]`` of the bytes the pre-tokenizer always splits before."""
    byte = np.frombuffer(data, np.uint8)
    is_ascii = byte < 0x80
    is_visible = byte - ord("!") <= ord("~") - ord("!")
    ends_letter = (byte | 0x20) - ord("a") < 26
    # U+00C0 to U+027F are letters, except for the multiplication and division signs.
    ends_letter[1:] |= (
        (byte[:-1] - 0xC3 < 7) & ~is_ascii[1:] & (byte[1:] & 0x1F != 0x17)
    )
    is_newline = byte == ord("\n")
    is_whitespace = is_newline | (byte == ord(" "))

    after_word = ends_letter[:-1] & is_ascii[1:] & ~ends_letter[1:]
    split_mask = after_word | (is_visible[:-1] & is_whitespace[1:])
    after_single_newline = split_mask[:-1] & is_newline[1:-1] & is_visible[2:]
    split_mask[1:] |= after_single_newline
    return split_mask


class TokenEncoder:
    """Encoder for the tokenizer at ``path`` (default: ``$TOKENIZER_DIR/byte_bpe_50k.json``).

    The file is read at construction and serialized with the encoder. No special tokens are added,
    but one that appears literally in a text is encoded as its token id, as in ``tokenizers``.
    """

    def __init__(self, path: str | None = None) -> None:
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY
        )
        self._definition = file.read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self._added = [token.encode() for token in added_tokens]
        self._can_cut = (
            _BYTE_LEVEL.items() <= pre_tokenizer.items()
            and not config["normalizer"]
            and not any(token.strip().isalpha() for token in added_tokens)
        )
        self._remembered: dict[bytes, bytes] = {}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and each text's offset into it."""
        data = b"".join(texts)
        text_starts = ragged.row_offsets([len(text) for text in texts])
        bounds = self._chunk_bounds(texts, data, text_starts)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
        dict_encoded = chunks.dictionary_encode()
        packed = pa.array(
            self._packed_ids(values_of(dict_encoded.dictionary)), pa.large_binary()
        )
        _, offsets, ids = packed.take(dict_encoded.indices).buffers()
        ends = np.frombuffer(offsets, np.int64, len(bounds))[
            np.searchsorted(bounds, text_starts)
        ]
        ends = ends // np.dtype(np.uint32).itemsize
        return np.frombuffer(ids or b"", np.uint32, ends[-1]), ends

    def _chunk_bounds(
        self, texts: list[bytes], data: bytes, text_starts: np.ndarray
    ) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._can_cut:
            is_boundary[1:-1] = _find_safe_split_points(data)
        for token in (token for token in self._added if token in data):
            for row in (row for row, text in enumerate(texts) if token in text):
                is_boundary[text_starts[row] : text_starts[row + 1]] = False
        is_boundary[text_starts] = True
        return np.flatnonzero(is_boundary)

    def _packed_ids(self, chunks: list[bytes]) -> list[bytes]:
        packed = list(map(self._remembered.get, chunks))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        for i, ids in zip(cache_misses, self._ids(chunks[i] for i in cache_misses)):
            packed[i] = array("I", ids).tobytes()
        free_slots = _MAX_CACHED_CHUNKS - len(self._remembered)
        cacheable = (
            i
            for i in cache_misses[:free_slots]
            if len(chunks[i]) <= _MAX_CACHED_CHUNK_LENGTH
        )
        self._remembered.update((chunks[i], packed[i]) for i in cacheable)
        return packed

    def _ids(self, chunks: Iterable[bytes]) -> Iterator[list[int]]:
        """Yield each chunk's token ids. Single words skip pre-tokenization and go to the model."""
        tokenize_word = self._tokenizer.model.tokenize
        for chunk in chunks:
            text = chunk.decode(errors="replace")
            is_word = self._can_cut and text.removeprefix(" ").isalpha()
            if is_word and (text.isascii() or max(text) < _STABLE_LETTER_LIMIT):
                byte_level_text, _ = charmap_decode(chunk, None, _BYTE_TO_UNICODE)
                yield [token.id for token in tokenize_word(byte_level_text)]
            else:
                yield self._tokenizer.encode(text, add_special_tokens=False).ids
