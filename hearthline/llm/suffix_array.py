"""Exact substring deduplication using suffix arrays and longest previous factor (LPF) arrays.

The LPF of a position is the longest substring that starts both there and at an earlier position.
In suffix array order, that earlier position is the previous or next smaller value (Crochemore
and Ilie, 2008). Removing all factors of a minimum length drops the later occurrences of each
repeated passage and keeps the first.

``repeats`` partitions the suffixes into groups, and one suffix array is built per group. Documents
are ordered by ``doc_id``, and matches never cross document boundaries. Null text is treated as
empty and stays null. Null ids sort last, and duplicate ids are ordered by a hash of the text. Rows
with the same id and hash are tied, so they all get the same result. Other columns pass through,
and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise
from operator import gt, lt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.llm import repeats
from hearthline.llm.anchors import ByteSequence
from hearthline.llm.batches import encode_utf8
from hearthline.llm.corpus import join_on_row_key, replace_text
from hearthline.llm.repeats import (
    GROUP_SIZE,
    Piece,
    RepeatSearch,
    Span,
    common_prefix_length,
)

MIN_BYTES = 400


def longest_factors(
    positions: Sequence, lcp: Sequence[int], precedes: Callable = lt
) -> list[int]:
    """Return each suffix's longest common prefix (LCP) length with any preceding position.

    ``lcp[i]`` is the LCP length of suffixes ``i - 1`` and ``i``, and ``lcp[0]`` is 0. A monotonic
    stack holds the suffixes whose next smaller position has not been found yet. For each of them,
    ``factors`` tracks the LCP with the stack entry below, which is its previous smaller position.
    """
    factors, stack = [0] * len(positions), []
    for rank, (position, length) in enumerate(zip(positions, lcp)):
        while stack and precedes(position, positions[stack[-1]]):
            top = stack.pop()
            length, factors[top] = sorted((length, factors[top]))
        factors[rank] = length
        stack.append(rank)
    return factors


def _find_match_starts(pieces: Sequence[Piece], min_bytes: int) -> set[tuple[int, int]]:
    """Return the (piece index, offset) pairs where a match with another piece can start.

    Matching pieces are aligned at their anchors, and a match extends left to the first mismatch.
    The factors at all other offsets are suffixes of the factors at these offsets.
    """
    reversed_prefixes = [piece.text[: piece.lead][::-1] for piece in pieces]
    order = sorted(range(len(pieces)), key=reversed_prefixes.__getitem__)
    lcp = [
        common_prefix_length(reversed_prefixes[i], reversed_prefixes[j])
        for i, j in pairwise(order)
    ]
    starts = set()
    for step in (1, -1):
        stack = []
        for index, match_length in zip(order[::step][1:], lcp[::step]):
            while stack and stack[-1] >= match_length:
                stack.pop()
            stack.append(match_length)
            lead, max_start = pieces[index].lead, pieces[index].size - min_bytes
            starts.update(
                (index, lead - length) for length in stack if lead - length <= max_start
            )
    return starts


def _find_repeated_spans(
    pieces: list[Piece], min_bytes: int, keep_first: bool
) -> list[list[Span]]:
    spans = [
        [(0, piece.size)] if piece.copies > 1 and not keep_first else []
        for piece in pieces
    ]
    suffixes = sorted(
        (pieces[index].text[offset:], index, offset)
        for index, offset in _find_match_starts(pieces, min_bytes)
    )
    lcp = [
        0,
        *(common_prefix_length(prev[0], curr[0]) for prev, curr in pairwise(suffixes)),
    ]
    positions = [
        (pieces[index].row_id, pieces[index].row_hash, pieces[index].start + offset)
        for _, index, offset in suffixes
    ]
    for precedes in (lt,) if keep_first else (lt, gt):
        for (_, index, offset), length in zip(
            suffixes, longest_factors(positions, lcp, precedes)
        ):
            if length >= min_bytes:
                spans[index].append((offset, offset + length))
    return spans


def find_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    keep_first: bool = True,
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """Return each document as a ``doc`` struct, with the ``spans`` of its repeated bytes.

    A byte is repeated if it lies in a substring of length ``min_bytes`` that also starts earlier
    in the corpus, or anywhere else if ``keep_first`` is false. Spans are maximal, sorted, half-open
    ranges ``[start, stop)``. ``spans`` is null for documents with no repeats.
    """
    match_fn = partial(_find_repeated_spans, min_bytes=min_bytes, keep_first=keep_first)
    spans = RepeatSearch(ByteSequence, min_bytes, match_fn, group_size).spans(docs)
    return join_on_row_key(docs, spans).select("doc", "spans")


def _get_parts_outside_spans(text: bytes, spans: list[Span]) -> list[bytes]:
    return [
        text[start:stop] for start, stop in repeats.complement_spans(spans, len(text))
    ]


def deduplicated_bytes() -> Column:
    """Return the bytes outside the :func:`find_repeated_bytes` spans. May split characters."""
    deduped = repeats.text_without_spans(
        lambda text, spans: b"".join(_get_parts_outside_spans(text, spans))
    )
    return F.coalesce(deduped, encode_utf8("doc.text"))


def _remove_spans_utf8_safe(text: bytes, spans: list[Span]) -> bytes:
    return "".join(
        part.decode(errors="ignore") for part in _get_parts_outside_spans(text, spans)
    ).encode()


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    keep_first: bool = True,
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """Return all documents with the spans found by :func:`find_repeated_bytes` removed.

    A character split by a span is dropped entirely. ``n_chars`` is updated if present.
    """
    docs_with_spans = find_repeated_bytes(docs, min_bytes, keep_first, group_size)
    deduped_text = repeats.text_without_spans(_remove_spans_utf8_safe).cast("string")
    return replace_text(docs_with_spans, F.coalesce(deduped_text, "doc.text"))
