"""Word sequence deduplication using a suffix tree built one subtree at a time.

``repeats`` partitions the suffixes by variable-length prefix, extending frequent prefixes until
each group fits in memory. Each group's subtree is built top-down. The leaves under an internal
node share that node's prefix and then diverge. Extending the prefix left to the first mismatch
gives a maximal repeat, which is removed if it is long enough.

Words are split on ASCII whitespace and compared without normalization. Every occurrence of a
repeat is removed, even within a single document, and repeats never cross document boundaries. Null
text has no words and stays null. Rows are treated as separate documents regardless of id, so the
whole text of a duplicate row is a repeat. Other columns pass through, and empty input produces
empty output.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.llm import repeats
from hearthline.llm.anchors import WordSequence
from hearthline.llm.corpus import join_on_row_key, replace_text
from hearthline.llm.repeats import (
    GROUP_SIZE,
    Piece,
    RepeatSearch,
    Span,
    common_prefix_length,
)
from hearthline.llm.words import WHITESPACE_TABLE, Words

MIN_WORDS = 35

# Within a group, each distinct word is encoded as an integer symbol of this type and size.
_SYMBOL_TYPE = "I"
_SYMBOL_BYTES = array(_SYMBOL_TYPE).itemsize


class Node(NamedTuple):
    """An internal suffix tree node, with its depth in words and the indices of its leaves."""

    depth: int
    leaves: list[int]


def _count_common_prefix_words(first: bytes, second: bytes) -> int:
    return common_prefix_length(first, second) // _SYMBOL_BYTES


def iter_internal_nodes(suffixes: Sequence[bytes], leaves: list[int]) -> Iterator[Node]:
    """Yield the internal nodes of the compressed trie of the suffixes, preserving leaf order."""
    stack = [leaves]
    while stack:
        leaves = stack.pop()
        if len(leaves) < 2:
            continue
        node_suffixes = [suffixes[leaf] for leaf in leaves]
        depth = _count_common_prefix_words(min(node_suffixes), max(node_suffixes))
        yield Node(depth, leaves)
        children = defaultdict(list)
        edge_offset = depth * _SYMBOL_BYTES
        for leaf, suffix in zip(leaves, node_suffixes):
            if symbol := suffix[edge_offset : edge_offset + _SYMBOL_BYTES]:
                children[symbol].append(leaf)
        stack.extend(children.values())


def _find_maximal_repeats(pieces: list[Piece], min_words: int) -> list[set[Span]]:
    spans = [{(0, piece.size)} if piece.copies > 1 else set() for piece in pieces]
    if len(pieces) == 1:
        return spans
    word_to_symbol = defaultdict(count().__next__)
    suffixes, reversed_prefixes = [], []
    for piece in pieces:
        symbols = array(
            _SYMBOL_TYPE, map(word_to_symbol.__getitem__, piece.text.split())
        )
        suffixes.append(symbols[piece.lead :].tobytes())
        reversed_prefixes.append(symbols[: piece.lead][::-1].tobytes())

    # Sort by reversed prefix so each leaf's longest leftward match is with an adjacent leaf.
    leaves = sorted(range(len(pieces)), key=reversed_prefixes.__getitem__)
    for node in iter_internal_nodes(suffixes, leaves):
        for pair in pairwise(node.leaves):
            left_len = _count_common_prefix_words(
                reversed_prefixes[pair[0]], reversed_prefixes[pair[1]]
            )
            if left_len + node.depth >= min_words:
                for leaf in pair:
                    spans[leaf].add(
                        (pieces[leaf].lead - left_len, pieces[leaf].lead + node.depth)
                    )
    return spans


def find_repeated_words(
    docs: DataFrame, min_words: int = MIN_WORDS, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Return each document as a ``doc`` struct, with its repeated ``spans`` and ``kept_text``.

    A word is repeated if it lies in a sequence of ``min_words`` words that also occurs elsewhere.
    Spans are maximal, sorted, half-open word ranges ``[start, stop)``, or null if there are none.
    ``kept_text`` preserves its original whitespace, with a newline replacing each interior span.
    """
    match_fn = partial(_find_maximal_repeats, min_words=min_words)
    spans = RepeatSearch(WordSequence, min_words, match_fn, group_size).spans(docs)
    kept_text = F.coalesce(
        repeats.text_without_spans(_remove_spans).cast("string"), "doc.text"
    )
    return join_on_row_key(docs, spans).select(
        "doc", "spans", kept_text.alias("kept_text")
    )


def _remove_spans(text: bytes, spans: list[Span]) -> bytes:
    words = Words([text], WHITESPACE_TABLE)
    kept_spans = repeats.complement_spans(spans, len(words.starts))
    # Subtract 1 from the offsets because Words prepends a space to the text.
    return b"\n".join(
        text[words.starts[start] - 1 : words.ends[stop - 1] - 1]
        for start, stop in kept_spans
    )


def remove_repeated_words(
    docs: DataFrame, min_words: int = MIN_WORDS, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Remove repeated word sequences from each document, updating ``n_chars`` if present."""
    return replace_text(
        find_repeated_words(docs, min_words, group_size), F.col("kept_text")
    )
