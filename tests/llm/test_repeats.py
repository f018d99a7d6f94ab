"""Test byte- and word-level substring deduplication against brute-force window counting."""

from __future__ import annotations

from collections import defaultdict
from itertools import groupby, pairwise
from operator import gt
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearthline.llm import suffix_array, suffix_tree
from hearthline.llm.anchors import ByteSequence, find_anchor_runs
from tests.llm.support import documents, make_overlapping_docs, random_text
from tests.support import assert_same_rows, collect_sorted


def brute_force_spans(
    docs, tokenize, window_size: int, keep_first: bool
) -> list[tuple]:
    tokenized_docs = [tokenize(text or "") for _, text in docs]
    window_locations = defaultdict(list)
    for row_idx, tokens in enumerate(tokenized_docs):
        for start in range(len(tokens) - window_size + 1):
            window_locations[tokens[start : start + window_size]].append(
                (row_idx, start)
            )
    covered_positions = [set() for _ in docs]
    for duplicates in (
        locations for locations in window_locations.values() if len(locations) > 1
    ):
        if keep_first:
            duplicates = sorted(duplicates, key=lambda loc: (docs[loc[0]][0], loc[1]))[
                1:
            ]
        for row_idx, start in duplicates:
            covered_positions[row_idx].update(range(start, start + window_size))

    def merge_into_spans(positions: set[int]) -> list[tuple]:
        groups = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
        return [(run[0][1], run[-1][1] + 1) for run in (list(run) for _, run in groups)]

    return [
        (*doc, merge_into_spans(positions))
        for doc, positions in zip(docs, covered_positions)
    ]


def collect_spans(spans_df) -> list[tuple]:
    rows = spans_df.select("doc.doc_id", "doc.text", "spans").collect()
    return [
        (doc_id, text, list(map(tuple, spans or ()))) for doc_id, text, spans in rows
    ]


def words_of(text: str) -> tuple:
    return tuple(text.encode().split())


@settings(max_examples=200)
@given(st.text("ab", max_size=30))
def test_longest_previous_and_next_factors_match_brute_force(text):
    suffix_order = sorted(range(len(text)), key=lambda start: text[start:])
    lcp = [
        0,
        *(len(commonprefix([text[a:], text[b:]])) for a, b in pairwise(suffix_order)),
    ]

    def max_lcp(start: int, other_starts: range) -> int:
        return max(
            (len(commonprefix([text[start:], text[i:]])) for i in other_starts),
            default=0,
        )

    assert suffix_array.longest_factors(suffix_order, lcp) == [
        max_lcp(i, range(i)) for i in suffix_order
    ]
    expected_next = [max_lcp(i, range(i + 1, len(text))) for i in suffix_order]
    assert suffix_array.longest_factors(suffix_order, lcp, gt) == expected_next


@settings(max_examples=200)
@given(st.lists(st.text("abc", max_size=40), min_size=1, max_size=5), st.integers(1, 6))
def test_identical_windows_have_identical_anchors(texts, prefix_length):
    sequence = ByteSequence([text.encode() for text in texts])
    joined_text = "".join(texts)
    anchors_by_window, starts = defaultdict(set), []
    for _, run_start, run_stop, offset, prefix in zip(
        *find_anchor_runs(sequence, 6, prefix_length)
    ):
        for start in range(run_start, run_stop):
            anchors_by_window[joined_text[start : start + 6]].add(
                (run_start + offset - start, prefix)
            )
            starts.append(start)
    assert all(len(anchors) == 1 for anchors in anchors_by_window.values())
    assert starts == [i for a, b in pairwise(sequence.offsets) for i in range(a, b - 5)]


def test_suffix_tree_branches_where_suffixes_diverge():
    suffixes = [
        text.encode("utf-32-le") for text in ("anana", "ana", "a", "nana", "na")
    ]
    nodes = sorted(suffix_tree.iter_internal_nodes(suffixes, list(range(5))))
    assert nodes == [(0, [0, 1, 2, 3, 4]), (1, [0, 1, 2]), (2, [3, 4]), (3, [0, 1])]


@pytest.mark.parametrize(
    ("keep_first", "group_size"), [(True, 1000), (True, 2), (False, 5)]
)
def test_repeated_bytes_match_brute_force(spark, keep_first, group_size):
    docs = make_overlapping_docs(group_size, list("ab\0é"), 300)
    docs += [
        (6000, None),
        (6001, ""),
        (6002, "x" * 500),
        (6003, "xyz" * 99),
        (6004, docs[9][1]),
    ]
    spans_df = suffix_array.find_repeated_bytes(
        documents(spark, docs), 20, keep_first, group_size
    )
    assert_same_rows(
        collect_spans(spans_df), brute_force_spans(docs, str.encode, 20, keep_first)
    )


@pytest.mark.parametrize("group_size", [1000, 3])
def test_repeated_words_match_brute_force(spark, group_size):
    vocab = [
        "a",
        "A",
        "a\t",
        "\nb ",
        "b\xa0b",
        "a-rather-long-word-1",
        "a-rather-LONG-word-1",
    ]
    docs = make_overlapping_docs(group_size, vocab, 300, " ")
    dup_doc = (7000, random_text("twice", 30))
    docs += [
        (6000, None),
        (6001, " \n"),
        (6002, "x " * 99),
        dup_doc,
        dup_doc,
        (7000, random_text(1, 30)),
    ]
    docs += [(None, docs[20][1]), (None, random_text("no id", 30))]
    spans_df = suffix_tree.find_repeated_words(documents(spark, docs), 12, group_size)
    assert_same_rows(
        collect_spans(spans_df), brute_force_spans(docs, words_of, 12, keep_first=False)
    )


def test_byte_dedup_keeps_first_occurrence_and_respects_utf8_boundaries(spark):
    passage = random_text("passage", 80)
    long_text = random_text("long", 200_000)
    dup_doc = (9, random_text("twice", 80))
    docs = [
        (2, f"{long_text}:{passage}é!"),
        (1, f"{passage}è"),
        (None, passage),
        (3, None),
        dup_doc,
        dup_doc,
    ]
    docs_df = documents(spark, docs)
    deduped_df = suffix_array.remove_repeated_bytes(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(2, f"{long_text}:!"), docs[1], (None, ""), *docs[3:]]
    assert_same_rows(
        collect_sorted(deduped_df, "doc_id", "text", "n_chars", "spans"),
        [(doc_id, text, len(text or ""), "spans") for doc_id, text in expected],
    )


def test_word_dedup_preserves_whitespace_in_remaining_text(spark):
    passage = random_text("passage", 35)
    short_passage = random_text("short", 34)
    docs = [
        (1, f"One\ttwo  {passage} three"),
        (2, passage),
        (3, f" {short_passage} "),
        (4, short_passage),
        (5, None),
    ]
    deduped_df = suffix_tree.remove_repeated_words(documents(spark, docs))
    assert_same_rows(
        collect_sorted(deduped_df, "doc_id", "text"),
        [(1, "One\ttwo\nthree"), (2, ""), *docs[2:]],
    )
    assert deduped_df.where(F.col("kept_text") != "kept_text").isEmpty()
