"""Test the prefix-filtered join against a brute-force comparison of passages and windows."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthline.llm import decontamination
from hearthline.llm.passage_index import PassageIndex, Shingler
from tests.llm.support import documents, random_text, table
from tests.support import assert_same_rows, collect_sorted


def shingle_set(words: str, width: int) -> set[str]:
    return {words[i : i + width] for i in range(len(words) - width + 1)}


def encode_texts(texts: list[str]) -> list[bytes]:
    return [" ".join(text).encode() for text in texts]


@settings(max_examples=400)
@given(
    st.lists(st.text("abc", min_size=1, max_size=9), min_size=1, max_size=5),
    st.lists(st.text("abcd", max_size=30), min_size=1, max_size=4),
    st.integers(1, 3),
    st.sampled_from(["0.3", "0.6", "0.8", "1"]),
)
def test_index_search_matches_brute_force(passages, texts, width, threshold):
    expected = set()
    for passage_idx, passage in enumerate(passages):
        passage_shingles = shingle_set(passage, min(width, len(passage)))
        for row_idx, text in enumerate(texts):
            for start in range(max(1, len(text) - len(passage) + 1)):
                window = text[start : start + len(passage)]
                overlap = len(
                    passage_shingles & shingle_set(window, min(width, len(passage)))
                )
                if Fraction(overlap, len(passage_shingles)) >= Fraction(threshold):
                    location = (row_idx, passage_idx, start, start + len(window))
                    expected.add(
                        (*location, overlap / len(passage_shingles), window == passage)
                    )

    shingler = Shingler(encode_texts(passages), width)
    frequencies = np.random.default_rng(width).integers(5, size=shingler.count)
    index = PassageIndex(
        encode_texts(passages), shingler, frequencies, float(threshold)
    )
    assert {
        row for batch in index.search(encode_texts(texts)) for row in zip(*batch)
    } == expected


def test_matches_full_span_of_edited_item_in_any_block(spark):
    items = [(item_id, random_text(item_id, 42)) for item_id in range(4)]
    edited = items[1][1].split()
    edited[20] = "changed"
    docs = [
        (1, f"{random_text('long', 300_000)} {' '.join(edited)}"),
        (2, items[3][1]),
        (3, "other"),
    ]
    matches_df = decontamination.find_matches(
        documents(spark, docs),
        table(spark, "benchmark", items),
        None,
        0.925,
        block_bytes=600,
    )
    assert collect_sorted(
        matches_df, "row_id", "item_ids", "start", "stop", "containment", "verbatim"
    ) == [
        (1, [1], 300_000, 300_042, 37 / 40, False),
        (2, [3], 0, 42, 1.0, True),
    ]


def test_checks_contamination_per_row_with_duplicate_and_null_ids(spark):
    items = [(None, "nameless item"), (7, "A b!"), (7, "b c"), (8, None), (9, "...")]
    docs = [
        (1, "a B c d"),
        (1, "a B c d"),
        (1, "clean"),
        (None, "nameless item"),
        (None, None),
    ]
    docs_df = documents(spark, docs)
    matches_df = decontamination.find_matches(docs_df, table(spark, "benchmark", items))
    assert_same_rows(
        collect_sorted(decontamination.build_contamination_report(docs_df, matches_df)),
        [
            (1, 4, 3, [7]),
            (1, 4, 3, [7]),
            (1, 1, 0, []),
            (None, 2, 2, []),
            (None, 0, 0, []),
        ],
    )
    clean_df = decontamination.drop_contaminated(docs_df, matches_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted(clean_df, "doc_id", "text") == [(1, "clean"), (None, None)]
