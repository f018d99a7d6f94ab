"""Test fingerprint collision rates against generalised Jaccard similarity."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from hearthline.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.support import documents, random_text


def generalised_jaccard(text_a: str, text_b: str) -> float:
    weights_a, weights_b = (
        Counter(
            {word: 1 + math.log(count) for word, count in Counter(text.split()).items()}
        )
        for text in (text_a, text_b)
    )
    return (weights_a & weights_b).total() / (weights_a | weights_b).total()


def compute_similarities(spark, pairs: list[tuple], num_samples: int) -> list[float]:
    fingerprint_cols = [fingerprint(name, num_samples).alias(name) for name in "ab"]
    df = (
        spark.createDataFrame(pairs, "a string, b string")
        .coalesce(1)
        .select(fingerprint_cols)
    )
    return [value for (value,) in df.select(fingerprint_similarity("a", "b")).collect()]


def test_collision_rate_approximates_generalised_jaccard(spark):
    pairs = [
        ("a", "a " * 50),
        ("a b b b", "a a a a b c"),
        ("a b", "c d"),
        ("a b", "b a"),
    ]
    pairs += [
        (random_text(size, 300, size), random_text(-size, 900, size))
        for size in (10, 100, 1000)
    ]
    expected = [generalised_jaccard(*pair) for pair in pairs]
    assert compute_similarities(spark, pairs, 4096) == pytest.approx(
        expected, abs=0.025
    )


def test_fingerprint_does_not_truncate_long_text(spark):
    head = random_text("start", 100_000, 10**9)
    tail = random_text("end", 100_000, 10**9)
    actual = compute_similarities(
        spark, [(f"{head} {tail}", tail), (f"{head} {tail}", f"{tail} {head}")], 128
    )
    assert actual == [pytest.approx(0.5, abs=0.15), 1]


def test_fingerprint_depends_only_on_bag_of_words(spark):
    docs = [
        (1, "B, a!"),
        (1, "B, a!"),
        (None, "a b"),
        (2, None),
        (3, ""),
        (4, "?"),
        (5, "c"),
    ]
    result_df = fingerprint_documents(
        documents(spark, docs).selectExpr("*", "0 AS fingerprint")
    )
    fingerprint_counts = Counter(row.fingerprint for row in result_df.collect())
    assert (
        sorted(fingerprint_counts.values()) == [1, 3, 3]
        and fingerprint_counts[bytes(256)] == 3
    )
