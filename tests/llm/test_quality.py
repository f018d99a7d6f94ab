"""Test ordinal regression against known parameters, and the classifier on held-out labels."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthline.llm import ordinal, quality
from hearthline.llm.queries import read_table
from tests.llm.support import documents, random_text, table
from tests.support import collect_sorted


def test_ordinal_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    matrix = rng.random((20_000, 30)) < 0.3
    weights = np.r_[2.0, -1.5, 1.0, np.zeros(27)]
    thresholds = np.array([-1.0, 0.5, 2.5])
    grades = np.array([1, 2, 4, 5])
    ratings = grades[
        np.searchsorted(thresholds, matrix @ weights + rng.logistic(size=len(matrix)))
    ]
    features = ordinal.SparseRows(
        len(matrix), *np.nonzero(matrix), np.ones(matrix.sum())
    )

    model = ordinal.fit(features, ratings, penalty=5)
    scores = model.scores(features)
    assert np.bincount(model.slots, model.weights, 30) == pytest.approx(
        weights, abs=0.1
    )
    assert model.thresholds == pytest.approx(thresholds, abs=0.15)
    assert model.expected_grade(scores).mean() == pytest.approx(
        ratings.mean(), abs=0.01
    )
    for grade in range(7):
        tail_rate = (ratings >= grade).mean()
        assert model.tail_probability(scores, grade).mean() == pytest.approx(
            tail_rate, abs=0.01
        )


def test_drops_junk_and_toxic_and_keeps_clean_held_out_documents(spark, sample_data):
    docs_df, labels_df = (
        read_table(spark, sample_data / "sf0.1", n) for n in ("documents", "labels")
    )
    rated_df = docs_df.join(quality.ratings_from_flags(labels_df), "doc_id")
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    model = quality.fit_quality_model(docs_df, rated_df.where(~is_held_out))
    graded_df = quality.grade_documents(docs_df.where(is_held_out), model).join(
        rated_df, "doc_id"
    )
    keep_rate = dict(
        graded_df.groupBy("grade").agg(F.avg(F.col("keep").cast("int"))).collect()
    )
    assert (
        keep_rate[quality.CLEAN] > 0.97
        and keep_rate[quality.JUNK] < 0.1
        and keep_rate[quality.TOXIC] < 0.1
    )


def test_null_flags_yield_null_grade_unless_toxic(spark):
    labels = [(1, 1, 0), (2, 0, 0), (3, 1, 1), (4, None, 1), (5, None, 0), (6, 1, None)]
    grades = collect_sorted(quality.ratings_from_flags(table(spark, "labels", labels)))
    assert grades == [(1, 2), (2, 1), (3, 0), (4, 0), (5, None), (6, None)]


def test_grades_edge_case_rows_without_truncating_long_text(spark):
    docs = [
        (doc_id, random_text(doc_id, 30) + " blarg" * (doc_id % 2))
        for doc_id in range(200)
    ]
    labels = [
        *((doc_id, 1, doc_id % 2) for doc_id in range(200)),
        (1, 1, 0),
        (None, 0, 1),
        (999, 0, 0),
    ]
    ratings_df = quality.ratings_from_flags(table(spark, "labels", labels))
    model = quality.fit_quality_model(
        documents(spark, [*docs, (0, None)]), ratings_df, max_rated=150
    )

    edge_cases_df = documents(
        spark,
        [(1, random_text(1, 300_000) + " Blarg."), (2, None), (2, None), (None, "")],
    )
    selected_df = quality.select_documents(edge_cases_df, model)
    assert selected_df.columns == edge_cases_df.columns
    assert collect_sorted(selected_df, "doc_id") == [(2,), (2,), (None,)]


@pytest.mark.parametrize(
    ("labels", "expected"), [([], (None, 1, True)), ([(1, 0, 0)], (1, 0, False))]
)
def test_predicts_constant_with_fewer_than_two_grades(spark, labels, expected):
    docs_df = documents(spark, [(1, "some text")])
    ratings_df = quality.ratings_from_flags(table(spark, "labels", labels))
    graded_df = quality.grade_documents(
        docs_df, quality.fit_quality_model(docs_df, ratings_df)
    )
    assert collect_sorted(graded_df) == [(1, *expected)]
