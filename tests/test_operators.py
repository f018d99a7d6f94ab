"""Test the distributed, chunked operators against simple reference implementations."""

from __future__ import annotations

import itertools
import math
import statistics
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearthline.operators import ranks
from hearthline.operators.chunks import Series, build_range_series
from hearthline.operators.clustering import assign_clusters
from hearthline.operators.joins import join_salted, salt_mask_agg
from hearthline.operators.nearest import find_nearest_neighbours
from hearthline.operators.runs import find_runs
from hearthline.operators.sequences import (
    with_row_number,
    filter_by_neighbours,
    with_running_aggregates,
)
from tests.support import assert_same_rows, collect_sorted

# Two series of small values at sparse positions, so each chunk has between zero and ten rows.
POINTS = st.dictionaries(
    st.tuples(st.integers(0, 1), st.integers(0, 120)), st.integers(0, 2), min_size=60
)


def make_series_input(spark, points):
    df = spark.createDataFrame(
        [(*key_pos, v) for key_pos, v in points.items()], "k int, at int, v int"
    )
    return df, Series(["k"], ["at"], F.expr("at div 10"))


def iter_series(points):
    for key, entries in itertools.groupby(
        sorted(points.items()), key=lambda entry: entry[0][0]
    ):
        positions, values = zip(*((pos, value) for (_, pos), value in entries))
        yield key, positions, values


@given(POINTS)
def test_running_aggregates_carry_across_chunks(spark, points):
    df, series = make_series_input(spark, points)
    result = with_running_aggregates(
        df.withColumn("m", F.col("v")), series, sums=["v"], maxima=["m"]
    )
    expected = [
        (key, pos, sum(values[:i]), sum(values), max(values[:i], default=None))
        for key, positions, values in iter_series(points)
        for i, pos in enumerate(positions)
    ]
    assert_same_rows(
        collect_sorted(result, "k", "at", "v_before", "v_total", "m_before"), expected
    )


@given(POINTS)
def test_neighbours_are_found_across_chunks(spark, points):
    df, series = make_series_input(spark, points)
    offsets = {"far_back": -2, "ahead": 1}
    result = filter_by_neighbours(
        df, series, "v", offsets, F.expr("NOT far_back <=> ahead")
    )
    expected = []
    for key, positions, values in iter_series(points):
        padded = [None, None, *values, None]
        expected += [
            (key, *row)
            for row in zip(positions, padded, padded[3:])
            if row[1] != row[2]
        ]
    assert_same_rows(collect_sorted(result, "k", "at", *offsets), expected)


@given(POINTS)
def test_runs_are_merged_across_chunks(spark, points):
    points = {key_pos: min(value, 1) for key_pos, value in points.items()}
    df, series = make_series_input(spark, points)
    expected = []
    for key, positions, values in iter_series(points):
        for value, run in itertools.groupby(
            zip(positions, values), key=lambda row: row[1]
        ):
            run_pos = [pos for pos, _ in run]
            expected += [(key, value, run_pos[0], run_pos[-1], len(run_pos))] * (
                len(run_pos) >= 3
            )
    assert_same_rows(
        collect_sorted(find_runs(df, series, "v", F.expr("run_length >= 3"))), expected
    )


def test_range_chunks_give_consecutive_row_numbers_without_natural_chunk_key(spark):
    df = spark.range(5000).selectExpr("id > 100 AS k", "md5(hex(id)) AS name")
    result = collect_sorted(
        with_row_number(*build_range_series(df, ["k"], ["name"]), "place")
    )
    assert [row_number for _, _, row_number in result] == [
        *range(1, 102),
        *range(1, 4900),
    ]


@given(
    st.lists(
        st.sampled_from([-1e11, -2.5, -1e-18, 0, 0, 0, 1e-18, 0.2, 0.2001, 7]),
        min_size=1,
    )
)
def test_ranks_and_quantiles_are_exact(spark, numbers):
    values = sorted(Decimal(str(number)) for number in numbers)
    df = spark.createDataFrame([(value,) for value in values], "v decimal(30,18)")
    ranked_df = ranks.with_ranks(ranks.value_counts(df, [], "v"), [], "v")
    expected = [(value, values.index(value)) for value in sorted(set(values))]
    assert collect_sorted(ranked_df, "v", "rows_before") == expected
    median, p95 = ranked_df.agg(ranks.median("v"), ranks.quantile("v", 0.95)).first()
    assert median == statistics.median(values)
    assert p95 == values[math.ceil(len(values) * 95 / 100) - 1]


@pytest.mark.usefixtures("short_chunks")
@pytest.mark.parametrize("keys", [[], ["day"]])
def test_ranks_are_exact_when_all_values_fall_in_one_bucket(spark, keys):
    df = spark.range(3000).selectExpr(
        "id", "DATE '2025-01-01' AS day", "20 + id * 1e-15BD AS v"
    )
    ranked_df = ranks.with_ranks(
        ranks.value_counts(df, keys, "v", F.min("id").alias("id")), keys, "v"
    )
    assert collect_sorted(ranked_df, "id", "rows_before", "rows_total") == [
        (n, n, 3000) for n in range(3000)
    ]
    partition_sizes = (
        ranked_df.groupBy(F.spark_partition_id()).agg(F.count("rows_before")).collect()
    )
    assert max(size for _, size in partition_sizes) < 500


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(900).withColumn("k", F.greatest(F.col("id") - 800, F.lit(0)))
    groups = df.where("k < 50").groupBy("k")
    expected_df = df.join(groups.count(), "k", how)
    for lookup in (
        groups.count(),
        groups.agg(F.count("*").alias("count"), salt_mask_agg("id")),
    ):
        assert collect_sorted(
            join_salted(df, lookup, ["k"], "id", how)
        ) == collect_sorted(expected_df)


def make_points_df(spark, vectors):
    return spark.createDataFrame(
        enumerate(vectors.tolist()), "key bigint, vector array<double>"
    )


@pytest.mark.parametrize(
    ("reach", "min_recall", "cell_size"),
    [(1.0, 1.0, 50), (0.4, 0.95, 50), (1.0, 1.0, 1500)],
)
def test_nearest_neighbours_against_brute_force(spark, reach, min_recall, cell_size):
    vectors = np.random.default_rng(0).normal(800, 50, (3000, 24))
    vectors[:1000] = vectors[0]
    vectors[-1] = 1e9
    result = find_nearest_neighbours(
        make_points_df(spark, vectors), 5, reach, cell_size, block_size=200
    )
    key, rank, neighbour, distance = (
        np.reshape(c, (-1, 5)) for c in zip(*collect_sorted(result))
    )

    assert (key.T == np.arange(3000)).all() and (rank == [1, 2, 3, 4, 5]).all()
    assert all(
        len({i, *neighbour_ids}) == 6 for i, neighbour_ids in enumerate(neighbour)
    )
    assert np.allclose(
        distance, np.linalg.norm(vectors[key] - vectors[neighbour], axis=2)
    )
    assert (np.diff(distance) >= 0).all()
    kth_distances = np.array(
        [np.sort(np.linalg.norm(vectors - v, axis=1))[5] for v in vectors]
    )
    assert (distance.T <= kth_distances * (1 + 1e-12)).mean() >= min_recall


def test_clustering_finds_tiny_cluster_and_is_independent_of_partitioning(spark):
    sizes = [3000, 2000, 1000, 3]
    centres = np.repeat([[0, 0], [10, 0], [0, 20], [900, 900]], sizes, axis=0)
    points = make_points_df(
        spark, centres + np.random.default_rng(0).normal(size=centres.shape)
    )
    labels = collect_sorted(assign_clusters(points, 2, 4)[0], "key", "cluster_no")
    assert [label for _, label in labels] == np.repeat([1, 2, 3, 4], sizes).tolist()
    assert (
        collect_sorted(
            assign_clusters(points.repartition(3), 2, 4)[0], "key", "cluster_no"
        )
        == labels
    )


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_cluster_count_matches_distinct_point_count(spark, distinct):
    distinct_points = np.array([[0.1, 0.1], [50.3, 0.7], [0.1, 0.2], [50.3, 0.8]])[
        :distinct
    ]
    vectors = np.repeat(distinct_points, [4000, 4000, 1, 1][:distinct], axis=0)
    members, centroids = assign_clusters(make_points_df(spark, vectors), 2, 4)
    assert len(centroids) == members.select("cluster_no").distinct().count() == distinct
    assert members.agg(F.max("distance")).first()[0] < 1e-9
