"""Deterministic k-means clustering, independent of input partitioning.

k-means needs many random restarts to be reliable, but each would cost dozens of passes. The
restarts therefore run on a coreset, a small weighted sample of the data (Bachem, Lucic and
Krause, "Scalable k-means clustering via lightweight coresets", 2018), and only the best result
is refined on the full dataset.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.errors import NotConvergedError
from hearthline.functions.arrays import array_literal, squared_distance
from hearthline.operators.vectors import k_means

Centroids = list[list[float]]

_SAMPLE_SIZE = 1000
_NUM_RESTARTS = 30
_MAX_PASSES = 1000


def _mean_vector(dimensions: int) -> Column:
    return F.expr(f"array({', '.join(f'avg(vector[{i}])' for i in range(dimensions))})")


def _centroid_distances(centres: Centroids) -> Column:
    candidates = array_literal(centres, "array<array<double>>")
    return F.transform(
        candidates, lambda centre: squared_distance(F.col("vector"), centre)
    )


def _nearest_centroid_index(centres: Centroids) -> Column:
    def with_index(distance: Column, index: Column) -> Column:
        return F.struct(distance, index.alias("at"))

    return F.array_min(F.transform(_centroid_distances(centres), with_index))["at"]


def _init_centroids(
    points: DataFrame, dimensions: int, num_clusters: int, seed: int
) -> Centroids:
    variance_expr = F.expr(
        " + ".join(f"var_pop(vector[{i}])" for i in range(dimensions))
    )
    mean, variance = points.agg(_mean_vector(dimensions), variance_expr).first()
    if variance is None:
        return []
    # Oversample and down-weight distant points so that small clusters are not missed.
    importance = 1 + _centroid_distances([mean])[0] / (variance or 1.0)
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 11) + 1
    ) / 2.0**53
    priority_df = points.withColumns(
        {"importance": importance, "priority": importance / uniform_draw}
    )
    sample = priority_df.drop("key").orderBy(F.desc("priority")).take(_SAMPLE_SIZE + 1)

    threshold = sample.pop().priority if len(sample) > _SAMPLE_SIZE else 0.0
    vectors = np.array([row.vector for row in sample])
    weights = np.array([max(1.0, threshold / row.importance) for row in sample])
    trials = [
        k_means(vectors, weights, num_clusters, seed + restart)
        for restart in range(_NUM_RESTARTS)
    ]
    return sorted(min(trials, key=lambda trial: trial[1])[0].tolist(), key=sum)


def _fill_missing_centroids(
    points: DataFrame, centres: Centroids, num_clusters: int
) -> Centroids:
    """Add missing centroids by farthest-point selection, stopping if no distinct points remain."""
    centres = list(centres)
    while len(centres) < num_clusters:
        distance = F.array_min(_centroid_distances(centres))
        ((max_distance, vector),) = points.agg(
            F.max(F.struct(distance, "vector"))
        ).first()
        if max_distance <= 1e-24 * sum(value**2 for value in vector):
            break
        centres.append(vector)
    return centres


def assign_clusters(
    points: DataFrame,
    dimensions: int,
    num_clusters: int,
    seed: int = 0,
    tolerance: float = 0.01,
) -> tuple[DataFrame, Centroids]:
    """Add a 1-based ``cluster_no`` and the ``distance`` to its centroid; also return the centroids.

    ``points`` must have a unique ``key`` and a ``vector`` of doubles, and is scanned once per
    iteration. Iteration stops when the fraction of reassigned points is at most ``tolerance``.
    """
    means = centres = _init_centroids(points, dimensions, num_clusters, seed)
    for iteration in range(_MAX_PASSES if means else 0):
        new_centres = _fill_missing_centroids(points, means, num_clusters)
        clusters = (
            points.withColumns(
                {
                    "now": _nearest_centroid_index(new_centres),
                    "before": _nearest_centroid_index(centres),
                }
            )
            .groupBy("now")
            .agg(
                _mean_vector(dimensions).alias("mean"),
                F.count("*").alias("size"),
                F.count_if(F.col("now") != F.col("before")).alias("moved"),
            )
            .collect()
        )
        reassigned_fraction = sum(row.moved for row in clusters) / sum(
            row.size for row in clusters
        )
        if (
            iteration
            and len(new_centres) == len(means) == len(centres)
            and reassigned_fraction <= tolerance
        ):
            break
        clusters.sort()
        centres = [new_centres[row.now] for row in clusters]
        means = [row.mean for row in clusters]
        if iteration + 1 == _MAX_PASSES:
            raise NotConvergedError(
                f"The clusters did not settle in {_MAX_PASSES} passes."
            )

    labelled_df = points.withColumn("cluster_no", _nearest_centroid_index(centres) + 1)
    cluster_mean = F.element_at(
        array_literal(means, "array<array<double>>"), F.col("cluster_no")
    )
    distance = F.sqrt(squared_distance(F.col("vector"), cluster_mean))
    output_cols = {
        "distance": distance,
        "cluster_no": F.col("cluster_no").cast("bigint"),
    }
    return labelled_df.withColumns(output_cols), means
