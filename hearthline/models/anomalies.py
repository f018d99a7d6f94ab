"""Multivariate anomaly detection on the twelve measures, using each home's own distribution."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions import stats
from hearthline.operators.joins import join_salted
from hearthline.operators.moments import subtract_group_min, explode_column_pairs
from hearthline.operators.reshape import with_columns_evaluated_once, filter_not_null
from hearthline.operators.workers import register_pickle_by_value
from hearthline.schema import MEASURES, READING_KEY
from hearthline.sources import tables

register_pickle_by_value(__name__)

_SORTED_MEASURES = sorted(MEASURES)


def _compute_whitening_matrices(covariances: np.ndarray, ridge: float) -> np.ndarray:
    """Compute each home's triangular matrix that decorrelates the mean-centred measures.

    Both the covariances (upper triangle) and the result (lower triangle) are packed row-major.
    A constant measure has zero variance and gets zero weight.
    """
    size = len(_SORTED_MEASURES)
    rows, cols = np.triu_indices(size)
    matrices = np.empty((len(covariances), size, size))
    matrices[:, rows, cols] = matrices[:, cols, rows] = covariances
    stddevs = np.sqrt(np.einsum("hii->hi", matrices))
    scales = np.divide(1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)
    correlations = matrices * scales[:, :, None] * scales[:, None, :] + ridge * np.eye(
        size
    )
    whitening = np.linalg.inv(np.linalg.cholesky(correlations)) * scales[:, None, :]
    return whitening[:, *np.tril_indices(size)]


def fit_home_distributions(
    values: DataFrame, min_readings: int, ridge: float
) -> DataFrame:
    """Fit the ``means`` and ``whitening`` matrix of each home with enough complete readings."""

    @F.pandas_udf("array<double>")
    def whitening(covariances: pd.Series) -> pd.Series:
        return pd.Series(
            list(_compute_whitening_matrices(np.stack(covariances), ridge))
        )

    index_pairs = combinations_with_replacement(range(len(_SORTED_MEASURES)), 2)
    pairs = explode_column_pairs(
        values, ["home_id"], list(map(F.col, _SORTED_MEASURES)), index_pairs
    )
    moments = pairs.groupBy("home_id", "x_at", "y_at").agg(
        F.count("*").alias("readings"),
        F.avg("x").alias("mean"),
        F.covar_pop("x", "y").alias("covariance"),
    )
    sorted_moments = F.sort_array(
        F.collect_list(F.struct("x_at", "y_at", "mean", "covariance"))
    )
    by_home = moments.where(F.col("readings") >= min_readings).groupBy("home_id")
    return by_home.agg(sorted_moments.alias("moments")).select(
        "home_id",
        F.expr("filter(moments, pair -> pair.x_at = pair.y_at).mean AS means"),
        whitening("moments.covariance").alias("whitening"),
    )


def detect_anomalous_readings(
    readings: DataFrame,
    threshold: float = 40,
    min_readings: int = 100,
    ridge: float = 0.01,
) -> DataFrame:
    """Return the complete readings whose squared Mahalanobis distance exceeds ``threshold``.

    The distance uses the home's standardised measures and correlation matrix. Adding ``ridge`` to
    the diagonal keeps the matrix invertible when two sensors are perfectly correlated. Measures
    are first centred in decimal arithmetic, so scores do not depend on their magnitude or scale.
    """
    complete = subtract_group_min(
        filter_not_null(readings, *MEASURES), ["home_id"], MEASURES
    )
    values = complete.select(
        *READING_KEY, *(stats.to_float(name).alias(name) for name in _SORTED_MEASURES)
    )
    distributions = fit_home_distributions(values, min_readings, ridge)
    deviations = join_salted(values, distributions, ["home_id"], "ts").withColumns(
        {
            name: F.col(name) - F.get("means", i)
            for i, name in enumerate(_SORTED_MEASURES)
        }
    )

    def build_component_sql(row: int) -> str:
        start = row * (row + 1) // 2
        return " + ".join(
            f"get(whitening, {start + i}) * {_SORTED_MEASURES[i]}"
            for i in range(row + 1)
        )

    # Sum the components in chunks to keep the generated code small enough for the JVM to compile.
    parts = {"part_1": range(0, 7), "part_2": range(7, 10), "part_3": range(10, 12)}
    for part, rows in parts.items():
        sum_of_squares = " + ".join(
            f"pow({build_component_sql(row)}, 2)" for row in rows
        )
        deviations = with_columns_evaluated_once(
            deviations, **{part: F.expr(sum_of_squares)}
        )
    scored = deviations.select(*READING_KEY, F.expr(" + ".join(parts)).alias("score"))
    return scored.where(F.col("score") > threshold)


def query_anomalous_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each home's anomalous readings with their anomaly scores."""
    return detect_anomalous_readings(tables.READINGS.read(spark, data_dir))
