"""Shared training cutoff and Spark ML helpers for the supervised models.

The models are linear in physics-based features, so least squares needs only one pass over the
training data and its result is independent of partitioning. Every job accepts a
``model_location`` so that a model can be trained once and reused across runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.sources import files

TRAIN_BEFORE = date(2025, 4, 1)

Model = GeneralizedLinearRegressionModel


def clip_feature(expression: str, limit: float) -> str:
    """Return SQL that replaces null with 0 and clips the feature to ``[-limit, limit]``."""
    return f"least({limit}, greatest(-{limit}, coalesce({expression}, 0)))"


def with_features(
    df: DataFrame, features: Sequence[str], *feature_arrays: Column
) -> DataFrame:
    """Add a ``features`` vector from SQL expressions and arrays, which must not contain nulls."""
    return df.withColumn(
        "features",
        array_to_vector(F.concat(_to_double_array(features), *feature_arrays)),
    )


def interact_with_category(
    features: Sequence[str], category: Column, num_categories: int
) -> Column:
    """Build interaction terms for :func:`with_features`, giving each 0-based category its own weights."""

    def zero_padding(num_blocks: Column) -> Column:
        return F.array_repeat(F.lit(0.0), num_blocks.cast("int") * len(features))

    return F.concat(
        zero_padding(category),
        _to_double_array(features),
        zero_padding(num_categories - 1 - category),
    )


def _to_double_array(features: Sequence[str]) -> Column:
    return F.array(*(F.expr(f"double({feature})") for feature in features))


def fit(
    df: DataFrame,
    label: Column,
    family: str = "gaussian",
    penalty: float = 1e-3,
    location: str | None = None,
) -> Model | None:
    """Fit a ridge model of ``label`` on ``features`` using the labelled rows.

    Return None if there are no labelled rows or a binomial label has only one class. If
    ``location`` is set, the model is saved there after training and loaded on later calls.
    """
    if location and files.exists(df.sparkSession, location):
        return Model.load(location)
    train_df = df.select("features", label.cast("double").alias("label")).dropna(
        subset="label"
    )
    if family == "binomial":
        can_train = train_df.select("label").distinct().count() == 2
    else:
        can_train = not train_df.isEmpty()
    if not can_train:
        return None
    model = GeneralizedLinearRegression(family=family, regParam=penalty, tol=1e-3).fit(
        train_df
    )
    if location:
        model.save(location)
    return model


def predict(model: Model | None, df: DataFrame, fallback: float = 0.0) -> DataFrame:
    """Add a ``prediction`` column, using ``fallback`` if no model could be trained."""
    return (
        model.transform(df) if model else df.withColumn("prediction", F.lit(fallback))
    )
