"""Impute the office temperature from a home's other measurements when its probe fails."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions import stats
from hearthline.functions.climate import null_if_implausible
from hearthline.models.training import (
    TRAIN_BEFORE,
    clip_feature,
    fit,
    predict,
    with_features,
)
from hearthline.operators.joins import join_salted
from hearthline.operators.reshape import filter_not_null
from hearthline.schema import READING_KEY
from hearthline.sources import tables
from hearthline.sources.scratch import materialize

_INPUT_MEASURES = (
    "temperature_salon",
    "temperature_chambre",
    "humidity_salon",
    "humidity_bureau",
    "air_bureau",
)

# Heat lowers the office's humidity, and occupancy degrades its air quality.
_FEATURES = (
    clip_feature("humidity_bureau - humidity_salon", 15),
    clip_feature("air_bureau - 600", 800),
    "int(humidity_bureau - humidity_salon IS NULL)",
    f"if(humidity_bureau - humidity_salon IS NULL, {clip_feature('air_bureau - 600', 800)}, 0)",
    "int(air_bureau IS NULL)",
    "int(temperature_salon IS NULL)",
)

# Shrinkage strength: a home's bias correction gets half weight at this many readings.
_PRIOR_READINGS = 20


def _prepare_inputs(readings: DataFrame) -> DataFrame:
    df = readings.select(
        *READING_KEY,
        "temperature_bureau",
        null_if_implausible("temperature_bureau").alias("office"),
        *(null_if_implausible(name).alias(name) for name in _INPUT_MEASURES),
    )
    return df.withColumn(
        "indoors", F.coalesce("temperature_salon", "temperature_chambre")
    )


def estimate_missing_temperature(
    readings: DataFrame,
    train_before: date = TRAIN_BEFORE,
    model_location: str | None = None,
) -> DataFrame:
    """Estimate the office temperature from ``train_before`` onward, and for earlier null values.

    A global model predicts the office's excess temperature over the other rooms, corrected by each
    home's mean residual. If no indoor temperature is available, the mean office temperature is the
    baseline. The result is empty if the training period has no office temperatures.
    """
    is_train_period = F.col("ts") < F.lit(train_before).cast("timestamp_ntz")
    labelled_df = _prepare_inputs(
        filter_not_null(readings, "temperature_bureau").where(is_train_period)
    )
    measured_temp = stats.to_float("temperature_bureau")
    history_df = materialize(
        labelled_df.withColumn("temperature_bureau", measured_temp)
    )
    (mean_temp,) = history_df.agg(
        F.coalesce(F.avg("office"), F.avg("temperature_bureau"))
    ).first()

    train_df = with_features(history_df, _FEATURES)
    excess = F.expr("office - indoors")
    model = fit(train_df, excess, location=model_location)
    residual = excess - F.col("prediction")
    corrections = (
        predict(model, train_df)
        .groupBy("home_id")
        .agg(
            (F.sum(residual) / (F.count(residual) + _PRIOR_READINGS)).alias(
                "correction"
            )
        )
    )

    needs_estimate = (~is_train_period | F.col("temperature_bureau").isNull()) & F.lit(
        mean_temp is not None
    )
    predictions = predict(
        model, with_features(_prepare_inputs(readings.where(needs_estimate)), _FEATURES)
    )
    baseline = F.coalesce("indoors", F.lit(mean_temp))
    estimate = baseline + F.col("prediction") + F.coalesce("correction", F.lit(0.0))
    return join_salted(predictions, corrections, ["home_id"], "ts").select(
        *READING_KEY,
        F.col("temperature_bureau").cast("double").alias("actual"),
        estimate.alias("estimate"),
    )


def query_estimate_missing_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the office temperature estimated from the other probes, with the measured value."""
    return estimate_missing_temperature(tables.READINGS.read(spark, data_dir))
