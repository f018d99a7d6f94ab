"""Classify days with visitors from sensor readings, using residents' diaries as labels."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions import clock
from hearthline.functions.climate import null_if_implausible
from hearthline.models.training import (
    TRAIN_BEFORE,
    clip_feature,
    fit,
    predict,
    with_features,
)
from hearthline.operators.reshape import filter_not_null
from hearthline.sources import tables
from hearthline.sources.scratch import materialize

_DAY_KEY = ["home_id", "reading_date"]

# Evening air quality drops even without visitors, so each day part is a separate feature.
_DAY_PARTS = {
    "midday": (10, 14),
    "afternoon": (15, 17),
    "evening": (18, 20),
    "late": (21, 23),
}

# Small rises are uninformative, so larger ones get piecewise linear features. Visits are more
# common on Fridays and Saturdays, which is the only signal on days with few readings.
_FEATURES = (
    *(clip_feature(name, 1.5) for name in ("rise", "level", *_DAY_PARTS)),
    *(clip_feature(f"greatest(rise - {knot}, 0)", 0.15) for knot in (0.5, 0.65, 0.8)),
    "int(weekday(reading_date) IN (4, 5))",
)


def build_visit_labels(diary: DataFrame) -> DataFrame:
    """Return ``had_visitors`` per home and day, ignoring null entries; null if entries conflict."""
    consensus_label = F.when(
        F.min("had_visitors") == F.max("had_visitors"), F.min("had_visitors")
    )
    entries_by_day = diary.groupBy("home_id", F.col("diary_date").alias("reading_date"))
    return entries_by_day.agg(consensus_label.alias("had_visitors"))


def _compute_air_rise_by_day_part(readings: DataFrame) -> DataFrame:
    """Compute each day part's peak hourly log air reading above baseline, per home and day."""
    hourly_df = (
        filter_not_null(readings, "air_salon")
        .groupBy(
            "home_id",
            clock.date_of("ts").alias("reading_date"),
            F.hour("ts").alias("hour"),
        )
        .agg(F.log(F.avg(null_if_implausible("air_salon"))).alias("air"))
    )
    baseline = F.percentile("air", 0.3)
    return hourly_df.groupBy(*_DAY_KEY).agg(
        (F.max("air") - baseline).alias("rise"),
        (F.max("air") - F.log(F.lit(1000))).alias("level"),
        *(
            (
                F.max(F.when(F.col("hour").between(*hour_range), F.col("air")))
                - baseline
            ).alias(day_part)
            for day_part, hour_range in _DAY_PARTS.items()
        ),
    )


def classify_visit_days(
    readings: DataFrame,
    diary: DataFrame,
    train_before: date = TRAIN_BEFORE,
    model_location: str | None = None,
) -> DataFrame:
    """Predict the ``probability`` of visitors per home and day from ``train_before`` onward.

    The probability falls back to 0.5 unless the training labels contain both classes.
    """
    daily_df = materialize(
        _compute_air_rise_by_day_part(readings).join(
            build_visit_labels(diary), _DAY_KEY, "left"
        )
    )
    features_df = with_features(daily_df, _FEATURES)
    train_df = features_df.where(F.col("reading_date") < train_before)
    model = fit(
        train_df,
        F.col("had_visitors"),
        "binomial",
        penalty=0.1,
        location=model_location,
    )
    predictions = predict(
        model, features_df.where(F.col("reading_date") >= train_before), fallback=0.5
    )
    return predictions.selectExpr(
        *_DAY_KEY, "had_visitors", "prediction AS probability"
    )


def query_classify_visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visitor probability and diary label for each day after the training period."""
    return classify_visit_days(
        tables.READINGS.read(spark, data_dir), tables.VISIT_DIARY.read(spark, data_dir)
    )
