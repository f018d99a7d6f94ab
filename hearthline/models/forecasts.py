"""Office heat forecasts. Each model predicts the change from the current value, with no lookahead.

Window functions run on one row per home and hour or day, regardless of the sampling rate.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthline.functions import climate, clock, stats
from hearthline.functions.climate import null_if_implausible
from hearthline.models.training import (
    TRAIN_BEFORE,
    clip_feature,
    fit,
    interact_with_category,
    predict,
    with_features,
)
from hearthline.operators.reshape import filter_not_null
from hearthline.sources import tables
from hearthline.sources.scratch import materialize

HORIZON_HOURS = 3


def _shift_by_periods(value_col: str, period_col: str, offset: int) -> Column:
    """Return the home's ``value_col`` exactly ``offset`` periods later, or null if missing."""
    window = Window.partitionBy("home_id").orderBy(period_col)
    return F.max(value_col).over(window.rangeBetween(offset, offset))


def _with_hourly_features(hourly: DataFrame) -> DataFrame:
    trend_features = [
        clip_feature("office - office_before", 3),
        clip_feature("salon - salon_before", 1),
        clip_feature("outdoor - outdoor_before", 3),
        clip_feature("yesterday_later - yesterday_now", 4),
    ]
    # Computer use follows working hours, so the change in office temperature depends on the hour,
    # on weekday versus weekend, and on how much computer heat has already built up.
    schedule_features = [
        "1",
        "int(weekday(hour_start) < 5)",
        clip_feature("office - salon", 6),
    ]
    return with_features(
        hourly,
        trend_features,
        interact_with_category(schedule_features, F.hour("hour_start"), 24),
    )


def forecast_office_temperature(
    readings: DataFrame,
    train_before: date = TRAIN_BEFORE,
    model_location: str | None = None,
) -> DataFrame:
    """Forecast each office's hourly temperature three hours ahead, from ``train_before`` onwards.

    Falls back to the current temperature if there is no training data.
    """
    rooms = {"office": "bureau", "salon": "salon", "outdoor": "exterieur"}
    hourly = (
        filter_not_null(readings, "temperature_bureau")
        .groupBy("home_id", clock.period_index("ts", clock.HOUR).alias("hour"))
        .agg(
            stats.mean("temperature_bureau").alias("current_temperature"),
            *(
                F.avg(null_if_implausible(f"temperature_{room}")).alias(name)
                for name, room in rooms.items()
            ),
        )
    )
    derived_columns = {
        "hour_start": clock.period_start("hour", clock.HOUR),
        "actual": _shift_by_periods("current_temperature", "hour", HORIZON_HOURS),
        "office_later": _shift_by_periods("office", "hour", HORIZON_HOURS),
        "yesterday_now": _shift_by_periods("office", "hour", -24),
        "yesterday_later": _shift_by_periods("office", "hour", HORIZON_HOURS - 24),
        **{f"{name}_before": _shift_by_periods(name, "hour", -1) for name in rooms},
    }
    features_df = _with_hourly_features(
        materialize(hourly.withColumns(derived_columns))
    )

    label_date = clock.date_of(
        clock.period_start(F.col("hour") + HORIZON_HOURS, clock.HOUR)
    )
    train_df = features_df.where(label_date < train_before)
    model = fit(train_df, F.expr("office_later - office"), location=model_location)
    baseline = (
        F.coalesce("office", "current_temperature")
        if model
        else F.col("current_temperature")
    )
    return predict(
        model, features_df.where(clock.date_of("hour_start") >= train_before)
    ).select(
        "home_id",
        "hour_start",
        "current_temperature",
        "actual",
        (baseline + F.col("prediction")).alias("predicted"),
    )


def forecast_hot_hours(
    readings: DataFrame,
    train_before: date = TRAIN_BEFORE,
    model_location: str | None = None,
) -> DataFrame:
    """Forecast each office's next-day hours of extreme heat, from ``train_before`` onwards.

    Falls back to the current day's value if there is no training data.
    """
    slots = (
        filter_not_null(readings, "temperature_bureau")
        .groupBy("home_id", clock.floor_to("ts", clock.QUARTER_HOUR).alias("slot"))
        .agg(
            F.max(climate.is_hot()).alias("is_hot"),
            F.avg(null_if_implausible("temperature_bureau")).alias("office"),
            F.avg(null_if_implausible("temperature_salon")).alias("salon"),
        )
    )
    # The living room is a proxy for building temperature without computer heat. The fraction of the
    # day a room spent near the threshold indicates how easily it could be exceeded tomorrow.
    exceedance_rates = {
        f"{room}_{i}": F.avg(
            (F.col(room) >= climate.HOT_OFFICE_THRESHOLD - margin).cast("int")
        )
        for room, margins in {"office": (1, 0, -1), "salon": (4, 3, 2, 1, 0)}.items()
        for i, margin in enumerate(margins)
    }
    daily = slots.groupBy("home_id", clock.date_of("slot").alias("reading_date")).agg(
        climate.samples_to_hours(F.count_if("is_hot"), clock.QUARTER_HOUR).alias(
            "hot_hours"
        ),
        *(
            F.coalesce(rate, F.lit(0.0)).alias(name)
            for name, rate in exceedance_rates.items()
        ),
    )
    daily = daily.withColumn("day", F.unix_date("reading_date"))
    features = [
        f"if({day_condition}, {name}, 0)"
        for name in ("hot_hours", *exceedance_rates)
        for day_condition in ("true", "weekday(reading_date + 1) < 5")
    ]
    next_day_hot_hours = _shift_by_periods("hot_hours", "day", 1)
    features_df = with_features(
        materialize(daily.withColumn("actual", next_day_hot_hours)), features
    )

    train_df = features_df.where(F.date_add("reading_date", 1) < train_before)
    model = fit(
        train_df, F.expr("actual - hot_hours"), penalty=0.05, location=model_location
    )
    predicted = F.expr("least(24d, greatest(0d, hot_hours + prediction))")
    return predict(
        model, features_df.where(F.col("reading_date") >= train_before)
    ).select(
        "home_id", "reading_date", "hot_hours", "actual", predicted.alias("predicted")
    )


def query_forecast_office_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each office's temperature three hours ahead, so that cooling can start in time."""
    return forecast_office_temperature(tables.READINGS.read(spark, data_dir))


def query_forecast_hot_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each home's next-day hours of extreme office heat, to plan air conditioning."""
    return forecast_hot_hours(tables.READINGS.read(spark, data_dir))
