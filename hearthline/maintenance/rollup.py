"""A per-room rollup table at hour, day and month grain, for dashboards and long-term retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions import clock
from hearthline.operators.reshape import decimals_as_doubles
from hearthline.schema import METRICS, ROOMS
from hearthline.sources import files, tables
from hearthline.sources.scratch import new_workspace


def unpivot_by_room(readings: DataFrame) -> DataFrame:
    """Unpivot to one row per reading and room, dropping rows where all three metrics are null."""
    stack_args = ", ".join(
        f"'{room}', " + ", ".join(f"{metric}_{room}" for metric in METRICS)
        for room in ROOMS
    )
    stack_expr = f"stack({len(ROOMS)}, {stack_args}) AS (room, {', '.join(METRICS)})"
    id_columns = [name for name in readings.columns if not name.endswith(ROOMS)]
    return readings.selectExpr(*id_columns, stack_expr).dropna(
        how="all", subset=list(METRICS)
    )


def room_rollup(readings: DataFrame) -> DataFrame:
    """Compute min, max and mean statistics per home, room, ``grain`` and ``period_start``.

    Periods in different years are not combined. Days and months are rolled up from hourly partial
    aggregates, so the readings are scanned only once.
    """
    with_hour = decimals_as_doubles(readings).withColumn(
        "hour", clock.floor_to("ts", clock.HOUR)
    )
    hourly = (
        unpivot_by_room(with_hour)
        .groupBy("home_id", "room", "hour")
        .agg(
            F.count("*").alias("observations"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            F.max("air").alias("max_air"),
            *(F.sum(metric).alias(f"{metric}_sum") for metric in METRICS),
            *(F.count(metric).alias(f"{metric}_count") for metric in METRICS),
        )
    )
    periods = F.stack(
        F.lit(3),
        *(F.lit("hour"), F.col("hour")),
        *(F.lit("day"), clock.date_of("hour").cast("timestamp_ntz")),
        *(F.lit("month"), clock.month_start("hour").cast("timestamp_ntz")),
    )

    def mean(metric: str) -> Column:
        return F.try_divide(F.sum(f"{metric}_sum"), F.sum(f"{metric}_count")).alias(
            f"avg_{metric}"
        )

    return (
        hourly.select("*", periods.alias("grain", "period_start"))
        .groupBy("home_id", "room", "grain", "period_start")
        .agg(
            F.sum("observations").alias("observations"),
            F.min("min_temperature").alias("min_temperature"),
            mean("temperature"),
            F.max("max_temperature").alias("max_temperature"),
            mean("humidity"),
            mean("air"),
            F.max("max_air").alias("max_air"),
        )
    )


def write_room_rollup(readings: DataFrame, location: str) -> DataFrame:
    """Overwrite the rollup table at ``location``, partitioned by grain, and read it back."""
    rollup = room_rollup(readings)
    files.get_overwrite_writer(rollup, location).parquet(location, partitionBy="grain")
    stored = readings.sparkSession.read.schema(rollup.schema).parquet(location)
    return stored.select(*rollup.columns)


def query_room_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the per-room rollup of the warehouse table."""
    readings = tables.READINGS.read(spark, data_dir)
    return write_room_rollup(readings, new_workspace(spark, "room-rollup"))
