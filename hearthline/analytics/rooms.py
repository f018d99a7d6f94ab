"""Room usage patterns and cross-room comparisons for each home."""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthline.analytics.monthly import group_by_month
from hearthline.functions import climate, clock, stats
from hearthline.operators import moments
from hearthline.operators.reshape import filter_not_null
from hearthline.schema import INDOOR_ROOMS, MEASURES, READING_KEY
from hearthline.sources import tables


def weekly_rhythm(readings: DataFrame) -> DataFrame:
    """Average living-room CO2 and office heat excess by home, weekday (1 is Monday) and hour.

    ``air_index`` is the ratio of that hour's mean CO2 to the home's overall mean.
    """
    hourly_stats = readings.groupBy(
        "home_id",
        (F.weekday("ts") + 1).cast("bigint").alias("weekday_no"),
        F.hour("ts").cast("bigint").alias("hour_no"),
    ).agg(
        F.count("*").alias("readings"),
        F.count_distinct(clock.date_of("ts")).alias("day_count"),
        F.sum("air_salon").alias("air_sum"),
        F.count("air_salon").alias("air_count"),
        stats.mean(climate.heat_excess()).alias("avg_office_excess"),
    )
    # Each window partition has at most 168 rows (7 days x 24 hours).
    home_window = Window.partitionBy("home_id")
    hour_mean = stats.ratio(F.col("air_sum"), F.col("air_count"))
    home_mean = stats.ratio(
        F.sum("air_sum").over(home_window), F.sum("air_count").over(home_window)
    )
    return hourly_stats.select(
        "home_id",
        "weekday_no",
        "hour_no",
        "readings",
        "day_count",
        hour_mean.alias("avg_air_salon"),
        F.try_divide(hour_mean, home_mean).alias("air_index"),
        "avg_office_excess",
    )


def warmest_room(readings: DataFrame) -> DataFrame:
    """Compute each indoor room's mean temperature, rank and share of readings as the warmest.

    Results are per home and month, using only readings with all three temperatures. Tied rooms
    share a rank, and each of them counts as the warmest.
    """
    temperature_cols = {room: f"temperature_{room}" for room in INDOOR_ROOMS}
    max_temperature = F.greatest(*temperature_cols.values())
    room_structs = [
        F.struct(
            F.lit(room).alias("room"),
            stats.rounded_mean(col_name).alias("avg_temperature"),
            (F.count_if(F.col(col_name) == max_temperature) / F.count("*")).alias(
                "warmest_share"
            ),
        )
        for room, col_name in temperature_cols.items()
    ]
    monthly_stats = group_by_month(
        filter_not_null(readings, *temperature_cols.values())
    ).agg(F.array(*room_structs).alias("rooms"))
    warmer_rooms = F.filter(
        "rooms", lambda other: other["avg_temperature"] > F.col("avg_temperature")
    )
    return monthly_stats.select("*", F.inline("rooms")).select(
        "home_id",
        "month_no",
        "room",
        "avg_temperature",
        (F.size(warmer_rooms) + 1).cast("bigint").alias("warmth_rank"),
        "warmest_share",
    )


def correlation_matrix(readings: DataFrame) -> DataFrame:
    """Compute pairwise measure correlations per home, using readings where both are non-null.

    A cross-room correlation near 1 or -1 suggests a redundant or miswired sensor.
    """
    measure_names = sorted(MEASURES)
    group_keys = ["home_id", "x_at", "y_at"]

    def explode_measure_pairs(to_column: Callable[[str], Column]) -> DataFrame:
        index_pairs = combinations(range(len(measure_names)), 2)
        return moments.explode_column_pairs(
            readings, READING_KEY, list(map(to_column, measure_names)), index_pairs
        )

    grouped_pairs = explode_measure_pairs(moments.observation).groupBy(*group_keys)
    initial_moments = grouped_pairs.agg(moments.pair_moments(F.col("x"), F.col("y")))
    return moments.stabilize_moments(
        initial_moments, explode_measure_pairs(F.col), group_keys
    ).select(
        "home_id",
        F.lit(measure_names)[F.col("x_at")].alias("measure_a"),
        F.lit(measure_names)[F.col("y_at")].alias("measure_b"),
        "moments.pairs",
        moments.correlation().alias("correlation"),
    )


def query_weekly_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return indicators of living-room occupancy and office activity by weekday and hour."""
    return weekly_rhythm(tables.READINGS.read(spark, data_dir))


def query_warmest_room(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each home's indoor rooms by mean temperature for each month."""
    return warmest_room(tables.READINGS.read(spark, data_dir))


def query_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 66 pairwise correlations among each home's twelve measures."""
    return correlation_matrix(tables.READINGS.read(spark, data_dir))
