"""Insulation metrics based on living-room and outdoor temperatures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthline.functions import climate, clock, stats
from hearthline.operators import moments, ranks
from hearthline.operators.joins import SALT_MASK, join_salted, salt_mask_agg
from hearthline.operators.reshape import filter_not_null
from hearthline.sources import tables
from hearthline.sources.scratch import materialize

# Correlations equal to this many decimal places are tied; further digits are floating-point noise.
_RANKING_DECIMALS = 13


def _filter_night_readings(readings: DataFrame) -> DataFrame:
    return filter_not_null(
        readings, "temperature_salon", "temperature_exterieur"
    ).where(climate.is_night())


def insulation_ranking(readings: DataFrame) -> DataFrame:
    """Rank homes per calendar month by mean night-time indoor-outdoor temperature difference.

    Rank 1 has the largest difference, and ties share a rank. ``fleet_median`` is the month's
    median across homes.
    """
    monthly_means = materialize(
        _filter_night_readings(readings)
        .groupBy(clock.month_start("ts").alias("month_start"), "home_id")
        .agg(stats.rounded_mean(climate.warmth_kept()).alias("avg_difference"))
    )
    counts = ranks.value_counts(
        monthly_means, ["month_start"], "avg_difference", salt_mask_agg("home_id")
    )
    ranked = materialize(ranks.with_ranks(counts, ["month_start"], "avg_difference"))
    fleet_median = ranks.median("avg_difference").alias("fleet_median")
    medians = ranked.groupBy("month_start").agg(fleet_median)
    # Safe to broadcast: one row per calendar month.
    rank_lookup = ranked.join(F.broadcast(medians), "month_start").selectExpr(
        "month_start",
        "avg_difference",
        SALT_MASK,
        "rows_total AS homes",
        "rows_total - rows_before - rows + 1 AS insulation_rank",
        "fleet_median",
    )
    return join_salted(
        monthly_means, rank_lookup, ["month_start", "avg_difference"], "home_id"
    ).select(*monthly_means.columns, "homes", "insulation_rank", "fleet_median")


def thermal_lag(
    readings: DataFrame, max_lag_hours: int = 12, min_pairs: int = 24
) -> DataFrame:
    """Correlate each home's living-room temperature with the lagged outdoor temperature.

    Hourly means are paired exactly ``lag_hours`` apart; gaps are not filled. ``is_best`` flags the
    lag with the highest correlation, which indicates the home's thermal inertia. Readings are
    aggregated to one row per hour before windowing, regardless of the sampling rate.
    """
    hourly_means = readings.groupBy(
        "home_id", clock.period_index("ts", clock.HOUR).alias("ts")
    ).agg(
        F.avg("temperature_exterieur").alias("x"), F.avg("temperature_salon").alias("y")
    )
    lookahead_window = (
        Window.partitionBy("home_id").orderBy("ts").rangeBetween(0, max_lag_hours)
    )
    pairs = (
        hourly_means.withColumn(
            "ahead", F.collect_list(F.struct("ts", "y")).over(lookahead_window)
        )
        .select("home_id", "ts", "x", F.explode("ahead").alias("later"))
        .selectExpr("home_id", "later.ts - ts AS lag_hours", "ts", "x", "later.y")
    )
    keys = ["home_id", "lag_hours"]
    lag_correlations = (
        moments.compute_moments(pairs, keys)
        .select(*keys, "moments.pairs", moments.correlation().alias("correlation"))
        .where(F.col("pairs") >= min_pairs)
    )
    correlation_order = F.round("correlation", _RANKING_DECIMALS).desc_nulls_last()
    lag_rank = F.row_number().over(
        Window.partitionBy("home_id").orderBy(correlation_order, "lag_hours")
    )
    return lag_correlations.withColumn(
        "is_best", (lag_rank == 1) & F.col("correlation").isNotNull()
    )


def fit_heat_loss(readings: DataFrame) -> DataFrame:
    """Fit a per-home least-squares regression of living-room on outdoor temperature at night.

    A steeper slope means the room is more sensitive to the outdoor temperature. The coefficients
    are null if the outdoor temperature is constant.
    """
    pairs = _filter_night_readings(readings).selectExpr(
        "home_id", "ts", "temperature_exterieur AS x", "temperature_salon AS y"
    )
    covariance = F.when(
        moments.has_variance("y"), F.col("moments.covariance")
    ).otherwise(0.0)
    slope = F.when(moments.has_variance("x"), covariance / F.col("moments.x.variance"))
    return moments.compute_moments(pairs, ["home_id"]).select(
        "home_id",
        F.col("moments.pairs").alias("readings"),
        (F.col("moments.y.mean") - slope * F.col("moments.x.mean")).alias("intercept"),
        slope.alias("slope"),
        F.pow(moments.correlation(), 2).alias("r_squared"),
    )


def query_insulation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly ranking of homes by night-time heat retention."""
    return insulation_ranking(tables.READINGS.read(spark, data_dir))


def query_thermal_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many hours each living room's temperature lags the outdoor temperature."""
    return thermal_lag(tables.READINGS.read(spark, data_dir))


def query_fit_heat_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each living room's sensitivity to the outdoor temperature at night."""
    return fit_heat_loss(tables.READINGS.read(spark, data_dir))
