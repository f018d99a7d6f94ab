"""Office drying from computer heat: the humidity gap to the living room by heat excess rank.

Only readings with both temperatures are ranked. Readings with a null humidity are still ranked but
are excluded from averages. Ranks are exact, and ties get the minimum rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions import climate, clock, stats
from hearthline.operators import ranks
from hearthline.operators.joins import SALT_MASK, join_salted, salt_mask_agg
from hearthline.operators.reshape import decimals_as_doubles, filter_not_null
from hearthline.schema import READING_KEY
from hearthline.sources import tables

# Percent rank cutoffs: the office counts as idle up to LOW_TAIL and under heavy load from HIGH_TAIL.
LOW_TAIL = 0.20
HIGH_TAIL = 0.90


def _select_differences(readings: DataFrame) -> DataFrame:
    return readings.select(
        *READING_KEY,
        climate.heat_excess().alias("excess"),
        climate.humidity_gap().alias("gap"),
    )


def compute_office_differences(readings: DataFrame) -> DataFrame:
    """Compute the heat ``excess`` and humidity ``gap`` for readings with both temperatures."""
    return _select_differences(
        filter_not_null(readings, "temperature_bureau", "temperature_salon")
    )


def _aggregate_gaps_by_excess(
    differences: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate the row count and the humidity gap sum and count per distinct heat excess."""
    gap_aggs = [F.sum("gap").alias("gap_sum"), F.count("gap").alias("gap_count")]
    return ranks.value_counts(differences, group_cols, "excess", *gap_aggs)


def _mean_gap(condition: Column) -> Column:
    total, count = (
        F.sum(F.when(condition, F.col(name))) for name in ("gap_sum", "gap_count")
    )
    return stats.rounded_ratio(total, count)


def _tail_conditions(low: float, high: float) -> dict[str, Column]:
    return {
        "low_tail": ranks.percent_rank() <= low,
        "high_tail": ranks.percent_rank() >= high,
    }


def tail_contrast(
    readings: DataFrame, low: float = LOW_TAIL, high: float = HIGH_TAIL
) -> DataFrame:
    """Compute each home's mean humidity gap in the low and high tails of office heat excess.

    Both bounds are inclusive. A tail with no gap values has a null mean; ties can leave the high
    tail empty.
    """
    # Readings with a null excess are not ranked or averaged, but are kept so every home gets a row.
    gap = F.when(F.col("excess").isNotNull(), F.col("gap"))
    counts = _aggregate_gaps_by_excess(
        _select_differences(readings).withColumn("gap", gap), ["home_id"]
    )
    ranked = ranks.with_ranks(counts, ["home_id"], "excess", ranks.COARSE_SLICES)
    return ranked.groupBy("home_id").agg(
        *(
            _mean_gap(condition).alias(f"{tail}_avg")
            for tail, condition in _tail_conditions(low, high).items()
        )
    )


def compute_fleet_tail_contrast(
    readings: DataFrame, low: float = LOW_TAIL, high: float = HIGH_TAIL
) -> DataFrame:
    """Aggregate both tails using a single ranking across all homes. Always returns one row."""
    conditions = _tail_conditions(low, high)
    return ranks.with_ranks(
        _aggregate_gaps_by_excess(compute_office_differences(readings), []),
        [],
        "excess",
    ).agg(
        *(
            F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0)).alias(
                f"{tail}_rows"
            )
            for tail, condition in conditions.items()
        ),
        *(
            _mean_gap(condition).alias(f"{tail}_avg")
            for tail, condition in conditions.items()
        ),
    )


def rank_by_heat_excess(readings: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return :func:`compute_office_differences` with each excess's ``percent_rank`` in its group."""
    differences = compute_office_differences(readings)
    join_keys = [*group_cols, "excess"]
    counts = ranks.value_counts(differences, group_cols, "excess", salt_mask_agg("ts"))
    ranked = ranks.with_ranks(
        counts,
        group_cols,
        "excess",
        ranks.COARSE_SLICES if group_cols else ranks.FINE_SLICES,
    )
    rank_lookup = ranked.select(
        *join_keys, SALT_MASK, ranks.percent_rank().alias("percent_rank")
    )
    return join_salted(differences, rank_lookup, join_keys, "ts")


def thermal_percent_rank(readings: DataFrame) -> DataFrame:
    """Compute each reading's percent rank by heat excess, fleet-wide and within its home.

    Both ranks are computed from each home's distinct values, so the readings are joined only once.
    """
    differences = compute_office_differences(readings)
    home_counts = ranks.value_counts(
        differences, ["home_id"], "excess", salt_mask_agg("ts")
    )
    fleet_counts = home_counts.groupBy("excess").agg(
        F.sum("rows").alias("rows"), salt_mask_agg("home_id")
    )
    fleet_ranks = ranks.with_ranks(fleet_counts, [], "excess").select(
        "excess", SALT_MASK, ranks.percent_rank().alias("fleet_percent_rank")
    )
    home_ranks = ranks.with_ranks(
        home_counts, ["home_id"], "excess", ranks.COARSE_SLICES
    ).select(
        "home_id", "excess", SALT_MASK, ranks.percent_rank().alias("home_percent_rank")
    )
    rank_lookup = join_salted(home_ranks, fleet_ranks, ["excess"], "home_id")
    return join_salted(
        differences, rank_lookup, ["home_id", "excess"], "ts"
    ).selectExpr(
        *READING_KEY,
        "double(excess) AS temperature_difference",
        "double(gap) AS humidity_difference",
        "fleet_percent_rank",
        "home_percent_rank",
    )


def humidity_by_heat_decile(readings: DataFrame) -> DataFrame:
    """Compute the mean humidity gap per month and heat excess decile.

    Aggregates across all homes. Ties fall in the same decile, so some deciles may have no row.
    """
    differences = compute_office_differences(readings).withColumn(
        "month_no", clock.month_no("ts")
    )
    decile = F.expr("least(10, 1 + 10 * rows_before div greatest(rows_total - 1, 1))")
    return decimals_as_doubles(
        ranks.with_ranks(
            _aggregate_gaps_by_excess(differences, ["month_no"]), ["month_no"], "excess"
        )
        .groupBy("month_no", decile.alias("decile"))
        .agg(
            F.sum("rows").alias("readings"),
            F.min("excess").alias("min_excess"),
            F.max("excess").alias("max_excess"),
            _mean_gap(F.lit(True)).alias("avg_humidity_difference"),
        )
    )


def query_tail_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each home's mean office humidity gap in the bottom 20% and top 10% of heat excess."""
    return tail_contrast(tables.READINGS.read(spark, data_dir))


def query_fleet_tail_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet's mean office humidity gap in the bottom 20% and top 10% of heat excess."""
    return compute_fleet_tail_contrast(tables.READINGS.read(spark, data_dir))


def query_thermal_percent_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's percent rank by office heat excess, fleet-wide and within its home."""
    return thermal_percent_rank(tables.READINGS.read(spark, data_dir))


def query_humidity_by_heat_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean office humidity gap by month and heat excess decile across all homes."""
    return humidity_by_heat_decile(tables.READINGS.read(spark, data_dir))
