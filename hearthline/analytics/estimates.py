"""Approximate analytics using mergeable sketches and samples of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthline.analytics.drying import HIGH_TAIL, LOW_TAIL, compute_office_differences
from hearthline.functions import clock, stats
from hearthline.ingest.validation import get_valid_records
from hearthline.operators import ranks
from hearthline.operators.reshape import unpivot_measures, decimals_as_doubles
from hearthline.schema import MEASURES, READING_KEY
from hearthline.sources import tables
from hearthline.sources.scratch import materialize

PERCENTILES = (5, 20, 50, 90, 99)

# KLL sketches of this size keep the rank error below 0.0003 * n.
QUANTILE_SKETCH_SIZE = 16_384
# 2**14 HyperLogLog registers give distinct counts with a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14
# Merge sketches in two stages, first in groups of this many tasks, so no task receives them all.
TASKS_PER_MERGE = 512


def _merge_group_id() -> Column:
    return F.expr(f"spark_partition_id() div {TASKS_PER_MERGE} AS merge_group")


def _estimate_quantiles(
    values: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return each group's ``value_count`` and quantiles (``cuts``) of the double column ``value``."""
    sketch = F.kll_sketch_agg_double("value", QUANTILE_SKETCH_SIZE).alias("sketch")
    grouped = values.select("*", _merge_group_id()).groupBy(*keys, "merge_group")
    merged_sketches = (
        grouped.agg(sketch, F.count("value").alias("value_count"))
        .groupBy(*keys)
        .agg(
            F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
            F.sum("value_count").alias("value_count"),
        )
    )
    quantiles = F.kll_sketch_get_quantile_double(
        "sketch", F.lit(list(probabilities))
    ).alias("cuts")
    return merged_sketches.where("value_count > 0").select(
        *keys, "value_count", quantiles
    )


def approx_monthly_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate fleet-wide monthly percentiles per measure. Each estimate is an observed value."""
    readings_with_month = decimals_as_doubles(readings).withColumn(
        "month_no", clock.month_no("ts")
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = _estimate_quantiles(
        unpivot_measures(readings_with_month, ["month_no"]),
        ["month_no", "measure"],
        probabilities,
    )
    percentile_no = F.lit(list(percentiles))[F.col("place")].cast("bigint")
    return quantiles.select(
        "*", F.posexplode("cuts").alias("place", "estimate")
    ).select(
        "month_no",
        "measure",
        percentile_no.alias("percentile_no"),
        "value_count",
        "estimate",
    )


def approx_unique_readings(messages: DataFrame) -> DataFrame:
    """Estimate distinct reading and home counts from valid messages, without cleaning them.

    Returns one row per ``sent_at`` month, plus a row for period ``all`` that is always present.
    """
    sketch_inputs = {
        "unique_readings": F.xxhash64(*READING_KEY),
        "homes": F.col("home_id"),
    }
    period = F.substring(clock.month_start("sent_at").cast("string"), 1, len("yyyy-MM"))
    partial_sketches = (
        get_valid_records(messages)
        .select("*", _merge_group_id())
        .groupBy(period.alias("period"), "merge_group")
        .agg(
            F.count("*").alias("valid_messages"),
            *(
                F.hll_sketch_agg(column, DISTINCT_SKETCH_BITS).alias(name)
                for name, column in sketch_inputs.items()
            ),
        )
    )
    merge_aggs = [
        F.coalesce(F.sum("valid_messages"), F.lit(0)).alias("valid_messages"),
        *(F.hll_union_agg(name).alias(name) for name in sketch_inputs),
    ]
    monthly_sketches = materialize(partial_sketches.groupBy("period").agg(*merge_aggs))
    overall_sketches = monthly_sketches.agg(F.lit("all").alias("period"), *merge_aggs)
    estimates = {name: F.hll_sketch_estimate(name) for name in sketch_inputs}
    return monthly_sketches.unionByName(overall_sketches).withColumns(estimates)


def approx_tail_contrast(
    readings: DataFrame, low: float = LOW_TAIL, high: float = HIGH_TAIL
) -> DataFrame:
    """Compute the fleet's mean office humidity gap per tail from estimated cutoffs, without ranking.

    Each tail is exact for its cutoff and includes ties. Empty input returns no rows.
    """
    differences = compute_office_differences(readings).withColumn(
        "excess", F.col("excess").cast("double")
    )
    quantile_row = _estimate_quantiles(
        differences.selectExpr("excess AS value"), [], [low, high]
    ).first()
    low_cutoff, high_cutoff = map(
        F.lit, quantile_row.cuts if quantile_row else (0.0, 0.0)
    )
    tails = F.stack(
        F.lit(2),
        *(F.lit("low"), low_cutoff, F.col("excess") <= low_cutoff),
        *(F.lit("high"), high_cutoff, F.col("excess") >= high_cutoff),
    )
    return (
        differences.select("gap", tails.alias("tail", "cutoff", "is_within"))
        .where("is_within")
        .groupBy("tail", "cutoff")
        .agg(
            F.count("*").alias("readings"),
            stats.rounded_mean("gap").alias("avg_humidity_difference"),
        )
    )


def approx_frequent_values(readings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each measure's ``top_n`` most frequent values, to spot stuck or saturated sensors.

    Sensor values have low cardinality, so each task computes partial counts that are shuffled by
    value. The result is exact and, unlike a sketch merge, the work is spread across all tasks.
    """
    counts = ranks.value_counts(unpivot_measures(readings, []), ["measure"], "value")
    measure_totals = counts.groupBy("measure").agg(F.sum("rows").alias("value_count"))
    top_values = ranks.top_n_per_group(
        counts, ["measure"], [F.desc("rows"), "value"], top_n, "frequency_rank"
    )
    return top_values.join(measure_totals, "measure").selectExpr(
        "measure",
        "frequency_rank",
        "value_count",
        "double(value) AS frequent_value",
        "rows AS estimated_count",
    )


def sample_readings(
    readings: DataFrame, sample_size: int = 96, seed: int = 0
) -> DataFrame:
    """Take a stratified random sample of up to ``sample_size`` readings per home and calendar month.

    Readings are selected by a hash of the seed and their key, so the sample does not depend on
    input partitioning. ``weight`` is the number of readings that each sampled row represents.
    """
    stratum_cols = ["home_id", "month_start"]
    readings_with_month = readings.withColumn("month_start", clock.month_start("ts"))
    sample_hash = F.xxhash64(F.lit(seed), *READING_KEY)
    sampled = ranks.top_n_per_group(
        readings_with_month, stratum_cols, [sample_hash, "ts"], sample_size, "draw_no"
    )
    sample_no = (
        F.row_number()
        .over(Window.partitionBy(*stratum_cols).orderBy("ts"))
        .cast("bigint")
    )
    weight = F.count("*") / F.least(F.count("*"), F.lit(sample_size))
    weights = readings_with_month.groupBy(*stratum_cols).agg(weight.alias("weight"))
    weighted_sample = sampled.withColumn("sample_no", sample_no).join(
        weights, stratum_cols
    )
    return decimals_as_doubles(
        weighted_sample.select(*stratum_cols, "sample_no", "weight", "ts", *MEASURES)
    )


def query_approx_monthly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's monthly distribution, for choosing comfort and alert thresholds."""
    return approx_monthly_quantiles(tables.READINGS.read(spark, data_dir))


def query_approx_unique_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct readings and homes in the topic, per month and overall."""
    return approx_unique_readings(tables.MESSAGES.read(spark, data_dir))


def query_approx_tail_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fleet's mean office humidity gap in the low and high tails of heat excess."""
    return approx_tail_contrast(tables.READINGS.read(spark, data_dir))


def query_approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each measure."""
    return approx_frequent_values(tables.READINGS.read(spark, data_dir))


def query_sample_readings(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a reproducible sample for charts, stratified so high-volume homes do not dominate."""
    return sample_readings(tables.READINGS.read(spark, data_dir), seed=seed)
