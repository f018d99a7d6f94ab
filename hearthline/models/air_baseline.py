"""Estimate each home's baseline living-room air level by sigma clipping.

Outliers are dropped and the mean is recomputed until no outliers remain. Each iteration makes one
pass over the value counts of all homes that have not yet converged. Values are centred on a
decimal pivot near their mean to avoid precision loss at large magnitudes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.operators.joins import SALT_MASK, join_salted, salt_mask_agg
from hearthline.operators.ranks import value_counts
from hearthline.operators.reshape import filter_not_null
from hearthline.schema import MEASURE_TYPE
from hearthline.sources import tables
from hearthline.sources.scratch import materialize_as_parquet

# Relative tolerance for rounding error, so that values exactly on the threshold are retained.
_TIE_TOLERANCE = 1e-12
# A pivot more standard deviations from the mean than this loses precision, so the step is repeated.
_MAX_PIVOT_DISTANCE = 10


def _sigma_clip_step(
    counts: DataFrame, state: DataFrame, num_stddevs: float
) -> DataFrame:
    """Run one sigma-clipping iteration and return the updated per-home ``state``.

    A value is retained if it lies between ``lowest`` and ``highest`` and its offset from
    ``old_pivot`` is within ``reach`` of ``shift``. New statistics are relative to ``pivot``.
    """
    inliers = (
        join_salted(counts, state, ["home_id"], "air_salon", "inner")
        .where("air_salon BETWEEN lowest AND highest")
        .where("abs(double(air_salon - old_pivot) - shift) <= reach")
        .withColumn("offset", F.expr("double(air_salon - pivot)"))
    )
    moments = inliers.groupBy("home_id").agg(
        *(F.any_value(name).alias(name) for name in ("total", "rounds", "pivot")),
        salt_mask_agg("air_salon"),
        F.sum("rows").alias("kept"),
        F.min("air_salon").alias("lowest"),
        F.max("air_salon").alias("highest"),
        F.expr("sum(rows * offset) / sum(rows) AS shift"),
        F.expr("sum(rows * offset * offset) / sum(rows) AS mean_square"),
    )
    max_deviation = (
        "greatest(shift - double(lowest - pivot), double(highest - pivot) - shift)"
    )
    mean = "pivot + cast(shift AS decimal(31, 18))"
    return moments.selectExpr(
        *("home_id", "total", "kept", "lowest", "highest", "shift", SALT_MASK),
        "sqrt(greatest(mean_square - shift * shift, 0d)) AS spread",
        f"abs(shift) <= {_MAX_PIVOT_DISTANCE} * spread AS is_sharp",
        f"if(is_sharp, {num_stddevs * (1 + _TIE_TOLERANCE)}d * spread, double('inf')) AS reach",
        f"is_sharp AND {max_deviation} <= reach AS is_settled",
        "rounds + int(is_sharp AND NOT is_settled) AS rounds",
        "pivot AS old_pivot",
        f"cast(greatest(lowest, least(highest, {mean})) AS {MEASURE_TYPE}) AS pivot",
    )


def compute_clipped_air_baseline(
    readings: DataFrame, num_stddevs: float = 3
) -> DataFrame:
    """Compute each home's air mean and standard deviation after clipping gatherings and spikes.

    A value is dropped if it is strictly more than ``num_stddevs`` (at least 1) standard deviations
    from the mean. ``rounds`` counts the iterations that dropped values.
    """
    counts = value_counts(
        filter_not_null(readings, "air_salon"), ["home_id"], "air_salon"
    )
    state = counts.groupBy("home_id").agg(
        F.sum("rows").alias("total"),
        F.min("air_salon").alias("lowest"),
        F.max("air_salon").alias("highest"),
        salt_mask_agg("air_salon"),
    )
    initial_exprs = ("0L AS rounds", "0d AS shift", "double('inf') AS reach")
    state = materialize_as_parquet(
        state.selectExpr("*", *initial_exprs, "lowest AS old_pivot", "lowest AS pivot"),
        "homes",
    )
    converged = []
    while not converged or not state.isEmpty():
        next_state = materialize_as_parquet(
            _sigma_clip_step(counts, state, num_stddevs), "homes"
        )
        converged.append(next_state.where("is_settled"))
        state = next_state.where("NOT is_settled")
    return reduce(DataFrame.union, converged).selectExpr(
        "home_id",
        "rounds",
        "kept",
        "total - kept AS dropped",
        "double(old_pivot) + shift AS baseline",
        "spread",
    )


def query_clipped_air_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each home's baseline living-room air level."""
    return compute_clipped_air_baseline(tables.READINGS.read(spark, data_dir))
