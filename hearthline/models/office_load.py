"""Models of office computer load and its drying effect, based on excess office temperature."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hearthline.analytics.drying import compute_office_differences
from hearthline.errors import NotConvergedError
from hearthline.functions import climate, clock, stats
from hearthline.functions.arrays import array_literal
from hearthline.operators.reshape import filter_not_null, create_literal_df
from hearthline.sources import tables
from hearthline.sources.scratch import materialize

# Outlier weights in the Hessian of a trial step. A weight of 1 gives an iteratively reweighted
# least squares step, which always descends; near 0 it gives a Newton step to the exact minimum.
_DAMPING = (1e-9, 0.03, 0.3, 1.0)
# Relative gradient tolerances. The looser one applies when rounding error stalls progress.
_GRADIENT_TOLERANCE = 1e-10
_STALL_TOLERANCE = 1e-6
_MAX_PASSES = 1000

_BINS_PER_DEGREE = 10_000
_COLLAPSED_VARIANCE = 1e-12
_EM_TOLERANCE = 1e-11
# Accelerate EM only below this step size; doing so earlier could change which maximum it finds.
_ACCELERATION_THRESHOLD = 1e-3
_MAX_EM_CYCLES = 5000


def _evaluate_trial_steps(
    points: DataFrame, trials: dict[int, list], threshold: float
) -> dict[int, Row]:
    """Evaluate all trial steps in one pass and return the best result for each month.

    A trial holds the line coefficients followed by a step. Each result has the updated ``line``,
    its gradient and Hessian terms, and the loss reduction ``gain``. The reduction is summed per
    point, because the loss of one extreme outlier would otherwise mask it through rounding.
    """

    def clip_sql(residual: str) -> str:
        return f"greatest(-{threshold}d, least({threshold}d, {residual}))"

    def weighted_sums_sql(
        weight: str, terms: tuple[str, ...] = ("1", "x", "x * x")
    ) -> str:
        return f"array({', '.join(f'sum(rows * {weight} * {term})' for term in terms)})"

    trials_by_month = array_literal(
        [trials.get(month, []) for month in range(13)], "array<array<array<double>>>"
    )
    residuals = (
        points.withColumn("trial", F.explode(trials_by_month[F.col("month_no")]))
        .selectExpr(
            "*",
            "y - trial[0] - trial[1] * x AS before",
            "trial[2] + trial[3] * x AS move",
        )
        .selectExpr("*", "before - move AS residual")
        .selectExpr(
            "*", f"{clip_sql('before')} AS old_pull", f"{clip_sql('residual')} AS pull"
        )
    )
    gain_sql = "pull * move - (pull - old_pull) * (before - (pull + old_pull) / 2)"
    results = residuals.groupBy("month_no", "trial").agg(
        F.expr("array(trial[0] + trial[2], trial[1] + trial[3]) AS line"),
        F.expr(f"sum(rows * ({gain_sql})) AS gain"),
        F.expr(f"{weighted_sums_sql('pull', ('1', 'x'))} AS descent"),
        F.expr(f"{weighted_sums_sql('1', ('1d', 'abs(x)'))} AS steepest"),
        F.expr(f"{weighted_sums_sql('if(pull = residual, 1d, 0d)')} AS inliers"),
        F.expr(
            f"{weighted_sums_sql('if(pull = residual, 0d, pull / residual)')} AS outliers"
        ),
    )
    sorted_results = sorted(
        results.collect(), key=lambda result: (result.gain, result.line)
    )
    return {result.month_no: result for result in sorted_results}


def _is_stationary(result: Row, tolerance: float) -> bool:
    return bool(np.all(np.abs(result.descent) <= tolerance * np.array(result.steepest)))


def _propose_trial_steps(result: Row) -> list[list[float]]:
    steps = set()
    for damping in _DAMPING:
        sum_w, sum_wx, sum_wxx = np.add(
            result.inliers, np.multiply(damping, result.outliers)
        )
        scale = np.sqrt([sum_w, sum_wxx])
        hessian = np.array([[sum_w, sum_wx], [sum_wx, sum_wxx]]) / np.outer(
            scale, scale
        )
        step = np.linalg.lstsq(hessian, result.descent / scale, rcond=1e-30)[0] / scale
        steps.add(tuple(step.tolist()))
    return [[*result.line, *step] for step in sorted(steps)]


def _fit_huber_lines(
    points: DataFrame, months: Iterable[int], threshold: float
) -> dict[int, list]:
    best, trials = {}, {month: [[0.0] * 4] for month in months}
    for _ in range(_MAX_PASSES):
        if not trials:
            break
        improved = {
            month: result
            for month, result in _evaluate_trial_steps(
                points, trials, threshold
            ).items()
            if month not in best
            or (result.gain > 0 and result.line != best[month].line)
        }
        best |= improved
        trials = {
            month: _propose_trial_steps(result)
            for month, result in improved.items()
            if not _is_stationary(result, threshold * _GRADIENT_TOLERANCE)
        }
    for month, result in best.items():
        if not _is_stationary(result, threshold * _STALL_TOLERANCE):
            raise NotConvergedError(
                f"The Huber line of month {month} did not reach its minimum."
            )
    return {month: result.line for month, result in best.items()}


def fit_robust_drying_slope(
    readings: DataFrame, threshold: float = 1.0, min_readings: int = 100
) -> DataFrame:
    """Fit a monthly Huber regression of office humidity gap on excess temperature over all homes.

    Residuals beyond ``threshold`` incur linear loss, limiting the influence of spikes and stuck
    probes. Duplicate points are pre-aggregated into counts, and each pass updates all months.
    Each month is centred on its medians in decimal arithmetic, and its excess is scaled by its range.
    """
    point_counts = materialize(
        filter_not_null(compute_office_differences(readings), "gap")
        .groupBy(clock.month_no("ts").alias("month_no"), "excess", "gap")
        .agg(F.count("*").alias("rows"))
    )
    monthly_stats = point_counts.groupBy("month_no").agg(
        F.sum("rows").alias("readings"),
        F.expr(
            "cast(percentile_approx(double(excess), 0.5, 100) AS decimal(32, 18)) AS x_centre"
        ),
        F.expr(
            "cast(percentile_approx(double(gap), 0.5, 100) AS decimal(32, 18)) AS y_centre"
        ),
        F.expr("double(max(excess) - min(excess)) AS x_scale"),
    )
    monthly_stats = materialize(
        monthly_stats.where(f"readings >= {min_readings} AND x_scale > 0")
    )
    # The broadcast side has one row per month.
    points = point_counts.join(F.broadcast(monthly_stats), "month_no").select(
        "month_no",
        "rows",
        (stats.to_float(F.expr("excess - x_centre")) / F.col("x_scale")).alias("x"),
        stats.to_float(F.expr("gap - y_centre")).alias("y"),
    )
    stats_by_month = {month: values for month, *values in monthly_stats.collect()}

    fitted_rows = []
    for month, (centred_intercept, scaled_slope) in sorted(
        _fit_huber_lines(materialize(points), stats_by_month, threshold).items()
    ):
        num_readings, x_centre, y_centre, x_scale = stats_by_month[month]
        slope = scaled_slope / x_scale
        fitted_rows.append(
            (
                month,
                num_readings,
                float(y_centre) + centred_intercept - slope * float(x_centre),
                slope,
            )
        )
    schema = "month_no bigint, readings bigint, intercept double, slope double"
    return create_literal_df(readings.sparkSession, fitted_rows, schema)


class _Histogram(NamedTuple):
    """Relative frequency, mean and variance of the values in each bin.

    Mixture ``params`` have one (weight, mean, variance) row for each of the two Gaussians.
    """

    shares: np.ndarray
    centres: np.ndarray
    scatter: np.ndarray

    def _log_densities(self, params: np.ndarray) -> np.ndarray:
        weights, means, variances = params.T[:, :, None]
        sq_deviations = self.scatter + (self.centres - means) ** 2
        return np.log(weights) - (np.log(variances) + sq_deviations / variances) / 2

    def likelihood(self, params: np.ndarray) -> float:
        return (
            self.shares @ np.logaddexp(*self._log_densities(params))
            if _is_valid_fit(params)
            else -np.inf
        )

    def em_step(self, params: np.ndarray) -> np.ndarray:
        if not _is_valid_fit(params):
            return params
        log_densities = self._log_densities(params)
        responsibilities = self.shares * np.exp(
            log_densities - np.logaddexp(*log_densities)
        )
        weights = responsibilities.sum(axis=1)
        means = responsibilities @ self.centres / weights
        sq_deviations = self.scatter + (self.centres - means[:, None]) ** 2
        return np.column_stack(
            [weights, means, (responsibilities * sq_deviations).sum(axis=1) / weights]
        )


def _is_valid_fit(params: np.ndarray) -> bool:
    return bool(np.all(params[:, 0] > 0) and np.all(params[:, 2] > _COLLAPSED_VARIANCE))


def _extrapolate_em(
    histogram: _Histogram, start: np.ndarray, one: np.ndarray, two: np.ndarray
) -> np.ndarray:
    """Extrapolate two EM steps (SQUAREM; Varadhan and Roland, 2008) unless the likelihood drops."""
    first_diff = one - start
    second_diff = two - 2 * one + start
    min_log_likelihood = histogram.likelihood(two)
    step_size = np.linalg.norm(first_diff) / max(
        np.linalg.norm(second_diff), np.finfo(float).eps
    )
    while step_size > 1:
        candidate = histogram.em_step(
            start + 2 * step_size * first_diff + step_size**2 * second_diff
        )
        if histogram.likelihood(candidate) >= min_log_likelihood - 1e-14:
            return candidate
        step_size /= 2
    return two


def _fit_gaussian_mixture(histogram: _Histogram) -> np.ndarray:
    """Run accelerated EM and return (weight, mean, stddev) rows, empty if a variance collapses."""
    mean = histogram.shares @ histogram.centres
    variance = histogram.shares @ (histogram.scatter + (histogram.centres - mean) ** 2)
    params = np.array(
        [[0.5, mean + sign * np.sqrt(variance), variance] for sign in (-1, 1)]
    )
    for _ in range(_MAX_EM_CYCLES):
        params_1 = histogram.em_step(params)
        params_2 = histogram.em_step(params_1)
        if not _is_valid_fit(params_2):
            return np.empty((0, 3))
        change = np.abs((params_2 - params_1) / [1, np.sqrt(variance), variance]).max()
        if change < _EM_TOLERANCE:
            params_2[:, 2] = np.sqrt(params_2[:, 2])
            return params_2[params_2[:, 1].argsort()]
        params = (
            _extrapolate_em(histogram, params, params_1, params_2)
            if change < _ACCELERATION_THRESHOLD
            else params_2
        )
    raise NotConvergedError(
        f"The mixture did not converge in {_MAX_EM_CYCLES} cycles of EM."
    )


def fit_office_load_regimes(
    readings: DataFrame, fault_limit: float = 10, min_readings: int = 100
) -> DataFrame:
    """Fit a two-component Gaussian mixture for the ``idle`` and ``busy`` office computer states.

    Excess temperatures beyond ``fault_limit`` degrees are excluded as probe faults. One pass
    aggregates the rest into a count, mean and variance per 0.0001-degree bin, far finer than any
    probe's resolution. All EM iterations then run on this bounded-size histogram alone.
    """
    excess = stats.to_float("excess")
    bin_stats = (
        compute_office_differences(readings)
        .where(F.abs("excess") <= climate.decimal_literal(fault_limit))
        .groupBy(F.rint(excess * _BINS_PER_DEGREE))
        .agg(F.count("*"), F.avg(excess), F.var_pop(excess))
    )
    _, counts, means, variances = np.array(sorted(bin_stats.collect())).reshape(-1, 4).T
    num_readings = int(counts.sum())
    histogram = _Histogram(counts / max(1, num_readings), means, variances)
    components = (
        _fit_gaussian_mixture(histogram).tolist()
        if num_readings >= min_readings
        else []
    )
    return create_literal_df(
        readings.sparkSession,
        [
            (regime, num_readings, *params)
            for regime, params in zip(("idle", "busy"), components)
        ],
        "regime string, readings bigint, weight double, mean_excess double, stddev_excess double",
    )


def query_robust_drying_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in office humidity per degree of excess temperature for each month."""
    return fit_robust_drying_slope(tables.READINGS.read(spark, data_dir))


def query_office_load_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the idle and busy states of office computers, inferred from excess temperature."""
    return fit_office_load_regimes(tables.READINGS.read(spark, data_dir))
