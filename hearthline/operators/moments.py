"""Numerically stable means, variances and covariances for pairs of measures.

One double-precision pass is enough for nearly every group, but it loses precision when a group's
values differ by less than a millionth of their magnitude. Only those groups are recomputed,
after subtracting the group minimum in decimal arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.functions.arrays import array_literal
from hearthline.functions.stats import to_float
from hearthline.operators.joins import join_salted, salt_mask_agg
from hearthline.sources.scratch import materialize_as_parquet, materialize

_MIN_RELATIVE_SPREAD = 1e-6


def observation(value: Column | str) -> Column:
    """Convert a decimal to a double ``number`` and a hash ``mark`` for exact difference checks."""
    return F.struct(to_float(value).alias("number"), F.xxhash64(value).alias("mark"))


def pair_moments(x: Column, y: Column) -> Column:
    """Aggregate the ``moments`` of two observations over rows where both are non-null.

    The struct holds the number of ``pairs``, their ``covariance``, and for each of ``x`` and ``y``
    the ``mean``, the ``variance`` and the ``lowest`` and ``highest`` hash.
    """
    has_both = x.number.isNotNull() & y.number.isNotNull()

    def marginal_stats(value: Column) -> Column:
        number = F.when(has_both, value.number)
        value_hash = F.when(has_both, value.mark)
        return F.struct(
            F.avg(number).alias("mean"),
            F.var_pop(number).alias("variance"),
            F.min(value_hash).alias("lowest"),
            F.max(value_hash).alias("highest"),
        )

    return F.struct(
        F.count_if(has_both).alias("pairs"),
        F.covar_pop(x.number, y.number).alias("covariance"),
        marginal_stats(x).alias("x"),
        marginal_stats(y).alias("y"),
    ).alias("moments")


def merge_moments() -> Column:
    """Return an aggregate that merges a small number of partial ``moments``, e.g. one per day."""
    partials_sql = "collect_list(if(moments.pairs > 0, moments, NULL))"

    def mean_sql(axis: str) -> str:
        return (
            f"try_divide(sum(moments.pairs * moments.{axis}.mean), sum(moments.pairs))"
        )

    def pooled_sql(within_field: str, axis_a: str, axis_b: str) -> str:
        between_term = f"(part.{axis_a}.mean - {mean_sql(axis_a)}) * (part.{axis_b}.mean - {mean_sql(axis_b)})"
        merge_lambda = f"(total, part) -> total + part.pairs * (part.{within_field} + {between_term})"
        return f"try_divide(aggregate({partials_sql}, 0d, {merge_lambda}), sum(moments.pairs))"

    marginals_sql = ", ".join(f"""struct(
            {mean_sql(axis)} AS mean, {pooled_sql(f"{axis}.variance", axis, axis)} AS variance,
            min(moments.{axis}.lowest) AS lowest, max(moments.{axis}.highest) AS highest
        ) AS {axis}""" for axis in "xy")
    covariance_sql = pooled_sql("covariance", "x", "y")
    return F.expr(
        f"(sum(moments.pairs) AS pairs, {covariance_sql} AS covariance, {marginals_sql}) AS moments"
    )


def has_variance(axis: str) -> Column:
    """Check whether ``axis`` (``x`` or ``y``) of ``moments`` has at least two distinct values."""
    return F.col(f"moments.{axis}.lowest") < F.col(f"moments.{axis}.highest")


def correlation() -> Column:
    """Return the Pearson correlation from ``moments``, or null if either variable is constant."""
    stddev_product = F.sqrt("moments.x.variance") * F.sqrt("moments.y.variance")
    ratio = F.try_divide("moments.covariance", stddev_product)
    clipped = F.when(F.abs(ratio) > 1, F.signum(ratio)).otherwise(ratio)
    return F.when(has_variance("x") & has_variance("y"), clipped)


def subtract_group_min(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Subtract the group minimum from each given decimal column, storing the minima in ``pivots``."""
    min_values = F.struct(*(F.min(name).alias(name) for name in columns)).alias(
        "pivots"
    )
    group_mins = materialize_as_parquet(
        df.groupBy(*keys).agg(min_values, salt_mask_agg("ts")), "pivots"
    )
    joined_df = join_salted(df, group_mins, keys, "ts", "inner")
    return joined_df.withColumns(
        {name: F.col(name) - F.col(f"pivots.{name}") for name in columns}
    )


def stabilize_moments(
    groups: DataFrame, pairs: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Eagerly materialize ``groups`` and recompute any numerically unstable ``moments``.

    ``pairs`` holds the source rows, with the ``keys``, ``ts`` and decimal columns ``x`` and ``y``.
    """

    def is_unstable(axis: str) -> Column:
        min_stddev = _MIN_RELATIVE_SPREAD * F.abs(f"moments.{axis}.mean")
        return has_variance(axis) & (F.sqrt(f"moments.{axis}.variance") < min_stddev)

    groups = materialize(groups)
    unstable_keys = groups.where(is_unstable("x") | is_unstable("y")).select(*keys)
    if unstable_keys.isEmpty():
        return groups

    unstable_pairs = join_salted(
        pairs.dropna(subset=["x", "y"]), unstable_keys, keys, "ts", "semi"
    )
    moments = pair_moments(observation("x"), observation("y"))
    for axis in "xy":
        offset = to_float(F.any_value(f"pivots.{axis}"))
        moments = moments.withField(f"{axis}.mean", moments[axis]["mean"] + offset)
    recomputed_df = (
        subtract_group_min(unstable_pairs, keys, ["x", "y"])
        .groupBy(*keys)
        .agg(moments.alias("sharp"))
    )
    joined_df = groups.join(materialize(recomputed_df), list(keys), "left")
    return joined_df.withColumn("moments", F.coalesce("sharp", "moments")).select(
        *groups.columns
    )


def compute_moments(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``moments`` for each group of ``pairs`` and apply :func:`stabilize_moments`."""
    groups = pairs.groupBy(*keys).agg(pair_moments(observation("x"), observation("y")))
    return stabilize_moments(groups, pairs, keys)


def explode_column_pairs(
    df: DataFrame,
    id_cols: Sequence[str],
    values: Sequence[Column],
    index_pairs: Iterable[tuple[int, int]],
) -> DataFrame:
    """Explode each row by index pair (``x_at``, ``y_at``), selecting ``values`` as ``x`` and ``y``.

    An aggregate with hundreds of buffers would be too wide for code generation, so this feeds a
    narrow one instead. The exploded rows are partially aggregated in the same stage, never shuffled.
    """
    index_structs = [
        {"x_at": x_index, "y_at": y_index} for x_index, y_index in index_pairs
    ]
    return (
        df.select(*id_cols, F.array(*values).alias("values"))
        .select(
            "*",
            F.inline(
                array_literal(index_structs, "array<struct<x_at: int, y_at: int>>")
            ),
        )
        .selectExpr(*id_cols, "x_at", "y_at", "values[x_at] AS x", "values[y_at] AS y")
    )
