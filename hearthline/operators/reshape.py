"""DataFrame reshaping helpers that do not require a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from hearthline.functions.arrays import array_literal
from hearthline.schema import MEASURE_TYPE, MEASURES


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that references it. It does not
    inline through a generator, so the columns are emitted by a single-row generator.
    """
    aliased = [column.alias(name) for name, column in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*aliased))))


def unpivot_measures(
    df: DataFrame, id_cols: Sequence[str], measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Unpivot the measure columns into ``measure`` and ``value`` rows, dropping null values."""
    return df.unpivot(list(id_cols), list(measures), "measure", "value").dropna(
        subset="value"
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows with no nulls in ``columns``. Unlike ``dropna``, this pushes down to the scan."""
    return df.where(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def decimals_as_doubles(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double, the type that charts and notebooks expect."""
    return df.selectExpr(
        *(
            (
                f"cast({field.name} AS double) AS {field.name}"
                if isinstance(field.dataType, DecimalType)
                else field.name
            )
            for field in df.schema
        )
    )


def with_packed_measures(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pack the decimal measures, apply ``transform``, and unpack them.

    ``transform`` is a shuffle or sort that does not reference the measures. They are packed as
    integer thousandths, taking 4 bytes each instead of 24. Rows with a value that exceeds that
    scale or range also carry their original decimals, so packing is lossless.
    """
    measure_cols = [name for name, dtype in df.dtypes if dtype == MEASURE_TYPE]
    if not measure_cols:
        return transform(df)
    rounded = {name: f"try_cast(`{name}` AS decimal(9,3))" for name in measure_cols}
    is_lossless = " AND ".join(
        f"{value} <=> `{name}`" for name, value in rounded.items()
    )
    thousandths = [F.expr(f"cast({value} * 1000 AS int)") for value in rounded.values()]
    packed = df.withColumns(
        {
            "_thousandths": F.array(*thousandths),
            "_wide": F.when(~F.expr(is_lossless), F.array(*measure_cols)),
        }
    )
    unpacked_cols = {
        name: F.expr(
            f"coalesce(_wide[{i}], cast(_thousandths[{i}] * 0.001 AS {MEASURE_TYPE}))"
        )
        for i, name in enumerate(measure_cols)
    }
    return (
        transform(packed.drop(*measure_cols))
        .withColumns(unpacked_cols)
        .select(*df.columns)
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small literal DataFrame, e.g. of fitted parameters, that needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.fieldNames(), row)) for row in rows]
    records_array = array_literal(records, f"array<{struct.simpleString()}>")
    return spark.range(1, numPartitions=1).select(F.inline(records_array))
