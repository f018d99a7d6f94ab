"""Split series into chunks so that no single task processes an entire series.

A window partitioned by home would sort all rows of the largest home on one core. Jobs partition
by home and *chunk* instead: a contiguous range of the series, usually a day. Skewed homes with
too many rows for daily chunks are detected by row count and split into smaller chunks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hearthline.functions import clock
from hearthline.sources.scratch import materialize

CHUNK_COLUMN = "_chunk"
IS_OWN_COLUMN = "_is_own"

# Session config key for the maximum rows per home and day before the chunk is split further.
CHUNK_ROWS_SETTING = "spark.hearthline.chunkRows"
DEFAULT_CHUNK_ROWS = 100_000

# Topic partitions are split into ranges of this many offsets.
OFFSETS_PER_CHUNK = 2**16

_SERIES_BUCKETS = 2**16


@dataclass(frozen=True)
class Series:
    """Partitioning and ordering spec: one series per value of ``keys``, sorted by ``order``.

    ``order`` must be unique within a series. ``chunk`` must be non-null and non-decreasing in
    that order. Skewed series matching ``is_busy`` use :func:`assign_range_chunks` instead.
    """

    keys: Sequence[str]
    order: Sequence[str]
    chunk: Column
    is_busy: Column | None = None

    def chunked(self, df: DataFrame) -> DataFrame:
        """Add each row's chunk ID as ``CHUNK_COLUMN``."""
        df = df.withColumn(CHUNK_COLUMN, self.chunk)
        if self.is_busy is None:
            return df
        rechunked_df = assign_range_chunks(
            df.where(self.is_busy), self.keys, self.order
        )
        return df.where(~self.is_busy).unionByName(rechunked_df)

    def within_chunk(self) -> WindowSpec:
        """Return an ordered window partitioned by series keys and chunk."""
        return Window.partitionBy(*self.keys, CHUNK_COLUMN).orderBy(*self.order)


def assign_range_chunks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition ``df`` into chunks of about one shuffle partition each, regardless of skew.

    Range bounds are sampled, so the result is checkpointed to keep chunk assignments stable.
    """
    partitioned_df = df.repartitionByRange(*keys, *order)
    return materialize(partitioned_df.withColumn(CHUNK_COLUMN, F.spark_partition_id()))


def build_range_series(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, Series]:
    """Return chunked rows and their Series for an order with no natural chunks, e.g. file names."""
    return assign_range_chunks(df, keys, order), Series(
        keys, order, F.col(CHUNK_COLUMN)
    )


def _get_chunk_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(CHUNK_ROWS_SETTING, str(DEFAULT_CHUNK_ROWS)))


def detect_skewed_series(
    df: DataFrame, keys: Sequence[str], chunk: Column
) -> Column | None:
    """Return a predicate on the first key that matches series with an oversized ``chunk``.

    Return None if no series is skewed. Series are hashed into a fixed number of buckets to bound
    the predicate's size. Collisions are harmless: a non-skewed series just gets smaller chunks too.
    """
    bucket = F.pmod(F.xxhash64(keys[0]), F.lit(_SERIES_BUCKETS)) if keys else F.lit(0)
    oversized_chunks = (
        df.groupBy(*keys, chunk).count().where(F.col("count") > _get_chunk_rows(df))
    )
    skewed_buckets = [
        bucket_id
        for (bucket_id,) in oversized_chunks.select(bucket).distinct().collect()
    ]
    return bucket.isin(skewed_buckets) if skewed_buckets else None


def detect_skewed_homes(df: DataFrame, time_col: str = "ts") -> Column | None:
    """Return a predicate for homes that exceed the daily row limit, or None if there are none."""
    return detect_skewed_series(df, ["home_id"], clock.date_of(time_col))


def build_time_series(
    df: DataFrame, *keys: str, order: Sequence[str] = ("ts",)
) -> Series:
    """Build a Series with daily chunks, using range chunks for skewed homes.

    The first ``order`` column must be a timestamp. ``df`` is only used to detect skew, so it can
    be any cheap-to-compute superset of the rows that the series is applied to.
    """
    return Series(
        keys,
        order,
        clock.period_index(order[0], clock.DAY),
        detect_skewed_homes(df, order[0]),
    )


def chunk_with_overlap(
    df: DataFrame,
    before: timedelta = timedelta(0),
    after: timedelta = timedelta(0),
    is_busy: Column | None = None,
) -> DataFrame:
    """Assign rows to chunks by ``ts``, replicating boundary rows into adjacent chunks.

    A window partitioned by ``CHUNK_COLUMN`` then covers ``ts - before`` to ``ts + after`` for
    each row. ``IS_OWN_COLUMN`` is false on the replicas, which the caller must drop afterwards.
    Chunks span at least a day, or just the window duration for rows matching ``is_busy``.
    """
    lookback_us = before // clock.MICROSECOND
    lookahead_us = after // clock.MICROSECOND
    chunk_us = F.lit(max(clock.DAY, before + after) // clock.MICROSECOND)
    if is_busy is not None:
        chunk_us = F.when(is_busy, max(1, lookback_us + lookahead_us)).otherwise(
            chunk_us
        )

    def chunk_at(offset_us: int) -> Column:
        return F.call_function(
            "div", clock.period_index("ts", clock.MICROSECOND) + offset_us, chunk_us
        )

    replicated_df = df.withColumn(
        CHUNK_COLUMN,
        F.explode(F.sequence(chunk_at(-lookahead_us), chunk_at(lookback_us))),
    )
    return replicated_df.withColumn(IS_OWN_COLUMN, F.col(CHUNK_COLUMN) == chunk_at(0))
