"""Incremental updates to the warehouse table, avoiding a full truncate and reload.

Both jobs rewrite only the affected partitions and keep the key unique. They are idempotent and
safe to rerun after a partial failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthline.functions import clock
from hearthline.ingest.cleaning import clean_messages, clean_raw_lines
from hearthline.ingest.validation import cast_measures
from hearthline.operators.chunks import detect_skewed_homes
from hearthline.operators.joins import (
    join_prefiltered,
    join_periods,
    split_join_candidates,
)
from hearthline.operators.reshape import decimals_as_doubles
from hearthline.schema import MEASURES, READING_KEY
from hearthline.sources import tables
from hearthline.sources.files import COMPACT_PARQUET_OPTIONS
from hearthline.sources.scratch import materialize_as_parquet, materialize
from hearthline.sources.warehouse import Warehouse, create_working_copy

DAY_KEY = ("home_id", "reading_date")


def with_reading_date(readings: DataFrame) -> DataFrame:
    """Add a ``reading_date`` column derived from ``ts``."""
    return readings.withColumn("reading_date", clock.date_of("ts"))


def join_on_day_key(readings: DataFrame, days: DataFrame, how: str) -> DataFrame:
    """Add ``reading_date`` to readings and join to ``days``, which has one row per home and day."""
    return join_periods(
        with_reading_date(readings), days, DAY_KEY, detect_skewed_homes(readings), how
    )


def upsert_readings(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Upsert cleaned readings and return the key and ``outcome`` of each.

    The outcome is ``inserted``, ``updated`` or ``unchanged``. Redelivered readings do not trigger
    a rewrite. Existing rows are joined only for the (home, day) pairs that have changes.
    """
    warehouse.recover()
    key = list(READING_KEY)
    changes = materialize_as_parquet(
        changes.select(*warehouse.columns), "changes", **COMPACT_PARQUET_OPTIONS
    )
    candidates, _ = split_join_candidates(
        warehouse.read(warehouse.partitions_of(changes)), changes, key
    )
    key_window = Window.partitionBy(*key)
    copy_no = F.row_number().over(key_window.orderBy(*key)).alias("copy_no")
    existing = candidates.select(*key, F.struct(*MEASURES).alias("previous"), copy_no)
    outcome = (
        F.when(F.col("previous").isNull(), "inserted")
        .when(F.col("previous") == F.struct(*MEASURES), "unchanged")
        .otherwise("updated")
    )
    # Write each change once, even if the table already contains duplicates of its key.
    should_write = (F.coalesce("copy_no", F.lit(1)) == 1) & F.every(
        outcome != "unchanged"
    ).over(key_window)
    compared = changes.join(existing.hint("merge"), key, "left").select(
        *warehouse.columns, outcome.alias("outcome"), should_write.alias("is_due")
    )
    outcomes = materialize_as_parquet(compared, "outcomes", **COMPACT_PARQUET_OPTIONS)
    warehouse.upsert(outcomes.where("is_due").select(*warehouse.columns), key)
    return outcomes.select(*key, "outcome")


def replace_days(warehouse: Warehouse, readings: DataFrame) -> DataFrame:
    """Overwrite each (home, day) pair in the cleaned ``readings`` and return those pairs.

    Rows of other homes on the same dates are preserved.
    """
    readings = materialize(with_reading_date(readings.select(*warehouse.columns)))
    days = materialize_as_parquet(readings.select(*DAY_KEY).distinct(), "days")
    warehouse.merge(
        readings,
        lambda existing, new: join_on_day_key(existing, days, "anti").unionByName(new),
    )
    return days


def query_upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the message feed into a warehouse copy and return every row with its outcome."""
    warehouse = create_working_copy(spark, data_dir)
    changes = clean_messages(tables.MESSAGES.read(spark, data_dir))
    outcomes = upsert_readings(warehouse, changes)
    table = join_prefiltered(
        decimals_as_doubles(warehouse.table()), outcomes, READING_KEY, "left"
    )
    outcome = F.coalesce("outcome", F.lit("untouched")).alias("outcome")
    return table.select(*READING_KEY, outcome, *MEASURES)


def query_replace_days_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the warehouse after reloading the days present in the raw zone."""
    warehouse = create_working_copy(spark, data_dir)
    readings = cast_measures(clean_raw_lines(tables.RAW_LINES.read(spark, data_dir)))
    days = replace_days(warehouse, readings).withColumn("reloaded", F.lit(True))
    table = join_on_day_key(warehouse.table(), days, "left")
    reloaded = F.col("reloaded").isNotNull().alias("reloaded")
    return decimals_as_doubles(table.select(*READING_KEY, reloaded, *MEASURES))
