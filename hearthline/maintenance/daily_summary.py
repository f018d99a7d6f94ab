"""A summary table per home and day, refreshed incrementally for late and corrected readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions import climate, clock, stats
from hearthline.ingest.cleaning import clean_messages
from hearthline.maintenance.merging import DAY_KEY, join_on_day_key, with_reading_date
from hearthline.operators.dedup import upsert_rows
from hearthline.schema import READING_KEY
from hearthline.sources import tables
from hearthline.sources.scratch import (
    materialize_as_parquet,
    materialize,
    new_workspace,
)
from hearthline.sources.stored_table import Layout, StoredTable

SUMMARY_MEASURES = ("temperature_salon", "air_salon", "temperature_bureau")

_SCHEMA = (
    "home_id bigint, reading_date date, readings bigint, avg_temperature_salon double, "
    "peak_air_salon double, hours_above double, refreshed boolean"
)


def _summarize(readings: DataFrame, refreshed: bool) -> DataFrame:
    return readings.groupBy(*DAY_KEY).agg(
        F.count("*").alias("readings"),
        stats.mean("temperature_salon").alias("avg_temperature_salon"),
        F.max("air_salon").cast("double").alias("peak_air_salon"),
        climate.samples_to_hours(F.count_if(climate.is_hot())).alias("hours_above"),
        F.lit(refreshed).alias("refreshed"),
    )


class DailySummary:
    """The summary table at ``location``. ``refreshed`` flags days recomputed since the last build."""

    def __init__(
        self, spark: SparkSession, location: str, layout: Layout | None = None
    ) -> None:
        self.table = StoredTable(spark, location, _SCHEMA, "reading_date", layout)

    def build(self, readings: DataFrame) -> None:
        """Rebuild the full summary from ``readings``."""
        self.table.replace(_summarize(with_reading_date(readings), refreshed=False))

    def refresh(self, readings: DataFrame | StoredTable, changes: DataFrame) -> None:
        """Recompute the days affected by the cleaned readings in ``changes``.

        A correction can lower a maximum, so these days are recomputed rather than adjusted.
        ``readings`` must include all earlier changes and may already include this batch. Reads are
        pruned to the affected partitions of a ``StoredTable``, or to the date range of a DataFrame.
        """
        columns = (*READING_KEY, *SUMMARY_MEASURES)
        changes = materialize(with_reading_date(changes.select(*columns)))
        affected_days = materialize_as_parquet(
            changes.select(*DAY_KEY).distinct(), "days"
        )
        min_date, max_date = affected_days.agg(
            F.min("reading_date"), F.max("reading_date")
        ).first()
        if min_date is None:
            return
        if isinstance(readings, StoredTable):
            readings = readings.read(readings.partitions_of(changes))
        in_range = readings.where(
            clock.is_in_date_range("ts", min_date, max_date)
        ).select(*columns)
        merged = upsert_rows(
            join_on_day_key(in_range, affected_days, "semi"), changes, READING_KEY
        )
        self.table.upsert(materialize(_summarize(merged, refreshed=True)), DAY_KEY)


def query_maintain_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse table's daily summary after refreshing it from the message feed."""
    summary = DailySummary(spark, new_workspace(spark, "daily-summary"))
    readings = tables.READINGS.read(spark, data_dir)
    summary.build(readings)
    messages = tables.MESSAGES.read(spark, data_dir)
    summary.refresh(readings, clean_messages(messages, SUMMARY_MEASURES))
    return summary.table.read()
