"""Recover partial readings that cleaning drops because of a faulty sensor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions import clock, numbers
from hearthline.ingest.validation import decode, cast_measures
from hearthline.operators.reshape import (
    with_columns_evaluated_once,
    decimals_as_doubles,
)
from hearthline.schema import MEASURES, READING_KEY, TOPIC_POSITION
from hearthline.sources import files, tables
from hearthline.sources.scratch import new_workspace


def salvage_partial_readings(messages: DataFrame) -> DataFrame:
    """Build a partial reading for each home and timestamp that has no valid message.

    Only well-formed messages with a valid timestamp are used. Each measure comes from the message
    with the highest topic position in which it is numeric, and is null if there is none. Values
    are never repaired or imputed, and readings with no usable measures are dropped.
    """
    parsed_df = with_columns_evaluated_once(
        decode(messages).where("is_object"),
        ts=clock.parse_timestamp("ts_text"),
        usable=numbers.is_number_per_column(MEASURES),
    )
    timestamped_df = parsed_df.where("ts IS NOT NULL").withColumn(
        "is_valid", F.col("usable") == F.array_repeat(F.lit(True), len(MEASURES))
    )

    def get_latest_measure(index: int, name: str) -> Column:
        # Keys with a valid message are excluded, so its measures need not be shuffled.
        is_candidate = ~F.col("is_valid") & F.col("usable")[index]
        return F.max(F.when(is_candidate, F.struct(*TOPIC_POSITION, name)))[name].alias(
            name
        )

    readings_df = timestamped_df.groupBy(*READING_KEY).agg(
        F.count("*").alias("messages"),
        F.bool_or("is_valid").alias("is_valid"),
        *(get_latest_measure(index, name) for index, name in enumerate(MEASURES)),
    )
    recovered_count = F.size(F.array_compact(F.array(*MEASURES))).cast("bigint")
    salvaged_df = readings_df.where(~F.col("is_valid") & (recovered_count > 0))
    count_columns = ("messages", recovered_count.alias("measures_recovered"))
    return cast_measures(salvaged_df.select(*READING_KEY, *count_columns, *MEASURES))


def store_salvaged(messages: DataFrame, location: str) -> DataFrame:
    """Overwrite the table of salvaged readings at ``location`` and read it back."""
    return files.overwrite_table(salvage_partial_readings(messages), location)


def query_salvage_partial_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return partial readings for keys that have no valid message in the topic."""
    messages = tables.MESSAGES.read(spark, data_dir)
    return decimals_as_doubles(
        store_salvaged(messages, new_workspace(spark, "salvaged"))
    )
