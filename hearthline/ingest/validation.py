"""Validation rules for readings, shared by batch and streaming jobs.

A payload is valid if it is exactly one JSON object with a valid ISO timestamp and twelve finite
numeric measures below 1e12 in magnitude. Ranges are not checked: zero and implausible values
pass. Validation is stateless, needs no shuffle, and never raises on a bad payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions import clock, json_text, numbers
from hearthline.operators.reshape import with_columns_evaluated_once
from hearthline.schema import MEASURES, MESSAGE_FIELDS, TIMESTAMP_FIELD, TOPIC_POSITION
from hearthline.sources import files, tables
from hearthline.sources.scratch import new_workspace

# In order of precedence; only the first applicable reason is reported.
REJECTION_REASONS = (
    "blank",
    "malformed",
    "missing_key",
    "missing_value",
    "not_numeric",
    "bad_timestamp",
)


def decode(df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Parse the JSON payload into columns without validating the values.

    Adds ``stripped`` (the payload without surrounding whitespace), ``is_object``, ``ts_text`` and
    the twelve measures as strings. The parsed fields are only meaningful if ``is_object`` is true.
    """
    stripped = F.col("stripped")
    parsed_df = with_columns_evaluated_once(
        df.withColumn("stripped", json_text.strip(F.col(payload_col))),
        _members=json_text.parse_fields(stripped, MESSAGE_FIELDS),
    )
    syntax_error = F.col(f"_members.{json_text.CORRUPT_RECORD_FIELD}")
    return parsed_df.select(
        *df.columns,
        stripped,
        json_text.is_single_object(stripped, syntax_error).alias("is_object"),
        F.col(f"_members.{TIMESTAMP_FIELD}").alias("ts_text"),
        *(f"_members.{name}" for name in MEASURES),
    )


def is_missing(*names: str) -> Column:
    """Check whether any of the named decoded fields is absent, null or empty."""
    return F.expr(" OR ".join(f"coalesce({name}, '') = ''" for name in names))


def all_numeric() -> Column:
    """Check whether all twelve decoded measures are numeric."""
    return numbers.is_number_per_column(MEASURES) == F.array_repeat(
        F.lit(True), len(MEASURES)
    )


def validate(
    df: DataFrame, payload_col: str = "payload", timestamp_pattern: str | None = None
) -> DataFrame:
    """Add ``ts``, ``ts_text``, the measures as strings, and ``reason`` (null if valid)."""
    ts = clock.parse_timestamp("ts_text", timestamp_pattern)
    measure_error = F.when(is_missing(*MEASURES), "missing_value").otherwise(
        "not_numeric"
    )
    reason = (
        F.when(F.col("stripped") == "", "blank")
        .when(~F.col("is_object"), "malformed")
        .when(is_missing("ts_text"), "missing_key")
        .when(~all_numeric(), measure_error)
        .when(F.col("ts").isNull(), "bad_timestamp")
    )
    parsed_df = with_columns_evaluated_once(decode(df, payload_col), ts=ts)
    return parsed_df.withColumn("reason", reason).drop("stripped", "is_object")


def get_valid_records(
    df: DataFrame, payload_col: str = "payload", timestamp_pattern: str | None = None
) -> DataFrame:
    """Return valid rows, replacing the payload with ``ts``, ``ts_text`` and the measures.

    Measures remain strings, which are cheaper to shuffle than wide decimals; see
    :func:`cast_measures`.
    """
    validated_df = validate(df, payload_col, timestamp_pattern)
    return validated_df.where(F.col("reason").isNull()).drop("reason", payload_col)


def cast_measures(df: DataFrame) -> DataFrame:
    """Cast the measures of valid records to exact decimals and drop ``ts_text``."""
    measure_columns = [name for name in MEASURES if name in df.columns]
    return df.withColumns(
        {name: numbers.to_measure(name) for name in measure_columns}
    ).drop("ts_text")


def get_rejected_records(df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Return invalid rows with their original columns and the rejection ``reason``."""
    return (
        validate(df, payload_col)
        .where("reason IS NOT NULL")
        .select(*df.columns, "reason")
    )


def quarantine(messages: DataFrame, location: str) -> DataFrame:
    """Store the messages that cleaning would drop, with their reasons, and read them back."""
    return files.overwrite_table(get_rejected_records(messages), location)


def query_quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the topic's invalid messages and return them with their rejection reasons."""
    messages = tables.MESSAGES.read(spark, data_dir)
    quarantined_df = quarantine(messages, new_workspace(spark, "quarantine"))
    return quarantined_df.select(*TOPIC_POSITION, "home_id", "reason", "payload")
