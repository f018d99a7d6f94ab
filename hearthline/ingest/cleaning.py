"""Validate and deduplicate records, keeping the latest valid one per home and timestamp.

Validating first ensures that corrections replace earlier readings but invalid retries do not.
Timestamps are compared after parsing, so different formats of the same time share a key.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.ingest.raw_zone import SCAN_ORDER, is_readable, readable_lines
from hearthline.ingest.validation import (
    REJECTION_REASONS,
    cast_measures,
    get_valid_records,
    validate,
)
from hearthline.operators.chunks import build_time_series
from hearthline.operators.dedup import keep_last
from hearthline.operators.sequences import with_row_number
from hearthline.schema import MEASURES, READING_KEY, TOPIC_POSITION
from hearthline.sources import tables
from hearthline.sources.clean_csv import read_clean_csv, write_clean_csv
from hearthline.sources.scratch import new_workspace

log = logging.getLogger(__name__)


def get_latest_valid_records(
    df: DataFrame,
    order_cols: Sequence[str],
    payload_col: str = "payload",
    measures: Sequence[str] = MEASURES,
    timestamp_pattern: str | None = None,
) -> DataFrame:
    """Return the latest valid record per home and timestamp, according to ``order_cols``.

    All twelve measures are validated, but only those in ``measures`` are shuffled.
    """
    valid_records = get_valid_records(df, payload_col, timestamp_pattern)
    projected = valid_records.select(*READING_KEY, *order_cols, "ts_text", *measures)
    return keep_last(projected, READING_KEY, order_cols)


def clean_raw_lines(
    raw_lines: DataFrame, timestamp_pattern: str | None = None
) -> DataFrame:
    """Clean a text raw zone, returning the key, ``ts_text`` and the measures as strings."""
    lines = readable_lines(raw_lines)
    records = get_latest_valid_records(
        lines, SCAN_ORDER, "line", timestamp_pattern=timestamp_pattern
    )
    return records.drop(*SCAN_ORDER)


def clean_landed(
    messages: DataFrame, timestamp_pattern: str | None = None
) -> DataFrame:
    """Clean landed messages, returning the same schema as :func:`clean_raw_lines`.

    Parallel publishing does not preserve record order, so duplicates are ordered by source
    position, then by send time to handle files that were edited and resent.
    Messages from other producers have no source position and are ordered by topic position.
    """
    order_cols = ("upload_id", "line_no", "resent_at", *TOPIC_POSITION)
    with_resent_at = messages.withColumn(
        "resent_at", F.expr("if(upload_id IS NULL, NULL, sent_at)")
    )
    return get_latest_valid_records(
        with_resent_at, order_cols, timestamp_pattern=timestamp_pattern
    ).drop(*order_cols)


def clean_messages(
    messages: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Convert topic messages to clean, typed readings, retaining their topic positions."""
    return cast_measures(
        get_latest_valid_records(messages, TOPIC_POSITION, measures=measures)
    )


def clean_raw_zone(raw_lines: DataFrame, location: str, per_home: bool = False) -> int:
    """Overwrite the sorted clean CSV from the whole raw zone and return the reading count."""
    reading_count = write_clean_csv(clean_raw_lines(raw_lines), location, per_home)
    log.info("Kept %d unique readings.", reading_count)
    return reading_count


def stage_counts(raw_lines: DataFrame) -> DataFrame:
    """Count each home's raw lines by outcome: skipped, rejected (by reason), superseded or kept."""
    validated = validate(
        raw_lines.withColumn("line", F.when(is_readable(), F.col("line"))), "line"
    )
    outcome_counts = validated.groupBy(
        "home_id",
        "ts",
        F.when(is_readable(), F.col("reason")).otherwise("skipped").alias("fate"),
    ).agg(F.count("*").alias("lines"))

    line_count = F.col("lines")
    is_valid = F.col("fate").isNull()
    return outcome_counts.groupBy("home_id").agg(
        F.sum(line_count).alias("total_lines"),
        *(
            F.sum(F.when(F.col("fate") == outcome, line_count).otherwise(0)).alias(
                outcome
            )
            for outcome in ("skipped", *REJECTION_REASONS)
        ),
        F.sum(F.when(is_valid, line_count - 1).otherwise(0)).alias("superseded"),
        F.count_if(is_valid).alias("kept"),
    )


def query_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw zone, write it as CSV and return the CSV lines, numbered per home."""
    location = new_workspace(spark, "clean")
    clean_raw_zone(tables.RAW_LINES.read(spark, data_dir), location)
    lines = read_clean_csv(spark, location, measure_type="string").select(
        *READING_KEY, F.concat_ws(",", "ts_text", *MEASURES).alias("csv_line")
    )
    return with_row_number(lines, build_time_series(lines, "home_id"), "row_no").select(
        *READING_KEY, "row_no", "csv_line"
    )


def query_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each home's raw lines by cleaning outcome."""
    return stage_counts(tables.RAW_LINES.read(spark, data_dir))
