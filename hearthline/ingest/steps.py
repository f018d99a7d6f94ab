"""Standalone queries for each step between upload and warehouse.

They run the same code as the full jobs but stop early, so that a missing or unexpected reading
can be traced to the step that dropped or changed it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.ingest.cleaning import clean_messages, clean_raw_zone
from hearthline.ingest.loading import parse_load_lines
from hearthline.ingest.publishing import SOURCE_POSITION, parse_csv_records, to_messages
from hearthline.ingest.raw_zone import is_committed, is_in_partition, readable_lines
from hearthline.ingest.validation import (
    all_numeric,
    decode,
    is_missing,
    cast_measures,
    get_valid_records,
)
from hearthline.operators.chunks import build_time_series
from hearthline.operators.dedup import find_key_violations
from hearthline.operators.reshape import decimals_as_doubles
from hearthline.operators.sequences import with_row_number
from hearthline.schema import MEASURES, READING_KEY, TOPIC_POSITION
from hearthline.sources import tables
from hearthline.sources.clean_csv import normalize_cells, read_clean_csv
from hearthline.sources.scratch import new_workspace
from hearthline.sources.warehouse import create_working_copy

_MESSAGE_COLUMNS = (*TOPIC_POSITION, "home_id")


def _read_decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode(tables.MESSAGES.read(spark, data_dir))


def _filter_well_formed_messages(
    spark: SparkSession, data_dir: str, condition: Column
) -> DataFrame:
    filtered_df = _read_decoded_messages(spark, data_dir).where(
        F.col("is_object") & condition
    )
    return filtered_df.select(*_MESSAGE_COLUMNS, "ts_text")


def _read_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_records(tables.MESSAGES.read(spark, data_dir))


def query_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per uploaded CSV cell, with its header name and string value."""
    cells = F.inline(F.arrays_zip("names", "values")).alias("field_name", "cell")
    return parse_csv_records(tables.SOURCE_LINES.read(spark, data_dir)).select(
        *SOURCE_POSITION, cells
    )


def query_json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each uploaded record as the JSON payload that would be published."""
    return to_messages(tables.SOURCE_LINES.read(spark, data_dir))


def query_raw_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of all files in the raw zone's partition directories, committed or not."""
    return tables.RAW_LINES.read(spark, data_dir).where(is_in_partition())


def query_file_suffix_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of all committed files in the raw zone, regardless of directory."""
    return tables.RAW_LINES.read(spark, data_dir).where(is_committed())


def query_union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input to cleaning: the readable lines of all runs, including duplicates."""
    return readable_lines(tables.RAW_LINES.read(spark, data_dir))


def query_drop_blank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-blank payloads with surrounding whitespace stripped."""
    return (
        _read_decoded_messages(spark, data_dir)
        .where("stripped != ''")
        .select(*_MESSAGE_COLUMNS, "stripped")
    )


def query_drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payloads that are exactly one JSON object."""
    return (
        _read_decoded_messages(spark, data_dir)
        .where("is_object")
        .select(*_MESSAGE_COLUMNS, "stripped")
    )


def query_json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the thirteen known fields of each well-formed payload as unvalidated strings."""
    return (
        _read_decoded_messages(spark, data_dir)
        .where("is_object")
        .select(*_MESSAGE_COLUMNS, "ts_text", *MEASURES)
    )


def query_require_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return well-formed messages with a non-empty timestamp, valid or not."""
    return _filter_well_formed_messages(spark, data_dir, ~is_missing("ts_text"))


def query_require_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return well-formed messages with a non-empty value for all twelve measures."""
    return _filter_well_formed_messages(spark, data_dir, ~is_missing(*MEASURES))


def query_require_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return well-formed messages whose twelve measures are all numeric."""
    return _filter_well_formed_messages(spark, data_dir, all_numeric())


def query_project_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project valid messages to the timestamp and measures in schema order, still as strings."""
    return _read_valid_records(spark, data_dir).select(
        *_MESSAGE_COLUMNS, "ts_text", *MEASURES
    )


def query_cast_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast valid messages to typed readings, keeping duplicates."""
    return decimals_as_doubles(
        cast_measures(_read_valid_records(spark, data_dir)).select(
            *_MESSAGE_COLUMNS, "ts", *MEASURES
        )
    )


def query_dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid message for each home and timestamp."""
    return decimals_as_doubles(clean_messages(tables.MESSAGES.read(spark, data_dir)))


def query_normalize_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the measures of valid messages for the clean CSV: ``640`` becomes ``640.0``."""
    return _read_valid_records(spark, data_dir).select(
        *_MESSAGE_COLUMNS, *normalize_cells()
    )


def query_csv_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each valid message as a line of the clean CSV."""
    csv_line = F.concat_ws(",", *normalize_cells()).alias("csv_line")
    return _read_valid_records(spark, data_dir).select(*_MESSAGE_COLUMNS, csv_line)


def query_sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each home's readings by timestamp, matching the row order of the clean CSV."""
    keys_df = tables.READINGS.read(spark, data_dir).select(*READING_KEY)
    return with_row_number(keys_df, build_time_series(keys_df, "home_id"), "row_no")


def query_clean_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw zone as one clean CSV per home and read it back with the declared schema."""
    location = new_workspace(spark, "clean")
    clean_raw_zone(tables.RAW_LINES.read(spark, data_dir), location, per_home=True)
    return decimals_as_doubles(read_clean_csv(spark, location).drop("ts_text"))


def query_typed_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fleet's clean CSV by position into the table schema, failing on any bad row."""
    location = new_workspace(spark, "clean")
    clean_raw_zone(tables.RAW_LINES.read(spark, data_dir), location)
    return decimals_as_doubles(read_clean_csv(spark, location))


def query_primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the lines staged for loading."""
    lines_df = parse_load_lines(tables.LOAD_LINES.read(spark, data_dir))
    return find_key_violations(
        lines_df.where("fault IS NULL OR fault = 'null_key'"), READING_KEY
    )


def query_create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load readings into a new catalog table and return each home's row count and time range."""
    by_home = create_working_copy(spark, data_dir).table().groupBy("home_id")
    return by_home.agg(
        F.count("*").alias("readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def query_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse table used by the analytics queries."""
    return decimals_as_doubles(tables.READINGS.read(spark, data_dir))
