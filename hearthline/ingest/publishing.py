"""Convert uploaded CSV files to JSON messages, parsing each file with its own header."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions import json_text
from hearthline.functions.arrays import last_occurrence_indices
from hearthline.functions.csv_text import split_fields
from hearthline.ingest.validation import decode
from hearthline.operators.joins import join_salted, salt_mask_agg
from hearthline.operators.reshape import with_columns_evaluated_once
from hearthline.schema import MEASURES
from hearthline.sources import tables
from hearthline.sources.scratch import new_workspace
from hearthline.sources.topic import FileTopic, Topic

log = logging.getLogger(__name__)

FILE_KEY = ("home_id", "upload_id")
SOURCE_POSITION = (*FILE_KEY, "line_no")

_LINES_PER_SALT = 256


def parse_csv_records(source_lines: DataFrame) -> DataFrame:
    """Parse CSV lines into one row per record, with ``names`` and ``values`` arrays.

    Each file's first line is its header, and the remaining non-empty lines are records. Duplicate
    header names use the last occurrence. Missing fields become null and extra fields are dropped.
    Values are not trimmed or validated.
    """
    line_block = F.expr(f"line_no div {_LINES_PER_SALT}")
    first_lines = source_lines.groupBy(*FILE_KEY).agg(
        F.min("line_no").alias("header_no"),
        split_fields(F.min_by("line", "line_no")).alias("header"),
        salt_mask_agg(line_block),
    )
    headers = first_lines.withColumns(
        {
            "names": F.array_distinct("header"),
            "positions": last_occurrence_indices(F.col("header")),
        }
    ).drop("header")

    lines = join_salted(source_lines.where("line != ''"), headers, FILE_KEY, line_block)
    records = lines.where(~F.col("line_no").eqNullSafe(F.col("header_no")))
    values = F.transform("positions", lambda position: F.get("cells", position))
    return with_columns_evaluated_once(
        records, cells=split_fields(F.col("line"))
    ).select(*SOURCE_POSITION, "names", values.alias("values"))


def to_messages(source_lines: DataFrame) -> DataFrame:
    """Serialise each record as a JSON ``payload`` with one string field per header name."""
    payload = json_text.encode_object(F.col("names"), F.col("values"))
    return parse_csv_records(source_lines).select(
        *SOURCE_POSITION, payload.alias("payload")
    )


def publish(source_lines: DataFrame, topic: Topic) -> int:
    """Publish all CSV records to the topic and return the number of messages sent."""
    sent_count = topic.publish(to_messages(source_lines))
    log.info("Sent %d messages.", sent_count)
    return sent_count


def query_publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the uploaded files, then read the topic back and parse each payload's fields."""
    topic = FileTopic(spark, new_workspace(spark, "topic"))
    publish(tables.SOURCE_LINES.read(spark, data_dir), topic)
    field_count = F.size(F.json_object_keys("payload")).cast("bigint")
    return decode(topic.read()).select(
        *SOURCE_POSITION,
        "payload",
        field_count.alias("field_count"),
        "ts_text",
        *MEASURES,
    )
