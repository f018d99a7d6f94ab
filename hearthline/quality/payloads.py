"""Audits of well-formed payloads for schema drift and failing sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions import clock, json_text, numbers
from hearthline.functions.arrays import last_occurrence_indices
from hearthline.ingest.validation import decode, is_missing
from hearthline.operators.reshape import with_columns_evaluated_once
from hearthline.schema import MEASURES, MESSAGE_FIELDS
from hearthline.sources import tables


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Return message and home counts and first/last send times per top-level field and JSON type.

    For duplicate keys, the last occurrence is used. ``expected`` flags fields in the message schema.
    """
    # Each home sends few distinct payload shapes, so parse fields per shape instead of per message.
    with_outline = with_columns_evaluated_once(
        messages, outline=json_text.outline(F.col("payload"))
    )
    shapes = with_outline.groupBy("home_id", "outline").agg(
        F.count("*").alias("messages"),
        F.min("sent_at").alias("first_sent"),
        F.max("sent_at").alias("last_sent"),
    )
    objects = decode(shapes, "outline").where("is_object")
    deduplicated_fields = F.transform(
        last_occurrence_indices(F.col("members.name")), lambda i: F.get("members", i)
    )
    return (
        with_columns_evaluated_once(
            objects, members=json_text.get_field_types(F.col("stripped"))
        )
        .select("*", F.inline(deduplicated_fields))
        .groupBy(F.col("name").alias("field_name"), "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.count_distinct("home_id").alias("homes"),
            F.min("first_sent").alias("first_sent"),
            F.max("last_sent").alias("last_sent"),
        )
        .withColumn("expected", F.col("field_name").isin(*MESSAGE_FIELDS))
    )


def measure_defects(messages: DataFrame) -> DataFrame:
    """Count missing and non-numeric values in well-formed payloads, per home and measure.

    One invalid measure rejects the whole reading. ``sole_cause`` counts the readings rejected only
    because of this measure.
    """
    defect_patterns = (
        decode(messages)
        .where("is_object")
        .groupBy(
            "home_id",
            F.array(*map(is_missing, MEASURES)).alias("is_missing"),
            numbers.is_number_per_column(MEASURES).alias("is_number"),
            clock.parse_timestamp("ts_text").isNotNull().alias("has_time"),
        )
        .agg(F.count("*").alias("messages"))
    )
    valid_measure_count = F.size(F.filter("is_number", lambda is_number: is_number))
    by_measure = defect_patterns.withColumn(
        "one_defect", F.col("has_time") & (valid_measure_count == len(MEASURES) - 1)
    ).select("*", F.posexplode(F.lit(list(MEASURES))).alias("at", "measure"))

    missing = F.expr("is_missing[at]")
    not_numeric = ~missing & ~F.expr("is_number[at]")
    defect_conditions = {
        "missing": missing,
        "not_numeric": not_numeric,
        "sole_cause": F.col("one_defect") & (missing | not_numeric),
    }
    return by_measure.groupBy("home_id", "measure").agg(
        F.sum("messages").alias("messages"),
        *(
            F.sum(F.when(condition, F.col("messages")).otherwise(0)).alias(name)
            for name, condition in defect_conditions.items()
        ),
    )


def query_payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field names and JSON types that occur in the topic."""
    return profile_payload_fields(tables.MESSAGES.read(spark, data_dir))


def query_measure_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the defects that cause readings to be rejected, per home and measure."""
    return measure_defects(tables.MESSAGES.read(spark, data_dir))
