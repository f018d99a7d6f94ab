"""Validate incoming messages and route each to a typed feed or to quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline import schema
from hearthline.functions import clock
from hearthline.ingest.validation import cast_measures, validate
from hearthline.sources.scratch import cached
from hearthline.sources.stored_table import Layout
from hearthline.streaming.job import StreamJob
from hearthline.streaming.logs import BatchLog

_ENVELOPE_COLUMNS = (*schema.TOPIC_POSITION, "home_id", "sent_at")
_FEED_SCHEMA = (
    f"partition_no bigint, msg_offset bigint, sent_at timestamp_ntz, {schema.READINGS}"
)
_QUARANTINE_SCHEMA = f"{schema.MESSAGES}, reason string"


class MessageRouter(StreamJob):
    """Parses each message once and routes it to exactly one of ``feed`` and ``quarantine``."""

    def __init__(
        self, spark: SparkSession, location: str, layout: Layout | None = None
    ) -> None:
        super().__init__(spark, location, layout)
        self.feed = BatchLog(spark, f"{location}/feed", _FEED_SCHEMA)
        self.quarantine = BatchLog(spark, f"{location}/quarantine", _QUARANTINE_SCHEMA)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        is_valid = F.col("reason").isNull()
        rejected_payload = F.when(~is_valid, F.col("payload"))
        with cached(
            validate(batch).withColumn("payload", rejected_payload)
        ) as validated_df:
            valid_df = validated_df.where(is_valid).select(
                *_ENVELOPE_COLUMNS, "ts", *schema.MEASURES
            )
            self.feed.append(cast_measures(valid_df), batch_id)
            invalid_df = validated_df.where(~is_valid).select(
                *_ENVELOPE_COLUMNS, "payload", "reason"
            )
            self.quarantine.append(invalid_df, batch_id)

    def result(self) -> DataFrame:
        """Count messages and distinct homes by send hour and outcome across both outputs."""
        valid_df = self.feed.read().select(
            "home_id", "sent_at", F.lit("valid").alias("outcome")
        )
        invalid_df = self.quarantine.read().selectExpr(
            "home_id", "sent_at", "reason AS outcome"
        )
        return (
            valid_df.unionByName(invalid_df)
            .groupBy(
                clock.floor_to("sent_at", clock.HOUR).alias("hour_start"), "outcome"
            )
            .agg(
                F.count("*").alias("messages"),
                F.count_distinct("home_id").alias("homes"),
            )
        )


def query_stream_route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the entire topic and return hourly message and home counts per outcome."""
    return MessageRouter.drain_table(spark, data_dir)
