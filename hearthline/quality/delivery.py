"""Delivery checks for lost, late and replayed messages, and incomplete raw zone ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions import clock
from hearthline.ingest.cleaning import clean_raw_lines, get_latest_valid_records
from hearthline.ingest.publishing import to_messages
from hearthline.ingest.validation import cast_measures, get_valid_records
from hearthline.operators import ranks
from hearthline.operators.chunks import OFFSETS_PER_CHUNK, Series, build_time_series
from hearthline.operators.joins import join_salted, salt_mask_agg
from hearthline.operators.runs import find_runs
from hearthline.operators.sequences import filter_by_neighbours, with_running_aggregates
from hearthline.schema import MEASURES, READING_KEY, SENDING_ORDER, TOPIC_POSITION
from hearthline.sources import tables
from hearthline.sources.scratch import materialize


def offset_gaps(
    messages: DataFrame, offsets_per_chunk: int = OFFSETS_PER_CHUNK
) -> DataFrame:
    """Find missing offset ranges in each topic partition, with the send times before and after."""
    chunk = F.expr(f"msg_offset div {offsets_per_chunk}")
    positions = messages.select(
        "partition_no", "msg_offset", F.struct("msg_offset", "sent_at").alias("message")
    )
    missing_count = F.col("msg_offset") - F.col("previous.msg_offset") - 1
    series = Series(["partition_no"], ["msg_offset"], chunk)
    return filter_by_neighbours(
        positions, series, "message", {"previous": -1}, missing_count > 0
    ).select(
        "partition_no",
        (F.col("previous.msg_offset") + 1).alias("first_missing"),
        (F.col("msg_offset") - 1).alias("last_missing"),
        missing_count.alias("missing"),
        F.col("previous.sent_at").alias("sent_before"),
        F.col("message.sent_at").alias("sent_after"),
    )


def arrival_delay(messages: DataFrame) -> DataFrame:
    """Summarise the delay from event time to send time for each home's valid messages, in seconds.

    The median and the 95th percentile are exact. A message is ``out_of_order`` if the home had
    already sent a reading with a later timestamp.
    """
    valid_df = materialize(
        get_valid_records(messages).select(*READING_KEY, *SENDING_ORDER)
    )
    delays = valid_df.withColumn("delay", clock.elapsed("ts", "sent_at", clock.SECOND))
    counts = ranks.value_counts(delays, ["home_id"], "delay")
    delay_stats = (
        ranks.with_ranks(counts, ["home_id"], "delay", ranks.COARSE_SLICES)
        .groupBy("home_id")
        .agg(
            F.sum("rows").alias("messages"),
            ranks.quantile("delay", 0.5).alias("median_delay"),
            ranks.quantile("delay", 0.95).alias("p95_delay"),
            F.max("delay").alias("max_delay"),
        )
    )
    out_of_order_counts = (
        with_running_aggregates(
            valid_df,
            build_time_series(valid_df, "home_id", order=SENDING_ORDER),
            maxima=["ts"],
        )
        .groupBy("home_id")
        .agg(F.count_if(F.col("ts") < F.col("ts_before")).alias("out_of_order"))
    )
    return delay_stats.join(out_of_order_counts, "home_id")


def find_replays(
    messages: DataFrame,
    min_messages: int = 4,
    offsets_per_chunk: int = OFFSETS_PER_CHUNK,
) -> DataFrame:
    """Find runs of a home's valid messages that all duplicate an earlier reading timestamp.

    A single duplicate is a retry. ``min_messages`` or more consecutive duplicates in one
    partition suggest that the producer lost track of its position.
    """
    valid_df = materialize(
        get_valid_records(messages).select(*READING_KEY, *TOPIC_POSITION)
    )
    position = F.struct(*TOPIC_POSITION)
    duplicate_keys = (
        valid_df.groupBy(*READING_KEY)
        .agg(
            F.count("*").alias("sent"),
            F.min(position).alias("first"),
            salt_mask_agg("msg_offset"),
        )
        .where("sent > 1")
    )
    is_duplicate = F.coalesce(position > F.col("first"), F.lit(False))
    flagged_df = join_salted(
        valid_df, duplicate_keys, READING_KEY, "msg_offset"
    ).withColumn("repeats", is_duplicate)

    chunk = F.expr(f"msg_offset div {offsets_per_chunk}")
    series = Series(["home_id", "partition_no"], ["msg_offset"], chunk)
    is_replay = F.col("repeats") & (F.col("run_length") >= min_messages)
    return find_runs(
        flagged_df, series, "repeats", is_replay, maxima=["ts"]
    ).selectExpr(
        *series.keys,
        "run_start AS first_offset",
        "run_end AS last_offset",
        "run_length AS messages",
        "ts AS newest_ts",
    )


def reconcile_source_with_raw(
    source_lines: DataFrame, raw_lines: DataFrame
) -> DataFrame:
    """Reconcile the clean readings from the uploads and the raw zone, per home and day.

    Readings are compared after parsing, so timestamp and number formatting does not matter.
    """

    def select_measure_struct(records: DataFrame, alias: str) -> DataFrame:
        return cast_measures(records).select(
            *READING_KEY, F.struct(*MEASURES).alias(alias)
        )

    uploaded = get_latest_valid_records(
        to_messages(source_lines), ["upload_id", "line_no"]
    )
    landed = clean_raw_lines(raw_lines)
    source, raw = F.col("source"), F.col("raw")
    return (
        select_measure_struct(uploaded, "source")
        .join(select_measure_struct(landed, "raw"), list(READING_KEY), "full")
        .groupBy("home_id", clock.date_of("ts").alias("reading_date"))
        .agg(
            F.count_if(source == raw).alias("matching"),
            F.count_if(source != raw).alias("differing"),
            F.count_if(raw.isNull()).alias("only_in_source"),
            F.count_if(source.isNull()).alias("only_in_raw"),
        )
    )


def query_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges of messages lost from each topic partition."""
    return offset_gaps(tables.MESSAGES.read(spark, data_dir))


def query_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrival delay statistics and out-of-order message counts for each home."""
    return arrival_delay(tables.MESSAGES.read(spark, data_dir))


def query_resent_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges in which a home replays previously sent readings."""
    return find_replays(tables.MESSAGES.read(spark, data_dir))


def query_reconcile_source_with_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile uploaded readings with the raw zone to detect incomplete ingestion."""
    return reconcile_source_with_raw(
        tables.SOURCE_LINES.read(spark, data_dir),
        tables.RAW_LINES.read(spark, data_dir),
    )
