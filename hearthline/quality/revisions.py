"""Revision history dropped by keep-last deduplication: corrected readings and their impact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.analytics.monthly import SUMMARY_DECIMALS
from hearthline.functions import clock, numbers, stats
from hearthline.ingest.validation import cast_measures, get_valid_records
from hearthline.operators.chunks import OFFSETS_PER_CHUNK, Series
from hearthline.operators.joins import join_salted, salt_mask_agg
from hearthline.operators.reshape import (
    unpivot_measures,
    with_columns_evaluated_once,
    decimals_as_doubles,
)
from hearthline.operators.runs import find_runs
from hearthline.operators.sequences import with_running_aggregates
from hearthline.schema import MEASURES, READING_KEY, TOPIC_POSITION
from hearthline.sources import tables
from hearthline.sources.scratch import materialize


def _find_revision_candidates(messages: DataFrame) -> DataFrame:
    """Return valid records for the few reading keys whose raw measure strings vary by message."""
    valid_records = materialize(get_valid_records(messages).drop("ts_text"))
    raw_measures = F.concat_ws(",", *MEASURES)
    changed_keys = (
        valid_records.groupBy(*READING_KEY)
        .agg(
            (F.min(raw_measures) != F.max(raw_measures)).alias("differs"),
            salt_mask_agg("msg_offset"),
        )
        .where("differs")
    )
    return join_salted(valid_records, changed_keys, READING_KEY, "msg_offset", "semi")


def reading_revisions(
    messages: DataFrame, offsets_per_chunk: int = OFFSETS_PER_CHUNK
) -> DataFrame:
    """Return one row per version for readings that have multiple versions.

    In topic order, a new version starts whenever the measure values differ from the previous
    message's. Each row includes the version's first message and the measures that changed.
    """

    def build_offset_series(message_col: str) -> Series:
        chunk_index = F.expr(f"{message_col}.msg_offset div {offsets_per_chunk}")
        return Series(
            READING_KEY,
            [message_col],
            F.struct(f"{message_col}.partition_no", chunk_index),
        )

    candidates = cast_measures(_find_revision_candidates(messages)).select(
        *READING_KEY,
        F.struct(*TOPIC_POSITION, "sent_at").alias("message"),
        F.struct(*MEASURES).alias("measures"),
    )
    runs = materialize(
        find_runs(candidates, build_offset_series("message"), "measures")
    )
    versions = with_running_aggregates(
        runs.withColumns(
            {"versions": F.lit(1), "version": F.struct("run_start", "measures")}
        ),
        build_offset_series("run_start"),
        sums=["versions"],
        maxima=["version"],
    ).where("versions_total > 1")

    changed_measures_sql = ", ".join(
        f"if(measures.{name} != version_before.measures.{name}, '{name}', NULL)"
        for name in MEASURES
    )
    return decimals_as_doubles(
        versions.selectExpr(
            *READING_KEY,
            "versions_before + 1 AS version_no",
            "run_start.*",
            "run_length AS messages",
            f"if(versions_before > 0, concat_ws(',', {changed_measures_sql}), NULL) AS changed_measures",
            "versions_before + 1 = versions_total AS is_current",
            "measures.*",
        )
    )


def find_restated_months(messages: DataFrame) -> DataFrame:
    """Return the original and current values of monthly averages changed by corrections.

    Only averages that differ at the report's precision are included, so each row identifies a
    report that needs reissuing. ``corrected`` counts the readings whose value changed.
    """
    version = F.struct(*TOPIC_POSITION, *SUMMARY_DECIMALS)
    by_reading = get_valid_records(messages).groupBy(*READING_KEY)
    version_pairs = [
        F.expr(f"struct(first.{name} AS first, final.{name} AS final) AS {name}")
        for name in SUMMARY_DECIMALS
    ]
    raw_values = by_reading.agg(
        F.min(version).alias("first"), F.max(version).alias("final")
    ).select("home_id", clock.month_no("ts").alias("month_no"), *version_pairs)
    values = unpivot_measures(
        raw_values, ["home_id", "month_no"], list(SUMMARY_DECIMALS)
    ).withColumns(
        {field: numbers.to_measure(f"value.{field}") for field in ("first", "final")}
    )
    totals = values.groupBy("home_id", "month_no", "measure").agg(
        F.count("*").alias("readings"),
        F.count_if(F.col("first") != F.col("final")).alias("corrected"),
        F.sum("first").alias("first"),
        F.sum("final").alias("final"),
    )

    def compute_rounded_mean(total_col: str) -> Column:
        means = [
            F.when(
                F.col("measure").isin(
                    [name for name, p in SUMMARY_DECIMALS.items() if p == places]
                ),
                stats.rounded_ratio(F.col(total_col), F.col("readings"), places),
            )
            for places in set(SUMMARY_DECIMALS.values())
        ]
        return F.coalesce(*means)

    averages = with_columns_evaluated_once(
        totals,
        first_avg=compute_rounded_mean("first"),
        final_avg=compute_rounded_mean("final"),
    )
    return averages.where("corrected > 0 AND first_avg != final_avg").drop(
        "first", "final"
    )


def query_restated_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly averages changed by corrections in the topic."""
    return find_restated_months(tables.MESSAGES.read(spark, data_dir))


def query_reading_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of the corrected readings in the topic."""
    return reading_revisions(tables.MESSAGES.read(spark, data_dir))
