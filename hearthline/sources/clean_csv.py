"""Read and write the clean CSV: headerless, unquoted and sorted by time within each home.

Each line holds the original timestamp string followed by the twelve measures. By default,
``home_id`` is prepended so that all homes fit in a few large files. With ``per_home``, the
output is instead partitioned into ``home_id=<number>`` directories of 13-column files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hearthline.functions import clock, numbers
from hearthline.schema import MEASURE_TYPE, MEASURES, READING_KEY, columns_ddl
from hearthline.sources import files


def normalize_cells() -> list[Column]:
    """Return the 13 CSV columns of a valid record, with every number in its shortest form."""
    return [
        F.col("ts_text"),
        *(numbers.format_shortest_number(name).alias(name) for name in MEASURES),
    ]


def write_clean_csv(records: DataFrame, location: str, per_home: bool = False) -> int:
    """Overwrite the clean CSV with valid, deduplicated ``records`` and return the row count.

    Read in file name order, the part files are sorted by home and time. A large home spans
    multiple files.
    """
    observation = Observation()
    sorted_records = (
        records.select(*READING_KEY, "ts_text", *MEASURES)
        .repartitionByRange(*READING_KEY)
        .observe(observation, F.count("*").alias("readings"))
        .sortWithinPartitions(*READING_KEY)
        .select("home_id", *normalize_cells())
    )
    writer = files.get_overwrite_writer(sorted_records, location)
    (writer.partitionBy("home_id") if per_home else writer).csv(location)
    return observation.get["readings"]


def read_clean_csv(
    spark: SparkSession,
    location: str,
    measure_type: str = MEASURE_TYPE,
    timestamp_pattern: str | None = None,
) -> DataFrame:
    """Read either clean CSV layout by column position; return the key, ``ts_text`` and measures.

    Any type mismatch or invalid timestamp fails the job.
    """
    schema = f"home_id bigint, ts_text string, {columns_ddl(MEASURES, measure_type)}"
    df = spark.read.csv(location, schema=schema, mode="FAILFAST")
    parse_error = F.raise_error(
        F.concat_ws(" ", F.lit("Not a real timestamp:"), "ts_text")
    )
    ts = F.coalesce(clock.parse_timestamp("ts_text", timestamp_pattern), parse_error)
    return df.select("home_id", ts.alias("ts"), "ts_text", *MEASURES)
