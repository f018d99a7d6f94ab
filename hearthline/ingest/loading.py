"""Load the warehouse per home from clean CSV files, or rebuild it from the raw zone."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions import clock
from hearthline.ingest.cleaning import clean_raw_lines
from hearthline.ingest.raw_zone import read_raw_table, require_non_empty
from hearthline.ingest.validation import all_numeric, cast_measures
from hearthline.operators.joins import join_salted, salt_mask_agg
from hearthline.operators.reshape import (
    with_columns_evaluated_once,
    decimals_as_doubles,
)
from hearthline.schema import MEASURES, READING_KEY
from hearthline.sources import files, tables
from hearthline.sources.scratch import (
    materialize_as_parquet,
    materialize,
    new_workspace,
)
from hearthline.sources.warehouse import Warehouse, create_working_copy

log = logging.getLogger(__name__)

# Columns of the clean CSV, in file order.
LOAD_COLUMNS = ("ts_text", *MEASURES)


class RefreshResult(NamedTuple):
    """The number of rows loaded by a refresh, and the homes whose files were rejected."""

    rows_loaded: int
    refused: DataFrame

    def list_refused(self, location: str) -> None:
        """Write one JSON line per rejected file, overwriting any previous output."""
        files.get_overwrite_writer(self.refused, location).json(location)
        log.info("The refused files are listed in %s.", location)


def parse_load_lines(load_lines: DataFrame) -> DataFrame:
    """Add ``ts``, the measures as strings, and each line's first validation error as ``fault``.

    Lines are split on every comma. Empty measures are valid and load as null.
    """
    split_lines = with_columns_evaluated_once(load_lines, cells=F.split("line", ","))
    field_sql = {
        name: f"get(cells, {position})" for position, name in enumerate(LOAD_COLUMNS)
    }
    ts_text = F.expr(field_sql["ts_text"])
    error = (
        F.when(F.size("cells") != len(LOAD_COLUMNS), "cell_count")
        .when(ts_text == "", "null_key")
        .when(F.col("ts").isNull(), "bad_timestamp")
        .when(~all_numeric(), "not_numeric")
    )
    return (
        with_columns_evaluated_once(split_lines, ts=clock.parse_timestamp(ts_text))
        .selectExpr(
            "*",
            *(f"if({field_sql[m]} = '', '0', {field_sql[m]}) AS {m}" for m in MEASURES),
        )
        .withColumn("fault", error)
        .selectExpr(
            *load_lines.columns,
            "ts",
            "fault",
            *(f"nullif({field_sql[m]}, '') AS {m}" for m in MEASURES),
        )
    )


def check_load_files(load_lines: DataFrame) -> DataFrame:
    """Return every line that would fail to load, with its first error in ``fault``.

    In addition to the checks in :func:`parse_load_lines`, all otherwise valid lines that share
    a home and timestamp are flagged as ``repeated_key``.
    """
    lines = parse_load_lines(load_lines).select(
        *READING_KEY, "line_no", "fault", "line"
    )
    duplicate_keys = (
        lines.where("fault IS NULL")
        .groupBy(*READING_KEY)
        .agg(F.count("*").alias("copies"), salt_mask_agg("line_no"))
        .where("copies > 1")
    )
    error = F.coalesce("fault", F.when(F.col("copies") > 1, "repeated_key"))
    return (
        join_salted(lines, duplicate_keys, READING_KEY, "line_no")
        .select("home_id", "line_no", error.alias("fault"), "line")
        .where("fault IS NOT NULL")
    )


def _summarize_file_errors(lines: DataFrame) -> DataFrame:
    """Return each home's total and invalid line counts, and its first error with line number."""
    key_counts = lines.groupBy(*READING_KEY, "fault").agg(
        F.count("*").alias("copies"), F.min("line_no").alias("line_no")
    )
    error = F.coalesce("fault", F.when(F.col("copies") > 1, "repeated_key"))
    error_line_no = F.when(error.isNotNull(), F.col("line_no"))
    return key_counts.groupBy("home_id").agg(
        F.sum("copies").alias("lines"),
        F.sum(F.when(error.isNotNull(), F.col("copies")).otherwise(0)).alias(
            "faulty_lines"
        ),
        F.min(error_line_no).alias("first_line_no"),
        F.min_by(error, error_line_no).alias("first_fault"),
    )


def full_refresh(warehouse: Warehouse, load_lines: DataFrame) -> RefreshResult:
    """Replace each home's rows with the contents of its clean CSV file.

    A file with any invalid line is rejected entirely. Homes with a rejected or missing file keep
    their existing rows. All files are validated before any rows are replaced.
    """
    warehouse.recover()
    lines = materialize(parse_load_lines(load_lines).drop("line"))
    error_summary = materialize_as_parquet(_summarize_file_errors(lines), "verdicts")
    accepted_homes = error_summary.where("faulty_lines = 0").select("home_id")

    def join_accepted_homes(df: DataFrame, how: str) -> DataFrame:
        return join_salted(df, accepted_homes, ["home_id"], "ts", how)

    incoming_rows = cast_measures(join_accepted_homes(lines, "semi")).select(
        *warehouse.columns
    )
    incoming_partitions = warehouse.partitions_of(incoming_rows)
    existing_partitions = warehouse.partitions_of(
        join_accepted_homes(warehouse.read_buckets(incoming_partitions), "semi")
    )
    affected_partitions = sorted({*incoming_partitions, *existing_partitions})
    retained_rows = join_accepted_homes(warehouse.read(affected_partitions), "anti")
    warehouse.replace(retained_rows.unionByName(incoming_rows), affected_partitions)
    (rows_loaded,) = error_summary.where("faulty_lines = 0").agg(F.sum("lines")).first()
    log.info("Loaded %d rows.", rows_loaded or 0)
    return RefreshResult(
        rows_loaded or 0, error_summary.where("faulty_lines > 0").drop("lines")
    )


def rebuild_from_raw(warehouse: Warehouse, raw_lines: DataFrame) -> None:
    """Overwrite the warehouse table with the clean readings from the raw zone."""
    warehouse.load(cast_measures(clean_raw_lines(require_non_empty(raw_lines))))


def query_check_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean CSV lines that fail the warehouse's field count, type or key checks."""
    return check_load_files(tables.LOAD_LINES.read(spark, data_dir))


def query_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each home's clean CSV file into a copy of the warehouse and return the table."""
    warehouse = create_working_copy(spark, data_dir)
    result = full_refresh(warehouse, tables.LOAD_LINES.read(spark, data_dir))
    result.list_refused(new_workspace(spark, "refused-files"))
    return decimals_as_doubles(warehouse.table())


def query_rebuild_table_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new warehouse table from the raw zone, including late and corrected readings."""
    raw_lines = read_raw_table(spark, data_dir)
    warehouse = Warehouse(spark, new_workspace(spark, "warehouse"))
    rebuild_from_raw(warehouse, raw_lines)
    return decimals_as_doubles(warehouse.table())
