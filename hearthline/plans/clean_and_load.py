"""Pipeline that cleans the raw zone to CSV and loads it into an already populated warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.ingest.cleaning import clean_raw_zone
from hearthline.ingest.loading import RefreshResult, full_refresh
from hearthline.ingest.raw_zone import read_raw_table, require_non_empty
from hearthline.operators.reshape import decimals_as_doubles
from hearthline.schema import MEASURES, READING_KEY
from hearthline.sources import tables
from hearthline.sources.scratch import new_workspace
from hearthline.sources.text_files import read_load_files
from hearthline.sources.warehouse import Warehouse, create_working_copy


def clean_and_load(
    raw_lines: DataFrame, warehouse: Warehouse, output_dir: str
) -> tuple[int, RefreshResult]:
    """Clean the raw zone and load the CSV as is; return the clean row count and refresh result.

    A home's clean readings replace all its existing rows. The ``clean`` CSV and the list of
    rejected homes (``refused``) are written under ``output_dir``. The load is idempotent.
    """
    clean_count = clean_raw_zone(require_non_empty(raw_lines), f"{output_dir}/clean")
    refresh_result = full_refresh(
        warehouse, read_load_files(warehouse.spark, f"{output_dir}/clean")
    )
    refresh_result.list_refused(f"{output_dir}/refused")
    return clean_count, refresh_result


def diff_readings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ``added``, ``removed`` and ``changed`` readings with their new measure values."""
    old, new = (
        df.select(*READING_KEY, F.struct(*MEASURES).alias(name))
        for name, df in (("old", before), ("new", after))
    )
    change_type = "if(old IS NULL, 'added', if(new IS NULL, 'removed', 'changed'))"
    changes = old.join(new, list(READING_KEY), "full").where("NOT old <=> new")
    return changes.selectExpr(*READING_KEY, f"{change_type} AS outcome", "new.*")


def query_clean_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw zone, load it into a copy of the warehouse, and return the resulting diff."""
    raw_lines = read_raw_table(spark, data_dir)
    warehouse = create_working_copy(spark, data_dir)
    clean_and_load(raw_lines, warehouse, new_workspace(spark, "clean-and-load"))
    before = tables.READINGS.read(spark, data_dir)
    return decimals_as_doubles(diff_readings(before, warehouse.table()))
