"""Deduplication, upserts and primary key validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.operators.joins import join_prefiltered


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row that sorts last by ``order``.

    This uses an aggregate rather than a window, so partial aggregation reduces each key to one
    row per task before the shuffle, regardless of the number of duplicates.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order, *value_cols)).alias("_last")
    )
    return latest_df.select(*keys, "_last.*").select(*df.columns)


def upsert_rows(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates_df`` into ``target_df``, replacing rows with matching keys."""
    return join_prefiltered(
        target_df, updates_df.select(*keys), keys, "anti"
    ).unionByName(updates_df)


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain nulls, with their row count in ``copies``."""
    has_null = " OR ".join(f"{key} IS NULL" for key in keys)
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("copies"))
    return key_counts.where(f"copies > 1 OR {has_null}")
