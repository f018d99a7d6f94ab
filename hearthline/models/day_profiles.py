"""Nearest-neighbour search and clustering on daily profiles of living-room air."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions import clock, stats
from hearthline.operators.clustering import assign_clusters
from hearthline.operators.nearest import find_nearest_neighbours
from hearthline.operators.reshape import filter_not_null, create_literal_df
from hearthline.sources import files, tables
from hearthline.sources.scratch import materialize, new_workspace

HOURS_PER_DAY = 24


def build_day_profiles(readings: DataFrame) -> DataFrame:
    """Build a ``vector`` of hourly mean living-room air for each home and day with all 24 hours."""
    hourly = (
        filter_not_null(readings, "air_salon")
        .groupBy(
            "home_id",
            clock.date_of("ts").alias("reading_date"),
            F.hour("ts").alias("hour"),
        )
        .agg(stats.mean("air_salon").alias("air"))
    )
    daily = hourly.groupBy("home_id", "reading_date").agg(
        F.sort_array(F.collect_list(F.struct("hour", "air")))["air"].alias("vector")
    )
    complete_days = daily.where(F.size("vector") == HOURS_PER_DAY)
    return complete_days.select(
        F.struct("home_id", "reading_date").alias("key"), "vector"
    )


def find_similar_days(
    readings: DataFrame, k: int = 5, radius_factor: float = 0.4
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each day profile across all homes.

    The default ``radius_factor`` finds nearly all true neighbours; 1 is exact but slower.
    """
    return find_nearest_neighbours(
        materialize(build_day_profiles(readings)), k, radius_factor
    ).selectExpr(
        "key.*",
        "neighbour_rank",
        "neighbour.home_id AS neighbour_home_id",
        "neighbour.reading_date AS neighbour_date",
        "distance",
    )


def cluster_day_profiles(
    readings: DataFrame, location: str, k: int = 4, seed: int = 0
) -> DataFrame:
    """Assign day profiles to ``k`` clusters and write the centroids to ``location``."""
    assignments, centroids = assign_clusters(
        materialize(build_day_profiles(readings)), HOURS_PER_DAY, k, seed
    )
    schema = "cluster_no bigint, hourly_air array<double>"
    centroids_df = create_literal_df(
        readings.sparkSession, list(enumerate(centroids, start=1)), schema
    )
    files.get_overwrite_writer(centroids_df, location).parquet(location)
    return assignments.select("key.*", "cluster_no", "distance")


def query_similar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each home and day, return the five most similar air profiles across all homes."""
    return find_similar_days(tables.READINGS.read(spark, data_dir))


def query_cluster_day_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the days of all homes into four living-room usage patterns."""
    readings = tables.READINGS.read(spark, data_dir)
    return cluster_day_profiles(readings, new_workspace(spark, "typical-days"))
