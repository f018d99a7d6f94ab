"""JDBC source and sink for the readings table in a relational database such as PostgreSQL.

The session requires the database's JDBC driver jar. Pass credentials in ``options``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.schema import MEASURE_TYPE, MEASURES, READING_KEY
from hearthline.sources.warehouse import require_primary_key

_ONE_ROW_SUBQUERY = "(SELECT 1 AS one) AS one_row"


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table accessed over at most ``connections`` parallel connections."""

    url: str
    name: str
    connections: int = 16
    options: Mapping[str, str] = field(default_factory=dict)

    def definition(self) -> str:
        """Return the ``CREATE TABLE IF NOT EXISTS`` statement, including the primary key."""
        measures_ddl = ", ".join(f"{name} {MEASURE_TYPE.upper()}" for name in MEASURES)
        return (
            f"CREATE TABLE IF NOT EXISTS {self.name} (home_id BIGINT NOT NULL, "
            f"ts TIMESTAMP NOT NULL, {measures_ddl}, PRIMARY KEY ({', '.join(READING_KEY)}))"
        )

    def load(self, readings: DataFrame) -> None:
        """Create the table if it does not exist and overwrite it with ``readings``.

        An existing table is truncated, not dropped, so it keeps its constraints and grants.
        """
        require_primary_key(readings)
        # Spark would create the table without a primary key, so run the DDL via a dummy read.
        init_options = {
            **self.options,
            "sessionInitStatement": self.definition(),
            "fetchsize": "0",
        }
        readings.sparkSession.read.jdbc(
            self.url, _ONE_ROW_SUBQUERY, properties=init_options
        ).collect()
        writer = (
            readings.select(*READING_KEY, *MEASURES).repartition(self.connections).write
        )
        properties = {"truncate": "true", "batchsize": "10000", **self.options}
        writer.jdbc(self.url, self.name, mode="overwrite", properties=properties)

    def read(self, spark: SparkSession, start: datetime, end: datetime) -> DataFrame:
        """Read all readings. ``start`` and ``end`` control partitioning and do not filter rows."""
        df = spark.read.jdbc(
            self.url,
            self.name,
            predicates=build_time_predicates(start, end, self.connections),
            properties={
                "preferTimestampNTZ": "true",
                "fetchsize": "10000",
                **self.options,
            },
        )
        return df.select(
            *READING_KEY, *(F.col(name).cast(MEASURE_TYPE) for name in MEASURES)
        )


def build_time_predicates(
    start: datetime, end: datetime, num_partitions: int
) -> list[str]:
    """Build one SQL predicate on ``ts`` per partition. Every timestamp matches exactly one."""
    bounds = [
        f"'{start + (end - start) * i / num_partitions}'"
        for i in range(1, num_partitions)
    ]
    lower_predicates = ["1 = 1", *(f"ts >= {bound}" for bound in bounds)]
    upper_predicates = [*(f"ts < {bound}" for bound in bounds), "1 = 1"]
    return [
        f"{lower} AND {upper}"
        for lower, upper in zip(lower_predicates, upper_predicates)
    ]
