"""The warehouse table: one row of exact decimal measures per home and timestamp."""

from __future__ import annotations

import hashlib
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline import schema
from hearthline.errors import PrimaryKeyError, TableNameConflictError
from hearthline.functions import clock
from hearthline.operators.dedup import find_key_violations
from hearthline.sources import files, tables
from hearthline.sources.scratch import new_workspace
from hearthline.sources.stored_table import PARTITION_SCHEMA, Layout, StoredTable


class Warehouse(StoredTable):
    """The readings table at ``location``, registered in the session catalog for SQL access.

    The catalog table also exposes the partition columns ``period_start`` and ``home_bucket``.
    If ``name`` is omitted, it is derived from the location.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        name: str | None = None,
        layout: Layout | None = None,
    ) -> None:
        super().__init__(spark, location, schema.READINGS, "ts", layout)
        self.name = (
            name or f"readings_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        )
        if not spark.catalog.tableExists(self.name):
            spark.sql(
                f"""CREATE TABLE IDENTIFIER(?) ({self.schema}) USING parquet
                    PARTITIONED BY ({PARTITION_SCHEMA}) LOCATION ?""",
                [self.name, files.qualify_path(spark, self.data_location)],
            )
        elif not files.is_same_path(
            spark, self._catalog_location(), self.data_location
        ):
            raise TableNameConflictError(
                f"The name {self.name} belongs to a table that lies elsewhere."
            )
        if files.exists(spark, self.data_location):
            self._update_catalog()

    def table(
        self,
        date_range: tuple[date, date] | None = None,
        homes: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the catalog table, optionally filtered by ``date_range`` and ``homes``.

        ``date_range`` is inclusive at both ends. Both filters use partition pruning.
        """
        self.require_whole()
        df = self.spark.table(self.name)
        layout = self.layout
        if date_range:
            start, end = map(F.lit, date_range)
            df = df.where(
                F.col("period_start").between(layout.period_start(start), end)
            )
            df = df.where(clock.is_in_date_range("ts", *date_range))
        if homes is not None:
            buckets = [layout.home_bucket(F.lit(home_id)) for home_id in homes]
            df = df.where(
                F.col("home_bucket").isin(buckets) & F.col("home_id").isin(*homes)
            )
        return df.select(*self.columns)

    def recover(self) -> bool:
        """Complete any pending swap and sync the resulting partitions to the catalog."""
        if has_changed := super().recover():
            self._update_catalog()
        return has_changed

    def load(self, readings: DataFrame) -> None:
        """Overwrite the table with ``readings`` after validating the primary key."""
        self.replace(readings, check=require_primary_key)

    def _update_catalog(self) -> None:
        self.spark.sql("REPAIR TABLE IDENTIFIER(?) SYNC PARTITIONS", [self.name])

    def _catalog_location(self) -> str:
        details = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(?)", [self.name]
        ).collect()
        return next(
            (row.data_type for row in details if row.col_name == "Location"), "/"
        )


def require_primary_key(readings: DataFrame) -> None:
    """Raise :class:`PrimaryKeyError` on null or duplicate keys, which Parquet does not reject."""
    violation = find_key_violations(readings, schema.READING_KEY).first()
    if violation:
        raise PrimaryKeyError(
            f"The key (home_id={violation.home_id}, ts={violation.ts}) is null or repeated: "
            f"it has {violation.copies} row(s). Nothing was loaded."
        )


def create_working_copy(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse in the scratch directory, seeded with the readings in ``data_dir``."""
    warehouse = Warehouse(spark, new_workspace(spark, "warehouse"))
    warehouse.replace(tables.READINGS.read(spark, data_dir))
    return warehouse
