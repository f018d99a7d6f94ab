"""Checkpointing and caching of intermediate results, tolerant of executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.errors import MissingSharedDirectoryError

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the shared scratch directory, setting it as the checkpoint directory if none is set.

    Local sessions fall back to a temporary directory; all others must configure one.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not sc.master.startswith("local"):
            raise MissingSharedDirectoryError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach."
            )
        scratch_dir = tempfile.mkdtemp(prefix="hearthline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_workspace(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the scratch directory, truncating the lineage."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame, prefix: str, **options: str) -> DataFrame:
    """Like :func:`materialize`, but write Parquet, for rows that will be joined to a large table.

    File sizes let Spark broadcast the result if it is under the broadcast threshold, which
    avoids shuffling the large table. ``options`` are passed to the writer.
    """
    location = new_workspace(rows.sparkSession, prefix)
    rows.write.options(**options).parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lost partitions are recomputed from their lineage.

    Each row is cached as a single struct, because a batch is read too few times to justify the
    cost of per-column compression.
    """
    packed_df = rows.select(F.struct("*").alias("row")).persist()
    try:
        yield packed_df.select("row.*")
    finally:
        packed_df.unpersist()
