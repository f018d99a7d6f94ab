"""Row keys, joins and checkpointing for document tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.llm.batches import encode_utf8
from hearthline.operators.reshape import with_columns_evaluated_once
from hearthline.sources.scratch import new_workspace

# Rows are keyed by id and text hash, so different texts stay distinct even with null or duplicate
# ids. Rows with a null id sort last by this key.
ROW_KEY = ["row_id", "row_hash"]
ROW_KEY_SCHEMA = "row_id bigint, row_hash bigint"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def row_key_columns() -> list[Column]:
    """Build the ``ROW_KEY`` columns from ``doc_id`` and ``text``. They are never null."""
    doc_id = F.col("doc_id").cast("bigint")
    return [
        F.coalesce(doc_id, F.lit(2**63 - 1)).alias("row_id"),
        F.xxhash64(doc_id, encode_utf8("text")).alias("row_hash"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each document's row key and its ``text`` as bytes."""
    return docs.select(*row_key_columns(), encode_utf8("text").alias("text"))


def join_on_row_key(
    docs: DataFrame, keyed_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to ``keyed_df`` on ``ROW_KEY``.

    The columns of ``docs`` are nested in the ``doc`` struct to avoid name collisions.
    """
    return docs.select(*row_key_columns(), F.struct("*").alias("doc")).join(
        keyed_df, ROW_KEY, how
    )


def replace_text(joined_df: DataFrame, text: Column) -> DataFrame:
    """Return the documents from :func:`join_on_row_key` with new text and updated ``n_chars``."""
    doc = F.col("doc").withField("text", F.col("new_text"))
    doc_schema = joined_df.schema["doc"].dataType
    if "n_chars" in doc_schema.names:
        n_chars = F.when(
            F.col("new_text").eqNullSafe(F.col("doc.text")), F.col("doc.n_chars")
        )
        length = F.char_length("new_text").cast(doc_schema["n_chars"].dataType)
        doc = doc.withField("n_chars", n_chars.otherwise(length))
    return (
        with_columns_evaluated_once(joined_df, new_text=text)
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def checkpoint_to_table(df: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``df`` to a new table in the shared scratch directory and read it back.

    This truncates lineage, so losing an executor causes no upstream recomputation. Upstream
    shuffle files are released immediately, which matters when they hold a copy of the corpus.
    """
    spark = df.sparkSession
    location = new_workspace(spark, label)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(location, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(location)
