"""Helpers for building small synthetic corpora for the text operator tests."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_ID = pa.int64()
_TEXT = pa.string()
_FLAG = pa.int32()
SCHEMAS = {
    "documents": {
        "doc_id": _ID,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _ID,
    },
    "benchmark": {"item_id": _ID, "text": _TEXT},
    "labels": {"doc_id": _ID, "quality": _FLAG, "toxic": _FLAG},
    "pages": {"page_id": _ID, "url": _TEXT, "html": _TEXT},
}

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "row_id row_hash doc spans bounds prefix start root shard meeting grade lists assessment scan "
    "content capture original new_text kept_text component_id"
).split()

Doc = tuple[int | None, str | None]


def arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named schema, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table_name], row)) for row in rows],
        pa.schema(SCHEMAS[table_name]),
    )


def table(spark: SparkSession, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame with the named schema plus ``CONFLICTING_COLUMNS``."""
    df = spark.createDataFrame(arrow_table(table_name, rows)).repartition(3)
    return df.selectExpr(
        "*", *(f"'{column}' AS {column}" for column in CONFLICTING_COLUMNS)
    )


def to_document_rows(docs: Iterable[Doc]) -> list[tuple]:
    """Expand ``(doc_id, text)`` pairs into full rows of the ``documents`` table."""
    return [
        (doc_id, text, "en", None, text and len(text) or 0) for doc_id, text in docs
    ]


def documents(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Build a ``documents`` DataFrame from ``(doc_id, text)`` pairs using :func:`table`."""
    return table(spark, "documents", to_document_rows(docs))


def write_tables(data_dir: Path, **table_rows: Iterable[tuple]) -> str:
    """Write all four tables as Parquet and return the directory. Omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, table_rows.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_duckdb_query(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(statement).to_arrow_table()


def random_text(seed: object, num_words: int, vocab_size: int = 50_000) -> str:
    """Generate a string of random words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_overlapping_docs(
    seed: int, vocab: list[str], num_docs: int, sep: str = ""
) -> list[Doc]:
    """Generate documents that copy spans from earlier ones to create varied overlapping repeats."""
    rng, token_lists = random.Random(seed), [[]]
    for _ in range(num_docs):
        tokens = []
        for _ in range(rng.randrange(5)):
            source_tokens = rng.choice(token_lists)
            start = rng.randrange(len(source_tokens) + 1)
            tokens += source_tokens[start : start + rng.randrange(60)] + rng.choices(
                vocab, k=rng.randrange(25)
            )
        token_lists.append(tokens)
    return list(
        zip(rng.sample(range(-50, 5000), num_docs), map(sep.join, token_lists[1:]))
    )
