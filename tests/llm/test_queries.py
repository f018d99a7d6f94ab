"""Test queries against reference SQL and on empty tables, and the pipeline on injected cases."""

from __future__ import annotations

import hashlib

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hearthline.llm import queries, sql
from hearthline.llm.corpus import checkpoint_to_table
from tests.llm.support import (
    make_overlapping_docs,
    random_text,
    to_document_rows,
    run_duckdb_query,
    write_tables,
)
from tests.support import assert_same_table, collect_sorted

QUERIES = [query for name, query in vars(queries).items() if name.startswith("query_")]


@pytest.fixture(params=["sample", "odd"])
def folder(request, sample_data, tmp_path) -> str:
    if request.param == "sample":
        return str(sample_data / "sf0.01")
    docs = make_overlapping_docs(1, ["a", "B,", "é", "É\n", "c_d", "7"], 150, " ")
    items = [
        *enumerate(text for _, text in docs[5:20]),
        (30, "7 a"),
        (31, None),
        (32, "7 a"),
    ]
    return write_tables(
        tmp_path, documents=to_document_rows([*docs, (9000, None)]), benchmark=items
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.query_benchmark_overlap, sql.BENCHMARK_OVERLAP_SQL, id="benchmark"
        ),
        pytest.param(
            queries.query_repeated_words, sql.REPEATED_WORDS_SQL, id="repeats"
        ),
    ],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    assert_same_table(
        query(spark, folder).toArrow(), run_duckdb_query(folder, statement)
    )


def test_removes_all_copies_of_400_byte_repeat_but_keeps_399(spark, tmp_path):
    text_400 = random_text("long", 99)[:400]
    text_399 = random_text("short", 99)[:399]
    docs = [
        (1, f"é{text_400}-{text_400}"),
        (2, f"<{text_399}>"),
        (3, f"[{text_399}]"),
        (4, None),
    ]
    expected_texts = ["é-", docs[1][1], docs[2][1], ""]
    expected_stats = [(1, 803, 800, 2), (2, 401, 0, 0), (3, 401, 0, 0), (4, 0, 0, 0)]
    result_df = queries.query_repeated_bytes(
        spark, write_tables(tmp_path, documents=to_document_rows(docs))
    )
    digests = (hashlib.sha256(text.encode()).hexdigest() for text in expected_texts)
    assert collect_sorted(result_df) == [
        (*row, digest) for row, digest in zip(expected_stats, digests)
    ]


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []


def test_each_pipeline_stage_applies_expected_changes(spark, sample_data, tmp_path):
    tables = {
        name: [tuple(row.values()) for row in pq.read_table(file).to_pylist()]
        for name in ("documents", "labels", "benchmark")
        for file in [sample_data / "sf0.01" / f"{name}.parquet"]
    }

    def make_prose(seed: str, num_words: int) -> str:
        return (
            random_text(seed, num_words).translate(
                str.maketrans("0123456789", "aeiouthnrs")
            )
            + "."
        )

    # All of these documents, including the toxic one, are synthetic test data.
    clean_text = make_prose("clean", 300)
    passage = make_prose("passage", 51)
    benchmark_text = tables["benchmark"][0][1]
    injected_docs = {
        9001: clean_text,
        9002: f"{make_prose('abuse', 90)} stupid idiot, pathetic loser, worthless trash, moron, scum",
        9003: clean_text.replace(" ", "\n", 5),
        9004: f"{make_prose('first', 90)} {passage}",
        9005: f"{passage}\n{make_prose('second', 90)}",
        9006: f"{make_prose('leak', 90)} {benchmark_text}",
    }
    tables["documents"] += to_document_rows(injected_docs.items())
    data_dir = write_tables(tmp_path, **tables)

    docs_df = input_df = queries.read_table(spark, data_dir, "documents")
    expected_changes = [
        {9002: None},
        {9003: None},
        {9005: injected_docs[9005].removeprefix(passage)},
        {9006: None},
    ]
    for (name, stage), changes in zip(corpus_pipeline.STAGES, expected_changes):
        docs_df = checkpoint_to_table(stage(spark, docs_df, data_dir), name)
        injected_docs = {
            doc_id: text for doc_id, text in (injected_docs | changes).items() if text
        }
        assert docs_df.dtypes == input_df.dtypes
        assert (
            dict(collect_sorted(docs_df.where("doc_id > 9000"), "doc_id", "text"))
            == injected_docs
        )
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert collect_sorted(pieces_df.where("start = 0"), "doc_id") == collect_sorted(
        docs_df, "doc_id"
    )
