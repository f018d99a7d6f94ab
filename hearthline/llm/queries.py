"""Queries that run each operator on the full tables in a data directory and return flat columns.

The tables are ``documents``, ``labels``, ``benchmark`` and ``pages``, stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.llm import (
    decontamination,
    html_extraction,
    licenses,
    packing,
    quality,
    repeats,
    simhash,
    suffix_array,
    suffix_tree,
    transactions,
    warc,
)
from hearthline.llm.batches import apply_to_texts, encode_utf8
from hearthline.sources.scratch import new_workspace


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def query_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = html_extraction.extract_page_texts(pages)
    return extracted.withColumn("n_chars", F.char_length("text").cast("bigint"))


def query_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    docs = read_table(spark, data_dir, "documents")
    matches = decontamination.find_matches(
        docs, read_table(spark, data_dir, "benchmark")
    )
    report = decontamination.build_contamination_report(docs, matches.where("verbatim"))
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def query_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest ID in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def query_license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses. ``score`` is the fraction of its words covered by matches.

    The base columns count only short phrases; ``labels`` also includes notices and full texts.
    """

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches.label)), ",")

    phrase_matches = F.filter("matches", lambda match: match.kind == "phrase")
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(phrase_matches).cast("bigint").alias("n_base"),
        F.array_min(phrase_matches.start).alias("first_word"),
        F.array_max(phrase_matches.start).alias("last_word"),
        format_labels(phrase_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.col("coverage").alias("score"),
    )


def query_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each piece."""
    sequences = packing.pack_documents(read_table(spark, data_dir, "documents"))
    return packing.explode_pieces(sequences).drop("ids")


def query_archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read back the capture metadata for each page."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = new_workspace(spark, "archives")
    warc.write_archives(pages, archive_dir)
    captures = transactions.assemble_captures(
        warc.read_records(spark, archive_dir, payloads=False)
    )

    def get_page_id(metadata_col: str) -> Column:
        field = transactions.get_metadata_field(metadata_col, warc.PAGE_ID_FIELD)
        return field.cast(pages.schema["page_id"].dataType)

    payload_capture = F.coalesce("original.capture", "capture")
    return transactions.resolve_revisits(captures).select(
        get_page_id("metadata").alias("page_id"),
        payload_capture.payload_bytes.alias("payload_bytes"),
        payload_capture.payload_digest.alias("payload_digest"),
        "capture.record_type",
        get_page_id("original.metadata").alias("refers_to"),
    )


def query_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats for removing all copies of repeated 400-byte substrings."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return suffix_array.find_repeated_bytes(docs, keep_first=False).select(
        "doc.doc_id",
        F.length(encode_utf8("doc.text")).cast("bigint").alias("n_bytes"),
        repeats.count_units_in_spans().alias("n_removed"),
        F.coalesce(F.array_size("spans"), F.lit(0)).cast("bigint").alias("n_spans"),
        F.sha2(suffix_array.deduplicated_bytes(), 256).alias("kept_sha256"),
    )


def query_quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade (0 = toxic, 1 = junk, 2 = clean) and ``keep`` flag."""
    docs = read_table(spark, data_dir, "documents")
    ratings = quality.ratings_from_flags(read_table(spark, data_dir, "labels"))
    return quality.grade_documents(docs, quality.fit_quality_model(docs, ratings))


def query_repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats for removing all copies of repeated 35-word sequences."""

    def count_and_join_words(texts: list[bytes]) -> list[tuple]:
        return [(len(words), b" ".join(words)) for words in map(bytes.split, texts)]

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    retained_words = apply_to_texts(
        count_and_join_words, "kept_text", "struct<n_words: bigint, words: binary>"
    )
    deduplicated = suffix_tree.find_repeated_words(docs).withColumn(
        "kept", retained_words
    )
    return deduplicated.select(
        "doc.doc_id",
        (F.col("kept.n_words") + repeats.count_units_in_spans()).alias("n_words"),
        repeats.count_units_in_spans().alias("n_removed"),
        F.sha2("kept.words", 256).alias("kept_sha256"),
    )
