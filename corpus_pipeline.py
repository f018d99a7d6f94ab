"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and ``sf_dir``, the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last returns documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.llm import decontamination, packing, quality, simhash, suffix_array
from hearthline.llm.corpus import checkpoint_to_table
from hearthline.llm.queries import read_table

# Short enough to catch any 50-word passage, but long enough to avoid chance matches.
MIN_REPEAT_BYTES = 200


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely to be junk or toxic than clean."""
    ratings = quality.ratings_from_flags(read_table(spark, sf_dir, "labels"))
    training_docs = read_table(spark, sf_dir, "documents")
    return quality.select_documents(
        docs, quality.fit_quality_model(training_docs, ratings)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long passages, keeping the first occurrence, and drop documents left blank."""
    deduplicated = suffix_array.remove_repeated_bytes(docs, MIN_REPEAT_BYTES)
    return deduplicated.where(F.col("text").rlike(r"\S"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a verbatim match with the benchmark."""
    matches = decontamination.find_matches(docs, read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, matches.where("verbatim"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack related documents into sequences and return one row per piece with its token IDs."""
    return packing.explode_pieces(packing.pack_documents(docs))


STAGES = [
    ("quality_classifier", keep_clean),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing to Parquet between stages."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        docs = checkpoint_to_table(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)
