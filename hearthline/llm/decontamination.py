"""Detect benchmark items in a corpus to keep test data out of the training set.

Items are split into passages and matched to documents using ``passage_index``. One pass over the
corpus counts shingle frequencies, and a second searches for matches. Neither shuffles the corpus.
Passages are broadcast in blocks of bounded size, and each block costs two passes.

Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A null text has
no words, and an item without words matches nothing. An item with a null id still matches but is
not listed, and items that share an id count as one. Each document row is evaluated on its own
text, regardless of its id. If there are no items, no document is contaminated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.llm.batches import (
    apply_to_texts,
    broadcast,
    map_batches,
    iter_text_slices,
    values_of,
)
from hearthline.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    join_on_row_key,
    select_keyed_texts,
    row_key_columns,
    checkpoint_to_table,
)
from hearthline.llm.passage_index import PassageIndex, Shingler
from hearthline.llm.words import ALPHANUMERIC_TABLE, Words

PASSAGE_WORDS = 10
SHINGLE_WORDS = 3
BLOCK_BYTES = 32 * 2**20

_MATCHES_SCHEMA = (
    f"{ROW_KEY_SCHEMA}, passage_no bigint, start int, stop int, "
    "containment double, verbatim boolean"
)


def _extract_passages(items: DataFrame, passage_words: int | None) -> DataFrame:
    """Return the distinct (``item_id``, ``passage``) pairs of the benchmark items."""

    def split_passages(text: bytes) -> list[bytes]:
        words = text.translate(ALPHANUMERIC_TABLE).split()
        size = min(passage_words or len(words), len(words))
        starts = range(len(words) - size + 1) if words else ()
        return [b" ".join(words[start : start + size]) for start in starts]

    passages = apply_to_texts(
        lambda texts: list(map(split_passages, texts)), "text", "array<binary>"
    )
    return items.select("item_id", F.explode(passages).alias("passage")).distinct()


def _count_shingle_frequencies(texts_df: DataFrame, shingler: Shingler) -> np.ndarray:
    shingler_bc = broadcast(texts_df.sparkSession, shingler)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counts = np.zeros(shingler_bc.value.count, np.int64)
        for _, texts in iter_text_slices(batches):
            shingles = shingler_bc.value.code(texts).shingles
            np.add.at(counts, shingles[shingles >= 0], 1)
        yield [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts_df = map_batches(
        texts_df.select("text"), count_partition, "shingle bigint, n bigint"
    )
    totals = partial_counts_df.groupBy("shingle").agg(F.sum("n").alias("n")).toArrow()
    shingler_bc.destroy()
    frequencies = np.zeros(shingler.count, np.int64)
    frequencies[totals["shingle"].to_numpy()] = totals["n"].to_numpy()
    return frequencies


def _search_block(
    texts_df: DataFrame, block: pa.Table, shingle_words: int, threshold: float
) -> DataFrame:
    spark = texts_df.sparkSession
    passages = values_of(block["passage"])
    shingler = Shingler(passages, shingle_words)
    frequencies = _count_shingle_frequencies(texts_df, shingler)
    index_bc = broadcast(
        spark, PassageIndex(passages, shingler, frequencies, threshold)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch, texts in iter_text_slices(batches):
            for row_indices, *match_columns in index_bc.value.search(texts):
                yield [*batch.select(ROW_KEY).take(row_indices).columns, *match_columns]

    item_lookup = pa.table(
        {"passage_no": np.arange(len(passages)), "item_ids": block["item_ids"]}
    )
    joined_df = map_batches(texts_df, search_partition, _MATCHES_SCHEMA).join(
        F.broadcast(spark.createDataFrame(item_lookup)), "passage_no"
    )
    matches = checkpoint_to_table(joined_df.drop("passage_no").distinct(), "matches")
    index_bc.destroy()
    return matches


def find_matches(
    docs: DataFrame,
    items: DataFrame,
    passage_words: int | None = PASSAGE_WORDS,
    threshold: float = 1.0,
    shingle_words: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find document windows with at least ``threshold`` of an equal-length passage's shingles.

    A passage is any ``passage_words`` consecutive words of an item, or the whole item if it is
    shorter or ``passage_words`` is None. Each match has the document's row key, the window's word
    range ``[start, stop)``, the ``containment`` score, a ``verbatim`` flag for exact matches, and
    the ``item_ids`` containing the passage. Each block holds about ``block_bytes`` of passages.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold is a share above 0 and at most 1.")
    passages_df = checkpoint_to_table(
        _extract_passages(items, passage_words), "passages"
    )
    (total_bytes,) = passages_df.select(F.sum(F.length("passage"))).first()
    num_blocks = math.ceil((total_bytes or 0) / block_bytes)
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    grouped_df = passages_df.groupBy("passage").agg(item_ids)

    item_ids_type = grouped_df.schema["item_ids"].dataType.simpleString()
    match_dfs = [
        docs.sparkSession.createDataFrame(
            [], f"{_MATCHES_SCHEMA}, item_ids {item_ids_type}"
        ).limit(0)
    ]
    for block_id in range(num_blocks):
        block = grouped_df.where(
            F.pmod(F.xxhash64("passage"), F.lit(num_blocks)) == block_id
        ).toArrow()
        if block.num_rows:
            match_dfs.append(
                _search_block(select_keyed_texts(docs), block, shingle_words, threshold)
            )
    return reduce(DataFrame.unionByName, (df.drop("passage_no") for df in match_dfs))


def build_contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Report each row's ``doc_id``, ``n_words``, matched word count ``n_hit`` and ``item_ids``."""
    hit_positions = F.array_distinct(
        F.flatten(F.collect_set(F.sequence("start", F.col("stop") - 1)))
    )
    item_ids = F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids"))))
    hits_df = matches.groupBy(*ROW_KEY).agg(
        F.size(hit_positions).alias("n_hit"), item_ids.alias("item_ids")
    )
    n_words = apply_to_texts(lambda texts: Words(texts).counts, "text", "bigint")
    word_counts_df = docs.select(*row_key_columns(), "doc_id", n_words.alias("n_words"))
    return word_counts_df.join(hits_df, ROW_KEY, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop documents that appear in ``matches``, preserving all columns."""
    contaminated_df = checkpoint_to_table(
        matches.select(*ROW_KEY).distinct(), "contaminated"
    )
    return join_on_row_key(docs, contaminated_df, "anti").select("doc.*")
