"""Near-duplicate detection using the Hamming distance between SimHash fingerprints.

Fingerprints are deduplicated first. The top levels of a vantage-point tree, fitted on a bounded
sample, assign the distinct fingerprints to shards that overlap at their boundaries. Each shard is
then searched with its own tree. The sample only affects shard balance, so no pair is missed.

Null text is treated as empty, and texts with no words have fingerprint 0. Every row gets a result,
regardless of ID. A component ID is null only if all IDs in the group are null. Empty input
produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hearthline.llm.batches import apply_to_texts, broadcast, map_batches
from hearthline.llm.components import connected_components, union_find
from hearthline.llm.corpus import (
    ROW_KEY,
    join_on_row_key,
    row_key_columns,
    checkpoint_to_table,
)
from hearthline.llm.vantage_tree import ShardTree, find_pairs_within_radius
from hearthline.operators.joins import join_salted, salt_mask_agg

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_SAMPLE_SIZE = 2**18

_SEED = 42
_SAMPLE_FRACTION = 1 / 64
_SAMPLE_PER_SHARD = 64
_VOTE_BATCH_SIZE = 2**16 - 1
_BATCHES_PER_ROUTING_PASS = 100
_UNION_BATCH_SIZE = 1000


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)), "<u8"
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * votes > len(hashes)).tobytes()


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a bigint: the bitwise majority of its XXH64 shingle hashes.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A shingle is ``shingle_words``
    words joined by spaces, or all words of a shorter text. Shingles are weighted by frequency.
    """

    def compute_fingerprints(texts: list[bytes]) -> np.ndarray:
        return np.frombuffer(
            b"".join(_compute_fingerprint(text, shingle_words) for text in texts), "<i8"
        )

    return apply_to_texts(compute_fingerprints, text, "bigint")


def _fingerprints_to_numpy(table: pa.Table) -> np.ndarray:
    return table["fingerprint"].to_numpy().view(np.uint64)


def _assign_shards(
    fingerprints: DataFrame, max_distance: int, max_sample: int
) -> DataFrame:
    """Assign distinct fingerprints to shards, with one row per ``shard`` and ``fingerprint``."""
    fraction = min(_SAMPLE_FRACTION, max_sample / max(1, fingerprints.count()))
    is_sampled = F.pmod(F.xxhash64("fingerprint"), F.lit(2**62)) < int(fraction * 2**62)
    sample = _fingerprints_to_numpy(
        fingerprints.where(is_sampled).select("fingerprint").limit(max_sample).toArrow()
    )
    tree = broadcast(
        fingerprints.sparkSession,
        ShardTree.fit(sample, max_distance, _SAMPLE_PER_SHARD),
    )

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in batched(batches, _BATCHES_PER_ROUTING_PASS):
            for shard, points in tree.value.route(
                _fingerprints_to_numpy(pa.Table.from_batches(chunk))
            ):
                yield [np.full(len(points), shard), points.view(np.int64)]

    return map_batches(
        fingerprints.select("fingerprint"),
        route_to_shards,
        "shard int, fingerprint bigint",
    )


def _find_spanning_edges(shard: pa.Table, max_distance: int) -> pa.Table:
    """Return a spanning forest of the shard's matching pairs, at most one edge per fingerprint."""
    points = np.sort(_fingerprints_to_numpy(shard))
    roots = np.arange(len(points))
    for leaf_pairs in batched(
        find_pairs_within_radius(points, max_distance), _UNION_BATCH_SIZE
    ):
        roots = union_find(
            roots, np.searchsorted(points, np.concatenate(leaf_pairs, axis=1))
        )
    non_roots = np.flatnonzero(roots != np.arange(len(points)))
    signed_points = points.view(np.int64)
    return pa.table(
        {"one": signed_points[non_roots], "other": signed_points[roots[non_roots]]}
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, max_sample: int
) -> DataFrame:
    """Return each row's key, ``doc_id``, ``fingerprint`` and connected component ``root``."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    hashed_docs = checkpoint_to_table(
        docs.select(*row_key_columns(), "doc_id", fingerprint), "fingerprints"
    )
    distinct_fingerprints = checkpoint_to_table(
        hashed_docs.groupBy("fingerprint").agg(salt_mask_agg("row_id")), "fingerprints"
    )
    shards = _assign_shards(distinct_fingerprints, max_distance, max_sample).groupBy(
        "shard"
    )
    edges = shards.applyInArrow(
        lambda shard: _find_spanning_edges(shard, max_distance),
        "one bigint, other bigint",
    )
    roots = (
        connected_components(edges)
        .toDF("fingerprint", "root")
        .join(distinct_fingerprints, "fingerprint")
    )
    joined = join_salted(hashed_docs, roots, ["fingerprint"], "row_id")
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_sample: int = MAX_SAMPLE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest ``doc_id`` in the connected component. About 1 in 64 distinct
    fingerprints, capped at ``max_sample``, are collected to the driver to fit the shard tree.
    """
    components = checkpoint_to_table(
        _assign_components(docs, shingle_words, max_distance, max_sample), "groups"
    )
    component_ids = components.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), salt_mask_agg("row_id")
    )
    labeled_docs = join_salted(components, component_ids, ["root"], "row_id")
    return labeled_docs.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_sample: int = MAX_SAMPLE_SIZE,
) -> DataFrame:
    """Keep the row with the smallest ID in each group from :func:`find_near_duplicate_groups`.

    All columns are preserved. Ties on ID are broken by a hash of the text.
    """
    components = _assign_components(docs, shingle_words, max_distance, max_sample)
    canonical_keys = (
        components.groupBy("root")
        .agg(F.min(F.struct(*ROW_KEY)).alias("first"))
        .select("first.*")
    )
    return (
        join_on_row_key(docs, canonical_keys, "semi")
        .dropDuplicates(ROW_KEY)
        .select("doc.*")
    )
