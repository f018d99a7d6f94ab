"""Pack related documents into training sequences using lexical retrieval.

Documents are partitioned into shards of bounded size, so that those sharing distinctive terms tend
to be co-located. Each shard builds a BM25 index using corpus-wide statistics. The first document
in a sequence is its seed, and the seed's highest-scoring unused neighbours fill the rest. The last
of them overflows into the next sequence and becomes its seed, so only the last sequence of a shard
needs padding.

Deduplicate the input first, since duplicates are each other's nearest neighbours. Null texts are
treated as empty and contribute only the end id. Every row is packed, including rows with null or
duplicate ids. Ties go to the smaller id, and the result is independent of input partitioning unless
many rows share an id. Empty input produces no sequences.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.llm import ragged
from hearthline.llm.batches import apply_to_texts, broadcast, encode_utf8, values_of
from hearthline.llm.bm25 import TERM_BITS, CorpusStatistics, InvertedIndex
from hearthline.llm.corpus import checkpoint_to_table
from hearthline.llm.token_ids import TokenEncoder
from hearthline.llm.words import mix64

SEQUENCE_LENGTH = 1024
SHARD_BYTES = 2 * 2**20

# Per-row overhead added to the text size, which bounds the number of rows in a shard.
_ROW_BYTES = 256
# Fraction of a shard that documents with one routing term may fill. Larger groups are salted.
_CLUSTER_SHARD_FRACTION = 1 / 8
# Salt ids with more rows than this, so rows with identical id and text do not skew one shard.
_ROWS_PER_ID = 64
_ID_BUCKETS = 2**16
_SEQUENCES_PER_SHARD = 2**32
_ID_BYTES = 4

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCES_SCHEMA = (
    "sequence_id bigint, ids binary, "
    f"pieces array<struct<{', '.join(f'{name}: bigint' for name in _PIECE_FIELDS)}>>"
)


def _sample_routing_terms(texts: list[bytes], stats: CorpusStatistics) -> pa.Array:
    """Sample one routing ``term`` per text, along with its document frequency (``documents``).

    Uses weighted MinHash: each term has a fixed exponential draw, which is divided by its weight,
    and the minimum is selected. Texts therefore select the same term with a probability close to
    their weighted overlap. The term is -1 for texts without words.
    """
    row, term, weight = stats.postings(texts)
    uniform = ((mix64(term.view(np.uint64)) >> 41).astype(np.float32) + 0.5) / 2**23
    sampling_keys = (-np.log(uniform) / np.maximum(weight, 1e-9)).astype(np.float32)
    sampling_keys[stats.frequencies[term] < 2] = np.inf
    # Positive floats sort in the same order as their bit patterns.
    packed_keys = sampling_keys.view(np.int32).astype(np.int64) << TERM_BITS | term
    row_starts = np.flatnonzero(np.diff(row, prepend=-1))
    terms = np.full(len(texts), -1)
    terms[row[row_starts]] = np.minimum.reduceat(packed_keys, row_starts) % 2**TERM_BITS
    doc_frequencies = np.where(
        terms >= 0, stats.frequencies[terms], stats.documents
    ).astype(float)
    return pa.StructArray.from_arrays([terms, doc_frequencies], ["term", "documents"])


def _salt_skewed_ids(df: DataFrame) -> DataFrame:
    """Add a ``copy`` salt column that distinguishes rows with skewed ids and is mostly null.

    Skewed ids are tracked in a fixed number of hash buckets. Salted rows are checkpointed so that
    task retries assign them to the same shards.
    """
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(_ID_BUCKETS))
    skewed_ids_df = df.groupBy("doc_id").count().where(F.col("count") > _ROWS_PER_ID)
    hot_buckets = [
        bucket_id for (bucket_id,) in skewed_ids_df.select(bucket).distinct().collect()
    ]
    df = df.withColumn("copy", F.lit(None).cast("bigint"))
    if not hot_buckets:
        return df
    salted_df = df.where(bucket.isin(hot_buckets)).withColumn(
        "copy", F.monotonically_increasing_id()
    )
    return df.where(~bucket.isin(hot_buckets)).union(
        checkpoint_to_table(salted_df, "copies")
    )


def _assign_shards(
    texts_df: DataFrame, stats_bc: Broadcast, shard_bytes: int
) -> DataFrame:
    stats = stats_bc.value
    num_shards = math.ceil((stats.bytes + stats.documents * _ROW_BYTES) / shard_bytes)
    routing_term = apply_to_texts(
        lambda batch: _sample_routing_terms(batch, stats_bc.value),
        "text",
        "struct<term: bigint, documents: double>",
    )
    size_class = F.pow(2, F.ceil(F.log2(F.length("text") + _ROW_BYTES)))
    num_salts = F.ceil(
        F.col("meeting.documents")
        * size_class
        / (shard_bytes * _CLUSTER_SHARD_FRACTION)
    )
    salt = F.pmod(F.xxhash64("doc_id", "text", "copy"), num_salts)
    shard = F.pmod(F.xxhash64("meeting.term", salt), F.lit(max(1, num_shards)))
    routed_df = _salt_skewed_ids(texts_df).withColumn("meeting", routing_term)
    return routed_df.select("doc_id", "text", shard.alias("shard"))


def order_by_retrieval(
    index: InvertedIndex, sizes: list[int], length: int
) -> list[int]:
    """Return document indices in greedy packing order for sequences of ``length`` tokens."""
    order, num_tokens = [0], sizes[0]
    used = np.zeros(len(sizes), bool)
    used[0] = True
    while len(order) < len(sizes):
        scores = np.where(used, -np.inf, index.scores(order[-1]))
        sequence_end = (num_tokens // length + 1) * length
        while num_tokens < sequence_end and len(order) < len(sizes):
            best_doc = int(scores.argmax())
            order.append(best_doc)
            used[best_doc], scores[best_doc] = True, -np.inf
            num_tokens += sizes[best_doc]
    return order


def _pack_shard(
    shard: pa.Table,
    stats: CorpusStatistics,
    encoder: TokenEncoder,
    length: int,
    end_id: int,
) -> pa.Table:
    shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    texts = values_of(shard["text"])
    token_ids, offsets = encoder.encode(texts)
    token_ids, sizes = np.insert(token_ids, offsets[1:], end_id), np.diff(offsets) + 1
    index = InvertedIndex(stats.postings(texts), len(texts))
    order = np.array(order_by_retrieval(index, sizes.tolist(), length))
    tokens_by_doc = np.split(token_ids.astype("<u4", copy=False), np.cumsum(sizes)[:-1])
    token_ids = np.concatenate([tokens_by_doc[row] for row in order])

    document_starts = ragged.row_offsets(sizes[order])[:-1]
    sequence_starts = np.arange(0, len(token_ids), length)
    piece_starts = np.union1d(document_starts, sequence_starts)
    doc_positions = np.searchsorted(document_starts, piece_starts, "right") - 1
    fields = [
        shard["doc_id"].take(order[doc_positions]).combine_chunks(),
        piece_starts - document_starts[doc_positions],
        np.diff(piece_starts, append=len(token_ids)),
        sizes[order[doc_positions]],
        piece_starts % length,
    ]
    pieces = pa.StructArray.from_arrays(fields, _PIECE_FIELDS)
    bounds = np.append(sequence_starts, len(token_ids))
    first_sequence_id = shard["shard"][0].as_py() * _SEQUENCES_PER_SHARD
    return pa.table(
        {
            "sequence_id": first_sequence_id + np.arange(len(sequence_starts)),
            "ids": [
                token_ids[start : start + length].tobytes() for start in sequence_starts
            ],
            "pieces": pa.ListArray.from_arrays(
                np.searchsorted(piece_starts, bounds), pieces
            ),
        }
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack each document once, followed by ``end_id``, into sequences of at most ``length`` tokens.

    Each output row has a unique ``sequence_id``, its token ``ids`` as unpadded little-endian 32-bit
    integers, and its ordered ``pieces``. A piece is a span of ``length`` tokens that begins at
    ``start`` in document ``doc_id`` and at ``offset`` in the sequence. ``doc_tokens`` is that
    document's total token count.
    """
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), encode_utf8("text").alias("text")
    )
    stats_bc = broadcast(docs.sparkSession, CorpusStatistics.of(texts_df))
    encoder_bc = broadcast(docs.sparkSession, TokenEncoder(tokenizer_path))

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, stats_bc.value, encoder_bc.value, length, end_id)

    return (
        _assign_shards(texts_df, stats_bc, shard_bytes)
        .groupBy("shard")
        .applyInArrow(pack, _SEQUENCES_SCHEMA)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its token ``ids`` and their CRC32 checksum."""
    token_ids = F.substring(
        "ids", F.col("offset") * _ID_BYTES + 1, F.col("length") * _ID_BYTES
    )
    pieces_df = sequences.select("sequence_id", "ids", F.inline("pieces")).withColumn(
        "ids", token_ids
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
