"""Test token IDs against the reference tokenizer, BM25 scoring, and the packing round trip."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hearthline.llm import packing
from hearthline.llm.bm25 import CorpusStatistics, InvertedIndex
from hearthline.llm.corpus import select_keyed_texts
from hearthline.llm.token_ids import DEFAULT_VOCABULARY, TokenEncoder
from tests.llm.support import documents, random_text
from tests.support import collect_sorted

EDGE_CASE_FRAGMENTS = [
    *"aZ9 \n\t\r.'|\0éà×÷ßЖ語😀\x1c\x85\xa0\u2003\u2028\u3000\u0301",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@cache
def tokenizers_for(name: str) -> tuple[TokenEncoder, Tokenizer]:
    path = str(Path(os.environ["TOKENIZER_DIR"]) / name)
    return TokenEncoder(path), Tokenizer.from_file(path)


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
@settings(max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_chunked_encoding_matches_reference_tokenizer(name, texts):
    encoder, tokenizer = tokenizers_for(name)
    token_ids, offsets = encoder.encode([text.encode() for text in texts])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids[start:stop].tolist() for start, stop in pairwise(offsets)
    ] == expected


def test_shard_bm25_scores_use_global_corpus_statistics(spark):
    texts = [f"the {random_text(seed, 5 + seed % 30, 300)}" for seed in range(200)]
    term_freqs = [Counter(text.split()) for text in texts]
    doc_freqs = Counter(word for tf in term_freqs for word in tf)
    avg_doc_length = sum(map(Counter.total, term_freqs)) / 200

    def reference_bm25(query: Counter, tf: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length)
        idf = {
            w: math.log(1 + (200 - doc_freqs[w] + 0.5) / (doc_freqs[w] + 0.5))
            for w in query
        }
        return sum(
            idf[word] * 2.2 * tf[word] / (tf[word] + length_norm) for word in query
        )

    corpus_stats = CorpusStatistics.of(
        select_keyed_texts(documents(spark, enumerate(texts)))
    )
    index = InvertedIndex(
        corpus_stats.postings([text.encode() for text in texts[:80]]), 80
    )
    for query_idx in (0, 29, 79):
        expected = [reference_bm25(term_freqs[query_idx], tf) for tf in term_freqs[:80]]
        assert index.scores(query_idx) == pytest.approx(expected, rel=1e-3)


def test_packs_every_token_exactly_once(spark):
    docs = [(doc_id, random_text(doc_id, doc_id % 40, 200)) for doc_id in range(300)]
    docs += [(doc_id, "one text, copied") for doc_id in range(300, 500)]
    docs += [
        (500, None),
        (None, "no id"),
        (501, random_text("long", 50_000)),
        (502, "a <|endoftext|> é"),
    ]
    docs_df = documents(spark, docs)
    pieces_df = packing.explode_pieces(
        packing.pack_documents(docs_df, length=64, shard_bytes=2**16)
    )

    tokens_by_doc = defaultdict(list)
    seq_lengths = Counter()
    rows = pieces_df.collect()
    for piece in sorted(rows, key=lambda piece: piece.start):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(piece.ids)
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    for piece in sorted(rows, key=lambda piece: piece.offset):
        assert piece.offset == seq_lengths[piece.sequence_id]
        assert piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
        seq_lengths[piece.sequence_id] += piece.length

    _, tokenizer = tokenizers_for(DEFAULT_VOCABULARY)
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text or "").ids, 0] for doc_id, text in docs
    }
    shards = {sequence_id >> 32 for sequence_id in seq_lengths}
    assert (
        max(seq_lengths.values()) == 64
        and sum(n < 64 for n in seq_lengths.values()) <= len(shards) > 1
    )
    repacked_df = packing.pack_documents(
        docs_df.coalesce(1), length=64, shard_bytes=2**16
    )
    assert set(packing.explode_pieces(repacked_df).collect()) == set(rows)


def test_packing_groups_documents_by_topic(spark):
    docs = [
        (n, random_text(n, 12, 30).replace("w", "abcde"[n % 5])) for n in range(400)
    ]
    sequences_df = packing.pack_documents(
        documents(spark, [*docs, docs[0]]), length=128
    )
    sequence_doc_ids = [ids for (ids,) in collect_sorted(sequences_df, "pieces.doc_id")]
    assert (
        np.mean([len({doc_id % 5 for doc_id in ids}) == 1 for ids in sequence_doc_ids])
        > 0.9
    )
    assert (
        packing.explode_pieces(sequences_df).where("doc_id = 0 AND start = 0").count()
        == 2
    )


def test_heavily_duplicated_row_does_not_skew_shards(spark):
    docs = [
        *((doc_id, random_text(doc_id, 10)) for doc_id in range(500)),
        *[(None, None)] * 3000,
    ]
    pieces_df = packing.explode_pieces(
        packing.pack_documents(documents(spark, docs), shard_bytes=2**16)
    )
    first_pieces = collect_sorted(pieces_df.where("start = 0"), "sequence_id")
    docs_per_shard = Counter(sequence_id >> 32 for (sequence_id,) in first_pieces)
    assert docs_per_shard.total() == len(docs) and max(docs_per_shard.values()) < 700
