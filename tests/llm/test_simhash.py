"""Test SimHash, vantage-point trees and connected components against brute-force references."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hearthline.llm import simhash
from hearthline.llm.components import connected_components
from hearthline.llm.vantage_tree import ShardTree, find_pairs_within_radius
from tests.llm.support import documents, random_text
from tests.support import assert_same_rows, collect_sorted


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2)) if words
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_pairs(points: np.ndarray, radius: int) -> set[tuple]:
    within_radius = np.bitwise_count(points[:, None] ^ points) <= radius
    return {(a, b) for a, b in points[np.argwhere(within_radius)].tolist() if a < b}


def reference_connected_components(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_sharded_radius_search_matches_brute_force(radius):
    rng, values = random.Random(radius), [0]
    for _ in range(5000):
        near_duplicate = (
            rng.choice(values) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)
        )
        values.append(near_duplicate if rng.random() < 0.7 else rng.getrandbits(64))
    points = np.unique(np.array(values, np.uint64))
    shards = [
        shard for _, shard in ShardTree.fit(points[::20], radius, 60).route(points)
    ]
    batches = (
        pairs.T.tolist()
        for shard in shards
        for pairs in find_pairs_within_radius(shard, radius)
    )
    assert {tuple(pair) for pairs in batches for pair in pairs} == brute_force_pairs(
        points, radius
    )
    assert max(map(len, shards)) < len(points) / 2


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(-100, 100), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 400)),
        (500, 500),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert dict(result_df.collect()) == {
        node: root for node, root in roots.items() if node != root
    }


def test_near_duplicate_groups_match_brute_force(spark):
    base_text = random_text("base", 400)
    docs = [(i, f"{base_text} {random_text(i, i % 9)}") for i in range(10, 130)]
    docs += [(200 + i, random_text(i, 5)) for i in range(6000)]
    docs += [
        (1, None),
        (2, ""),
        (3, " \t"),
        (4, "ÀB  c"),
        (5, "Àb\nC"),
        (6, "àb c"),
        (7, "a b"),
    ]
    simhashes = {doc_id: reference_simhash(text) for doc_id, text in docs}
    points = np.unique(np.array(list(simhashes.values()), np.uint64))
    roots = reference_connected_components(
        points.tolist(), brute_force_pairs(points, 2)
    )
    group_ids = {
        roots[simhashes[doc_id]]: doc_id for doc_id in sorted(simhashes, reverse=True)
    }
    actual = simhash.find_near_duplicate_groups(documents(spark, docs)).collect()
    assert_same_rows(
        [(doc_id, doc_hash % 2**64, group_id) for doc_id, doc_hash, group_id in actual],
        [
            (doc_id, doc_hash, group_ids[roots[doc_hash]])
            for doc_id, doc_hash in simhashes.items()
        ],
    )
    assert len(group_ids) < len(points)


def test_simhash_uses_all_shingles_of_long_text(spark):
    text = "a b c " * 30_000 + "d " * 200_000
    df = documents(spark, [(1, text)]).select(
        simhash.simhash("text"), F.xxhash64(F.lit("d d d"))
    )
    actual, expected = df.first()
    assert actual == expected


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (random_text(seed, 50) for seed in range(3))
    docs = [
        (5, text_a),
        (4, text_a),
        (4, text_a),
        (None, text_a.upper()),
        (4, text_b),
        (None, text_c),
        (9, None),
    ]
    docs_df = documents(spark, [*docs, (8, "")])
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        collect_sorted(deduped_df, "doc_id", "text"),
        [(4, text_a), (4, text_b), (None, text_c), (8, "")],
    )
