"""Vantage-point trees over 64-bit fingerprints, for finding all pairs within a Hamming radius.

Each node computes the distance from every fingerprint to its vantage point. By the triangle
inequality, the two distances of a matching pair differ by at most the radius. The outer child
holds the points beyond the node's threshold and the inner child holds those within the threshold
plus the radius, so every matching pair shares a child. Points are only compared within a leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_LEAF_SIZE = 256
_VANTAGE_CANDIDATES = 8
_COMPARISON_BATCH_SIZE = 2**20


class Split(NamedTuple):
    """A vantage point and the distance bounds of its two overlapping children."""

    vantage: np.uint64
    inner_to: int
    outer_from: int

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the points of the inner child and of the outer child."""
        distances = np.bitwise_count(points ^ self.vantage)
        return points[distances <= self.inner_to], points[distances >= self.outer_from]


def _find_best_split(points: np.ndarray, radius: int) -> Split | None:
    """Return the candidate split with the fewest comparisons, or None if none reduces them."""
    best_split = None
    min_cost = float(len(points)) ** 2
    for vantage in points[:: max(1, len(points) // _VANTAGE_CANDIDATES)]:
        histogram = np.bincount(
            np.bitwise_count(points ^ vantage), minlength=65 + radius
        )
        cumulative_counts = np.cumsum(histogram, dtype=float)
        costs = (
            cumulative_counts[radius:] ** 2
            + (len(points) - cumulative_counts[:65]) ** 2
        )
        threshold = int(costs.argmin())
        if costs[threshold] < min_cost:
            best_split = Split(vantage, threshold + radius, threshold + 1)
            min_cost = costs[threshold]
    return best_split


def _find_pairs_brute_force(points: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    batch_size = max(1, _COMPARISON_BATCH_SIZE // len(points))
    for start in range(0, len(points), batch_size):
        batch = points[start : start + batch_size]
        candidates = points[start:]
        left_idx, right_idx = np.nonzero(
            np.bitwise_count(batch[:, None] ^ candidates) <= radius
        )
        yield np.stack([batch[left_idx], candidates[right_idx]])[
            :, left_idx < right_idx
        ]


def find_pairs_within_radius(points: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """Yield all pairs of distinct points within ``radius`` as (2, n) arrays, smaller point first.

    The output can contain duplicates: a pair in overlapping leaves is yielded once per leaf.
    """
    stack = [np.unique(points)]
    while stack:
        points = stack.pop()
        if len(points) > _LEAF_SIZE and (split := _find_best_split(points, radius)):
            stack.extend(split.sides(points))
        elif len(points) > 1:
            yield from _find_pairs_brute_force(points, radius)


@dataclass(frozen=True)
class ShardTree:
    """The top levels of a vantage-point tree, with one shard per leaf. The root has node id 0.

    ``branches`` maps each internal node id to its split and its inner child's id. The outer
    child's id is the inner child's plus one.
    """

    branches: dict[int, tuple[Split, int]]

    @classmethod
    def fit(cls, sample: np.ndarray, radius: int, leaf_size: int) -> ShardTree:
        """Split the sample down to ``leaf_size`` points per leaf. No sample causes missed pairs."""
        branches, stack = {}, [(0, np.unique(sample))]
        while stack:
            node_id, points = stack.pop()
            if len(points) > leaf_size and (split := _find_best_split(points, radius)):
                inner_id = 2 * len(branches) + 1
                branches[node_id] = split, inner_id
                stack.extend(enumerate(split.sides(points), inner_id))
        return cls(branches)

    def route(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Assign points to shards and yield (shard id, points) for each non-empty shard."""
        stack = [(0, points)]
        while stack:
            node_id, points = stack.pop()
            if len(points) and node_id in self.branches:
                split, inner_id = self.branches[node_id]
                stack.extend(enumerate(split.sides(points), inner_id))
            elif len(points):
                yield node_id, points
