"""NumPy routines that run on executors over bounded blocks of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from hearthline.operators.workers import register_pickle_by_value

register_pickle_by_value(__name__)

_DISTANCE_BATCH_SIZE = 2**19


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def squared_distances(vectors: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute the squared Euclidean distance from each vector (rows) to each target (columns)."""
    origin = targets[0]
    vectors = vectors - origin
    targets = targets - origin
    distances = vectors @ (-2 * targets.T)
    distances += (vectors**2).sum(axis=1)[:, None]
    distances += (targets**2).sum(axis=1)
    return np.maximum(distances, 0, out=distances)


def find_k_nearest(
    vectors: np.ndarray, targets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of up to ``k`` nearest targets for each vector."""
    num_neighbours = min(k, len(targets))
    batch_size = max(1, _DISTANCE_BATCH_SIZE // len(targets))
    indices, distances = [], []
    for batch in np.split(vectors, range(batch_size, len(vectors), batch_size)):
        nearest = (
            squared_distances(batch, targets)
            .argpartition(num_neighbours - 1)[:, :num_neighbours]
            .copy()
        )
        indices.append(nearest)
        distances.append(np.linalg.norm(batch[:, None] - targets[nearest], axis=2))
    return np.concatenate(indices), np.concatenate(distances)


def k_means(
    vectors: np.ndarray, weights: np.ndarray, k: int, seed: int, max_steps: int = 50
) -> tuple[np.ndarray, float]:
    """Fit up to ``k`` centroids using k-means++ initialisation and Lloyd's algorithm.

    Return the centroids and their weighted sum of squared errors.
    """
    rng = np.random.default_rng(seed)
    initial_centroids = []
    min_sq_distances = np.full(len(vectors), np.inf)
    sampling_weights = weights
    while len(initial_centroids) < k and sampling_weights.sum() > 0:
        initial_centroids.append(
            vectors[
                rng.choice(len(vectors), p=sampling_weights / sampling_weights.sum())
            ]
        )
        min_sq_distances = np.minimum(
            min_sq_distances, ((vectors - initial_centroids[-1]) ** 2).sum(axis=1)
        )
        sampling_weights = weights * min_sq_distances

    centroids = np.array(initial_centroids)
    for _ in range(max_steps):
        labels = squared_distances(vectors, centroids).argmin(axis=1)
        member_weights = (labels == np.unique(labels)[:, None]) * weights
        previous = centroids
        centroids = member_weights @ vectors / member_weights.sum(axis=1, keepdims=True)
        if np.array_equal(previous, centroids):
            break
    return centroids, float(weights @ squared_distances(vectors, centroids).min(axis=1))
