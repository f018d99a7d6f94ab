"""Cumulative-link ordinal regression on sparse features: one weight vector and ordered thresholds.

A row with score ``s`` has a grade above threshold ``t`` with probability ``sigmoid(s - t)``.
Fitting minimises the L1-regularised negative log-likelihood using proximal Newton steps. Only
features whose gradient magnitude exceeds the penalty can enter the active set, so each step
operates on a small dense submatrix.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from hearthline.errors import NotConvergedError
from hearthline.llm import ragged

_RIDGE = 1e-3
_NEW_FEATURES_PER_STEP = 100
_INNER_STEPS = 500
_TOLERANCE = 1e-5
_MAX_STEPS = 500


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with ``count`` rows and no duplicate entries."""

    count: int
    row: np.ndarray
    slot: np.ndarray
    value: np.ndarray


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


@dataclass(frozen=True)
class OrdinalModel:
    """Fitted ``weights`` for sorted feature ``slots``, and thresholds between adjacent grades."""

    slots: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def scores(self, features: SparseRows) -> np.ndarray:
        """Return the latent score for each row."""
        weights = np.append(self.weights, 0)[
            ragged.find_sorted(self.slots, features.slot)
        ]
        return np.bincount(features.row, weights * features.value, features.count)

    def tail_probability(self, scores: np.ndarray, grade: int) -> np.ndarray:
        """Return the probability of at least ``grade``; 1 if training had no lower grade."""
        bounds = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        return _sigmoid(scores - bounds[np.searchsorted(self.grades, grade)])

    def expected_grade(self, scores: np.ndarray) -> np.ndarray:
        """Return the expected grade for each score, or NaN if the model has no grades."""
        min_grade = self.grades[0] if len(self.grades) else np.nan
        return min_grade + _sigmoid(scores[:, None] - self.thresholds) @ np.diff(
            self.grades
        )


class _OrdinalLoss:
    """Negative log-likelihood as a function of the scores and thresholds.

    A row's likelihood is the product of three factors: the probability of exceeding its level's
    lower threshold, the probability of not exceeding the upper one, and a function of their gap.
    """

    def __init__(self, levels: np.ndarray) -> None:
        threshold_idx = np.arange(levels.max())
        self._sides = (levels[:, None] == threshold_idx + 1).astype(float) - (
            levels[:, None] == threshold_idx
        )
        self._rows_in_gap = np.bincount(levels)[1:-1]
        self._gaps = np.diff(np.eye(len(threshold_idx)), axis=0)

    def loss(self, scores: np.ndarray, thresholds: np.ndarray) -> float:
        gaps = np.diff(thresholds)
        if (gaps <= 0).any():
            return np.inf
        margins = (self._sides * (scores[:, None] - thresholds))[self._sides != 0]
        return np.logaddexp(0, -margins).sum() - self._rows_in_gap @ np.log(
            -np.expm1(-gaps)
        )

    def _misses(self, scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        return np.abs(self._sides) * _sigmoid(
            -self._sides * (scores[:, None] - thresholds)
        )

    def slopes(
        self, scores: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the loss with respect to the scores and the thresholds."""
        residuals = self._sides * self._misses(scores, thresholds)
        gaps = np.diff(thresholds)
        gap_grad = self._rows_in_gap * np.exp(-gaps) / np.expm1(-gaps)
        return -residuals.sum(axis=1), residuals.sum(axis=0) + gap_grad @ self._gaps

    def hessian(
        self, scores: np.ndarray, thresholds: np.ndarray, dense: np.ndarray
    ) -> np.ndarray:
        """Return the Hessian over the weights (one per row of ``dense``), then the thresholds."""
        error_probs = self._misses(scores, thresholds)
        gaps = np.diff(thresholds)
        curvature = error_probs * (1 - error_probs)
        gap_curvature = self._rows_in_gap * np.exp(-gaps) / np.expm1(-gaps) ** 2
        scaled = dense * np.sqrt(curvature.sum(axis=1), dtype=dense.dtype)
        cross_block = -dense @ curvature.astype(dense.dtype)
        threshold_block = (
            np.diag(curvature.sum(axis=0)) + self._gaps.T * gap_curvature @ self._gaps
        )
        return np.block(
            [[scaled @ scaled.T, cross_block], [cross_block.T, threshold_block]]
        )


class _SparseColumns:
    """A matrix in compressed sparse column (CSC) layout."""

    def __init__(self, features: SparseRows) -> None:
        self.slots, self._sizes = np.unique(features.slot, return_counts=True)
        self._starts = ragged.row_offsets(self._sizes)[:-1]
        order = np.argsort(features.slot, kind="stable")
        self._rows = features.row[order]
        self._values = features.value[order]
        self._count = features.count

    def times(self, vector: np.ndarray) -> np.ndarray:
        products = vector.astype(np.float32)[self._rows]
        products *= self._values
        return np.add.reduceat(products, self._starts)

    def dense(self, columns: np.ndarray) -> np.ndarray:
        entries = ragged.concat_ranges(self._starts[columns], self._sizes[columns])
        dense = np.zeros((len(columns), self._count), np.float32)
        dense[ragged.row_indices(self._sizes[columns]), self._rows[entries]] = (
            self._values[entries]
        )
        return dense


def _newton_step(
    params: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Compute the proximal Newton step by accelerated soft thresholding (FISTA)."""
    scale = np.sqrt(np.diag(hessian))
    step_size = 1 / (
        scale**2 * np.linalg.eigvalsh(hessian / np.outer(scale, scale))[-1]
    )
    current = lookahead = params
    for iteration in range(_INNER_STEPS):
        updated = lookahead - step_size * (gradient + hessian @ (lookahead - params))
        previous = current
        current = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * penalties, 0
        )
        lookahead = current + iteration / (iteration + 3) * (current - previous)
    return current - params


def fit(features: SparseRows, ratings: np.ndarray, penalty: float) -> OrdinalModel:
    """Fit a model to one integer rating per row. Fewer than two distinct values give no weights."""
    grades, levels = np.unique(ratings, return_inverse=True)
    active = np.empty(0, np.int64)
    weights = np.empty(0)
    if len(grades) < 2:
        return OrdinalModel(active, weights, grades, np.empty(0))

    likelihood = _OrdinalLoss(levels)
    columns = _SparseColumns(features)
    num_below = np.cumsum(np.bincount(levels))[:-1]
    scores = np.zeros(len(levels))
    thresholds = np.log(num_below / (len(levels) - num_below))
    cost = likelihood.loss(scores, thresholds)
    for _ in range(_MAX_STEPS):
        score_grad, threshold_grad = likelihood.slopes(scores, thresholds)
        weight_grad = columns.times(score_grad)
        candidates = np.setdiff1d(np.flatnonzero(np.abs(weight_grad) > penalty), active)
        selected = candidates[
            np.argsort(-np.abs(weight_grad[candidates]))[:_NEW_FEATURES_PER_STEP]
        ]
        active = np.append(active, selected)
        weights = np.append(weights, np.zeros(len(selected)))

        dense = columns.dense(active)
        params = np.append(weights, thresholds)
        step = _newton_step(
            params,
            np.append(weight_grad[active] + _RIDGE * weights, threshold_grad),
            likelihood.hessian(scores, thresholds, dense)
            + _RIDGE * np.eye(len(params)),
            penalty * (np.arange(len(params)) < len(active)),
        )
        previous_cost = cost
        for step_size in 0.5 ** np.arange(30):
            weights, thresholds = np.split(params + step_size * step, [len(active)])
            scores = (weights.astype(np.float32) @ dense).astype(float)
            cost = likelihood.loss(scores, thresholds)
            cost += penalty * np.abs(weights).sum() + _RIDGE / 2 * weights @ weights
            if cost <= previous_cost:
                break
        active = active[weights != 0]
        weights = weights[weights != 0]
        if (
            len(candidates) == len(selected)
            and previous_cost - cost <= _TOLERANCE * previous_cost
        ):
            order = np.argsort(active)
            return OrdinalModel(
                columns.slots[active[order]], weights[order], grades, thresholds
            )
    raise NotConvergedError(
        f"The ordinal regression did not converge in {_MAX_STEPS} steps."
    )
