"""Exact inner-product search over a columnar block of vectors, using BOND (de Vries et al., 2002).

Dimensions are scanned in descending order of their magnitude in the anchor (query) vector. The contribution of the
remaining dimensions is bounded using each column's minimum and maximum. A row is pruned once these bounds put it
outside every requested score range, or below enough rows that are guaranteed to be in range.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Number of dimensions scanned between pruning passes.
STEP = 8

# (limit, dtype) pairs: the narrowest dtype that sums integers below the limit exactly. Larger values use Python ints.
_EXACT_TYPES = ((2**24, np.float32), (2**53, np.float64))


class ColumnBlock:
    """A block of integer vectors, one per row. Score ties are broken by the lowest row index."""

    def __init__(self, vectors: np.ndarray, anchors: np.ndarray):
        """Build the block. ``anchors`` must include every query vector, as it determines the upper bound on scores."""
        max_abs = np.abs(vectors).max(axis=0, initial=1).astype(float)
        self._limit = 2 * int(
            (np.abs(anchors) @ max_abs).max(initial=max_abs.max(initial=1))
        )
        self._type = next(
            (dtype for limit, dtype in _EXACT_TYPES if 2 * self._limit < limit), object
        )
        self._columns = np.ascontiguousarray(vectors.T).astype(self._type)
        self._ranges = np.stack([self._columns.min(axis=1), self._columns.max(axis=1)])
        self.cells_read = 0

    def search(
        self,
        anchor: np.ndarray,
        eligible: np.ndarray,
        score_ranges: Sequence[tuple[int, int]],
        k: int,
    ) -> list[list[tuple[int, int]]]:
        """Return ``(row, score)`` for the top ``k`` eligible rows in each inclusive score range."""
        order = np.argsort(-np.abs(anchor), kind="stable")[: np.count_nonzero(anchor)]
        weights = anchor[order].astype(self._type)
        min_gain, max_gain = np.sort(self._ranges[:, order] * weights, axis=0)[
            :, ::-1
        ].cumsum(axis=1)[:, ::-1]
        lower_bounds = [
            min(max(low, -self._limit), self._limit) for low, _ in score_ranges
        ]
        upper_bounds = [
            min(max(high, -self._limit), self._limit) for _, high in score_ranges
        ]

        rows = np.flatnonzero(eligible)
        scores = np.zeros(len(rows), self._type)
        for start in range(0, len(order), STEP):
            if start and len(rows) > k:
                keep = _prune_candidates(
                    scores,
                    int(min_gain[start]),
                    int(max_gain[start]),
                    lower_bounds,
                    upper_bounds,
                    k,
                )
                rows, scores = rows[keep], scores[keep]
            scores += self._contributions(
                order[start : start + STEP], weights[start : start + STEP], rows
            )
        return [
            _top_k_in_range(rows, scores, *bounds, k)
            for bounds in zip(lower_bounds, upper_bounds, strict=True)
        ]

    def _contributions(
        self, dimensions: np.ndarray, weights: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return the partial inner products of ``rows`` over ``dimensions``.

        While many rows are still candidates, reading whole columns is faster than gathering individual cells.
        """
        self.cells_read += len(dimensions) * len(rows)
        if 8 * len(rows) > self._columns.shape[1]:
            return (weights @ self._columns[dimensions])[rows]
        return weights @ self._columns[dimensions[:, None], rows]


def _prune_candidates(
    scores: np.ndarray,
    min_gain: int,
    max_gain: int,
    lower_bounds: list[int],
    upper_bounds: list[int],
    k: int,
) -> np.ndarray | slice:
    """Select the candidates that can still reach a range's top ``k`` after adding ``min_gain`` to ``max_gain``.

    Each entry of ``lower_bounds`` is raised in place to the score that ``k`` rows in its range are guaranteed to reach.
    """
    min_score = int(scores.min())
    max_score = int(scores.max())
    if (
        min_score + max_gain >= max(max_score + min_gain, lower_bounds[0])
        and max_score + min_gain <= upper_bounds[0]
    ):
        return slice(None)
    keep = np.zeros(len(scores), bool)
    for i, upper_bound in enumerate(upper_bounds):
        if lower_bounds[i] - min_gain <= upper_bound - max_gain:
            in_range_scores = scores[
                (scores >= lower_bounds[i] - min_gain)
                & (scores <= upper_bound - max_gain)
            ]
            if len(in_range_scores) >= k:
                lower_bounds[i] = int(np.partition(in_range_scores, -k)[-k]) + min_gain
        keep |= (scores >= lower_bounds[i] - max_gain) & (
            scores <= upper_bound - min_gain
        )
    return keep


def _top_k_in_range(
    rows: np.ndarray, scores: np.ndarray, low: int, high: int, k: int
) -> list[tuple[int, int]]:
    in_range = np.flatnonzero((scores >= low) & (scores <= high))
    return [
        (int(rows[i]), int(scores[i]))
        for i in in_range[np.argsort(-scores[in_range], kind="stable")[:k]]
    ]
