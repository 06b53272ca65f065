"""Nearest codebook entry assignment, using distance bounds to skip work after a codebook update.

Implements Drake and Hamerly, "Accelerated k-means with adaptive distance bounds", 2012.
Bounds are integers, rounded outward, and candidates are pruned only on a strict inequality. All
other cases, including ties, are resolved with exact squared distances.
"""

from typing import NamedTuple

import numpy as np

# Sentinel lower bound for when no entries remain. Exceeds the square root of any int64 value.
_MAX_DISTANCE = 2**32 - 1

# Track one more runner-up if more than this fraction of the points needed a full search.
_MAX_FULL_SEARCH_RATE = 0.25
# Otherwise, drop the trailing bounds that together resolved less than this fraction of the points.
_MIN_BOUND_USAGE_RATE = 0.02


class DistanceBounds(NamedTuple):
    """Distance bounds for a set of points, with one row per point.

    ``entries`` holds a point's nearest entry and its ``b`` runners-up. ``upper`` is an upper bound
    on the distance to the nearest. ``lower`` is ascending: ``lower[:, k]`` is a lower bound for all
    but the first ``k + 1`` entries, so its last column is the outer bound for untracked entries.
    ``settled_by`` is the column that resolved the last assignment, or ``b + 1`` for a full search.
    """

    entries: np.ndarray
    upper: np.ndarray
    lower: np.ndarray
    settled_by: np.ndarray


def search(points: np.ndarray, codebook: np.ndarray, b: int) -> DistanceBounds:
    """Compute tight bounds with a full search. The codebook must have more than ``b`` entries."""
    sq_dists = np.column_stack([squared_distances(points, entry) for entry in codebook])
    entries = np.argsort(sq_dists, axis=1, kind="stable")[:, : b + 2]
    dists = _integer_sqrt(np.take_along_axis(sq_dists, entries, axis=1))
    lower = np.column_stack([dists[:, 1:], np.full(len(points), _MAX_DISTANCE)])[
        :, : b + 1
    ]
    return DistanceBounds(
        entries[:, : b + 1], dists[:, 0] + 1, lower, np.full(len(points), b + 1)
    )


def reassign(
    points: np.ndarray,
    old_codebook: np.ndarray,
    new_codebook: np.ndarray,
    bounds: DistanceBounds,
) -> DistanceBounds:
    """Update assignments and ``bounds`` after ``old_codebook`` changes to ``new_codebook``."""
    sq_drift = squared_distances(old_codebook, new_codebook)
    drift = _integer_sqrt(sq_drift) + (sq_drift > 0)
    b = bounds.entries.shape[1] - 1
    entries = bounds.entries.copy()
    upper = bounds.upper + drift[bounds.entries[:, 0]]
    decrements = np.column_stack(
        [drift[entries[:, 1:]], np.full(len(points), drift.max())]
    )
    lower = np.minimum.accumulate(
        np.maximum(bounds.lower - decrements, 0)[:, ::-1], axis=1
    )[:, ::-1]
    settled_by = (lower <= upper[:, None]).sum(axis=1)

    for k in range(1, b + 1):
        rows = np.flatnonzero(settled_by == k)
        candidates = entries[rows, : k + 1]
        sq_dists = squared_distances(points[rows, None], new_codebook[candidates])
        order = np.lexsort((candidates, sq_dists))
        dists = _integer_sqrt(np.take_along_axis(sq_dists, order, axis=1))
        entries[rows, : k + 1] = np.take_along_axis(candidates, order, axis=1)
        lower[rows, :k] = np.minimum(dists[:, 1:], lower[rows, k, None])
        upper[rows] = dists[:, 0] + 1
    rows = np.flatnonzero(settled_by > b)
    entries[rows], upper[rows], lower[rows], _ = search(points[rows], new_codebook, b)
    return DistanceBounds(entries, upper, lower, settled_by)


def resize_bounds(bounds: DistanceBounds, b: int) -> DistanceBounds:
    """Resize ``bounds`` to track ``b`` runners-up, initialising new ones from the outer bound."""
    entries = bounds.entries[:, : b + 1]
    lower = bounds.lower[:, : b + 1]
    while entries.shape[1] <= b:
        untracked = (entries[:, :, None] != np.arange(b + 1)).all(axis=1).argmax(axis=1)
        entries = np.column_stack([entries, untracked])
        lower = np.column_stack([lower, lower[:, -1]])
    return bounds._replace(entries=entries, lower=lower)


def adapt_bound_count(usage_counts: np.ndarray, n_entries: int) -> int:
    """Choose the next ``b`` from a histogram of the points' ``settled_by`` values."""
    b = len(usage_counts) - 2
    usage_rates = usage_counts / usage_counts.sum()
    if usage_rates[-1] > _MAX_FULL_SEARCH_RATE:
        return min(b + 1, n_entries // 2)
    n_underused = np.count_nonzero(
        np.cumsum(usage_rates[b:0:-1]) < _MIN_BOUND_USAGE_RATE
    )
    return max(b - int(n_underused), n_entries // 8)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    diff = a - b
    return np.einsum("...k,...k->...", diff, diff)


def _integer_sqrt(values: np.ndarray) -> np.ndarray:
    """Return exact integer square roots, even for values that a double cannot represent."""
    roots = np.sqrt(values).astype(np.int64)
    roots -= roots * roots > values
    return roots + (values - roots * roots > 2 * roots)
