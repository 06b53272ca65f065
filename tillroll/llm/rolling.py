"""Constant-time rolling hashes and exact duplicate detection for sliding windows of words."""

import numpy as np

from tillroll.llm.arrays import mix, run_start_mask, stable_argsort

# Odd base of the polynomial hash, which is computed modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15


class RollingHash:
    """Karp-Rabin hashing: the polynomial of a window is the difference of two prefix sums.

    These hashes are not collision-resistant. They are only used to select buckets and candidates,
    never to decide that two windows are equal.
    """

    def __init__(self, values: np.ndarray) -> None:
        self._inverses = np.cumprod(
            np.full(len(values), pow(BASE, -1, 1 << 64), np.uint64)
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * np.cumprod(np.full(len(values), BASE, np.uint64)),
            out=self._sums[1:],
        )

    def hashes(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return ``mix(width + sum(values[start + k] * BASE ** k))`` for each window start."""
        polynomials = (
            self._sums[width:][starts] - self._sums[starts]
        ) * self._inverses[starts]
        return mix(polynomials + np.uint64(width))


def find_first_occurrences(
    ids: np.ndarray, starts: np.ndarray, width: int, hashes: np.ndarray
) -> np.ndarray:
    """Return the index in ``starts`` of the first occurrence of each window of ``ids``.

    Equal ``hashes`` identify candidate matches, which are then verified word by word.
    """
    indices = np.arange(len(starts))
    keys = hashes >> (len(starts).bit_length() + 1)
    order = stable_argsort(keys)
    is_run_start = run_start_mask(keys[order])
    candidates = order[~is_run_start]
    first_indices = indices.copy()
    first_indices[candidates] = order[
        np.maximum.accumulate(indices * is_run_start)[~is_run_start]
    ]

    candidates.sort()
    candidate_starts = starts[candidates]
    first_starts = starts[first_indices[candidates]]
    differs = np.zeros(len(candidates), bool)
    for offset in range(width):
        differs |= ids[offset:][candidate_starts] != ids[offset:][first_starts]
    if len(collisions := candidates[differs]):
        windows = ids[starts[collisions, None] + np.arange(width)]
        _, unique_indices, inverse = np.unique(windows, True, True, axis=0)
        first_indices[collisions] = collisions[unique_indices][inverse.reshape(-1)]
    return first_indices
