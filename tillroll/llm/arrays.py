"""NumPy helpers for ragged and sorted arrays."""

import numpy as np

# The multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash in which every output bit depends on all input bits."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _HASH_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _HASH_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans between consecutive offsets. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row where any key differs from the previous row."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of integer keys.

    NumPy sorts values several times faster than indices, so each key's index is packed into its low
    bits whenever both fit in an int64.
    """
    index_bits = len(keys).bit_length()
    if (
        keys.min(initial=0) < 0
        or int(keys.max(initial=0)).bit_length() + index_bits > 63
    ):
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64)
    packed <<= index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed


def lexical_argsort(columns: list[np.ndarray]) -> np.ndarray:
    """Return a stable lexicographic argsort of integer rows, packing narrow columns into one key."""
    max_bits = 63 - len(columns[0]).bit_length()
    keys = []
    used_bits = 64
    for column in columns:
        bits = (
            64 if column.min(initial=0) < 0 else int(column.max(initial=0)).bit_length()
        )
        if used_bits + bits <= max_bits:
            keys[-1], used_bits = (
                keys[-1].astype(np.int64) << bits | column,
                used_bits + bits,
            )
        else:
            keys, used_bits = [*keys, column], bits
    order = stable_argsort(keys.pop())
    while keys:
        order = order[stable_argsort(keys.pop()[order])]
    return order


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions below ``size`` covered by any half-open interval."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def isin_sorted(values: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Like ``np.isin``, but ``members`` must be sorted."""
    if not len(members):
        return np.zeros(len(values), bool)
    return members.take(np.searchsorted(members, values), mode="clip") == values
