"""Bit-sliced Hamming distance search that compares against 64 fingerprints at a time."""

from collections.abc import Iterator

import numpy as np

from tillroll.llm.arrays import lengths_to_offsets, concat_ranges

# Number of fingerprint-to-block comparisons per vectorised batch.
_BATCH_SIZE = 16_384
_LOW_BIT_MASKS = np.array([(1 << n) - 1 for n in range(65)], np.uint64)


def find_pairs_within_radius(
    fingerprints: np.ndarray, group_ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``i < j < group_ends[i]`` within Hamming distance ``radius``."""
    planes = to_bit_planes(fingerprints)
    queries = np.flatnonzero(np.arange(1, len(fingerprints) + 1) < group_ends)
    first_blocks = (queries + 1) >> 6
    n_blocks = ((group_ends[queries] - 1) >> 6) - first_blocks + 1
    offsets = lengths_to_offsets(n_blocks)
    split_points = np.searchsorted(
        offsets, np.arange(_BATCH_SIZE, offsets[-1], _BATCH_SIZE)
    )
    for batch in np.split(np.arange(len(queries)), split_points):
        query = np.repeat(queries[batch], n_blocks[batch])
        block = concat_ranges(first_blocks[batch], n_blocks[batch])
        low, high = (
            np.clip(end - 64 * block, 0, 64) for end in (query + 1, group_ends[query])
        )
        lane_masks = _LOW_BIT_MASKS[high] & ~_LOW_BIT_MASKS[low]
        matches, lane_masks = _filter_within_radius(
            planes, fingerprints[query], block, lane_masks, radius
        )
        row, lane = np.nonzero(_unpack_bits(lane_masks))
        yield query[matches[row]], 64 * block[matches[row]] + lane


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes.

    ``planes[b, k]`` holds bit ``b`` of the fingerprints ``64k`` to ``64k + 63``.
    """
    padded = np.concatenate(
        [fingerprints, np.zeros(-len(fingerprints) % 64, fingerprints.dtype)]
    )
    columns = np.ascontiguousarray(_unpack_bits(padded).T)
    return np.packbits(columns, axis=1, bitorder="little").view("<u8")


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)


def _filter_within_radius(
    planes: np.ndarray,
    query: np.ndarray,
    block: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of comparisons with at least one lane within the radius.

    ``counter[k]`` holds bit ``k`` of 64 running distances. Each lane's counter starts with a bias
    so that it overflows as soon as the distance exceeds the radius.
    """
    width = max(radius.bit_length(), 1)
    bias = (1 << width) - 1 - radius
    counter = [
        np.full(len(query), _LOW_BIT_MASKS[64 * (bias >> k & 1)]) for k in range(width)
    ]
    index, query = np.arange(len(query)), query.view(np.uint64)
    for bit in range(0, 64, 2):
        first_diff, second_diff = (
            planes[b][block] ^ -(query >> b & 1) for b in (bit, bit + 1)
        )
        # A carry-save adder adds two planes to the lowest counter bit and produces one carry.
        partial_sum = first_diff ^ second_diff
        carry = (first_diff & second_diff) | (partial_sum & counter[0])
        counter[0] ^= partial_sum
        for k in range(1, width):
            counter[k], carry = counter[k] ^ carry, counter[k] & carry
        lane_masks = lane_masks & ~carry
        if bit % 8 == 6:
            active_rows = np.flatnonzero(lane_masks)
            state = (index, query, block, lane_masks, *counter)
            index, query, block, lane_masks, *counter = (
                array[active_rows] for array in state
            )
    return index, lane_masks
