"""Elias-Fano encoding of non-decreasing integers, searchable without decoding.

Each value is split into low bits, which are stored verbatim, and high bits, which are stored in
unary: a 0 for every increment of the high part and a 1 for every value. This takes about
``2 + log2(max_value / count)`` bits per value.
"""

import numpy as np

from tillroll.llm.arrays import lengths_to_offsets

_HEADER_WORDS = 4


def encode(values: np.ndarray) -> np.ndarray:
    """Encode sorted, non-negative ``values`` as the 64-bit words that ``EliasFano`` reads."""
    values, count = values.astype("<i8"), len(values)
    max_value = int(values[-1]) if count else 0
    low_bits = min(max((max_value // max(count, 1)).bit_length() - 1, 0), 56)
    bits = np.unpackbits(
        values.view(np.uint8).reshape(-1, 8), 1, low_bits or 1, "little"
    )
    low_words = _words(bits[:, :low_bits].reshape(-1))
    unary = np.zeros(count + (max_value >> low_bits) + 3, bool)
    unary[(values >> low_bits) + np.arange(1, count + 1)] = True
    header = np.array([count, max_value, low_bits, len(low_words)], "<u8")
    return np.concatenate([header, low_words, _words(unary)])


class EliasFano:
    """A view over encoded words, which may be memory-mapped. All lookups are vectorised."""

    def __init__(self, words: np.ndarray) -> None:
        self._count, self._largest, self._low_bits, n_low_words = words[
            :_HEADER_WORDS
        ].tolist()
        low_words, self._unary = np.split(words[_HEADER_WORDS:], [n_low_words])
        self._eights = np.ndarray(8 * n_low_words - 7, "<i8", low_words, strides=(1,))
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._unary))
        self._zeros_before = 64 * np.arange(len(self._ones_before)) - self._ones_before

    def __len__(self) -> int:
        return self._count

    def at(self, index: np.ndarray) -> np.ndarray:
        high = self._select(index, ones=True) - index - 1
        return high << self._low_bits | self._low(index)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        targets = np.minimum(targets, self._largest + 1)
        high = targets >> self._low_bits
        low = targets & (1 << self._low_bits) - 1
        index, end = (
            self._select(rank, ones=False) - rank for rank in (high, high + 1)
        )
        bucket_sizes = end - index
        for power in reversed(range(int(bucket_sizes.max(initial=0)).bit_length())):
            rows = np.flatnonzero(bucket_sizes >= 1 << power)
            probe = index[rows] + ((1 << power) - 1)
            is_below = probe < end[rows]
            is_below &= self._low(np.minimum(probe, self._count)) < low[rows]
            index[rows] += is_below << power
        return index, (index < end) & (self._low(index) == low)

    def _low(self, index: np.ndarray) -> np.ndarray:
        bit_offset = index * self._low_bits
        return (
            self._eights[bit_offset >> 3] >> (bit_offset & 7)
            & (1 << self._low_bits) - 1
        )

    def _select(self, rank: np.ndarray, ones: bool) -> np.ndarray:
        """Return the position in the unary bits of the 1 or 0 with zero-based ``rank``."""
        prefix_counts = self._ones_before if ones else self._zeros_before
        word_index = np.searchsorted(prefix_counts, rank, "right") - 1
        word = self._unary[word_index] if ones else ~self._unary[word_index]
        remaining = (rank - prefix_counts[word_index]).astype(np.uint8)
        bit_offset = np.zeros(len(rank), np.uint8)
        for width in (32, 16, 8, 4, 2, 1):
            popcount = np.bitwise_count(word >> bit_offset & (1 << width) - 1)
            in_upper_half = (popcount <= remaining).view(np.uint8)
            remaining -= popcount * in_upper_half
            bit_offset += width * in_upper_half
        return 64 * word_index + bit_offset


def _words(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, plus a padding word so 8-byte reads are safe at any offset."""
    packed = np.packbits(bits, bitorder="little")
    return np.concatenate([packed, np.zeros(8 + -len(packed) % 8, np.uint8)]).view(
        "<u8"
    )
