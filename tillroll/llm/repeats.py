"""Byte-exact detection of repetition within a text, with low memory use even for long texts."""

import re
from array import array
from collections.abc import Callable, Hashable, Iterator

import numpy as np

from tillroll.llm.arrays import mix, run_start_mask
from tillroll.llm.rolling import find_first_occurrences
from tillroll.llm.words import Words

# Marks for the first and later occurrences of a window that repeats within a text.
FIRST, LATER = 1, 2

# Maximum number of lines or keys materialized as Python objects at a time.
AT_ONCE = 100_000

_LINE = re.compile(rb"[^\n]+")


class RepeatedWindows:
    """Marks repeated windows in a batch of texts, given each ``words_by_chunk`` result in order.

    For a text split into multiple chunks, only 13 bytes are stored per word: its start offset, its
    window hash and its mark. Windows with equal hashes are then verified against the text.
    """

    def __init__(self, texts: list[bytes], width: int) -> None:
        self._text, self._width = texts[0], width
        self._place_bits = len(self._text).bit_length()
        self._keys = array("Q")
        self._starts = array("I")
        self._marks = None

    def add(self, words: Words) -> None:
        starts = words.windows(self._width)
        hashes = words.window_hashes(starts, self._width)
        if words.is_piece:
            positions = (starts + len(self._starts)).view(np.uint64)
            self._keys.frombytes((hashes << self._place_bits | positions).tobytes())
            byte_offsets = words.starts[: words.own_end] + words.offset
            self._starts.frombytes(byte_offsets.astype(np.uint32).tobytes())
            return
        per_text_ids = words.owner * len(words) + words.ids
        per_text_hashes = hashes + mix(words.owner[starts])
        first_starts = starts[
            find_first_occurrences(per_text_ids, starts, self._width, per_text_hashes)
        ]
        self._marks = np.zeros(len(words), np.uint8)
        (
            self._marks[first_starts[first_starts < starts]],
            self._marks[starts[first_starts < starts]],
        ) = (FIRST, LATER)

    def marks(self) -> np.ndarray:
        """Return ``FIRST`` or ``LATER`` for each word that starts a repeated window, else 0."""
        if self._marks is None:
            self._marks = np.zeros(len(self._starts), np.uint8)
            self._starts.append(len(self._text))
            keys = np.frombuffer(self._keys, np.uint64)
            for first, duplicate in _find_duplicate_pairs(
                keys, self._place_bits, self._window
            ):
                self._marks[first], self._marks[duplicate] = FIRST, LATER
        return self._marks

    def _window(self, start: int) -> tuple[bytes, ...]:
        return tuple(
            self._text[self._starts[start] : self._starts[start + self._width]].split()
        )


def count_duplicate_lines(text: bytes) -> int:
    """Count the non-blank lines that duplicate an earlier line."""
    if text.count(b"\n") < AT_ONCE:
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        return len(lines) - len(set(lines))
    bits = len(text).bit_length()
    matches = (m for m in _LINE.finditer(text) if not m[0].isspace())
    keys = np.fromiter(
        (hash(line[0]) >> bits << bits | line.start() for line in matches), np.int64
    )
    return sum(
        1
        for _ in _find_duplicate_pairs(
            keys, bits, lambda pos: _LINE.match(text, pos)[0]
        )
    )


def _find_duplicate_pairs(
    keys: np.ndarray, position_bits: int, get_content: Callable[[int], Hashable]
) -> Iterator[tuple[int, int]]:
    """Yield ``(first, duplicate)`` pairs of positions with equal content.

    Each key packs a hash into its high bits and a position into its low ``position_bits`` bits.
    """
    keys.sort()
    is_unique = np.ones(len(keys), bool)
    for start in range(0, len(keys), AT_ONCE):
        hashes = keys[start : start + AT_ONCE + 1] >> position_bits
        repeat_indices = start + np.flatnonzero(~run_start_mask(hashes))
        is_unique[repeat_indices] = is_unique[repeat_indices - 1] = False

    current_hash, seen = None, {}
    for start in range(0, len(keys), AT_ONCE):
        batch = slice(start, start + AT_ONCE)
        for key in keys[batch][~is_unique[batch]].tolist():
            key_hash, position = divmod(key, 1 << position_bits)
            if key_hash != current_hash:
                current_hash, seen = key_hash, {}
            if (first := seen.setdefault(get_content(position), position)) != position:
                yield first, position
