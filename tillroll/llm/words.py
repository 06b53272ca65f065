"""Vectorized word tokenization and n-gram windows, using arrays instead of Python strings.

Intermediate arrays take about 30 times the size of the input text. Short texts are therefore
processed in batches of about ``SLICE_BYTES``, and longer texts in overlapping chunks of that size.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillroll.llm.arrays import lengths_to_offsets, mix, concat_ranges
from tillroll.llm.rolling import RollingHash

Item = TypeVar("Item")

SLICE_BYTES = 512 * 1024

_WORD_END = re.compile(rb"\S(?=\s)")


class TextChunk(NamedTuple):
    """A word-aligned chunk of a text, starting at byte ``offset``.

    The first ``lead`` words overlap the previous chunk, and the last ``tail`` overlap the next.
    """

    text: bytes
    offset: int
    lead: int
    tail: int


def iter_text_chunks(
    text: bytes, overlap: int = 0, edge: re.Pattern = _WORD_END
) -> Iterator[TextChunk]:
    """Split a text after the first ``edge`` past each ``SLICE_BYTES``, repeating ``overlap`` words.

    Every window of ``overlap + 1`` words is then contained in exactly one chunk.
    """
    start = end = lead = 0
    while boundary := edge.search(text, end + SLICE_BYTES):
        end = boundary.end()
        prefix, *overlap_words = text[start:end].rsplit(None, overlap)
        if len(overlap_words) == overlap:
            yield TextChunk(text[start:end], start, lead, overlap)
            start, lead = start + len(prefix), overlap
    yield TextChunk(text[start:], start, lead, 0)


def text_slices(
    texts: pa.Array, row_bytes: int = 0
) -> Iterator[tuple[slice, list[bytes]]]:
    """Batch non-null texts up to ``SLICE_BYTES``, yielding each row slice and its UTF-8 texts.

    A longer text gets its own batch. ``row_bytes`` is the per-row overhead added to each text's size.
    """
    encoded = texts.cast(pa.large_binary())
    offsets = lengths_to_offsets(pc.binary_length(encoded).to_numpy() + row_bytes)
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1,
        )
        yield slice(start, end), encoded[start:end].to_numpy(
            zero_copy_only=False
        ).tolist()
        start = end


def row_slices(
    batches: Iterable[pa.RecordBatch], row_bytes: int = 0
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slice each batch with ``text_slices``, yielding a copy of the other columns and the texts."""
    for batch in batches:
        other_columns = batch.drop_columns(["text"])
        for row_slice, texts in text_slices(batch["text"], row_bytes):
            yield other_columns.take(np.arange(row_slice.start, row_slice.stop)), texts


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: float
) -> Iterator[list[Item]]:
    """Batch consecutive items, yielding each batch once its total size reaches ``target_size``."""
    batch, total_size = [], 0
    for item in items:
        batch.append(item)
        total_size += size_fn(item)
        if total_size >= target_size:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the XXH3 hash of each byte string, for bucketing."""
    return np.fromiter(
        map(xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)), np.uint64
    )


def join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Join the words between each pair of consecutive offsets with single spaces."""
    return pc.binary_join(pa.ListArray.from_arrays(offsets, words), b" ")


class Words:
    """The whitespace-delimited words of a batch of UTF-8 texts, indexed consecutively across texts.

    ``counts`` and ``bounds`` give each text's word count and index range. ``starts`` and ``lengths``
    give each word's byte span in the space-joined texts. ``offset`` and ``tail`` come from a
    ``TextChunk``: only words before ``own_end`` count towards this chunk.
    """

    def __init__(self, texts: list[bytes], offset: int = 0, tail: int = 0) -> None:
        self._data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
        in_word = self._data - 9 > 4
        in_word &= self._data != 32
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts, self.lengths = (
            self._edges[::2],
            self._edges[1::2] - self._edges[::2],
        )
        self.bounds = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.bounds)
        self.offset, self.tail, self.own_end = offset, tail, len(self.starts) - tail
        self.is_piece = bool(offset or tail)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def spellings(self) -> pa.Array:
        """The bytes of each word."""
        offsets = np.append(0, self._edges + 1).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._data)]
        separators_and_words = pa.Array.from_buffers(
            pa.binary(), len(self._edges), buffers
        )
        return separators_and_words.take(np.arange(1, len(self._edges), 2))

    @property
    def ids(self) -> np.ndarray:
        """Dictionary-encoded word ids below ``len(self)``, one per distinct byte string."""
        return self._numbered.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_words(self._numbered.dictionary)[self.ids]

    def fits(self, width: int) -> np.ndarray:
        """Return a mask of the words that start a window of ``width`` words within one text."""
        return concat_ranges(-self.counts, self.counts) <= -width

    def windows(self, width: int) -> np.ndarray:
        """Return the start indices of ``width``-word windows, excluding the next chunk's."""
        return np.flatnonzero(self.fits(width)[: self.own_end])

    def window_hashes(self, starts: np.ndarray, width: int) -> np.ndarray:
        return self._polynomials.hashes(starts, width)

    def ending_hashes(self, size: int) -> np.ndarray:
        """Return a 64-bit hash of each word's last ``size`` bytes. ``size`` must be at most 8."""
        suffixes = np.zeros(len(self), np.uint64)
        last_positions = self.starts + self.lengths
        for i in range(size):
            extended = suffixes << 8 | self._data.take(last_positions - i, mode="clip")
            suffixes = np.where(i < self.lengths, extended, suffixes)
        return mix(suffixes)

    @cached_property
    def _numbered(self) -> pa.DictionaryArray:
        return self.spellings.dictionary_encode()

    @cached_property
    def _polynomials(self) -> RollingHash:
        return RollingHash(self.hashes)


def words_by_chunk(texts: list[bytes], overlap: int) -> Iterator[Words]:
    """Tokenize a batch into ``Words``: all at once, or chunk by chunk for a single long text."""
    if len(texts) > 1:
        return iter([Words(texts)])
    return (
        Words([c.text], c.offset, c.tail) for c in iter_text_chunks(texts[0], overlap)
    )
