"""Remove passages that also occur in an earlier document, using difference-cover anchors.

A difference cover is a set of residues whose pairwise differences include every residue modulo a
period. Any two positions can therefore be shifted onto cover positions by a common offset smaller
than the period. As a result, two equal windows contain equal *anchors* (shorter windows that start
at cover positions) regardless of alignment (Burkhardt and Kärkkäinen, "Fast lightweight suffix array
construction and checking", 2003). Only anchors are compared across the corpus, and only shared
anchors are extended to full windows.

Texts are stored once, in blocks, and never shuffled. Each block first looks up which of its anchors
occur more than once, and then the earliest document containing each window around those anchors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.arrays import lengths_to_offsets, interval_mask, isin_sorted
from tillroll.llm.exchange import (
    MESSAGE_SCHEMA,
    POINTER,
    Exchange,
    Records,
    answered,
    sort_by_first_column,
    map_blocks,
    store_blocks,
    map_blocks_with_responses,
)
from tillroll.llm.frames import select_id_and_text
from tillroll.llm.rolling import find_first_occurrences
from tillroll.llm.words import (
    Words,
    batch_by_size,
    join_words,
    row_slices,
    text_slices,
    words_by_chunk,
)
from tillroll.scale.scratch import ScratchSlot

# Perfect difference sets, keyed by period. These are the smallest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

# Number of lookup requests a task buffers before sending them.
_QUESTIONS_AT_ONCE = 500_000
_MAX_RANK = 2**63 - 1
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, bucket_bytes: int = 8 * 1024 * 1024
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Returns one row per input row, with ``doc_id``, ``n_words``, ``n_removed``, ``text`` (the remaining
    words, joined by single spaces) and ``removed_spans`` (half-open ranges of word positions). Windows
    are matched against the original input: word by word within a text slice, and otherwise by 127
    bits of the SHA-256 of their bytes. One block and one shard are created per ``bucket_bytes`` of
    text, which only affects task size.

    Duplicates within a document, or between rows with the same id, are kept. Rows with a null id
    tie for last rank. Null texts have no words, texts shorter than the window keep all their words,
    and long texts are processed in chunks. Other columns are ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("window must be positive")
    blocks = _text_blocks(select_id_and_text(docs), bucket_bytes)
    text_bytes = blocks.groupBy().sum("n_bytes").first()[0] or 0
    n_shards = (
        docs.sparkSession.sparkContext.defaultParallelism + text_bytes // bucket_bytes
    )
    period = max(p for p in DIFFERENCE_COVERS if p == 1 or 3 * p <= 2 * window)
    search = _DuplicatePassageSearch(
        window, period, anchor_bits=min(text_bytes.bit_length() + 6, 62)
    )

    anchor_exchange = Exchange(
        n_shards,
        1 << search.anchor_bits,
        {"count": np.add},
        reply=_filter_shared_anchors,
    )
    window_exchange = Exchange(
        n_shards, 2**63, {"rank": np.minimum}, reply=_filter_later_occurrences
    )

    def build_anchor_requests(block: pa.Table) -> Records:
        return _request_in_batches(
            anchor_exchange, block, map(search.anchors, search.slices(block))
        )

    def build_window_requests(block: pa.Table, responses: Records) -> Records:
        shared_anchors = np.sort(responses["anchor"])
        candidates = (
            search.extend(block_slice, shared_anchors)
            for block_slice in search.slices(block)
        )
        return _request_in_batches(window_exchange, block, candidates)

    def build_all_window_requests() -> DataFrame:
        shared_anchors = answered(
            anchor_exchange, map_blocks(blocks, build_anchor_requests, MESSAGE_SCHEMA)
        )
        return map_blocks_with_responses(
            blocks, shared_anchors, build_window_requests, MESSAGE_SCHEMA
        )

    schema = """doc_id long, n_words long, n_removed long, text string,
        removed_spans array<struct<start: long, end: long>>"""
    duplicates = ScratchSlot().replace(
        build_all_window_requests, partial(answered, window_exchange)
    )
    return map_blocks_with_responses(blocks, duplicates, search.cut, schema)


class _BlockSlice(NamedTuple):
    """A slice of a block's words, with each source text's rank and the first word's block offset."""

    words: Words
    rows: slice
    ranks: np.ndarray
    pointer: int


@dataclass(frozen=True)
class _DuplicatePassageSearch:
    """The three passes over a block: count anchors, extend shared anchors and remove duplicates.

    Anchor hash collisions add work but do not affect the result.
    """

    window: int
    period: int
    anchor_bits: int

    def slices(self, block: pa.Table) -> Iterator[_BlockSlice]:
        ranks = block["doc_ids"][0].values.fill_null(_MAX_RANK).to_numpy()
        pointer = 0
        for rows, texts in text_slices(block["texts"][0].values):
            for words in words_by_chunk(texts, self.window - 1):
                yield _BlockSlice(words, rows, ranks[rows], pointer)
                pointer += len(words)

    def anchors(self, block_slice: _BlockSlice) -> Records:
        anchors, counts = np.unique(
            self._anchors(block_slice.words)[1], return_counts=True
        )
        return pa.record_batch({"anchor": anchors, "count": counts})

    def extend(self, block_slice: _BlockSlice, shared_anchors: np.ndarray) -> Records:
        """Return the distinct windows containing any of ``shared_anchors``, which must be sorted."""
        words, (anchor_starts, anchors) = block_slice.words, self._anchors(
            block_slice.words
        )
        anchor_starts = anchor_starts[isin_sorted(anchors, shared_anchors)]
        is_candidate = interval_mask(
            np.maximum(anchor_starts + 1 - self.period, 0),
            anchor_starts + 1,
            len(words),
        )
        starts = np.flatnonzero(is_candidate & words.fits(self.window))
        first_starts, ranks = self._first_holders(block_slice, starts)
        starts = starts[first_starts == starts]

        (joined_text,) = join_words(
            words.spellings, np.array([0, len(words)])
        ).to_pylist()
        offsets = lengths_to_offsets(words.lengths + 1)
        spans = map(
            slice,
            offsets[starts].tolist(),
            (offsets[starts + self.window] - 1).tolist(),
        )
        digests = np.frombuffer(
            b"".join([sha256(joined_text[span]).digest() for span in spans]), "<i8"
        )
        keys = {"high": digests[::4] & 2**63 - 1, "low": digests[1::4]}
        return pa.record_batch(
            {**keys, "rank": ranks[starts], POINTER: block_slice.pointer + starts}
        )

    def cut(self, block: pa.Table, duplicates: Records) -> Records:
        doc_ids = block["doc_ids"][0].values
        duplicates = sort_by_first_column(duplicates)
        kept_chunks, removed_masks = (
            [[] for _ in range(len(doc_ids))] for _ in range(2)
        )
        overlap_mask = np.zeros(0, bool)
        for block_slice in self.slices(block):
            words = block_slice.words
            removed = self._removed(block_slice, duplicates)
            removed[: len(overlap_mask)] |= overlap_mask
            overlap_mask = removed[words.own_end :]
            offsets = np.minimum(words.bounds, words.own_end)
            texts = join_words(
                words.spellings.filter(~removed), lengths_to_offsets(~removed)[offsets]
            )
            for i, text in enumerate(texts.to_numpy(zero_copy_only=False)):
                kept_chunks[block_slice.rows.start + i].append(text)
                removed_masks[block_slice.rows.start + i].append(
                    removed[offsets[i] : offsets[i + 1]]
                )

        removed_masks = list(map(np.concatenate, removed_masks))
        texts = pa.array(
            [b" ".join(filter(None, chunks)) for chunks in kept_chunks], pa.binary()
        )
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_words": list(map(len, removed_masks)),
                "n_removed": list(map(np.count_nonzero, removed_masks)),
                "text": texts.view(pa.string()),
                "removed_spans": pa.array(
                    map(_mask_to_spans, removed_masks), _SPANS_TYPE
                ),
            }
        )

    def _anchors(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of the anchors."""
        width = self.window - self.period + 1
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        starts = np.flatnonzero(np.resize(in_cover, len(words)) & words.fits(width))
        return starts, (
            words.window_hashes(starts, width) >> 64 - self.anchor_bits
        ).view(np.int64)

    def _first_holders(
        self, block_slice: _BlockSlice, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's first position in the slice, and its minimum rank indexed by that position."""
        words = block_slice.words
        ranks = np.full(len(block_slice.words), _MAX_RANK)
        first_starts = starts[
            find_first_occurrences(
                words.ids, starts, self.window, words.window_hashes(starts, self.window)
            )
        ]
        np.minimum.at(ranks, first_starts, block_slice.ranks[words.owner[starts]])
        return first_starts, ranks

    def _removed(self, block_slice: _BlockSlice, duplicates: Records) -> np.ndarray:
        words = block_slice.words
        starts = block_slice.words.windows(self.window)
        first_starts, ranks = self._first_holders(block_slice, starts)
        pointers, global_min_ranks = (
            column.to_numpy() for column in duplicates.columns
        )
        in_slice = slice(
            *pointers.searchsorted(
                [block_slice.pointer, block_slice.pointer + len(words)]
            )
        )
        ranks[pointers[in_slice] - block_slice.pointer] = global_min_ranks[in_slice]
        duplicate_starts = starts[
            ranks[first_starts] < block_slice.ranks[words.owner[starts]]
        ]
        return interval_mask(
            duplicate_starts, duplicate_starts + self.window, len(words)
        )


def _text_blocks(df: DataFrame, block_bytes: int) -> DataFrame:
    def size_in_bytes(row_slice: tuple[pa.RecordBatch, list[bytes]]) -> int:
        return row_slice[0].nbytes + sum(map(len, row_slice[1]))

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slices in batch_by_size(row_slices(batches), size_in_bytes, block_bytes):
            columns = {
                "doc_ids": pa.concat_arrays(
                    [metadata["doc_id"] for metadata, _ in slices]
                ),
                "texts": pa.array(
                    [text for _, texts in slices for text in texts], pa.binary()
                ),
            }
            list_columns = {
                name: pa.ListArray.from_arrays([0, len(c)], c)
                for name, c in columns.items()
            }
            yield pa.record_batch(
                {**list_columns, "n_bytes": [sum(map(size_in_bytes, slices))]}
            )

    schema = "doc_ids array<long>, texts array<binary>, n_bytes long"
    return store_blocks(df.mapInArrow(build_blocks, schema))


def _request_in_batches(
    exchange: Exchange, block: pa.Table, requests: Iterator[Records]
) -> Records:
    batches = map(pa.concat_batches, batch_by_size(requests, len, _QUESTIONS_AT_ONCE))
    return pa.concat_batches(
        [exchange.ask(block, sort_by_first_column(batch)) for batch in batches]
    )


def _filter_shared_anchors(asked: Records, totals: Records) -> Records:
    return asked.select(["anchor"]).filter(totals["count"].to_numpy() > 1)


def _filter_later_occurrences(asked: Records, least: Records) -> Records:
    responses = pa.record_batch({POINTER: asked[POINTER], "rank": least["rank"]})
    return responses.filter(least["rank"].to_numpy() < asked["rank"].to_numpy())


def _mask_to_spans(removed: np.ndarray) -> list[tuple[int, int]]:
    if not removed.any():
        return []
    boundaries = np.flatnonzero(np.diff(removed, prepend=False, append=False)).tolist()
    return list(zip(boundaries[::2], boundaries[1::2], strict=True))
