"""Pack documents into fixed-length token sequences with shortest-pack-first histogram packing.

The algorithm is from Krell, Kosec, Perez and Fitzgibbon, "Efficient sequence packing without
cross-contamination", 2021. Planning uses the histogram of chunk lengths, never individual chunks.
"""

import heapq
from collections.abc import Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import lengths_to_offsets, concat_ranges
from tillroll.llm.frames import column, select_id_and_text
from tillroll.llm.tokens import Encoder
from tillroll.llm.words import batch_by_size, row_slices
from tillroll.scale.joins import broadcast_if_small
from tillroll.scale.scratch import staged, stage_bucketed

DEFAULT_CAPACITY = 2048

# Bytes of text whose distinct words are encoded in one batch. Larger is faster but uses more memory.
_ENCODED_BYTES = 32 * 1024 * 1024
# Salt buckets for ranking chunks of one length. Avoids skew, since most chunks may be full length.
_LANES = 1024
# Each length's ranks are split into this many bins, so a chunk joins only to nearby placements.
_ZONES = 16
# Positions are joined back to staged chunks in blocks of at most this many. It is a power of two.
_BLOCK_PIECES = 16_384


class Placement(NamedTuple):
    """An assignment of ``count`` same-length chunks with consecutive ranks, one per sequence."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    offset: int

    @property
    def last_rank(self) -> int:
        return self.first_rank + self.count - 1


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, eos_id: int, capacity: int = DEFAULT_CAPACITY
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split into chunks of up to ``capacity`` ids.

    Returns one row per chunk: ``doc_id``, ``start`` (its token offset in the document), ``length``,
    ``ids`` (little-endian uint32) and ``doc_tokens``. A null or empty text yields only ``eos_id``.
    Duplicate rows and rows with null ids each get their own chunks. Other columns are ignored.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def pre_tokenize(
        batches: Iterator[pa.RecordBatch], encoder: Encoder
    ) -> Iterator[tuple]:
        """Yield doc ids and fragments per row slice. Only a long text's last piece has a doc id."""
        for rows, texts in row_slices(batches):
            if len(texts) == 1:
                for piece, next_piece in pairwise(encoder.pieces(texts[0])):
                    yield None, encoder.split([piece])
                    texts = [next_piece]
            yield rows["doc_id"], encoder.split(texts)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_broadcast.value)
        pending_ids = []
        for group in batch_by_size(
            pre_tokenize(batches, encoder), lambda item: item[1].n_bytes, _ENCODED_BYTES
        ):
            encoded = encoder.encode([fragments for _, fragments in group])
            for (doc_ids, _), (token_ids, offsets) in zip(group, encoded, strict=True):
                if doc_ids is None:
                    pending_ids.append(token_ids)
                    continue
                doc_lengths = np.diff(offsets) + 1 + sum(map(len, pending_ids))
                ids_with_eos = np.concatenate(
                    [*pending_ids, np.insert(token_ids, offsets[1:], eos_id)]
                )
                pending_ids = []
                yield _build_chunk_batch(
                    doc_ids,
                    ids_with_eos.astype("<u4", copy=False),
                    doc_lengths,
                    capacity,
                )

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long"
    return select_id_and_text(docs).mapInArrow(tokenize_and_chunk, schema)


def plan_packs(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign chunk lengths, longest first, to the currently shortest packs.

    Packs with the same pattern form a range of sequence ids and are updated together. If a length
    does not fit the shortest pack, just enough new packs are opened for its remaining chunks. Each
    length splits at most one pattern and opens at most one, so cost depends only on ``capacity``.
    """
    pack_heap, placements, n_sequences = [], [], 0
    for length, total in sorted(histogram.items(), reverse=True):
        remaining = total
        while remaining:
            if pack_heap and pack_heap[0][0] + length <= capacity:
                used_tokens, first_sequence, count = heapq.heappop(pack_heap)
                if count > remaining:
                    heapq.heappush(
                        pack_heap,
                        (used_tokens, first_sequence + remaining, count - remaining),
                    )
                    count = remaining
            else:
                used_tokens = 0
                first_sequence = n_sequences
                count = -(-remaining // (capacity // length))
                n_sequences += count
            placements.append(
                Placement(length, total - remaining, count, first_sequence, used_tokens)
            )
            heapq.heappush(pack_heap, (used_tokens + length, first_sequence, count))
            remaining -= count
    return placements


def pack_chunks(chunks: DataFrame, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Chunks are staged once and not moved again. Only their lengths and row ids are shuffled, and the
    assigned positions are joined back to each staged block as one array.

    Chunks of equal length are distinguished by ``doc_id`` and ``start``, and duplicate chunks each
    get their own position. The two new columns overwrite any with the same names; other columns are
    preserved. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``. Empty input
    returns no rows.
    """
    passthrough_cols = [
        name for name in chunks.columns if name.lower() not in ("sequence_id", "offset")
    ]
    numbered = chunks.select(
        F.struct(*map(column, passthrough_cols)).alias("piece"),
        "doc_id",
        F.col("length").cast("long").alias("length"),
        F.pmod(F.hash("doc_id", "start"), F.lit(_LANES)).alias("lane"),
        F.xxhash64(*(column(name).cast("string") for name in passthrough_cols)).alias(
            "tie_break"
        ),
        F.monotonically_increasing_id().alias("serial"),
    )
    # Row ids in a partition are consecutive from a multiple of 2 ** 33, so blocks have no gaps.
    block_id = F.expr(f"serial DIV {_BLOCK_PIECES}").alias("block")
    staged_chunks = stage_bucketed(numbered.select("*", block_id), "block")
    sorted_positions = F.sort_array(
        F.collect_list(F.struct("serial", "sequence_id", "offset"))
    )
    positions_by_block = _assign_placements(
        staged_chunks.drop("piece", "block"), capacity
    ).groupBy(block_id)
    return (
        staged_chunks.join(
            positions_by_block.agg(sorted_positions.alias("places")).hint(
                "shuffle_hash"
            ),
            "block",
        )
        .selectExpr("piece", f"places[int(serial % {_BLOCK_PIECES})] AS place")
        .select("piece.*", "place.sequence_id", "place.offset")
    )


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int = DEFAULT_CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``piece_lengths`` and ``ids``.

    The ids are padded to ``capacity`` unless the token count is already a power of two.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("parts")
    )
    concat_expr = "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids))"
    length_expr = f"int(IF(bit_count(n_tokens) = 1, n_tokens, {capacity}))"
    padded_expr = f"rpad({concat_expr}, 4 * {length_expr}, X'{pad_id.to_bytes(4, 'little').hex()}')"
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "parts.length AS piece_lengths",
        f"{padded_expr} AS ids",
    )


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_chunks = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), n_chunks)
    starts = concat_ranges(0, n_chunks) * capacity
    lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
    buffers = [
        None,
        pa.py_buffer((4 * lengths_to_offsets(lengths)).astype(np.int32)),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
            "doc_tokens": doc_lengths[doc_indices],
        }
    )


def _assign_placements(chunks: DataFrame, capacity: int) -> DataFrame:
    """Join chunks to the plan on length and rank, returning ``(serial, sequence_id, offset)``."""
    length_window = Window.partitionBy("length")
    bucket_offsets = staged(
        chunks.groupBy("length", "lane")
        .count()
        .select(
            "length",
            "lane",
            F.sum("count").over(length_window).alias("total"),
            (F.sum("count").over(length_window.orderBy("lane")) - F.col("count")).alias(
                "before"
            ),
        )
    )
    histogram = dict(
        bucket_offsets.filter("before = 0").select("length", "total").take(capacity + 1)
    )
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"every piece must have a length between 1 and {capacity}")

    placements = _build_placement_table(chunks.sparkSession, histogram, capacity)
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        "doc_id", "tie_break", "serial"
    )
    return (
        chunks.join(bucket_offsets, ["length", "lane"])
        .withColumn("rank", F.col("before") + F.row_number().over(bucket_window) - 1)
        .withColumn("zone", F.expr(f"rank * {_ZONES} div total"))
        .join(broadcast_if_small(placements), ["length", "zone"])
        .filter("rank >= first_rank AND rank < first_rank + count")
        .selectExpr(
            "serial", "first_sequence + rank - first_rank AS sequence_id", "offset"
        )
    )


def _build_placement_table(
    spark: SparkSession, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Build the packing plan as a DataFrame with one row per placement and overlapping rank bin."""

    def get_rank_bins(placement: Placement) -> range:
        first, last = (
            rank * _ZONES // histogram[placement.length]
            for rank in (placement.first_rank, placement.last_rank)
        )
        return range(first, last + 1)

    column_names = ["zone", *Placement._fields]
    records = [
        (rank_bin, *p)
        for p in plan_packs(histogram, capacity)
        for rank_bin in get_rank_bins(p)
    ]
    table = pa.table(
        list(np.array(records, np.int64).reshape(-1, len(column_names)).T), column_names
    )
    return staged(spark.createDataFrame(table))
