"""Near-duplicate detection: cluster documents by the Hamming distance of 64-bit SimHash fingerprints."""

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.llm.arrays import run_start_mask
from tillroll.llm.bit_slices import find_pairs_within_radius
from tillroll.llm.components import find_connected_components, union_components
from tillroll.llm.frames import select_id_and_text, select_rows_by_key, text_hash
from tillroll.llm.words import iter_text_chunks, text_slices
from tillroll.scale.joins import broadcast_if_small, salted_join
from tillroll.scale.scratch import staged

SEED = 42


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, bucket_limit: int = 4096
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``radius``.

    Returns one row per input row, with ``doc_id``, ``fingerprint`` (a signed long), ``component_id``
    (the smallest id in the component) and ``text_hash``. The search is exact: buckets larger than
    ``bucket_limit`` are split further, so the limit only affects task size.

    A text shorter than ``shingle_words`` is treated as a single shingle. Null texts and texts with
    no words have fingerprint zero and are matched as usual. Duplicate rows share a component.
    ``component_id`` is null only if every id in the component is null. Other columns are ignored,
    and empty input returns no rows.
    """
    labeled_df = _assign_components(docs, shingle_words, radius, bucket_limit)
    return labeled_df.selectExpr(
        "doc_id", "fingerprint", "head.doc_id AS component_id", "text_hash"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, bucket_limit: int = 4096
) -> DataFrame:
    """Keep the full row with the smallest id in each ``find_near_duplicates`` component."""
    labeled_df = _assign_components(docs, shingle_words, radius, bucket_limit)
    return select_rows_by_key(
        docs, labeled_df.filter("doc_id <=> head.doc_id AND text_hash = head.text_hash")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bitwise majority of its XXH64 shingle hashes, with A-Z lowercased."""
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for chunk in iter_text_chunks(text, shingle_words - 1):
        words = chunk.text.lower().split()
        width = shingle_words if chunk.offset else min(shingle_words, len(words))
        shingles = zip(*(words[n:] for n in range(width)), strict=False)
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(bit_counts > n_shingles // 2).tobytes(), "little", signed=True
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int, bucket_limit: int
) -> DataFrame:
    """Build edges ``(a, b)`` between distinct ``fingerprint`` values.

    The edges produce the same connected components as all pairs within ``radius``. They form a
    spanning forest of each bucket, so a dense cluster yields no more edges than nodes.
    """
    if not 0 <= radius < bucket_limit.bit_length():
        raise ValueError(
            "radius must not be negative, and bucket_limit at least 2 ** radius"
        )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, is_bucket_start in _iter_complete_buckets(batches):
            bucket_ends = np.append(np.flatnonzero(is_bucket_start), len(values))[
                np.cumsum(is_bucket_start)
            ]
            roots = np.arange(len(values))
            for a, b in find_pairs_within_radius(values, bucket_ends, radius):
                roots = union_components(roots, a, b)
            has_edge = values != values[roots]
            yield pa.record_batch({"a": values[has_edge], "b": values[roots[has_edge]]})

    buckets = _build_candidate_buckets(fingerprints, radius, bucket_limit).repartition(
        "mask", "key"
    )
    return buckets.sortWithinPartitions("mask", "key").mapInArrow(
        build_edges, "a long, b long"
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, radius: int, bucket_limit: int
) -> DataFrame:
    """Label each row with its ``fingerprint`` and its component's representative row (``head``)."""

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        values = [
            fingerprint(text, shingle_words)
            for _, batch in text_slices(texts)
            for text in batch
        ]
        return pa.array(values, pa.int64())

    hashed_df = staged(
        select_id_and_text(docs).select(
            "doc_id",
            text_hash().alias("text_hash"),
            fingerprint_udf("text").alias("fingerprint"),
        )
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    distinct_df = staged(
        hashed_df.groupBy("fingerprint").agg(F.min(sort_key).alias("head"))
    )
    roots = find_connected_components(
        build_fingerprint_edges(distinct_df, radius, bucket_limit)
    )
    joined_df = distinct_df.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    components = staged(joined_df.withColumn("root", F.coalesce("root", "fingerprint")))
    representatives = staged(
        components.groupBy("root").agg(F.min("head").alias("head"))
    )
    labels = salted_join(components.drop("head"), representatives, ["root"]).drop(
        "root"
    )
    return salted_join(hashed_df, labels, ["fingerprint"])


def _build_candidate_buckets(
    fingerprints: DataFrame, radius: int, bucket_limit: int
) -> DataFrame:
    """Return ``(mask, key, fingerprint)`` rows where each pair within ``radius`` shares a bounded bucket.

    By the pigeonhole principle, if the unmasked bits are split into ``radius + 1`` bands, such a pair
    matches on at least one band. An oversized bucket can therefore be replaced by smaller buckets,
    each keyed on one additional band.
    """
    members, masks, final_buckets = (
        fingerprints.selectExpr("fingerprint", "0L AS mask"),
        [0],
        [],
    )
    while masks:
        map_args = ", ".join(
            f"{mask}L, array({_expand_mask(mask, radius)})" for mask in masks
        )
        members = members.withColumn(
            "mask", F.explode(F.expr(f"map({map_args})[mask]"))
        )
        members = members.selectExpr("mask", "fingerprint & mask AS key", "fingerprint")
        bucket_sizes = members.groupBy("mask", "key").count()
        oversized_df = broadcast_if_small(
            staged(bucket_sizes.filter(F.col("count") > bucket_limit))
        )
        masks = (
            []
            if oversized_df.isEmpty()
            else oversized_df.agg(F.collect_set("mask")).first()[0]
        )
        final_buckets.append(members.join(oversized_df, ["mask", "key"], "left_anti"))
        if masks:
            members = staged(members.join(oversized_df, ["mask", "key"], "left_semi"))
    return reduce(DataFrame.unionByName, final_buckets)


def _expand_mask(mask: int, radius: int) -> str:
    """Return comma-separated SQL literals, each extending ``mask`` with one band of its unset bits."""
    unset_bits = [
        bit for bit in (*(1 << n for n in range(63)), -1 << 63) if not mask & bit
    ]
    return ", ".join(
        f"{mask | sum(unset_bits[band :: radius + 1])}L" for band in range(radius + 1)
    )


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch sorted rows on bucket boundaries, yielding fingerprints and bucket-start flags."""
    masks = values = np.empty(0, np.int64)
    for batch in batches:
        masks = np.concatenate([masks, batch["mask"]])
        values = np.concatenate([values, batch["fingerprint"]])
        is_bucket_start = run_start_mask(masks, values & masks)
        last_start = np.flatnonzero(is_bucket_start).max(initial=0)
        yield values[:last_start], is_bucket_start[:last_start]
        masks = masks[last_start:]
        values = values[last_start:]
    yield values, run_start_mask(masks)
