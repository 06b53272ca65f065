"""Keep the documents whose n-grams are about as likely in trusted text as in the raw corpus."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import sum_segments
from tillroll.llm.frames import unique_column_name, text_or_empty
from tillroll.llm.text_measures import REPEAT_WINDOW, BaseCounts
from tillroll.llm.words import Words, text_slices, words_by_chunk

# The model has one value per bucket, so this caps the collected and broadcast data at 32 MB.
MAX_HASH_BITS = 22

# Ratios are quantized to multiples of this, so scores do not depend on summation order.
_RATIO_UNIT = 2.0**-20

_SUFFIX_BYTES = 3
_COUNT_SEGMENTS = 64
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class LikelihoodRatios:
    """``log(P_target / P_raw)`` for each n-gram hash bucket.

    The features are word n-grams up to length ``order``, plus each word's three-byte suffix. There
    are few distinct suffixes, so they reveal words with added trailing characters even when the
    words themselves are too rare.
    """

    order: int
    hash_bits: int
    log_ratios: np.ndarray


def fit_likelihood_ratios(
    target: DataFrame,
    raw: DataFrame,
    order: int = 2,
    hash_bits: int = 18,
    prior: float = 20.0,
) -> LikelihoodRatios:
    """Fit log ratios between the hashed n-gram multinomials of the two tables' ``text`` columns.

    Raw counts are scaled to the target's total, and both are smoothed by adding ``prior`` to every
    bucket, so rare n-grams carry little weight. If either table has no words, all ratios are zero.
    """
    if not 1 <= hash_bits <= MAX_HASH_BITS:
        raise ValueError(f"hash_bits must be between 1 and {MAX_HASH_BITS}")
    target_counts, raw_counts = (
        _bucket_counts(docs, order, hash_bits) for docs in (target, raw)
    )
    expected = (
        raw_counts * (target_counts.sum() / raw_counts.sum())
        if raw_counts.any()
        else target_counts
    )
    return LikelihoodRatios(
        order, hash_bits, np.log((target_counts + prior) / (expected + prior))
    )


def apply_quality_rules(
    docs: DataFrame,
    ratios: LikelihoodRatios,
    threshold: float = -0.25,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add quality metrics and flags to each row based only on its text, without a shuffle.

    Adds these columns, replacing any input columns of the same name:

    - ``n_words`` and ``word_chars``: the number of words and of code points in them;
    - ``n_symbols``: the number of ``#*$%&|<>`` characters;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words in 8-word windows that repeat within the text;
    - ``base_failed``: too few words, or too many repeated words;
    - ``kept``: not ``base_failed``, and ``log_ratio`` is at least ``threshold``;
    - ``log_ratio``: the mean log-likelihood ratio of the text's n-grams, in nats.

    Counts compare words and lines byte for byte; only ``log_ratio`` relies on hashes. Null or empty
    text yields zeros and fails, and long text is processed in chunks. Identical texts get identical
    results, regardless of their ids.
    """
    order, hash_bits = ratios.order, ratios.hash_bits
    quantized_ratios = np.rint(ratios.log_ratios / _RATIO_UNIT).astype(np.int32)
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(quantized_ratios)

    def compute_slice_metrics(texts: list[bytes]) -> pa.StructArray:
        counts, total, n_grams = BaseCounts(texts), 0, 0
        for words in words_by_chunk(texts, max(order, REPEAT_WINDOW) - 1):
            counts.add(words)
            for starts, buckets in _ngram_buckets(words, order, hash_bits):
                bounds = starts.searchsorted(words.bounds)
                total += sum_segments(broadcast_ratios.value[buckets], bounds)
                n_grams += np.diff(bounds)
        score = total * _RATIO_UNIT / np.maximum(n_grams, 1)
        return pa.record_batch(
            {**counts.totals(), "log_ratio": score}
        ).to_struct_array()

    @F.arrow_udf(
        ", ".join([*(f"{name} long" for name in _COUNT_COLUMNS), "log_ratio double"])
    )
    def compute_metrics(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute_slice_metrics(part) for _, part in text_slices(texts)]
        )

    metrics_col = unique_column_name(docs, "measures")
    metrics = F.col(metrics_col)
    is_repetitive = 100 * metrics.n_repeat_words > max_repeat_percent * metrics.n_words
    base_failed = (metrics.n_words < min_words) | is_repetitive
    result_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & (metrics.log_ratio >= threshold),
        "log_ratio": metrics.log_ratio,
    }
    # Marked nondeterministic only to stop Catalyst from duplicating the UDF call in a later filter.
    with_metrics = docs.withColumn(
        metrics_col, compute_metrics.asNondeterministic()(text_or_empty())
    )
    return with_metrics.withColumns(
        {name: metrics[name] for name in _COUNT_COLUMNS} | result_columns
    ).drop(metrics_col)


def _ngram_buckets(
    words: Words, order: int, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield start positions and hash buckets for word suffixes, then for each n-gram length."""
    for n in range(order + 1):
        starts = words.windows(max(n, 1))
        hashes = (
            words.window_hashes(starts, n)
            if n
            else words.ending_hashes(_SUFFIX_BYTES)[starts]
        )
        yield starts, (hashes >> (64 - bits)).view(np.int64)


def _bucket_counts(docs: DataFrame, order: int, bits: int) -> np.ndarray:
    """Count n-grams per bucket by building one vector per partition and summing by segment."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for _, texts in text_slices(batch["text"]):
                for words in words_by_chunk(texts, order - 1):
                    for _, buckets in _ngram_buckets(words, order, bits):
                        np.add.at(counts, buckets, 1)
        segments = pa.array(
            np.array_split(counts, _COUNT_SEGMENTS), pa.list_(pa.int64())
        )
        yield pa.record_batch(
            {"segment": np.arange(_COUNT_SEGMENTS), "counts": segments}
        )

    def sum_counts(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            row.values.to_numpy() for batch in batches for row in batch["counts"]
        )
        yield pa.record_batch({"segment": [key[0]], "counts": [total]})

    schema = "segment long, counts array<long>"
    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, schema
    )
    totals = (
        partial_counts.groupBy("segment")
        .applyInArrow(sum_counts, schema)
        .toArrow()
        .sort_by("segment")
    )
    if not len(totals):
        return np.zeros(1 << bits, np.int64)
    return totals["counts"].combine_chunks().flatten().to_numpy()
