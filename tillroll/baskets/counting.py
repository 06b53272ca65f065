"""Exact product and product pair counts, computed without shuffling per-check pairs."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.functions.columns import aliased_columns, sum_columns
from tillroll.scale.joins import broadcast_if_small
from tillroll.scale.scratch import staged

# Approximate maximum number of pair counts a task buffers before flushing.
ENTRIES_PER_CHUNK = 2_000_000
# Number of pairs decoded to product names per output batch.
PAIRS_PER_BATCH = 10_000

# Distinct encoded pairs in ascending order, and their counts.
_PairCounts = tuple[np.ndarray, np.ndarray]


def held_products(baskets: DataFrame) -> DataFrame:
    """Return ``(check_id, product)`` rows for products with a positive quantity."""
    return baskets.filter("quantity > 0").select("check_id", "product")


@dataclass(frozen=True)
class FrequentBaskets:
    """Baskets filtered to the products that meet the minimum support threshold.

    The number of frequent products is at most ``one_in`` times the mean basket size, which bounds
    the array length even for very large checks.
    """

    check_count: int
    threshold: int
    product_counts: DataFrame
    baskets: DataFrame

    @classmethod
    def of(
        cls, check_products: DataFrame, min_checks: int, one_in: int
    ) -> "FrequentBaskets":
        """Build baskets of products in at least ``min_checks`` checks and ``1 / one_in`` of all checks."""
        check_products = staged(check_products)
        check_count = check_products.select("check_id").distinct().count()
        threshold = max(min_checks, -(-check_count // one_in))
        product_counts = staged(
            check_products.groupBy("product")
            .agg(*aliased_columns(check_count="count(*)"))
            .filter(f"check_count >= {threshold}")
        )
        baskets = (
            check_products.join(
                broadcast_if_small(product_counts), "product", "left_semi"
            )
            .groupBy("check_id")
            .agg(*aliased_columns(products="sort_array(collect_list(product))"))
            .filter("size(products) > 1")
            .select("products")
        )
        return cls(check_count, threshold, product_counts, baskets)

    def pairs(self) -> DataFrame:
        """Return frequent ``(product_a, product_b, check_count)`` pairs, each in code point order."""
        partial_counts = self.baskets.mapInArrow(
            _make_pair_counter(ENTRIES_PER_CHUNK),
            "product_a STRING, product_b STRING, check_count BIGINT",
        )
        return (
            partial_counts.groupBy("product_a", "product_b")
            .agg(*sum_columns("check_count"))
            .filter(f"check_count >= {self.threshold}")
        )


def _make_pair_counter(
    entries_per_chunk: int,
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that aggregates pair counts map-side, one batch at a time.

    Baskets are not retained across batches, so memory scales with the number of distinct pairs
    rather than checks. The buffer is flushed when it reaches ``entries_per_chunk`` entries.
    Each pair is packed into a 64-bit integer, with 32 bits per product code.
    """

    def count_batch_pairs(
        codes: np.ndarray, sizes: np.ndarray
    ) -> Iterator[_PairCounts]:
        """Yield counts of product pairs one position apart in a basket, then two, and so on."""
        indices = np.arange(len(codes))
        basket_end = np.repeat(np.cumsum(sizes), sizes)
        for offset in range(1, sizes.max(initial=0)):
            indices = indices[indices + offset < basket_end[indices]]
            yield np.unique(
                (codes[indices] << 32) | codes[indices + offset], return_counts=True
            )

    def merge_counts(partial_counts: list[_PairCounts]) -> _PairCounts:
        pairs, counts = map(np.concatenate, zip(*partial_counts, strict=True))
        sort_order = np.argsort(pairs, kind="stable")
        pairs = pairs[sort_order]
        counts = counts[sort_order]
        group_starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
        return pairs[group_starts], np.add.reduceat(counts, group_starts)

    def decode_pairs(
        pair_counts: _PairCounts, product_names: pa.Array
    ) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(pair_counts[0]), PAIRS_PER_BATCH):
            pairs, counts = (
                column[start : start + PAIRS_PER_BATCH] for column in pair_counts
            )
            yield pa.record_batch(
                {
                    "product_a": product_names.take(pairs >> 32),
                    "product_b": product_names.take(pairs & 0xFFFFFFFF),
                    "check_count": counts,
                }
            )

    def count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product_names = pa.array([])
        buffer = []
        buffered_entries = 0
        for batch in batches:
            products = batch["products"].flatten()
            sizes = batch["products"].value_lengths()
            # Prepend the existing dictionary so product codes stay stable across batches.
            encoded = pa.concat_arrays(
                [product_names.cast(products.type), products]
            ).dictionary_encode()
            codes = encoded.indices[len(product_names) :].to_numpy().astype(np.int64)
            product_names = encoded.dictionary
            for pair_counts in count_batch_pairs(codes, sizes.to_numpy()):
                buffer.append(pair_counts)
                buffered_entries += len(pair_counts[0])
                if buffered_entries >= entries_per_chunk:
                    yield from decode_pairs(merge_counts(buffer), product_names)
                    buffer, buffered_entries = [], 0
                elif buffered_entries >= 2 * len(buffer[0][0]):
                    buffer = [merge_counts(buffer)]
                    buffered_entries = len(buffer[0][0])
        if buffered_entries:
            yield from decode_pairs(merge_counts(buffer), product_names)

    return count_pairs
