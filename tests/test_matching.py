"""Tests for optimized similarity search and itemset counting against brute-force results."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from tests.support import assert_matches_sql, assert_rows_equal, frame
from tillroll.analytics import peers
from tillroll.baskets import counting
from tillroll.baskets.affinity import mine_frequent_itemsets, compute_pair_affinity
from tillroll.crosscheck import get_reference_sql
from tillroll.inputs import Inputs
from tillroll.quality.spelling import find_nearest_products

CHECK_PRODUCT_SCHEMA = "check_id BIGINT, product STRING"


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def test_nearest_products_match_brute_force_edit_distance(spark, inputs):
    rng, alphabet = random.Random(3), "abcABé😀 "

    def add_typos(name: str) -> str:
        for _ in range(rng.randrange(6)):
            position = rng.randrange(len(name) + 1)
            inserted = rng.choice(["", *alphabet])
            n_deleted = rng.randrange(2)
            name = name[:position] + inserted + name[position + n_deleted :]
        return name

    products = [
        "".join(rng.choices(alphabet, k=length))
        for length in [*range(2, 20)] * 3 + [300]
    ]
    names = {"", *(add_typos(name) for name in products * 8)}
    expected = []
    for name in names:
        distances = [
            edit_distance(name.lower(), product.lower()) for product in products
        ]
        if min(distances) <= 3:
            expected.append(
                (name, products[distances.index(min(distances))], min(distances))
            )

    data = inputs(
        product_map=[(n, name, *[None] * 4) for n, name in enumerate(products)]
    )
    unmatched = frame(spark, [(name,) for name in names], "product STRING")
    assert len(expected) < len(names)
    assert_rows_equal(
        find_nearest_products(unmatched, data.lookups.product_map), expected
    )


def test_frequent_itemsets_match_brute_force_across_chunks_and_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(counting, "ENTRIES_PER_CHUNK", 50)
    rng = random.Random(5)
    products = ["", "B", "a", "b", "é", "\uffee", "😀"]
    baskets = [sorted(rng.sample(products, rng.randrange(1, 7))) for _ in range(100)]
    subsets = Counter(
        s for basket in baskets for n in range(1, 8) for s in combinations(basket, n)
    )

    items_df = frame(
        spark,
        [(n, p) for n, basket in enumerate(baskets) for p in basket],
        CHECK_PRODUCT_SCHEMA,
    )
    frequent = counting.FrequentBaskets.of(items_df, min_checks=2, one_in=8)
    assert_rows_equal(
        mine_frequent_itemsets(frequent),
        [
            (list(s), len(s), count, count / 100)
            for s, count in subsets.items()
            if count >= 13
        ],
    )


def run_pair_counter(batches, entries_per_chunk: int) -> Counter:
    pair_counts = Counter()
    for batch in counting._make_pair_counter(entries_per_chunk)(batches):
        for row in batch.to_pylist():
            pair_counts[row["product_a"], row["product_b"]] += row["check_count"]
    return pair_counts


def test_pair_counter_does_not_retain_previous_batches():
    basket = ["Burger", "Lemonade", "Parfait"]
    allocated_bytes = []

    def generate_batches():
        for _ in range(100):
            yield pa.record_batch({"products": [basket] * 2000})
            allocated_bytes.append(pa.total_allocated_bytes())

    actual = run_pair_counter(generate_batches(), counting.ENTRIES_PER_CHUNK)
    assert actual == dict.fromkeys(combinations(basket, 2), 200_000)
    assert max(allocated_bytes) - allocated_bytes[0] < 200_000


@pytest.mark.parametrize("entries_per_chunk", [1, 300, 10**6])
def test_pair_counts_accumulate_across_batches_with_new_products(entries_per_chunk):
    rng = random.Random(7)
    basket_type = pa.list_(pa.string())
    menus = [list(map(str, range(size))) for size in range(8, 40)]
    batches = [
        [sorted(rng.sample(menu, rng.randrange(9))) for _ in range(n % 4 * 10)]
        for n, menu in enumerate(menus)
    ]
    expected = Counter(
        p for batch in batches for basket in batch for p in combinations(basket, 2)
    )
    arrow_batches = (
        pa.record_batch({"products": pa.array(batch, basket_type)}) for batch in batches
    )
    assert run_pair_counter(arrow_batches, entries_per_chunk) == expected


def test_counts_all_pairs_in_large_baskets(spark):
    items_df = spark.range(3 * 300).selectExpr(
        "id DIV 300 AS check_id", "string(id % 300) AS product"
    )
    assert_rows_equal(
        compute_pair_affinity(items_df).groupBy("pair_checks").count(),
        [(3, 300 * 299 // 2)],
    )


def test_large_basket_contributes_to_support_without_enumerating_its_subsets(spark):
    baskets = [range(2000), *([n, n + 1, n + 2] for n in range(0, 1998, 3))]
    items_df = frame(
        spark,
        [(n, f"{p:04d}") for n, basket in enumerate(baskets) for p in basket],
        CHECK_PRODUCT_SCHEMA,
    )
    itemsets = mine_frequent_itemsets(
        counting.FrequentBaskets.of(items_df, min_checks=2, one_in=1000)
    )
    expected = [(1, 2, 1998), (2, 2, 1998), (3, 2, 666)]
    assert_rows_equal(itemsets.groupBy("set_size", "check_count").count(), expected)


def test_nearest_stores_across_blocks_and_slices(spark, small_dir, monkeypatch):
    monkeypatch.setattr(peers, "PRODUCTS_PER_SLICE", 50)
    data = Inputs(spark, small_dir)
    neighbours = peers.find_nearest_stores(
        data.sales, data.lookups, stores_per_block=15
    )
    assert_matches_sql(neighbours, small_dir, get_reference_sql("store_mix_neighbours"))
