"""MinHash sketches, exact verification, and candidate groups too large for a single task."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import plain
from tests.llm.corpus import documents, prose
from tests.support import assert_rows_equal, tuples
from tillroll.llm import minhash
from tillroll.llm.minhash import (
    SimilarityConfig,
    drop_similar_documents,
    similar_documents,
)
from tillroll.llm.shingle_sets import band_keys, find_component_roots, sketch_sets

TRIGRAM_SIMILARITY = SimilarityConfig(shingle_words=3, percent=85)


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["", "x", "Y"])
    return " ".join(words)


def make_numbered_text(start: int, stop: int) -> str:
    return " ".join(f"w{n}" for n in range(start, stop))


@pytest.mark.parametrize("union", [20, 200, 2000])
def test_sketches_estimate_jaccard_and_similar_sets_share_lsh_bands(union):
    elements = np.random.default_rng(union).integers(0, 2**64, (150, union), np.uint64)
    full_sketches, subset_sketches = (
        sketch_sets(elements[:, :size].ravel(), np.arange(150).repeat(size), 150, 512)
        for size in (union, union * 85 // 100)
    )
    estimates = (full_sketches == subset_sketches).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.85, abs=0.005)
    assert estimates.std() < 1.1 * np.sqrt(0.85 * 0.15 / 512)
    assert (band_keys(full_sketches, 64) == band_keys(subset_sketches, 64)).sum(
        axis=1
    ).min() >= 5
    assert len(np.unique(band_keys(full_sketches, 64))) == 150 * 64


def test_singleton_sketch_fills_every_bin_and_is_independent_of_batch():
    hashes = np.arange(70_000, dtype=np.uint64)
    singleton_sketch = sketch_sets(hashes[:1], np.zeros(1, int), 1, 64)
    assert (singleton_sketch >> 32).max() in range(64, 128)
    np.testing.assert_array_equal(
        sketch_sets(hashes, np.sign(range(70_000)), 2, 64)[:1], singleton_sketch
    )


@pytest.mark.parametrize("passes", [1, 3])
def test_verification_is_exact_despite_word_hash_collisions(monkeypatch, passes):
    monkeypatch.setattr("tillroll.llm.words.xxh3_64_intdigest", len)
    monkeypatch.setattr("tillroll.llm.words.SLICE_BYTES", 100)
    texts = [apply_random_edits(prose(n % 3 // 2, 60), n, n % 5) for n in range(90)]
    texts += [
        "a",
        "A",
        "a b",
        "a  b",
        "a a",
        make_numbered_text(0, 22),
        make_numbered_text(0, 19),
        make_numbered_text(4, 22),
    ]
    roots = find_component_roots(pa.array(texts), 3, 85, passes)
    assert roots.tolist() == [
        row[2] for row in plain.find_similar_documents(list(enumerate(texts)))
    ]
    assert roots[-8:].tolist() == [90, 90, 92, 92, 94, 95, 95, 97]


@pytest.fixture
def tile_sizes(monkeypatch) -> list[list[int]]:
    """Record the number of texts per tile for each verification round."""
    sizes_by_round = []
    original_links = minhash._CandidateVerifier._links

    def record_tile_sizes(verifier, tiles_df):
        sizes_by_round.append(
            [size for *_, size in tuples(tiles_df.groupBy("group", "tile").count())]
        )
        return original_links(verifier, tiles_df)

    monkeypatch.setattr(minhash._CandidateVerifier, "_links", record_tile_sizes)
    return sizes_by_round


def test_two_texts_exceeding_chunk_size_are_compared_once(spark, tile_sizes):
    docs_df = documents(
        spark, [(1, make_numbered_text(0, 3000)), (2, make_numbered_text(100, 3000))]
    )
    actual_df = similar_documents(docs_df, TRIGRAM_SIMILARITY, chunk_shingles=300).drop(
        "text_hash"
    )
    assert_rows_equal(actual_df, [(1, 2998, 1, True), (2, 2898, 1, False)])
    assert tile_sizes == [[2]]


def test_skewed_groups_are_verified_in_bounded_tiles_without_missing_matches(
    spark, tile_sizes
):
    near_duplicates = [
        apply_random_edits(prose(0, 90), n, 1 + n % 3) for n in range(150)
    ]
    chain = [make_numbered_text(4 * n, 4 * n + 60) for n in range(60)]
    boilerplate = [
        f"{prose(1, 80)} {make_numbered_text(1000 + 20 * n, 1020 + 20 * n)}"
        for n in range(80)
    ]
    texts = [
        *near_duplicates,
        *chain,
        *boilerplate,
        boilerplate[7] + " more",
        *["same row"] * 150,
    ]
    docs = list(enumerate(random.Random(0).sample(texts, len(texts))))

    actual_df = similar_documents(
        documents(spark, docs), TRIGRAM_SIMILARITY, chunk_shingles=2560
    )
    assert_rows_equal(actual_df.drop("text_hash"), plain.find_similar_documents(docs))
    first_round_sizes, second_round_sizes = tile_sizes
    assert max(first_round_sizes + second_round_sizes) <= 45
    assert (
        sum(first_round_sizes) <= 2 * len(near_duplicates + chain) + 2
    ), "boilerplate alone needs no verifying"


def test_drop_similar_documents_keeps_one_full_row_per_group(spark):
    docs = [
        (3, prose(0, 200)),
        (2, prose(0, 201)),
        (2, prose(0, 201)),
        (4, ""),
        (5, None),
    ]
    assert_rows_equal(drop_similar_documents(documents(spark, docs)), docs[2:])
