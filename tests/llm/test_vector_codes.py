"""Tests for distance bounds against brute force, and product quantization with custom settings."""

import numpy as np
import pytest

from tests.llm import plain
from tests.support import assert_rows_equal, frame, recorded_plans
from tillroll.llm.distance_bounds import (
    adapt_bound_count,
    reassign,
    resize_bounds,
    search,
)
from tillroll.llm.vector_codes import compress_vectors

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, row STRING"


@pytest.mark.parametrize("spread", [2, 30, 1000, 2**29])
def test_bounds_stay_valid_and_find_nearest_centroid_as_bound_count_changes(spread):
    rng = np.random.default_rng(spread)
    points = rng.integers(-spread, spread, (2000, 3))
    codebook = rng.integers(0, spread, (9, 3))
    bounds, search_modes = search(points, codebook, 2), set()
    for n_bounds in (2, 4, 8, 3, 1, 0, 2, 2):
        steps = rng.integers(-1, 2, codebook.shape) * (rng.random((9, 1)) < 0.4)
        updated = codebook + steps * (spread // 20 + 1)
        bounds, codebook = (
            reassign(points, codebook, updated, resize_bounds(bounds, n_bounds)),
            updated,
        )
        search_modes |= {
            "sure" if n == 0 else "few" if n <= n_bounds else "all"
            for n in bounds.settled_by
        }

        sq_dists = ((points[:, None] - codebook) ** 2).sum(axis=2).astype(object)
        rows = np.arange(2000)
        np.testing.assert_array_equal(bounds.entries[:, 0], sq_dists.argmin(axis=1))
        assert (bounds.upper.astype(object) ** 2 >= sq_dists.min(axis=1)).all()
        for tracked, lower in zip(
            bounds.entries.T, bounds.lower.T.astype(object), strict=True
        ):
            sq_dists[rows, tracked] = float("inf")
            assert (lower**2 <= sq_dists.min(axis=1)).all()
        assert (np.diff(bounds.lower) >= 0).all()
    assert search_modes == {"sure", "few", "all"} or spread == 2


def test_bound_count_grows_with_full_searches_and_shrinks_when_bounds_are_unused():
    assert adapt_bound_count(np.array([10, 10, 10, 10, 10, 50]), 16) == 5
    assert adapt_bound_count(np.array([50, 20, 10, 10, 5, 5]), 16) == 4
    assert adapt_bound_count(np.array([70, 15, 10, 4, 1, 0]), 16) == 3
    assert adapt_bound_count(np.array([100, 0, 0, 0, 0, 0]), 16) == 2


def test_clustered_vectors_have_low_reconstruction_error(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(5, 6))[np.arange(300) % 5] + rng.normal(
        0, 0.01, (300, 6)
    )
    rows = [(n, vector.tolist(), "mine") for n, vector in enumerate(vectors)]
    codebooks, encoded = compress_vectors(
        frame(spark, rows, VECTOR_SCHEMA), parts=2, entries=8, rounds=3
    )
    centroids, expected = plain.product_quantize(rows, 6, parts=2, entries=8, rounds=3)
    np.testing.assert_array_equal(codebooks.entries, centroids)
    assert_rows_equal(encoded, expected)
    np.testing.assert_allclose(
        [codebooks.decode(row[2]) for row in expected], vectors, atol=0.05
    )


def test_each_iteration_is_single_pass_and_counts_each_slice_once(spark, monkeypatch):
    monkeypatch.setattr("tillroll.llm.vector_codes._COMPONENTS_AT_ONCE", 30)
    vectors = np.random.default_rng(2).normal(size=(200, 6))
    rows = [(n, vector.tolist(), "mine") for n, vector in enumerate(vectors)]
    df = frame(spark, rows, VECTOR_SCHEMA).withColumnRenamed("row", "tallies")
    with recorded_plans(spark) as plans:
        codebooks, encoded = compress_vectors(df, parts=2, entries=8, rounds=3)
    centroids, expected = plain.product_quantize(rows, 6, parts=2, entries=8, rounds=3)
    np.testing.assert_array_equal(codebooks.entries, centroids)
    assert_rows_equal(encoded, expected)
    assert sum("MapInArrow" in plan for plan in plans) == 3 + 1


def test_each_vector_is_a_centroid_when_input_is_smaller_than_codebook(spark):
    rows = [(2, [0.5, -0.0001], "old"), (1, [0.25, 0.0], "old")]
    df = frame(spark, rows, VECTOR_SCHEMA).withColumnRenamed("row", "CODE")
    codebooks, encoded = compress_vectors(df, parts=1, rounds=1)
    assert codebooks.entries.tolist() == [[[1024, 0], [2048, -1]]]
    assert_rows_equal(encoded, [(1, b"\0", 0), (2, b"\1", 0)])


@pytest.mark.parametrize(
    ("vector", "fault"), [([0.0] * 9, "equal parts"), ([1e30] * 8, "large")]
)
def test_rejects_vectors_that_cannot_be_quantized(spark, vector, fault):
    with pytest.raises(ValueError, match=fault):
        compress_vectors(frame(spark, [(1, vector, "")], VECTOR_SCHEMA))
