"""Test executor-side array kernels against pure-Python references. No Spark session is needed."""

import itertools
import pickle
import random
import subprocess
import sys
import tracemalloc
from bisect import bisect_left
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from tokenizers import Tokenizer

from tests.llm import plain
from tests.llm.corpus import prose
from tillroll.llm import elias_fano
from tillroll.llm.additive_model import BoostingParams, fit_additive_model
from tillroll.llm.arrays import lexical_argsort, stable_argsort
from tillroll.llm.bit_slices import find_pairs_within_radius
from tillroll.llm.flow import solve_min_cost_flow
from tillroll.llm.ngram_trie import Smoothing, Trie, build_trie
from tillroll.llm.packing import plan_packs
from tillroll.llm.parcels import (
    serialize_batch,
    serialize_segments,
    deserialize_batches,
    deserialize_segments,
)
from tillroll.llm.rolling import find_first_occurrences
from tillroll.llm.shingle_sets import sketch_texts
from tillroll.llm.simhash import fingerprint
from tillroll.llm.storage import mmap_arrays, write_arrays
from tillroll.llm.substring_dedup import DIFFERENCE_COVERS
from tillroll.llm.text_measures import FEATURES, BaseCounts, feature_matrix
from tillroll.llm.tokens import Encoder
from tillroll.llm.words import Words, words_by_chunk

deterministic_settings = settings(derandomize=True, database=None, deadline=None)

TEXT_FRAGMENTS = [
    "a",
    "A",
    "é",
    "😀",
    "\0",
    "$",
    "abcdefgh",
    "a b c d ",
    *" \t\n\r\v\f\x1c\x85\u00a0",
]
texts = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join),
    min_size=1,
    max_size=5,
)


def encode_utf8(strings: list[str]) -> list[bytes]:
    return [string.encode() for string in strings]


@deterministic_settings
@given(texts, st.integers(1, 4))
def test_window_hashes_match_iff_windows_are_equal(strings, width):
    words = Words(encode_utf8(strings))
    windows = [
        window for text in strings for window in plain.windows(plain.words(text), width)
    ]
    hashes = words.window_hashes(words.windows(width), width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@deterministic_settings
@given(texts, st.integers(1, 4))
def test_finds_first_occurrences_when_all_hashes_collide(strings, width):
    words = Words(encode_utf8(strings))
    windows = [
        window for text in strings for window in plain.windows(plain.words(text), width)
    ]
    first_indices = find_first_occurrences(
        words.ids, words.windows(width), width, np.zeros(len(windows), np.uint64)
    )
    assert first_indices.tolist() == list(map(windows.index, windows))


def base_counts(encoded_texts: list[bytes]) -> dict[str, np.ndarray]:
    counts = BaseCounts(encoded_texts)
    for words in words_by_chunk(encoded_texts, overlap=7):
        counts.add(words)
    return counts.totals()


@deterministic_settings
@given(texts, st.sampled_from([1, 9, 40]), st.booleans())
def test_results_are_independent_of_chunk_size(strings, slice_bytes, force_collisions):
    text = "\n".join(strings * 2)
    batch = encode_utf8([text])
    _, expected_sketch = sketch_texts(batch, 3, 32)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("tillroll.llm.words.SLICE_BYTES", slice_bytes)
        patch.setattr("tillroll.llm.repeats.AT_ONCE", 3)
        assert fingerprint(batch[0], 3) % 2**64 == plain.simhash(text)
        assert feature_matrix(batch).tolist() == [pytest.approx(plain.features(text))]
        np.testing.assert_array_equal(sketch_texts(batch, 3, 32)[1], expected_sketch)
        if force_collisions:
            patch.setattr("tillroll.llm.words.xxh3_64_intdigest", bool)
        assert [*zip(*base_counts(batch).values(), strict=True)] == [
            plain.compute_base_counts(text)[:5]
        ]
        assert sketch_texts(batch, 3, 32)[0] == [len(plain.get_shingles(text, 3))]


@pytest.mark.parametrize(
    "kernel", [feature_matrix, lambda batch: fingerprint(batch[0], 3)]
)
def test_peak_memory_is_a_small_multiple_of_text_size(monkeypatch, kernel):
    monkeypatch.setattr("tillroll.llm.words.SLICE_BYTES", 16_384)
    batch = encode_utf8([prose(1, 200_000)])
    kernel([b"the first call also imports modules"])
    tracemalloc.start()
    kernel(batch)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 8 * len(batch[0])


@deterministic_settings
@given(texts)
def test_text_metrics_and_fingerprints_match_reference(strings):
    strings = [*strings, strings[0] * 3]
    counts = base_counts(encode_utf8(strings))
    assert list(zip(*counts.values(), strict=True)) == [
        plain.compute_base_counts(s)[:5] for s in strings
    ]
    assert [fingerprint(t, 3) % 2**64 for t in encode_utf8(strings)] == list(
        map(plain.simhash, strings)
    )
    features = feature_matrix(encode_utf8(strings))
    assert (
        features.shape == (len(strings), len(FEATURES)) and np.isfinite(features).all()
    )
    np.testing.assert_allclose(features, list(map(plain.features, strings)))
    assert (features[0] == feature_matrix(encode_utf8(strings[:1]))).all()


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_search_finds_pairs_within_hamming_radius(radius):
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), n % 6)) for n in range(2200)
    )
    values = np.array([rng.choice(centres) ^ mask for mask in flip_masks], np.uint64)
    bucket_sizes = [1, 63, 64, 1, 2, 69, 2000]
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    indices = np.arange(len(values))
    within_radius = np.bitwise_count(values[:, None] ^ values) <= radius
    expected = np.nonzero(
        within_radius & (indices[:, None] < indices) & (indices < bucket_ends[:, None])
    )
    actual = np.concatenate(
        list(find_pairs_within_radius(values.view(np.int64), bucket_ends, radius)),
        axis=1,
    )
    np.testing.assert_array_equal(actual, expected)


def test_difference_covers_generate_every_residue():
    for period, cover in DIFFERENCE_COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@deterministic_settings
@given(st.lists(st.integers(0, 300) | st.integers(0, 2**60), max_size=300).map(sorted))
def test_elias_fano_access_and_successor(values):
    sequence = elias_fano.EliasFano(elias_fano.encode(np.array(values, np.int64)))
    assert sequence.at(np.arange(len(sequence))).tolist() == values
    targets = [
        0,
        2**61,
        *(max(value + delta, 0) for value in values for delta in (-1, 0, 1)),
    ]
    indices, is_exact_match = sequence.successor(np.array(targets))
    assert indices.tolist() == [bisect_left(values, target) for target in targets]
    assert is_exact_match.tolist() == [target in values for target in targets]


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.sort(np.random.default_rng(0).integers(0, 100_000 * 2**10, 100_000))
    encoded = elias_fano.encode(values)
    assert 64 * len(encoded) <= 12.1 * len(values)
    np.testing.assert_array_equal(
        elias_fano.EliasFano(encoded).at(np.arange(len(values))), values
    )


def test_memory_mapped_trie_returns_smoothed_terms_for_every_context(tmp_path):
    ngrams = np.random.default_rng(1).integers(0, 7, (150, 3)) ** 2 % 11
    prefix_counts = Counter(
        tuple(ngram[:n]) for ngram in ngrams.tolist() for n in (1, 2, 3)
    )
    smoothing, ngrams = Smoothing(0.75, 150), np.array(sorted(ngrams.tolist()))
    trie_arrays = build_trie(
        ngrams, np.ones(150, int), np.zeros(ngrams.shape, bool), smoothing
    )
    write_arrays(f"file://{tmp_path}/trie", trie_arrays)
    mapped_arrays = mmap_arrays(f"{tmp_path}/trie")
    assert not any(array.flags.owndata for array in mapped_arrays.values())

    queries = list(itertools.product(range(12), repeat=3))
    actual = smoothing.values()[Trie(mapped_arrays).look_up(np.array(queries))]
    for ngram, levels in zip(queries, actual, strict=True):
        for n, terms in enumerate(levels, 1):
            total = prefix_counts[ngram[:n]]
            num_successors = sum(key[:-1] == ngram[:n] for key in prefix_counts)
            discounted_count = max(prefix_counts[ngram[: n + 1]] - 0.75, 0)
            expected = (
                (discounted_count / total, 0.75 * num_successors / total)
                if total
                else (0, 1)
            )
            assert terms == pytest.approx(expected, rel=0.013)


@deterministic_settings
@given(
    st.lists(
        st.tuples(st.integers(-(2**63), 2**63 - 1), st.binary(), st.integers(0, 300))
    ),
    st.lists(st.integers(0, 9)),
    st.booleans(),
)
def test_serialization_round_trip_preserves_records_and_order(
    rows, split_points, sort_rows
):
    rows = sorted(rows) if sort_rows else rows
    schema = pa.schema({"key": pa.int64(), "word": pa.binary(), "count": pa.int64()})
    records = pa.record_batch(
        [[row[n] for row in rows] for n in range(3)], schema=schema
    )
    bounds = np.minimum([0, *sorted(split_points), len(rows)], len(rows))
    actual, actual_bounds = deserialize_segments(
        pa.array(serialize_segments(records, bounds))
    )
    assert actual == records and actual_bounds.tolist() == bounds.tolist()

    batches = [records[1:], records[:0], records[:1]]
    assert deserialize_batches(
        pa.chunked_array([[serialize_batch(batch)] for batch in batches])
    ) == pa.concat_batches(batches)


@deterministic_settings
@given(
    st.lists(st.tuples(*[st.integers(0, 2) | st.sampled_from([-1, 2**30, 2**62])] * 3))
)
def test_lexical_argsort_is_stable_for_mixed_bit_widths(rows):
    order = lexical_argsort(list(np.array(rows, np.int64).reshape(-1, 3).T))
    assert order.tolist() == sorted(range(len(rows)), key=rows.__getitem__)


@pytest.mark.parametrize("largest", [5, 2**63 - 1])
def test_stable_argsort_with_and_without_spare_bits_for_index(largest):
    keys = np.random.default_rng(5).choice([0, 1, largest], 500)
    np.testing.assert_array_equal(stable_argsort(keys), np.argsort(keys, kind="stable"))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_tokenization(
    tokenizer_file, name, monkeypatch
):
    tokenizer_json = Path(tokenizer_file).with_name(name).read_text("utf-8")
    rng = random.Random(3)
    characters = "    \n\n\t\r\v\f\x1c\x85\u00a0\u2003'''.,!-_09×÷ª²éßЖ中😀\u0301\0sdt"
    fragments = [*characters, "ll", "The", "the"]
    strings = ["".join(rng.choices(fragments, k=n % 40)) for n in range(8000)]
    strings += [f"a{chr(code)}b {chr(code)}. \n{chr(code)}" for code in range(0x500)]
    strings.append("a  <|endoftext|> b")
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    reference_tokenizer.encode_special_tokens = True
    encoder = Encoder(tokenizer_json)
    batches = (strings[:1], strings[1:50], strings[50:])
    encoded_batches = encoder.encode(
        [encoder.split(encode_utf8(batch)) for batch in batches]
    )
    actual = [
        text_ids.tolist()
        for ids, bounds in encoded_batches
        for text_ids in np.split(ids, bounds[1:-1])
    ]
    assert actual == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids
        for text in strings
    ]

    monkeypatch.setattr("tillroll.llm.words.SLICE_BYTES", 1)
    chunks = list(encoder.pieces("".join(strings).encode()))
    ((ids, _),) = encoder.encode([encoder.split(chunks)])
    assert len(chunks) > 10_000 if name == "byte_bpe_50k.json" else len(chunks) == 1
    assert (
        ids.tolist()
        == reference_tokenizer.encode("".join(strings), add_special_tokens=False).ids
    )


@deterministic_settings
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_packing_plan_places_every_chunk_once_without_gaps(histogram):
    next_ranks = Counter()
    sequence_lengths = Counter()
    for length, first_rank, count, first_sequence, offset in plan_packs(histogram, 24):
        assert first_rank == next_ranks[length]
        next_ranks[length] += count
        for sequence in range(first_sequence, first_sequence + count):
            assert (
                offset
                == sequence_lengths[sequence]
                <= min(sequence_lengths.values(), default=0)
            )
            sequence_lengths[sequence] += length
    assert next_ranks == histogram
    assert max(sequence_lengths.values(), default=0) <= 24 and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))


def test_packing_plan_size_is_independent_of_corpus_size():
    plan = plan_packs({2048: 10**12, 100: 20 * 10**12}, 2048)
    assert (
        len(plan) == 21 and max(p.first_sequence + p.count for p in plan) == 2 * 10**12
    )


@deterministic_settings
@given(
    st.lists(st.integers(0, 2), min_size=4, max_size=4),
    st.tuples(*[st.integers(0, 5)] * 3),
)
def test_solver_finds_min_cost_max_flow(sizes, quota_values):
    capacities = dict(zip([("a", "b"), ("b", "c"), ("a",), ("c",)], sizes, strict=True))
    quotas = dict(zip("abc", quota_values, strict=True))

    def is_feasible(allocation: dict) -> bool:
        groups = (set(g) for n in (1, 2, 3) for g in itertools.combinations(quotas, n))
        return all(
            sum(n for p, n in allocation.items() if set(p) <= g)
            <= sum(map(quotas.get, g))
            for g in groups
        )

    def compute_objective(allocation: dict) -> tuple[int, int]:
        costs = (
            (word // capacities[p] + 1) ** 2
            for p, n in allocation.items()
            for word in range(n)
        )
        return sum(allocation.values()), -sum(costs)

    candidates = itertools.product(*(range(2 * size + 1) for size in sizes))
    feasible_allocations = filter(
        is_feasible, (dict(zip(capacities, c, strict=True)) for c in candidates)
    )
    flows = solve_min_cost_flow(capacities, quotas, max_repeats=2)
    assert compute_objective({p: sum(f.values()) for p, f in flows.items()}) == max(
        map(compute_objective, feasible_allocations)
    )
    assert all(
        sum(f.get(s, 0) for f in flows.values()) <= quota for s, quota in quotas.items()
    )
    assert all(amount >= 0 for flow in flows.values() for amount in flow.values())


def test_additive_model_needs_pairwise_terms_to_learn_xor():
    features = np.random.default_rng(4).normal(size=(4000, 5))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(float)

    def compute_accuracy(model) -> float:
        return np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])

    main_effects_model, pairwise_model = (
        fit_additive_model(features[:3000], labels[:3000], BoostingParams(pairs=n))
        for n in (0, 1)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert (
        compute_accuracy(main_effects_model) < 0.6
        and compute_accuracy(pairwise_model) > 0.9
    )


def test_pickled_task_runs_without_package_installed(tmp_path):
    pickled_task = cloudpickle.dumps(lambda: feature_matrix([b"two words"]).tolist())
    script = "import pickle, sys; pickle.dump(pickle.load(sys.stdin.buffer)(), sys.stdout.buffer)"
    command = [sys.executable, "-I", "-c", script]
    result = subprocess.run(
        command, input=pickled_task, cwd=tmp_path, capture_output=True, check=True
    )
    assert pickle.loads(result.stdout) == feature_matrix([b"two words"]).tolist()
