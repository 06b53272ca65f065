"""Exact, SimHash and substring deduplication under hash collisions, skew and all window offsets."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tests.llm.corpus import COLLIDING_WORDS, documents, prose
from tests.support import (
    assert_rows_equal,
    frame,
    physical_plan,
    recorded_plans,
    tuples,
)
from tillroll.llm import exact_dedup, simhash, substring_dedup
from tillroll.llm.components import find_connected_components
from tillroll.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tillroll.llm.substring_dedup import remove_repeated_passages


def test_exact_dedup_handles_digest_collisions_without_python_udfs(spark):
    docs = [(n, ["a b", "a\n b", "b a", "ab", None, "cd"][n % 6]) for n in range(60)]
    docs += [(0, "a b"), (None, "xyz"), (60, "four")]
    with recorded_plans(spark) as plans:
        actual = exact_duplicates(documents(spark, docs), salts=4, digest=F.length)
        actual = [row[:4] for row in tuples(actual)]
    assert_rows_equal(actual, [row[:4] for row in plain.find_exact_duplicates(docs)])
    assert plans and not any(
        node in plan for plan in plans for node in ("Python", "Arrow")
    )


def test_filters_do_not_recompute_text_hashes(spark, odd_corpus):
    with recorded_plans(spark) as plans:
        tuples(exact_duplicates(spark.read.parquet(f"{odd_corpus}/documents.parquet")))
    assert not re.findall(r"Filter .*(?:sha2|xxhash64)", "\n".join(plans))


def test_identical_rows_are_deduplicated_before_shuffle(spark, settings):
    docs_df = spark.range(0, 900, 1, 6).selectExpr(
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 1L ELSE id END AS doc_id",
        "'text ' || id % 3 AS text",
        "id % 2 AS row_key",
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = drop_exact_duplicates(docs_df)
        shuffle_inputs = re.findall(
            r"Exchange hashpartitioning\(row_key_.*\n(.*)", physical_plan(deduped_df)
        )
        assert_rows_equal(
            deduped_df, [(None, "text 0", 0), (1, "text 1", 0), (2, "text 2", 0)]
        )
    text_shuffle_input, _ = shuffle_inputs
    assert "WindowGroupLimit" in text_shuffle_input


def test_results_for_identical_rows_are_spread_across_partitions(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "_BLOCK_REPEATS", 7)
    docs = [(None, None)] * 600 + [(1, "a")] * 7 + [(2, "a")] * 8 + [(3, "b")]
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = tuples(
            exact_duplicates(documents(spark, docs)).select("*", F.spark_partition_id())
        )
    assert_rows_equal(
        [row[:4] for row in actual],
        [row[:4] for row in plain.find_exact_duplicates(docs)],
    )
    assert max(Counter(row[-1] for row in actual).values()) < len(docs) / 3


def test_whitespace_variant_tie_break_is_independent_of_input_order(spark):
    docs = [(1, "a b"), (1, "a  b"), (1, "a\tb"), (None, "a\nb"), (2, "b a")]
    kept_hashes = tuples(
        exact_duplicates(documents(spark, docs)).filter("kept").select("text_hash")
    )
    assert len(kept_hashes) == 2
    for ordered_docs in (docs, docs[::-1]):
        deduped_df = drop_exact_duplicates(
            documents(spark, ordered_docs), digest=F.length
        )
        assert_rows_equal(deduped_df.select(F.xxhash64("text")), kept_hashes)


def test_splitting_skewed_buckets_preserves_connected_components(spark):
    rng = random.Random(1)
    centres = [-(2**63), rng.getrandbits(63)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(63), 2 + n % 3)) for n in range(500)
    )
    fingerprints = {rng.choice(centres) ^ mask for mask in flip_masks}
    fingerprints_df = frame(
        spark, [(value,) for value in fingerprints], "fingerprint BIGINT"
    )

    edges = {
        frozenset(edge)
        for edge in tuples(simhash.build_fingerprint_edges(fingerprints_df, 3, 40))
    }
    expected = plain.components(fingerprints, lambda a, b: plain.distance(a, b) <= 3)
    assert 2 < len(set(expected.values())) < len(fingerprints)
    assert (
        plain.components(fingerprints, lambda a, b: frozenset((a, b)) in edges)
        == expected
    )


def test_connected_components_of_long_chain_and_large_star(spark):
    chain_nodes = random.Random(2).sample(range(-100, 100), 120)
    star_edges = [(2000, node) for node in range(1000, 1500)]
    edges = [*zip(chain_nodes, chain_nodes[1:], strict=False), *star_edges, (500, 500)]
    assert_rows_equal(
        find_connected_components(frame(spark, edges, "a BIGINT, b BIGINT")),
        [
            *((node, min(chain_nodes)) for node in chain_nodes),
            *((node, 1000) for node in (*range(1000, 1500), 2000)),
        ],
    )


def test_window_length_passage_is_detected_at_every_offset(spark):
    docs, expected = [], []
    for case, (first_offset, second_offset) in enumerate(
        (a, b) for a in range(31) for b in range(31)
    ):
        passage = [f"w{case}.{n}" for n in range(50)]
        for copy_index, (offset, length) in enumerate(
            [(first_offset, 50), (second_offset, 50), (second_offset, 49)]
        ):
            doc_id = 1000 * copy_index + case
            docs.append(
                (doc_id, " ".join([f"lead{doc_id}"] * offset + passage[:length]))
            )
            expected.append(
                (
                    doc_id,
                    [{"start": offset, "end": offset + 50}] if copy_index == 1 else [],
                )
            )
    actual_df = remove_repeated_passages(documents(spark, docs))
    assert_rows_equal(actual_df.select("doc_id", "removed_spans"), expected)


@pytest.mark.parametrize("window", [1, 12])
def test_removes_overlapping_repeats_with_small_vocabulary(spark, monkeypatch, window):
    monkeypatch.setattr(substring_dedup, "_QUESTIONS_AT_ONCE", 10)
    rng = random.Random(window)
    docs = [(n % 37, " ".join(rng.choices("ab", k=n * 3))) for n in range(50)]
    actual_df = remove_repeated_passages(
        documents(spark, docs), window, bucket_bytes=500
    )
    assert_rows_equal(
        actual_df.drop("removed_spans"), plain.remove_repeated_spans(docs, window)
    )


def test_substring_dedup_handles_small_chunks_and_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr("tillroll.llm.words.SLICE_BYTES", 25)
    monkeypatch.setattr("tillroll.llm.words.xxh3_64_intdigest", len)
    monkeypatch.setattr("tillroll.llm.exchange.FAN_OUT", 6)
    docs = [(n, f"{prose(0, 49)} {word}") for n, word in enumerate(COLLIDING_WORDS)]
    docs += [
        (2, prose(2, 200)),
        (3, f"{prose(3, 70)} {prose(2, 130)} x {prose(2, 50)} \n"),
    ]
    actual = tuples(remove_repeated_passages(documents(spark, docs), bucket_bytes=200))
    assert_rows_equal([row[:4] for row in actual], plain.remove_repeated_spans(docs))
    expected_spans = [{"start": 70, "end": 200}, {"start": 201, "end": 251}]
    assert [row[4] for row in sorted(actual)] == [[], [], [], expected_spans]


def test_substring_dedup_avoids_skew_by_not_shuffling_text(spark):
    docs = [
        (7, prose(0, 60)) if n % 3 == 0 else (n, prose(n, 60)) for n in range(1, 600)
    ]
    docs.append((0, prose(0, 55)))
    with recorded_plans(spark) as plans:
        deduped_df = remove_repeated_passages(
            documents(spark, docs), bucket_bytes=20_000
        )
        actual = tuples(
            deduped_df.drop("removed_spans").select("*", F.spark_partition_id())
        )
    assert_rows_equal([row[:4] for row in actual], plain.remove_repeated_spans(docs))
    assert max(Counter(row[4] for row in actual if row[0] == 7).values()) <= 100
    shuffle_inputs = re.findall(r"Exchange .*\n(.*)", "\n".join(plans))
    assert shuffle_inputs and all(
        "parcel" in node or "n_bytes" in node for node in shuffle_inputs
    )
