"""Tests for sharding, mixing and packing with settings the built-in queries do not cover."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm import plain
from tests.llm.corpus import documents, prose
from tests.support import assert_rows_equal, frame, recorded_plans, tuples
from tillroll.llm.mixing import mix_sources, repeat_rows, compute_source_targets
from tillroll.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from tillroll.llm.sharding import HASH_BITS, assign_shards, write_shards


def split_shards_recursively(
    rows: list[tuple], max_bytes: int, bucket: int = 1, depth: int = 0
) -> list[tuple]:
    """Recursively compute the expected shard columns for ``(doc_id, hash, n_bytes)`` rows."""
    total = sum(size for _, _, size in rows)
    if total <= max_bytes or len({row_hash for _, row_hash, _ in rows}) == 1:
        return [
            (doc_id, bucket, depth, total, total > max_bytes) for doc_id, _, _ in rows
        ]
    halves = (
        [row for row in rows if row[1] >> 63 - depth & 1 == bit] for bit in (0, 1)
    )
    return [
        shard
        for bit, half in enumerate(halves)
        for shard in split_shards_recursively(
            half, max_bytes, 2 * bucket + bit, depth + 1
        )
    ]


def test_sharding_splits_only_oversized_buckets_and_uses_no_python_udfs(spark):
    docs = [(n, "same é" * 3 if n % 3 else "x" * (n % 50)) for n in range(300)]
    docs += [(1000 + n, "y" * 990) for n in range(40)]
    docs += [(None, None), (None, "z"), (7, "z" * 5000), *[(8, "z" * 300)] * 3]
    df = documents(spark, docs).withColumns(
        {"slot": F.lit("mine"), "SHARD_ID": F.lit("old")}
    )
    hashed = df.fillna("").selectExpr(
        "doc_id", "xxhash64(doc_id, text)", "octet_length(text)"
    )
    expected = split_shards_recursively(tuples(hashed), 1000)
    assert 8 < max(row[2] for row in expected) < HASH_BITS
    assert {row[0] for row in expected if row[-1]} == {7}

    with recorded_plans(spark) as plans:
        actual = assign_shards(df, max_bytes=1000).filter("slot = 'mine'")
        actual = tuples(
            actual["doc_id", "shard_id", "shard_depth", "shard_bytes", "oversized"]
        )
    assert_rows_equal(actual, expected)
    assert plans and not any(
        operator in plan for plan in plans for operator in ("Python", "Arrow")
    )


def test_writes_one_file_per_shard_within_size_limit_despite_duplicates(
    spark, tmp_path
):
    docs = [(n, prose(n, 20)) for n in [*range(60), *[0] * 60]]
    write_shards(documents(spark, docs), str(tmp_path / "shards"), max_bytes=2000)
    for shard_dir in (tmp_path / "shards").glob("shard_id=*"):
        (file,) = shard_dir.glob("*.parquet")
        assert len("".join(pq.read_table(file)["text"].to_pylist()).encode()) <= 2000
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text"), docs
    )


def mix_overlapping_sources(spark, **options):
    patterns = [["code", "web"], ["web", "web"], ["web"], ["books"], [], None]
    rows = [(n, patterns[n % 6], None if n == 4 else 10) for n in range(600)]
    docs = frame(spark, rows, "doc_id BIGINT, pattern ARRAY<STRING>, size INT")
    columns = {"sources": docs.pattern, "size": docs["size"], "identity": docs.doc_id}
    return mix_sources(docs, {"code": 2, "web": 3, "books": 5}, **columns, **options)


def test_multi_source_documents_are_allocated_to_minimize_upsampling(spark):
    mixed, reseeded = (
        mix_overlapping_sources(spark, share=5000 / 5990, seed=seed) for seed in (0, 1)
    )
    word_counts, copies = Counter(), defaultdict(set)
    for doc_id, _, size, shares, total_copies in tuples(mixed):
        word_counts.update(
            {(doc_id % 6 == 0, s["source"]): s["copies"] * size for s in shares}
        )
        copies[doc_id % 6].add(total_copies)
    assert +word_counts == {
        (True, "code"): 1000,
        (False, "web"): 1500,
        (False, "books"): 2500,
    }
    assert copies == {0: {1}, 1: {0, 1}, 2: {0, 1}, 3: {2, 3}, 4: {0}, 5: {0}}

    first, second = (
        Counter(tuples(repeat_rows(df).select("doc_id"))) for df in (mixed, reseeded)
    )
    assert first != second and first.total() == second.total() == 500


def test_small_source_shortfall_is_redistributed(spark):
    sizes = {"tiny": 1, "small": 10, "large": 89, "unweighted": 5, None: 0}
    sizes_df = frame(spark, sizes.items(), "source STRING, source_size BIGINT")
    targets = compute_source_targets(
        sizes_df, {"tiny": 3, "small": 2, "large": 1, None: 1}, 100, 3
    )
    expected = {"tiny": 3, "small": 30, "large": 67, "unweighted": 0, None: 0}
    assert dict(tuples(targets.select("source", "target"))) == expected


def mix_by_source(docs, weights):
    columns = {
        "sources": F.array("source"),
        "size": F.col("size"),
        "identity": F.col("doc_id"),
    }
    return mix_sources(docs, weights, **columns)


def test_duplicate_rows_are_sampled_individually_regardless_of_input_order(spark):
    rows = [(0, "equal", 10, n % 7) for n in range(1000)]
    rows += [(n, "distinct", 10, 0) for n in range(1, 401)]
    schema = "doc_id BIGINT, source STRING, size INT, serial INT"
    first, second = (
        Counter(tuples(repeat_rows(mix_by_source(docs, {"equal": 1, "distinct": 2}))))
        for docs in (
            frame(spark, rows, schema),
            frame(spark, rows[::-1], schema).repartition(3),
        )
    )
    assert first == second
    assert Counter(row[1] for row in first.elements()) == {
        "equal": 467,
        "distinct": 933,
    }


def test_thousands_of_sources_meet_targets_to_nearest_row(spark, monkeypatch):
    monkeypatch.setattr("tillroll.llm.mixing._ARCS_PER_TASK", 500)
    sizes = np.random.default_rng(0).choice([0, 1, 5, 20, 900], 15_000).tolist()
    rows = [(n, f"host{n % 3000}", size) for n, size in enumerate(sizes)]
    totals = Counter()
    for _, source, size in rows:
        totals[source] += size
    weights = {source: rank % 5 + 1 for rank, source in enumerate(sorted(totals), 1)}
    shortfall = plain.compute_capped_targets(totals, weights, totals.total())

    docs = frame(spark, rows, "doc_id BIGINT, source STRING, size INT")
    mixed = mix_by_source(docs, lambda _, rank: rank % 5 + 1)
    actual = tuples(mixed.selectExpr("source", "size", "copies", "shares[0].target"))
    assert {source: target for source, _, _, target in actual} == pytest.approx(
        shortfall
    )
    for source, size, copies, _ in actual:
        shortfall[source] -= size * copies
    assert min(shortfall.values()) > -450
    for source, size, copies, target in actual:
        assert not (
            0 < size < 2 * shortfall[source] - 1e-5
            and copies <= target // totals[source]
        )


@pytest.mark.parametrize("slice_bytes", [20, 100_000])
def test_sequences_decode_to_original_documents(
    spark, tokenizer_file, monkeypatch, slice_bytes
):
    monkeypatch.setattr("tillroll.llm.words.SLICE_BYTES", slice_bytes)
    monkeypatch.setattr("tillroll.llm.packing._ENCODED_BYTES", 3 * slice_bytes)
    docs = [(n, prose(n, n)) for n in range(40)]
    packed = pack_chunks(
        chunk_documents(documents(spark, docs), tokenizer_file, 1, 24), 24
    )
    sequences = {
        row[0]: row[1:] for row in tuples(assemble_sequences(packed, 24, pad_id=50256))
    }
    for n_tokens, lengths, ids in sequences.values():
        padding = np.frombuffer(ids, "<u4")[n_tokens:].tolist()
        assert padding == [50256] * (0 if n_tokens.bit_count() == 1 else 24 - n_tokens)
        assert sum(lengths) == n_tokens

    restored = defaultdict(list)
    for doc_id, _, length, _, _, sequence_id, offset in sorted(tuples(packed)):
        ids = np.frombuffer(sequences[sequence_id][2], "<u4")
        restored[doc_id] += ids[offset : offset + length].tolist()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    assert [
        (doc_id, tokenizer.decode(ids[:-1])) for doc_id, ids in restored.items()
    ] == docs


def get_shuffled_columns(plan) -> set[str]:
    """Return the names of all columns that pass through an exchange in a physical plan."""
    columns = (
        set(plan.schema().fieldNames()) if "Exchange" in plan.nodeName() else set()
    )
    children = plan.children()
    return columns.union(
        *(get_shuffled_columns(children.apply(n)) for n in range(children.size()))
    )


def test_packing_is_independent_of_block_size_and_does_not_shuffle_payloads(
    spark, settings, monkeypatch
):
    rows = [
        (n, 0, n % 24 + 1, f"ids of {n}", "mine", "mine")
        for n in [*range(200), *[7] * 100]
    ]
    rows += [(None, None, 5, None, None, None)] * 3
    schema = "doc_id BIGINT, start BIGINT, length INT, ids STRING, serial STRING, block STRING"
    expected = tuples(pack_chunks(frame(spark, rows, schema).coalesce(1), 24))
    assert_rows_equal([row[:-2] for row in expected], rows)
    sequence_lengths = Counter()
    for _, _, length, *_, sequence_id, offset in sorted(
        expected, key=lambda row: row[-1]
    ):
        assert offset == sequence_lengths[sequence_id] <= 24 - length
        sequence_lengths[sequence_id] += length

    monkeypatch.setattr("tillroll.llm.packing._BLOCK_PIECES", 16)
    force_shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(force_shuffle_conf):
        packed = pack_chunks(frame(spark, rows[::-1], schema).repartition(5), 24)
        assert_rows_equal(packed, expected)
        shuffled_columns = get_shuffled_columns(
            packed._jdf.queryExecution().executedPlan()
        )
    assert "serial" in shuffled_columns and not shuffled_columns & {"piece", "ids"}


def test_packing_rejects_invalid_chunk_lengths(spark):
    chunks = frame(
        spark, [(1, 0, 25), (2, 0, None)], "doc_id BIGINT, start BIGINT, length BIGINT"
    )
    with pytest.raises(ValueError, match="between 1 and 24"):
        pack_chunks(chunks, 24)
