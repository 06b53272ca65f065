"""Test corpus queries and the pipeline against brute force on realistic, edge-case and empty data."""

import os
import pickle
import subprocess
import sys
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor, wait
from functools import partial
from itertools import cycle
from unittest import mock

import numpy as np
import pytest
from pyspark.serializers import CloudPickleSerializer
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import plain
from tests.llm.corpus import query_rows, read_rows, write_corpus
from tests.support import assert_rows_equal, tuples
from tillroll.crosscheck import get_reference_sql
from tillroll.llm import queries
from tillroll.llm.recipe import TOKENIZER_FILE, read_corpus_table
from tillroll.scale import joins
from tillroll.scale.parallel import run_concurrently
from tillroll.scale.scratch import staged


class LowAccuracyError(AssertionError):
    """Raised when a model's output rows are valid but its held-out accuracy is too low."""


def read_texts(data_dir: str) -> list[plain.Doc]:
    return read_rows(data_dir, "documents", "doc_id", "text")


def is_held_out(doc_id: int | None, num_buckets: int) -> bool:
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % num_buckets == 0


def is_clean(text: str | None) -> bool:
    n_words, _, n_symbols, _, _, failed_rules = plain.compute_base_counts(text)
    return not failed_rules and n_symbols < n_words / 4


def assert_packed(chunks: list[tuple], docs: list[plain.Doc]) -> None:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    tokenizer.encode_special_tokens = True
    expected = []
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        chunks_by_start = {
            start: ids[start : start + 2048] for start in range(0, len(ids), 2048)
        }
        expected += [
            (doc_id, start, len(c), zlib.crc32(c), len(ids))
            for start, c in chunks_by_start.items()
        ]
    assert_rows_equal([chunk[:5] for chunk in chunks], expected)

    sequence_lengths = Counter()
    for _, _, length, _, _, sequence, offset in sorted(
        chunks, key=lambda chunk: chunk[5:]
    ):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values(), default=0) <= 2048
    assert len(sequence_lengths) <= 1.03 * sequence_lengths.total() / 2048 + 1


def assert_valid_shards(
    rows: list[tuple], doc_sizes: list[tuple], max_bytes: int
) -> None:
    assert_rows_equal([row[:2] for row in rows], doc_sizes)
    sizes_by_shard = defaultdict(list)
    for _, size, shard, *_ in rows:
        sizes_by_shard[shard].append(size)
    assert len(sizes_by_shard) > 2 or not rows
    assert all(
        sum(sizes) <= max_bytes or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )


def quality_rules(spark, data_dir):
    expected = [
        (d, *plain.compute_base_counts(text), is_clean(text))
        for d, text in read_texts(data_dir)
    ]
    actual = tuples(queries.quality_rules(spark, data_dir))
    assert_rows_equal([row[:-1] for row in actual], expected)

    docs = read_texts(data_dir)
    labels = read_rows(data_dir, "labels", "doc_id", "quality")
    high_quality_texts = [
        text for doc_id, text in docs if doc_id is not None and (doc_id, 1) in labels
    ]
    log_ratio = plain.build_likelihood_ratio_scorer(
        high_quality_texts, [text for _, text in docs]
    )
    ratios = [sorted((plain.rank(row[0]), row[-1]) for row in actual)]
    ratios += [sorted((plain.rank(doc_id), log_ratio(text)) for doc_id, text in docs)]
    np.testing.assert_allclose(*ratios, atol=1e-6)


def simhash_dedup(spark, data_dir):
    assert_rows_equal(
        queries.simhash_dedup(spark, data_dir),
        plain.find_near_duplicates(read_texts(data_dir)),
    )


def sequence_packing(spark, data_dir):
    assert_packed(
        tuples(queries.sequence_packing(spark, data_dir)), read_texts(data_dir)
    )


def training_sequences(spark, data_dir):
    unpacked_chunks = []
    for _, n_tokens, lengths, ids in tuples(
        queries.training_sequences(spark, data_dir)
    ):
        *chunks, padding = np.split(np.frombuffer(ids, "<u4"), np.cumsum(lengths))
        assert padding.tolist() == [0] * (
            0 if n_tokens.bit_count() == 1 else 2048 - n_tokens
        )
        unpacked_chunks += [(len(chunk), zlib.crc32(chunk)) for chunk in chunks]
    assert_rows_equal(
        queries.sequence_packing(spark, data_dir).select("length", "ids_crc32"),
        unpacked_chunks,
    )


def language_model_scores(spark, data_dir):
    docs = read_texts(data_dir)
    model = plain.NgramModel(
        (text for d, text in docs if not is_held_out(d, 10)), order=3
    )
    expected = []
    for doc_id, text in docs:
        *counts, base_score, score = model.score(text)
        expected.append(
            (
                doc_id,
                is_held_out(doc_id, 10),
                *counts,
                model.totals[()],
                base_score,
                score,
            )
        )
    actual = tuples(queries.language_model_scores(spark, data_dir))
    assert_rows_equal([row[:-1] for row in actual], [row[:-1] for row in expected])
    exact_scores = {round(row[-2], 4): row[-1] for row in expected}
    for _, _, n_tokens, _, _, base_score, score in actual:
        assert score == pytest.approx(
            exact_scores[round(base_score, 4)], abs=0.01 * n_tokens
        )


def hash_shards(spark, data_dir):
    doc_sizes = [
        (doc_id, len((text or "").encode())) for doc_id, text in read_texts(data_dir)
    ]
    total_bytes = sum(size for _, size in doc_sizes)
    assert_rows_equal(
        queries.hash_shards(spark, data_dir),
        [(*row, 1, 0, total_bytes, False) for row in doc_sizes],
    )
    assert_valid_shards(
        tuples(queries.hash_shards(spark, data_dir, max_bytes=40_000)),
        doc_sizes,
        40_000,
    )


def shard_files(spark, data_dir):
    doc_sizes = [
        (doc_id, len((text or "").encode())) for doc_id, text in read_texts(data_dir)
    ]
    actual_df = queries.shard_files(spark, data_dir, max_bytes=40_000)
    assert_valid_shards(
        tuples(actual_df.select("doc_id", "n_bytes", "shard_id")), doc_sizes, 40_000
    )


def quality_classifier(spark, data_dir):
    actual = tuples(queries.quality_classifier(spark, data_dir))
    assert_rows_equal(
        [row[:2] for row in actual],
        [(d, is_held_out(d, 5)) for d, _ in read_texts(data_dir)],
    )
    assert all(
        0 <= score <= 1 and prediction == (score >= 0.3)
        for _, _, score, prediction in actual
    )
    label_rows = read_rows(data_dir, "labels", "doc_id", "quality")
    labels = dict(row for row in label_rows if None not in row)
    is_correct = [
        prediction == labels[d]
        for d, held_out, _, prediction in actual
        if held_out and d in labels
    ]
    if sum(is_correct) < 0.85 * len(is_correct):
        raise LowAccuracyError(
            f"{sum(is_correct)} of {len(is_correct)} held-out documents are right"
        )


def exact_dedup(spark, data_dir):
    actual = tuples(queries.exact_dedup(spark, data_dir))
    assert_rows_equal(actual, plain.find_exact_duplicates(read_texts(data_dir)))
    assert_rows_equal(actual, query_rows(data_dir, get_reference_sql("exact_dedup")))


def substring_dedup(spark, data_dir):
    deduped_rows = plain.remove_repeated_spans(read_texts(data_dir))
    expected = [(*counts, plain.sha256(text)) for *counts, text in deduped_rows]
    assert_rows_equal(queries.substring_dedup(spark, data_dir), expected)


def source_mix(spark, data_dir):
    rows = read_rows(data_dir, "documents", "doc_id", "text", "source")
    docs = [(d, len(plain.words(text)), source) for d, text, source in rows]
    source_sizes = Counter()
    for _, size, source in docs:
        source_sizes[source] += size
    weights = dict(
        zip(sorted(source_sizes, key=lambda s: (s is None, s)), cycle([1, 2, 3]))
    )
    targets = plain.compute_capped_targets(source_sizes, weights, source_sizes.total())

    actual = tuples(queries.source_mix(spark, data_dir))
    samples_by_source = defaultdict(list)
    assert_rows_equal(
        [row[:4] for row in actual],
        [(d, n, source_sizes[s], targets[s]) for d, n, s in docs],
    )
    for _, size, _, _, sampled_words, source, copies in actual:
        assert 0 <= copies <= 3 and sampled_words == copies * size
        samples_by_source[source].append((size, sampled_words, copies))
    for source, (doc_sizes, sampled_words, copies) in (
        (s, zip(*r, strict=True)) for s, r in samples_by_source.items()
    ):
        assert abs(sum(sampled_words) - targets[source]) <= max(doc_sizes) / 2 + 1
        assert max(copies) - min(copies) <= 1
        shortfall, base_copies = targets[source] - sum(sampled_words), min(*copies, 2)
        assert not any(
            0 < size < 2 * shortfall - 1e-6
            for size, _, n in samples_by_source[source]
            if n == base_copies
        )


def warc_round_trip(spark, data_dir):
    actual = tuples(queries.warc_round_trip(spark, data_dir))
    assert_rows_equal(
        actual,
        plain.build_archive_rows(read_rows(data_dir, "pages", "page_id", "html")),
    )
    assert_rows_equal(
        actual, query_rows(data_dir, get_reference_sql("warc_round_trip"))
    )


def phrase_collocations(spark, data_dir):
    actual = tuples(queries.phrase_collocations(spark, data_dir))
    assert_rows_equal(
        actual,
        plain.find_collocations(read_rows(data_dir, "documents", "lang", "text")),
    )
    assert_rows_equal(
        actual, query_rows(data_dir, get_reference_sql("phrase_collocations"))
    )


def vector_codes(spark, data_dir):
    rows = read_rows(data_dir, "embeddings", "vec_id", "embedding", "label")
    codebooks, encoded_rows = plain.product_quantize(
        rows, length=len(rows[0][1]) if rows else 0
    )
    digest = plain.sha256(",".join(map(str, codebooks.reshape(-1).tolist())))
    error_by_label = Counter()
    for _, label, _, error in encoded_rows:
        error_by_label[label] += error
    expected = [
        (v, code.hex(), error, error_by_label[label], digest)
        for v, label, code, error in encoded_rows
    ]
    assert_rows_equal(queries.vector_codes(spark, data_dir), expected)


def minhash_dedup(spark, data_dir):
    assert_rows_equal(
        queries.minhash_dedup(spark, data_dir),
        plain.find_similar_documents(read_texts(data_dir)),
    )


def pipeline(spark, data_dir):
    stage_dfs = [read_corpus_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(staged(stage(spark, stage_dfs[-1], data_dir)))
    *stage_rows, chunks = map(tuples, stage_dfs)
    for df, input_rows, output_rows in zip(
        stage_dfs[1:], stage_rows, stage_rows[1:], strict=False
    ):
        assert df.dtypes == stage_dfs[0].dtypes
        assert set(output_rows) <= set(input_rows)

    raw, clean, exact_deduped, near_deduped, mixed = (
        [row[:2] for row in rows] for rows in stage_rows
    )
    assert_rows_equal(clean, [doc for doc in raw if is_clean(doc[1])])
    expected_ids = [row[:1] for row in plain.find_exact_duplicates(clean) if row[3]]
    assert_rows_equal([doc[:1] for doc in exact_deduped], expected_ids)
    fingerprints = [plain.simhash(text) for _, text in exact_deduped]
    roots = plain.components(fingerprints, lambda a, b: plain.distance(a, b) <= 3)
    representatives = {}
    for doc, fingerprint in sorted(
        zip(exact_deduped, fingerprints, strict=True),
        key=lambda pair: plain.rank(pair[0][0]),
    ):
        representatives.setdefault(roots[fingerprint], doc)
    assert_rows_equal(near_deduped, representatives.values())
    assert not raw or (
        len(set(mixed)) < len(near_deduped) and max(Counter(mixed).values()) in (2, 3)
    )
    assert all(zlib.crc32(chunk[5]) == chunk[3] for chunk in chunks)
    assert_packed([chunk[:5] + chunk[6:] for chunk in chunks], mixed)


CHECKS = [
    pipeline,
    minhash_dedup,
    vector_codes,
    phrase_collocations,
    simhash_dedup,
    language_model_scores,
    quality_rules,
    sequence_packing,
    training_sequences,
    hash_shards,
    shard_files,
    quality_classifier,
    exact_dedup,
    substring_dedup,
    source_mix,
    warc_round_trip,
]


@pytest.fixture(scope="module")
def task_code() -> Iterator[list[bytes]]:
    """Capture every pickled payload sent to Spark tasks."""
    payloads = []
    original_dumps = CloudPickleSerializer.dumps

    def record_dumps(serializer: CloudPickleSerializer, command: object) -> bytes:
        payloads.append(pickled := original_dumps(serializer, command))
        return pickled

    with mock.patch.object(CloudPickleSerializer, "dumps", record_dumps):
        yield payloads


@pytest.fixture(scope="module")
def outcomes(spark, task_code, request) -> Iterator[dict[tuple, Future]]:
    """Run the selected test cases concurrently, since small jobs spend most of their time waiting."""
    selected_items = (
        item for item in request.session.items if item.function is test_query
    )
    cases = [
        (item.callspec.params["check"], item.callspec.params["data"])
        for item in selected_items
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (check, data): pool.submit(check, spark, request.getfixturevalue(data))
        for check, data in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["small_dir", "odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("check", CHECKS)
def test_query(outcomes, request, check, data):
    if (check, data) == (quality_classifier, "small_dir"):
        reason = "eight bad examples are too few: 16 of 19 held-out documents are right, not 85%"
        request.applymarker(
            pytest.mark.xfail(reason=reason, raises=LowAccuracyError, strict=True)
        )
    outcomes[check, data].result()


def test_tasks_deserialize_without_package_installed(outcomes, task_code, tmp_path):
    wait(outcomes.values())
    script = (
        "import pickle, sys, pyspark.core.broadcast as broadcasts; broadcasts._from_id = str; "
        "[pickle.loads(task) for task in pickle.load(sys.stdin.buffer)]"
    )
    command = [sys.executable, "-I", "-c", script]
    subprocess.run(command, input=pickle.dumps(task_code), cwd=tmp_path, check=True)


def test_queries_handle_corpus_of_blank_documents(spark, tmp_path):
    blank_docs = [(n, [None, "", " \n"][n % 3], None, None) for n in range(9)]
    data_dir = write_corpus(
        tmp_path, documents=blank_docs, embeddings=[(1, [], None), (2, None, 1)]
    )
    checks = [
        phrase_collocations,
        minhash_dedup,
        language_model_scores,
        source_mix,
        vector_codes,
    ]
    checks += [substring_dedup, quality_rules, quality_classifier, sequence_packing]
    run_concurrently(spark, [partial(check, spark, data_dir) for check in checks])


def test_queries_are_correct_with_salting_and_no_broadcast_joins(
    spark, odd_corpus, settings, monkeypatch
):
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 2)
    monkeypatch.setattr(joins, "SALTS", 4)
    checks = [
        minhash_dedup,
        phrase_collocations,
        source_mix,
        vector_codes,
        warc_round_trip,
    ]
    with settings(
        {joins.SMALL_BYTES_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        run_concurrently(spark, [partial(check, spark, odd_corpus) for check in checks])


def test_pipeline_retains_one_intermediate_result_between_stages(
    spark, odd_corpus, new_scratch, monkeypatch
):
    scratch_counts, stage_inputs = [], []

    def instrument_stage(stage):
        def run_stage(spark, docs, data_dir):
            scratch_counts.append(len(new_scratch()))
            stage_inputs.append(tuples(docs.select("doc_id", "text")))
            return stage(spark, docs, data_dir)

        return run_stage

    stages = [(name, instrument_stage(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    chunks = tuples(corpus_pipeline.run(spark, odd_corpus).drop("ids"))
    assert scratch_counts == [0, 1, 1, 1, 1] and len(new_scratch()) == 1
    assert_rows_equal(
        stage_inputs[1], [doc for doc in read_texts(odd_corpus) if is_clean(doc[1])]
    )
    assert (
        len(stage_inputs[1])
        > len(stage_inputs[2])
        > len(stage_inputs[3])
        > len(set(stage_inputs[4]))
    )
    assert_packed(chunks, stage_inputs[4])


def test_each_pipeline_stage_reads_materialized_output_of_previous_stage(
    spark, odd_corpus, monkeypatch
):
    def drop_first_row(_, docs, __):
        assert all(file.endswith(".parquet") for file in docs.inputFiles())
        return docs.orderBy("doc_id").offset(1)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("one", drop_first_row), ("two", drop_first_row)]
    )
    assert (
        corpus_pipeline.run(spark, odd_corpus).count()
        == len(read_texts(odd_corpus)) - 2
    )
