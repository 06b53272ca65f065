"""Tests for the language model and quality models on unseen texts."""

import math
import random
import zlib
from bisect import bisect_left

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tests.llm.corpus import (
    COLLIDING_WORDS,
    documents,
    junk,
    prose,
    read_rows,
    write_corpus,
)
from tests.support import assert_rows_equal, frame, tuples
from tillroll.llm import quality_classifier, queries
from tillroll.llm.language_model import (
    LanguageModel,
    score_texts,
    train_and_score,
    train_language_model,
)
from tillroll.llm.quality_rules import apply_quality_rules, fit_likelihood_ratios
from tillroll.llm.storage import mmap_arrays


def make_random_phrases(seed: int) -> str:
    phrases = ["the cat sat", "the dog ran off", "a cat ran", "the the", f"rare{seed}"]
    return " ".join(random.Random(seed).choices(phrases, k=seed % 12))


def test_saved_sharded_trigram_model_matches_reference(spark, tmp_path):
    docs = [(n, make_random_phrases(n)) for n in range(120)]
    train_language_model(
        documents(spark, docs[:100]), str(tmp_path), order=3, task_tokens=200
    )
    model = LanguageModel.load(str(tmp_path))
    assert len(list(tmp_path.glob("trie-*"))) == model.shards > 6 and len(
        model.crowded().keys
    )

    reference = plain.NgramModel((text for _, text in docs[:100]), order=3)
    actual = np.array(sorted(tuples(score_texts(documents(spark, docs), model))))
    expected = np.array([(doc_id, *reference.score(text)) for doc_id, text in docs])
    np.testing.assert_allclose(actual[:, :4], expected[:, :4])
    assert (
        abs(actual[:, 4] - expected[:, 4]) <= model.smoothing.step * actual[:, 1]
    ).all()
    base_score, score = actual[100:, 3:].sum(axis=0)
    assert base_score < score < 0


@pytest.mark.parametrize("order", [2, 4])
def test_scores_are_unaffected_by_slicing_fan_out_and_hash_collisions(
    spark, monkeypatch, order
):
    monkeypatch.setattr("tillroll.llm.words.SLICE_BYTES", 20)
    monkeypatch.setattr("tillroll.llm.words.xxh3_64_intdigest", len)
    monkeypatch.setattr("tillroll.llm.exchange.FAN_OUT", 6 if order == 4 else 256)
    docs = [
        (-1, COLLIDING_WORDS[0]),
        *((n, make_random_phrases(n)) for n in range(120)),
        (120, COLLIDING_WORDS[1]),
    ]
    model, scores = train_and_score(
        documents(spark, docs), F.col("doc_id") < 100, order=order, task_tokens=200
    )
    reference = plain.NgramModel((text for doc_id, text in docs if doc_id < 100), order)
    actual = np.array(sorted(tuples(scores)))
    expected = np.array([(doc_id, *reference.score(text)) for doc_id, text in docs])
    np.testing.assert_allclose(actual[:, :4], expected[:, :4])
    assert (
        abs(actual[:, 4] - expected[:, 4]) <= model.smoothing.step * actual[:, 1]
    ).all()
    assert actual[-1, 2] == 1, "only the end of the last text is known"


def test_frequent_bigram_successors_do_not_skew_shards(spark):
    docs = [(n, " ".join(f"of the w{n}.{k}" for k in range(50))) for n in range(60)]
    model = train_language_model(documents(spark, docs), task_tokens=500)
    sizes = [len(mmap_arrays(model.shard_file(n))["own2"]) for n in range(model.shards)]
    assert max(sizes) < 2 * np.mean(sizes)


def test_quality_rules_reject_alphabetic_gibberish_and_ignore_hash_collisions(spark):
    def make_gibberish(seed: int) -> str:
        return " ".join(word[::-1] + "qz" for word in prose(seed, 300).split())

    trusted = [prose(n, 300) for n in range(40)]
    collision_text = " ".join(
        [*(f"{prose(1, 7)} {word}" for word in COLLIDING_WORDS), prose(2, 10)]
    )
    raw = [*trusted, prose(99, 300), collision_text, *map(make_gibberish, range(15))]
    docs = documents(spark, enumerate(raw))
    quality_df = apply_quality_rules(
        docs, fit_likelihood_ratios(docs.filter("doc_id < 40"), docs)
    )
    actual = sorted(
        tuples(quality_df.select("doc_id", "n_repeat_words", "kept", "log_ratio"))
    )

    expected = list(map(plain.build_likelihood_ratio_scorer(trusted, raw), raw))
    assert [row[3] for row in actual] == pytest.approx(expected, abs=1e-6)
    assert (
        [row[2] for row in actual]
        == [r >= -0.25 for r in expected]
        == [True] * 42 + [False] * 15
    )
    assert actual[41][1] == 0


def test_models_trained_on_empty_corpus_can_score(spark):
    docs = documents(spark, [(1, prose(1, 30)), (2, junk(2, 30)), (3, None)])
    empty_df = docs.filter("false")
    scores = score_texts(docs, train_language_model(empty_df))
    assert_rows_equal(scores, [(1, 31, 0, 0, 0), (2, 31, 0, 0, 0), (3, 1, 0, 0, 0)])
    quality_df = apply_quality_rules(docs, fit_likelihood_ratios(empty_df, docs))
    expected = [(1, True, 0), (2, True, 0), (3, False, 0)]
    assert_rows_equal(quality_df.select("doc_id", "kept", "log_ratio"), expected)


def test_classifier_has_high_recall_on_held_out_documents(spark, medium_dir):
    labels = dict(read_rows(medium_dir, "labels", "doc_id", "quality"))
    rows = tuples(queries.quality_classifier(spark, medium_dir).filter("held_out"))
    for quality in (0, 1):
        correct = [
            pred == quality
            for doc_id, _, _, pred in rows
            if labels.get(doc_id) == quality
        ]
        assert np.mean(correct) >= 0.9


def test_quality_scores_match_additive_model_on_reference_features(spark, small_dir):
    docs = read_rows(small_dir, "documents", "doc_id", "text")
    features = quality_classifier.extract_text_features(documents(spark, docs))
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    model = quality_classifier.fit_quality_model(features, labels)

    def compute_expected_score(text: str | None) -> float:
        values = plain.features(text)
        log_odds = model.intercept
        for term in model.terms:
            bin_indices = map(
                bisect_left, term.edges, (values[n] for n in term.features)
            )
            log_odds += term.table[tuple(bin_indices)]
        return 1 / (1 + math.exp(-log_odds))

    assert {len(term.features) for term in model.terms} == {1, 2}
    expected = [(doc_id, compute_expected_score(text)) for doc_id, text in docs]
    assert_rows_equal(quality_classifier.score_quality(features, model), expected)


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    docs = [(n, [junk, prose][n % 2](n, 50), None, None) for n in range(80)]

    def compute_scores(flipped_fold: int | None) -> list[tuple]:
        flips = (zlib.crc32(str(n).encode()) % 5 == flipped_fold for n in range(80))
        labels = [(n, (n + flip) % 2) for n, flip in enumerate(flips)]
        data_dir = write_corpus(
            tmp_path_factory.mktemp("labels"), documents=docs, labels=labels
        )
        return sorted(tuples(queries.quality_classifier(spark, data_dir)))

    assert compute_scores(0) == compute_scores(None) != compute_scores(1)


def test_classifier_fits_on_bounded_sample(spark, monkeypatch):
    monkeypatch.setattr(
        quality_classifier, "fit_additive_model", lambda rows, *_: len(rows)
    )
    features = quality_classifier.extract_text_features(
        documents(spark, enumerate(["text"] * 500))
    )
    labels = frame(
        spark, [(n, n % 2) for n in range(500)], "doc_id BIGINT, quality INT"
    )
    assert quality_classifier.fit_quality_model(features, labels, max_rows=50) == 50
