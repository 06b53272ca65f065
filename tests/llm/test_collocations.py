"""Tests for phrase counts under hash collisions and chunking, and for exact collocation scores."""

import random

import pytest

from tests.llm import plain
from tests.support import assert_rows_equal, frame
from tillroll.llm.collocations import (
    find_frequent_phrases,
    score_collocations,
    get_top_collocations,
)

PHRASE_SCHEMA = "lang STRING, phrase STRING, n_words INT, count BIGINT"
SAMPLE_PHRASES = [
    "New York",
    "new\tyork city",
    "É é",
    "la la la la",
    "a b c d e f",
    "b c",
    "😀 ｚ",
]
SAMPLE_PHRASES += ".,;:!?\n\v"


def make_phrase_rows() -> list[tuple]:
    texts = (
        " ".join(random.Random(n).choices(SAMPLE_PHRASES, k=n % 40)) for n in range(150)
    )
    rows = [(["en", "", None, "und"][i % 4], text) for i, text in enumerate(texts)]
    return [*rows, *[("en", "the same row")] * 75, ("fr", None), ("de", "...")]


@pytest.fixture(scope="module")
def phrases(spark):
    """Count phrases using 3-bit fingerprints, tiny text chunks and a multi-stage shuffle."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("tillroll.llm.words.SLICE_BYTES", 30)
        patch.setattr("tillroll.llm.exchange.FAN_OUT", 6)
        docs = frame(spark, make_phrase_rows(), "lang STRING, text STRING")
        return find_frequent_phrases(
            docs, min_count=6, task_tokens=300, fingerprint_bits=3
        )


def test_counts_are_exact_with_collisions_chunking_and_multi_stage_shuffle(phrases):
    expected = [
        (lang, " ".join(phrase), len(phrase), count)
        for lang, counts in plain.count_phrases(make_phrase_rows()).items()
        for phrase, count in counts.items()
        if count >= 6
    ]
    assert {row[2] for row in expected} == set(range(6))
    assert_rows_equal(phrases, expected)


@pytest.mark.parametrize("nested_percent", [100, 40])
def test_ranks_non_nested_phrases_by_minimum_split_score(phrases, nested_percent):
    result_df = get_top_collocations(
        score_collocations(phrases, nested_percent), per_language=30
    )
    columns = (
        "lang",
        "rank",
        "phrase",
        "count",
        "first_count",
        "rest_count",
        "total",
        "score",
    )
    assert_rows_equal(
        result_df.select(*columns),
        plain.find_collocations(make_phrase_rows(), 6, nested_percent, top=30),
    )


def test_scores_are_exact_beyond_64_bits_and_ties_use_earliest_split(spark):
    total_words = 10**15
    subphrase_count = 10**12
    phrase_count = 10**11
    counts = {
        "": total_words,
        "a": subphrase_count,
        "b": subphrase_count,
        "c": subphrase_count + 2,
    }
    counts |= {
        "a b": subphrase_count,
        "b c": subphrase_count + 1,
        "a b c": phrase_count,
    }
    rows = [
        ("en", phrase, len(phrase.split()), count) for phrase, count in counts.items()
    ]
    result_df = score_collocations(frame(spark, rows, PHRASE_SCHEMA)).filter(
        "phrase = 'a b c'"
    )
    assert_rows_equal(
        result_df.select("score", "cut", "rest_count"),
        [(99_999, 1, subphrase_count + 1)],
    )
