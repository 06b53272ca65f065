"""Collocation extraction: phrases whose words co-occur far more often than expected by chance.

Each n-gram is hashed and counted as a short Karp-Rabin fingerprint with a pointer to its position.
Only frequent fingerprints are resolved back to text. N-grams are processed in order of length, so
those that contain an infrequent shorter n-gram can be pruned before the shuffle.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import aliased_columns
from tillroll.llm.arrays import lengths_to_offsets, mix, concat_ranges
from tillroll.llm.exchange import (
    MESSAGE_SCHEMA,
    POINTER,
    Exchange,
    Records,
    answered,
    sort_by_first_column,
    map_blocks,
    round_shards_for_hop,
    store_blocks,
    reduce_by_shard,
    map_blocks_with_responses,
)
from tillroll.llm.frames import end_of_phase, text_or_empty
from tillroll.llm.rolling import RollingHash, find_first_occurrences
from tillroll.llm.token_blocks import TokenBlock, block_totals, build_token_blocks
from tillroll.llm.words import hash_words, join_words
from tillroll.scale.joins import broadcast_or_salted_join, salted_join
from tillroll.scale.running import with_running_totals
from tillroll.scale.scratch import ScratchSlot, staged

# Phrases never span these characters.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
# The "undetermined" language code, used for rows with a null language.
UNKNOWN_LANGUAGE = "und"

# Tokens per block. A task needs about 150 bytes of memory per token.
DEFAULT_TASK_TOKENS = 1_500_000

_DELIMITER = b"."
_DELIMITER_TRANSLATION = bytes.maketrans(
    PHRASE_DELIMITERS, _DELIMITER * len(PHRASE_DELIMITERS)
)


def find_frequent_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    task_tokens: int = DEFAULT_TASK_TOKENS,
    fingerprint_bits: int | None = None,
) -> DataFrame:
    """Return the phrases that occur at least ``min_count`` times within a language.

    The output columns are ``lang``, ``phrase``, ``n_words`` and ``count``. A phrase is up to
    ``max_words`` consecutive words between ``PHRASE_DELIMITERS``, with A-Z lowercased and joined by
    single spaces. Overlapping occurrences are all counted. The empty phrase holds the total word
    count of its language.

    Each block deduplicates its n-grams by exact word comparison and emits a fingerprint, a count
    and a pointer for each. Shards sum the counts by fingerprint and return the pointers of those
    that reach ``min_count``. The blocks resolve these candidates to text, and the counts are
    aggregated again by text. A hash collision can therefore only add a false positive that is later
    dropped, and the default ``fingerprint_bits`` is just large enough to make that rare. Neither
    ``fingerprint_bits`` nor ``task_tokens`` affects the result.

    A null ``lang`` becomes ``UNKNOWN_LANGUAGE``, and null text is treated as empty. Long documents
    are chunked across tasks, and duplicate rows are counted separately. Other columns are ignored,
    and empty input produces no rows.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("min_count and max_words must be positive")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts = docs.select(
        lang.cast("binary").alias("lang"), text_or_empty().alias("text")
    )

    def select_candidates(requests: Records, totals: Records) -> Records:
        candidates = requests.filter(totals["count"].to_numpy() >= min_count)
        return sort_by_first_column(candidates.select([POINTER, "count"]))

    def count_phrases() -> DataFrame:
        blocks = store_blocks(
            build_token_blocks(texts, _normalize_delimiters, max_words - 1, task_tokens)
        )
        n_tokens, _ = block_totals(blocks)
        bits = fingerprint_bits or min(n_tokens.bit_length() + 2, 62)
        n_shards = docs.sparkSession.sparkContext.defaultParallelism + n_tokens // (
            3 * task_tokens
        )
        exchange = Exchange(
            n_shards, 1 << bits, {"count": np.add}, reply=select_candidates
        )

        def build_requests(
            n: int, block: pa.Table, prev_candidates: Records | None = None
        ) -> Records:
            return exchange.ask(
                block,
                _BlockPhrases(block, max_words).fingerprints(n, bits, prev_candidates),
            )

        responses = [
            answered(
                exchange, map_blocks(blocks, partial(build_requests, 1), MESSAGE_SCHEMA)
            )
        ]
        for n in range(2, max_words + 1):
            requests = map_blocks_with_responses(
                blocks, responses[-1], partial(build_requests, n), MESSAGE_SCHEMA
            )
            responses.append(answered(exchange, requests))
        return _verify_candidates(
            blocks, reduce(DataFrame.union, responses), n_shards, min_count, max_words
        )

    return ScratchSlot().replace(count_phrases, end_of_phase)


def score_collocations(phrases: DataFrame, nested_percent: int = 100) -> DataFrame:
    """Score each multi-word phrase from ``find_frequent_phrases`` by its lowest-scoring split.

    A split into a prefix and a suffix scores ``floor(1000 * count * total / (first * rest))``: the
    lift of the two parts, in thousandths, given the ``total`` word count of the language. The
    arithmetic is exact. Ties go to the earliest split.

    A phrase is dropped if a longer phrase containing it has at least ``nested_percent`` of its
    count. The output columns are ``lang``, ``phrase``, ``count``, ``total``, ``score``, ``cut``
    (the number of words in the prefix), ``first_count`` and ``rest_count``.
    """
    parts_expr = "array(substring_index(phrase, ' ', cut), substring_index(phrase, ' ', cut - n_words))"
    parts = (
        phrases.filter("n_words > 1")
        .selectExpr("*", "explode(sequence(1, n_words - 1)) AS cut")
        .selectExpr(
            "lang",
            "phrase",
            "count",
            "cut",
            f"posexplode({parts_expr}) AS (side, part)",
        )
    )
    # Both parts of a frequent phrase are also frequent. Salt the join, as "the" is a hot key.
    part_counts = phrases.selectExpr("lang", "phrase AS part", "count AS part_count")
    splits = (
        salted_join(parts, part_counts, ["lang", "part"])
        .groupBy("lang", "phrase", "count", "cut")
        .agg(
            *aliased_columns(
                first_count="min_by(part_count, side)",
                rest_count="max_by(part_count, side)",
            )
        )
    )
    # Extending a phrase never raises its count, so checking prefixes and suffixes is enough to
    # find the most frequent containing phrase.
    containing_counts = parts.groupBy("lang", *aliased_columns(phrase="part")).agg(
        *aliased_columns(contained="max(count)")
    )

    totals = staged(phrases.filter("n_words = 0").selectExpr("lang", "count AS total"))
    score = """(CAST(count AS DECIMAL(38, 0)) * total * 1000)
               DIV (CAST(first_count AS DECIMAL(38, 0)) * rest_count)"""
    return (
        broadcast_or_salted_join(splits, totals, ["lang"])
        .groupBy("lang", "phrase", "count", "total")
        .agg(
            *aliased_columns(
                weakest=f"min(struct({score} AS score, cut, first_count, rest_count))"
            )
        )
        .join(containing_counts, ["lang", "phrase"], "left")
        .filter(f"contained IS NULL OR 100 * contained < {nested_percent} * count")
        .select("lang", "phrase", "count", "total", "weakest.*")
    )


def get_top_collocations(
    collocations: DataFrame, per_language: int = 2000
) -> DataFrame:
    """Return the top ``score_collocations`` rows per language, with a 1-based ``rank``.

    Ties are broken by descending count, then by phrase in UTF-8 byte order.
    """
    order_by = [F.desc("score"), F.desc("count"), "phrase"]
    ranked = with_running_totals(
        staged(collocations), ["lang"], order_by, {"rank": "1L"}
    )
    return ranked.filter(F.col("rank") <= per_language).drop("rank_overall")


def _verify_candidates(
    blocks: DataFrame,
    candidates: DataFrame,
    n_shards: int,
    min_count: int,
    max_words: int,
) -> DataFrame:
    """Resolve candidate pointers to phrases, sum their counts by text and drop false positives."""

    def assign_shards(phrases: Records) -> np.ndarray:
        hashes = hash_words(
            pc.binary_join_element_wise(phrases["lang"], phrases["phrase"], b" ")
        )
        return (hashes % n_shards).astype(np.int64)

    def filter_frequent(shard: int, phrases: Records) -> Records:
        return phrases.filter(phrases["count"].to_numpy() >= min_count).drop_columns(
            ["shard"]
        )

    def emit_phrases(block: pa.Table, pointers: Records) -> Records:
        phrases = _BlockPhrases(block, max_words).spelled(pointers)
        shard_ids = pa.array(round_shards_for_hop(assign_shards(phrases), n_shards))
        return exchange.ask(
            block, sort_by_first_column(phrases.add_column(0, "shard", shard_ids))
        )

    exchange = Exchange(
        n_shards, n_shards, {"count": np.add}, filter_frequent, locate=assign_shards
    )
    schema = "lang binary, phrase binary, n_words long, count long"
    phrases = reduce_by_shard(
        exchange,
        map_blocks_with_responses(blocks, candidates, emit_phrases, MESSAGE_SCHEMA),
        schema,
    )
    return phrases.selectExpr("string(lang)", "string(phrase)", "int(n_words)", "count")


class _BlockPhrases:
    """The n-grams of a token block. Pointers are encoded as ``start * max_words + n - 1``."""

    def __init__(self, block: pa.Table, max_words: int) -> None:
        self._block = TokenBlock(block)
        self._max_words = max_words
        self._words, self._tokens = self._block.words["word"], self._block.tokens
        languages = self._block.pieces.field("lang").dictionary_encode()
        self._languages = languages.dictionary
        self._language_of = np.repeat(languages.indices.to_numpy(), self._block.lengths)
        self._is_word = self._tokens != pc.index(self._words, _DELIMITER).as_py()

    def fingerprints(
        self, n: int, bits: int, prev_candidates: Records | None
    ) -> Records:
        """Return ``(fingerprint, count, pointer)`` for each distinct n-gram, sorted by fingerprint.

        Prune n-grams whose leading or trailing (n-1)-gram is not in ``prev_candidates``.
        """
        salts = mix(hash_words(self._languages))[self._language_of]
        rolling_hash = RollingHash(hash_words(self._words)[self._tokens] ^ salts)
        is_owned = self._block.own
        delimiter_counts = lengths_to_offsets(~self._is_word)
        starts = np.flatnonzero(is_owned & (self._block.left >= n - 1))
        starts = starts[delimiter_counts[starts] == delimiter_counts[starts + n]]
        hashes = rolling_hash.hashes(starts, n)
        if prev_candidates is not None:
            frequent_hashes = rolling_hash.hashes(
                prev_candidates[POINTER].to_numpy() // self._max_words, n - 1
            )
            for offset in (0, 1):
                is_frequent = pc.is_in(
                    rolling_hash.hashes(starts + offset, n - 1),
                    pa.array(frequent_hashes),
                )
                # A suffix that starts in the next chunk may have been counted by another block.
                is_candidate = np.asarray(is_frequent) | ~is_owned[starts + offset]
                starts = starts[is_candidate]
                hashes = hashes[is_candidate]

        ids = self._language_of.astype(np.int64) * len(self._words) + self._tokens
        counts = np.bincount(find_first_occurrences(ids, starts, n, hashes))
        first_indices = np.flatnonzero(counts)
        columns = {
            "fingerprint": (hashes[first_indices] >> 64 - bits).view(np.int64),
            "count": counts[first_indices],
            POINTER: starts[first_indices] * self._max_words + n - 1,
        }
        return sort_by_first_column(pa.record_batch(columns))

    def spelled(self, candidates: Records) -> Records:
        """Resolve candidate pointers to phrases with their counts.

        Also emit an empty phrase per language that holds its word count.
        """
        starts, extra_words = np.divmod(candidates[POINTER].to_numpy(), self._max_words)
        word_languages = self._language_of[self._is_word & self._block.own]
        languages, totals = np.unique(word_languages, return_counts=True)
        lengths = np.append(extra_words + 1, np.zeros_like(totals))
        words = self._words.take(self._tokens[concat_ranges(starts, extra_words + 1)])
        return pa.record_batch(
            {
                "lang": self._languages.take(
                    np.append(self._language_of[starts], languages)
                ),
                "phrase": join_words(words, lengths_to_offsets(lengths)),
                "n_words": lengths,
                "count": np.append(candidates["count"], totals),
            }
        )


def _normalize_delimiters(text: bytes) -> bytes:
    return (
        text.lower()
        .translate(_DELIMITER_TRANSLATION)
        .replace(_DELIMITER, b" " + _DELIMITER + b" ")
    )
