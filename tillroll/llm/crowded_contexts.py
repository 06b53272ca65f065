"""Skew handling for n-gram contexts that are too frequent for a single shard.

All successors of a context are normally stored in one shard, which can then smooth them locally.
A skewed context, such as "the" or "of the", is instead partitioned across several shards by the
next word. Its totals are aggregated across those shards and stored here. Skewed contexts are
detected by sampling, which affects only the placement of n-grams, never their counts.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import mix, run_start_mask
from tillroll.llm.exchange import map_blocks
from tillroll.llm.ngram_trie import Smoothing
from tillroll.llm.token_blocks import TokenBlock

# Every task reads this table, so it holds only the most frequent contexts (32 MB at most). Any
# other context then accounts for less than a millionth of the corpus per word of context.
MAX_CONTEXTS = 2**20

_WORD_BITS = 42
_SAMPLES_PER_PARTITION = 32


class CrowdedContexts(NamedTuple):
    """A compact trie of skewed contexts.

    Each key packs the parent's index plus one into the high bits and the context's last word into
    the low bits. Keys are sorted, and a context's index is its position among them. For each
    context, ``parts`` is the number of shards it is split across, ``counts`` is its training
    frequency, and ``successors`` is the number of distinct words that follow it.
    """

    keys: np.ndarray
    parts: np.ndarray
    counts: np.ndarray
    successors: np.ndarray

    def numbers(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the context index of each n-gram prefix, or -1 if it is not skewed.

        Entry ``[row, k]`` corresponds to the first ``k + 1`` words of that row.
        """
        indices = np.full(ngrams.shape, -1, np.int32)
        rows = np.arange(len(ngrams))
        parents = np.full(len(ngrams), -1)
        for level in range(ngrams.shape[1] if len(self.keys) else 0):
            lookup_keys = parents + 1 << _WORD_BITS | ngrams[rows, level]
            positions = np.searchsorted(self.keys, lookup_keys)
            found = self.keys.take(positions, mode="clip") == lookup_keys
            rows, parents = rows[found], positions[found]
            indices[rows, level] = parents
        return indices

    def shards_of(self, ngrams: np.ndarray, n_shards: int) -> np.ndarray:
        hashes = mix(ngrams[:, 0])
        for level, contexts in enumerate(self.numbers(ngrams[:, :-1]).T, start=1):
            rows = np.flatnonzero(contexts >= 0)
            salts = mix(ngrams[rows, level]) % self.parts[contexts[rows]].view(
                np.uint64
            )
            hashes[rows] = mix(hashes[rows]) + salts
        return (hashes % n_shards).view(np.int64)

    def tallies(self, ngrams: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        """Compute a shard's partial totals from its sorted n-grams.

        A skewed successor spans multiple shards, so ``with_totals`` counts it instead.
        """
        indices = self.numbers(ngrams)
        is_run_start = run_start_mask(ngrams[:, 0])
        totals, successors = np.zeros((2, len(self.keys)), np.int64)
        for level in range(1, ngrams.shape[1]):
            is_run_start |= run_start_mask(ngrams[:, level])
            contexts = indices[:, level - 1]
            np.add.at(totals, contexts[contexts >= 0], counts[contexts >= 0])
            np.add.at(
                successors,
                contexts[(contexts >= 0) & is_run_start & (indices[:, level] < 0)],
                1,
            )
        present = np.flatnonzero(totals)
        return {
            "context": present,
            "count": totals[present],
            "successors": successors[present],
        }

    def with_totals(self, partial_totals: DataFrame) -> "CrowdedContexts":
        totals = partial_totals.groupBy("context").sum("count", "successors").toArrow()
        counts, successors = np.zeros((2, len(self.keys)), np.int64)
        counts[totals[0]], successors[totals[0]] = totals[1], totals[2]
        parents = (self.keys >> _WORD_BITS) - 1
        np.add.at(successors, parents[(parents >= 0) & (counts > 0)], 1)
        return self._replace(counts=counts, successors=successors)

    def terms(
        self, ngrams: np.ndarray, codes: list[np.ndarray], smoothing: Smoothing
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the discounted probabilities and backoff weights for each level.

        ``codes`` holds the shards' encoded values, alternating between the two.
        """
        indices = self.numbers(ngrams)
        codebook = smoothing.values()
        for level in range(ngrams.shape[1] - 1):
            probs = codebook[codes[2 * level]]
            backoff = codebook[codes[2 * level + 1]]
            rows = np.flatnonzero(indices[:, level] >= 0)
            rows = rows[self.counts[indices[rows, level]] > 0]
            contexts = indices[rows, level]
            children = indices[rows, level + 1]
            discounted_counts = np.where(
                children >= 0,
                np.maximum(self.counts[children] - smoothing.discount, 0),
                probs[rows] * smoothing.largest_count,
            )
            probs[rows] = discounted_counts / self.counts[contexts]
            backoff[rows] = (
                smoothing.discount * self.successors[contexts] / self.counts[contexts]
            )
            yield probs, backoff


def find_skewed_contexts(
    blocks: DataFrame, max_length: int, partition_tokens: int
) -> CrowdedContexts:
    """Find the contexts that prefix more than about ``partition_tokens`` n-grams.

    Contexts have up to ``max_length`` words. ``blocks`` must come from ``build_lexicon``. The
    totals in the result are initialised to zero.
    """
    sample_rate = min(_SAMPLES_PER_PARTITION / partition_tokens, 1)

    def sample_contexts(row: pa.Table) -> pa.RecordBatch:
        block = TokenBlock(row)
        rng = np.random.default_rng(row["block"][0].as_py())
        starts = np.flatnonzero(rng.random(len(block.tokens), np.float32) < sample_rate)
        tokens = block.tokens.take(starts[:, None] + np.arange(max_length), mode="clip")
        ids = block.words["id"].take(tokens.reshape(-1))
        offsets = np.arange(0, len(ids) + 1, max_length)
        return pa.record_batch({"ids": pa.ListArray.from_arrays(offsets, ids)})

    prefixes = f"explode(transform(sequence(1, {max_length}), n -> slice(ids, 1, n))) AS context"
    sampled_contexts = map_blocks(
        blocks, sample_contexts, "ids array<long>"
    ).selectExpr(prefixes)
    # On equal counts a prefix sorts first, so the limit never keeps a context without its parent.
    top_contexts = (
        sampled_contexts.groupBy("context")
        .count()
        .filter(F.col("count") > sample_rate * partition_tokens)
        .orderBy(F.desc("count"), "context")
        .limit(MAX_CONTEXTS)
        .select(
            "context",
            F.size("context"),
            F.ceil(F.col("count") / (sample_rate * partition_tokens)),
        )
        .toArrow()
    )
    trie = CrowdedContexts(*np.empty((4, 0), np.int64))
    for length in range(1, max_length + 1):
        level = top_contexts.filter(top_contexts[1].to_numpy() == length)
        words = (
            level["context"].combine_chunks().flatten().to_numpy().reshape(-1, length)
        )
        parents = trie.numbers(words)[:, -2].astype(np.int64) if length > 1 else -1
        keys = np.append(trie.keys, parents + 1 << _WORD_BITS | words[:, -1])
        shard_counts = np.append(trie.parts, level[2].to_numpy())
        order = np.argsort(keys)
        trie = CrowdedContexts(
            keys[order], shard_counts[order], *np.zeros((2, len(keys)), np.int64)
        )
    return trie
