"""One shard of an n-gram model, stored as a trie of Elias-Fano sequences.

The layout follows Pibiri and Venturini, "Efficient data structures for massive n-gram datasets",
2017. Level 0 lists first words. Each deeper level lists the children of every node above it, and
monotone pointers mark where each node's children start. Child word ids are offset by the end of
the previous range, which makes the whole level one increasing sequence.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from tillroll.llm.arrays import lengths_to_offsets, run_start_mask
from tillroll.llm.elias_fano import EliasFano, encode

_ZERO_CODE = 255


@dataclass(frozen=True)
class Smoothing:
    """Interpolated absolute discounting, with each term quantized to one byte on a log scale.

    ``P(word | context) = own(context, word) + backoff(context) * P(word | shorter context)``.
    ``largest_count`` is an upper bound on context counts, which determines the smallest term.
    """

    discount: float
    largest_count: int

    @property
    def step(self) -> float:
        """The quantization step between adjacent codes, in log10 units."""
        min_probability = min(self.discount, 1 - self.discount) / max(
            self.largest_count, 1
        )
        return -np.log10(min_probability) / (_ZERO_CODE - 1)

    def own_codes(self, counts: np.ndarray, context_counts: np.ndarray) -> np.ndarray:
        return self._codes((counts - self.discount) / context_counts)

    def backoff_codes(
        self, n_children: np.ndarray, context_counts: np.ndarray
    ) -> np.ndarray:
        return self._codes(self.discount * n_children / context_counts)

    def values(self) -> np.ndarray:
        """Return the lookup table from code to dequantized value."""
        return np.append(10 ** (-self.step * np.arange(_ZERO_CODE)), 0)

    def _codes(self, probabilities: np.ndarray) -> np.ndarray:
        return np.rint(-np.log10(probabilities) / self.step).astype(np.uint8)


def build_trie(
    ngrams: np.ndarray, counts: np.ndarray, is_shared: np.ndarray, smoothing: Smoothing
) -> dict[str, np.ndarray]:
    """Build ``Trie`` arrays from sorted rows of word ids, summing the counts of duplicate rows.

    ``is_shared[row, k]`` means that the context formed by the row's first ``k + 1`` words has more
    children in other tries. Its total count is unknown here, so its terms are stored as if the
    count were ``largest_count``, and readers must rescale them.
    """
    columns = ngrams.T
    cumulative_counts = lengths_to_offsets(counts)
    is_node_start = run_start_mask(columns[0])
    parent_offsets = np.append(np.flatnonzero(is_node_start), len(ngrams))
    arrays = {"words0": encode(columns[0][is_node_start])}
    for level, column in enumerate(columns[1:], start=1):
        is_node_start |= run_start_mask(column)
        node_offsets = np.append(np.flatnonzero(is_node_start), len(ngrams))
        words = column[is_node_start].astype(np.int64)
        pointers = np.searchsorted(node_offsets, parent_offsets)
        n_children = np.diff(pointers)
        context_counts = np.diff(cumulative_counts[parent_offsets])
        context_counts[is_shared[parent_offsets[:-1], level - 1]] = (
            smoothing.largest_count
        )
        bases = lengths_to_offsets(words[pointers[1:] - 1] + 1)[:-1]
        arrays |= {
            f"pointers{level}": encode(pointers),
            f"words{level}": encode(words + np.repeat(bases, n_children)),
            f"backoff{level}": smoothing.backoff_codes(n_children, context_counts),
            f"own{level}": smoothing.own_codes(
                np.diff(cumulative_counts[node_offsets]),
                context_counts.repeat(n_children),
            ),
        }
        parent_offsets = node_offsets
    return arrays


class Trie:
    """Looks up n-grams directly in the arrays from ``build_trie``, which may be memory-mapped."""

    def __init__(self, arrays: Mapping[str, np.ndarray]) -> None:
        self._parts = {
            name: EliasFano(array) if name.startswith(("words", "pointers")) else array
            for name, array in arrays.items()
        }

    def look_up(self, ngrams: np.ndarray) -> np.ndarray:
        """Return ``codes[row, k]``, the ``(own, backoff)`` codes of word ``k + 1`` in its context.

        An unseen n-gram has an ``own`` term of 0, and an unseen context has a backoff weight of 1.
        """
        codes = np.zeros((len(ngrams), ngrams.shape[1] - 1, 2), np.uint8)
        codes[:, :, 0] = _ZERO_CODE
        first_words, run_indices = _runs(ngrams[:, 0].astype(np.int64))
        nodes, found = (
            result[run_indices]
            for result in self._parts["words0"].successor(first_words)
        )
        rows = np.arange(len(ngrams))
        for level in range(1, ngrams.shape[1]):
            rows, nodes = rows[found], nodes[found]
            codes[rows, level - 1, 1] = self._parts[f"backoff{level}"][nodes]
            nodes, found = self._descend(
                level, nodes, ngrams[rows, level].astype(np.int64)
            )
            codes[rows[found], level - 1, 0] = self._parts[f"own{level}"][nodes[found]]
        return codes

    def _descend(
        self, level: int, contexts: np.ndarray, query_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search each context's children for a word and return node indices and a match mask."""
        words = self._parts[f"words{level}"]
        pointers = self._parts[f"pointers{level}"]
        contexts, run_indices = _runs(contexts)
        begin = pointers.at(contexts)
        end = pointers.at(contexts + 1)
        bases = np.where(begin > 0, words.at(np.maximum(begin - 1, 0)) + 1, 0)
        nodes, is_exact_match = words.successor(bases[run_indices] + query_words)
        return nodes, is_exact_match & (nodes < end[run_indices])


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return run values and each row's run index, so sorted queries resolve each context once."""
    is_run_start = run_start_mask(values)
    return values[is_run_start], np.cumsum(is_run_start) - 1
