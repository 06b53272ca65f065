"""Text statistics for quality rules and classifiers."""

import numpy as np

from tillroll.llm.arrays import run_start_mask, sum_segments
from tillroll.llm.repeats import AT_ONCE, RepeatedWindows, count_duplicate_lines
from tillroll.llm.words import Words, words_by_chunk

# Characters that are common in markup and spam, and rare in prose.
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

# Byte classes whose relative frequency in a text is used as a feature.
_BYTE_CLASSES = {
    "upper": bytes(range(ord("A"), ord("Z") + 1)),
    "lower": bytes(range(ord("a"), ord("z") + 1)),
    "digit": b"0123456789",
    "stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
    "line_break": b"\n",
    "non_ascii": bytes(range(0xC0, 0x100)),
}

FEATURES = (
    "log_words",
    "word_length",
    "symbol_share",
    "duplicate_line_share",
    "repeated_word_share",
    "distinct_word_share",
    "stutter_share",
    "short_word_share",
    "long_word_share",
    *(f"{name}_share" for name in _BYTE_CLASSES),
)

_UNCOUNTED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


class BaseCounts:
    """Accumulates counts for a batch of texts from its ``words_by_chunk`` chunks, added in order.

    The chunks must overlap by at least ``REPEAT_WINDOW - 1`` words.
    """

    def __init__(self, texts: list[bytes]) -> None:
        self._texts, self._n_words = texts, 0
        self._repeats = RepeatedWindows(texts, REPEAT_WINDOW)

    def add(self, words: Words) -> None:
        self._n_words += words.counts - words.tail
        self._repeats.add(words)

    def totals(self) -> dict[str, np.ndarray]:
        """Return per-text counts of words, word characters, symbols, duplicate lines and repeated words."""
        is_repeat_start = self._repeats.marks()
        is_repeated = is_repeat_start.copy()
        for offset in range(1, REPEAT_WINDOW):
            is_repeated[offset:] |= is_repeat_start[:-offset]
        masks_by_text = np.split(is_repeated, np.cumsum(self._n_words)[:-1])
        counts = {
            "n_words": self._n_words,
            "word_chars": [
                len(text.translate(None, _UNCOUNTED_BYTES)) for text in self._texts
            ],
            "n_symbols": [
                len(text) - len(text.translate(None, SYMBOLS)) for text in self._texts
            ],
            "n_dup_lines": [count_duplicate_lines(text) for text in self._texts],
            "n_repeat_words": [np.count_nonzero(mask) for mask in masks_by_text],
        }
        return {name: np.asarray(values, np.int64) for name, values in counts.items()}


def feature_matrix(texts: list[bytes]) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text. Texts with no words get all zeros.

    Distinct words are counted by their 64-bit hashes, which is accurate enough for a ratio.
    """
    counter, category_counts, vocabularies = BaseCounts(texts), 0, []
    for words in words_by_chunk(texts, REPEAT_WINDOW - 1):
        counter.add(words)
        category_counts += _word_category_counts(words)
        vocabularies.append(
            [_distinct(hashes) for hashes in np.split(words.hashes, words.bounds[1:-1])]
        )
    base_counts = counter.totals()
    byte_counts = _byte_class_counts(texts)
    n_words = np.maximum(base_counts["n_words"], 1)
    n_chars = np.maximum(base_counts["word_chars"], 1)
    if len(vocabularies) > 1:
        vocabularies = [[_distinct(*(chunk_vocab for (chunk_vocab,) in vocabularies))]]
    features = [
        np.log1p(base_counts["n_words"]),
        base_counts["word_chars"] / n_words,
        base_counts["n_symbols"] / n_chars,
        base_counts["n_dup_lines"] / (byte_counts["line_break"] + 1),
        base_counts["n_repeat_words"] / n_words,
        list(map(len, vocabularies[0])) / n_words,
        *(category_counts / n_words),
        *(count / n_chars for count in byte_counts.values()),
    ]
    return np.column_stack(features) * (base_counts["n_words"] > 0)[:, None]


def _word_category_counts(words: Words) -> np.ndarray:
    """Count consecutive duplicate words, short words and long words in each text."""
    equals_next = (words.ids == np.roll(words.ids, -1)) & words.fits(2)
    category_masks = (equals_next, words.lengths <= 3, words.lengths >= 12)
    return np.array(
        [
            sum_segments(mask, np.minimum(words.bounds, words.own_end))
            for mask in category_masks
        ]
    )


def _distinct(*hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.concatenate(hashes)
    sorted_hashes.sort()
    return sorted_hashes[run_start_mask(sorted_hashes)]


def _byte_class_counts(texts: list[bytes]) -> dict[str, np.ndarray]:
    counts = np.zeros((len(texts), 256), np.int64)
    for row, text in zip(counts, texts, strict=True):
        for start in range(0, len(text), AT_ONCE):
            row += np.bincount(
                np.frombuffer(text, np.uint8)[start:][:AT_ONCE], minlength=256
            )
    return {
        name: counts[:, list(members)].sum(axis=1)
        for name, members in _BYTE_CLASSES.items()
    }
