"""Word shingle sets: similarity sketches, and exact Jaccard clustering of small groups of texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillroll.llm.arrays import (
    lengths_to_offsets,
    mix,
    concat_ranges,
    run_start_mask,
    stable_argsort,
)
from tillroll.llm.components import union_components
from tillroll.llm.repeats import LATER, RepeatedWindows
from tillroll.llm.words import Words, join_words, text_slices, words_by_chunk

_EMPTY_SLOT = np.iinfo(np.uint64).max
# Small sets process multiple rounds per batch, up to this many bin assignments.
_PLACEMENT_BATCH_SIZE = 65_536


def normalize_for_shingling(texts: list[bytes], width: int) -> list[bytes]:
    """Lowercase A-Z and pad short texts to one shingle with a token no lowercased text contains."""
    pad_counts = (width - len(text.split(None, width)) for text in texts)
    return [
        t.lower() + b" PAD" * n * (n < width)
        for t, n in zip(texts, pad_counts, strict=True)
    ]


def sketch_sets(
    hashes: np.ndarray, set_ids: np.ndarray, n_sets: int, size: int
) -> np.ndarray:
    """Compute a sketch of ``size`` coordinates for each set from its element hashes.

    Implements Dahlgaard, Knudsen and Thorup, "Fast similarity sketching", 2017. In each round,
    every element is hashed to a bin and to a value greater than any from earlier rounds; each bin
    keeps its minimum. A set is complete once all its bins are filled. After ``size`` rounds, all
    elements go to each bin in turn, so even a single element fills them all. Two sketches match in
    a coordinate with probability equal to the sets' Jaccard similarity, and the number of matches
    satisfies Chernoff bounds.
    """
    order = stable_argsort(hashes >> len(hashes).bit_length() + 1)
    distinct = np.sort(order[run_start_mask(hashes[order], set_ids[order])])
    hashes = hashes[distinct]
    set_ids = set_ids[distinct]
    sketches = np.full((n_sets, size), _EMPTY_SLOT, np.uint64)
    next_round = 0
    while len(hashes):
        rounds = np.arange(next_round, 2 * size)[
            : _PLACEMENT_BATCH_SIZE // len(hashes) + 1, None
        ]
        round_hashes = mix(hashes + mix(rounds + 1))
        bins = ((round_hashes >> 32) * np.uint64(size) >> 32).view(np.int64)
        cells = np.where(rounds < size, bins, rounds - size) + set_ids * size
        values = round_hashes & 0xFFFFFFFF | rounds.view(np.uint64) << 32
        np.minimum.at(sketches.reshape(-1), cells.reshape(-1), values.reshape(-1))
        is_active = (sketches.max(axis=1) == _EMPTY_SLOT)[set_ids]
        hashes = hashes[is_active]
        set_ids = set_ids[is_active]
        next_round = next_round + len(rounds)
    return sketches


def sketch_texts(
    texts: list[bytes], width: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact distinct shingle count and the sketch of each text in a batch."""
    texts = normalize_for_shingling(texts, width)
    sketches = _EMPTY_SLOT
    n_words = 0
    repeats = RepeatedWindows(texts, width)
    for words in words_by_chunk(texts, width):
        repeats.add(words)
        starts = words.windows(width)
        n_words = n_words + words.counts - words.tail
        chunk_sketches = sketch_sets(
            words.window_hashes(starts, width), words.owner[starts], len(texts), size
        )
        sketches = np.minimum(chunk_sketches, sketches)
    duplicate_masks = np.split(repeats.marks() == LATER, np.cumsum(n_words)[:-1])
    return (
        np.maximum(n_words - width + 1, 0)
        - list(map(np.count_nonzero, duplicate_masks)),
        sketches,
    )


def band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """Split each sketch into ``bands`` equal-sized LSH bands and hash each band."""
    coordinate_hashes = mix(sketches + mix(np.arange(sketches.shape[1])))
    return (
        coordinate_hashes.reshape(len(sketches), bands, -1).sum(axis=2).view(np.int64)
    )


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the distinct shingle hashes of a text."""
    chunks = words_by_chunk(normalize_for_shingling([text], width), width - 1)
    hashes = np.concatenate([w.window_hashes(w.windows(width), width) for w in chunks])
    hashes.sort()
    return hashes[run_start_mask(hashes)]


def find_component_roots(
    texts: pa.Array, width: int, percent: int, passes: int = 1
) -> np.ndarray:
    """Return the index of the first text in each text's connected component.

    Two texts are connected if their Jaccard similarity is at least ``percent``. Shingles are
    compared byte for byte, one hash partition in each of ``passes`` passes. The size of two sets'
    symmetric difference is derived from their intersection. It is unchanged when a shingle's
    membership is inverted, so shingles found in most texts are indexed by the texts that lack them.
    The cost for near duplicates then depends on their edits rather than their length.
    """
    n_texts = len(texts)
    postings = []
    n_following = []
    sizes, posting_counts = np.zeros((2, n_texts), np.int64)
    for partition in range(passes):
        shingles, text_ids = _shingle_text_pairs(texts, width, partition, passes)
        is_common = (2 * np.bincount(shingles) > n_texts)[shingles]
        common_ranks = np.cumsum(run_start_mask(shingles[is_common]))
        is_missing = np.ones((common_ranks.max(initial=0), n_texts), bool)
        is_missing[common_ranks - 1, text_ids[is_common]] = False
        sizes += np.bincount(text_ids, minlength=n_texts)
        for list_ids, members in (
            (shingles[~is_common], text_ids[~is_common]),
            np.nonzero(is_missing),
        ):
            posting_counts += np.bincount(members, minlength=n_texts)
            lengths = np.bincount(list_ids)
            postings.append(members[lengths[list_ids] > 1].astype(np.int32))
            n_following.append(
                -concat_ranges(1 - lengths[lengths > 1], lengths[lengths > 1]).astype(
                    np.int32
                )
            )

    postings = np.concatenate(postings)
    n_following = np.concatenate(n_following)
    roots = np.arange(n_texts)
    positions_by_text = np.split(
        stable_argsort(postings), np.bincount(postings, minlength=n_texts).cumsum()[:-1]
    )
    for text_id, positions in enumerate(positions_by_text[:-1]):
        others = slice(text_id + 1, None)
        overlap = np.bincount(
            postings[concat_ranges(positions + 1, n_following[positions])],
            minlength=n_texts,
        )[others]
        symmetric_diff = posting_counts[text_id] + posting_counts[others] - 2 * overlap
        size_sum = sizes[text_id] + sizes[others]
        similar = np.flatnonzero(
            100 * (size_sum - symmetric_diff) >= percent * (size_sum + symmetric_diff)
        )
        roots = union_components(
            roots, np.full(len(similar), text_id), similar + others.start
        )
    return roots


def _shingle_text_pairs(
    texts: pa.Array, width: int, partition: int, n_partitions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (shingle id, text index) pairs in one hash partition."""
    shingles, text_ids = [], []
    for first_row, words in _iter_words(texts, width):
        starts = words.windows(width)
        if n_partitions > 1:
            starts = starts[
                words.window_hashes(starts, width) % n_partitions == partition
            ]
        widths = np.full(len(starts), width)
        shingles.append(
            join_words(
                words.spellings.take(concat_ranges(starts, widths)),
                lengths_to_offsets(widths),
            )
        )
        text_ids.append(first_row + words.owner[starts])
    shingle_ids = (
        pa.concat_arrays(shingles)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    pairs = np.sort(shingle_ids * len(texts) + np.concatenate(text_ids))
    return np.divmod(pairs[run_start_mask(pairs)], len(texts))


def _iter_words(texts: pa.Array, width: int) -> Iterator[tuple[int, Words]]:
    for rows, batch in text_slices(texts):
        for words in words_by_chunk(normalize_for_shingling(batch, width), width - 1):
            yield rows.start, words
