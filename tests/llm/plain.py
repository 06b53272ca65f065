"""Brute-force reference implementations of the corpus operators on ``(doc_id, text)`` lists."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import cache

import numpy as np
import xxhash

Doc = tuple[int | None, str | None]
END = None


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def windows(items: Sequence, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def rank(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def compute_base_counts(text: str | None) -> tuple:
    """Compute the base quality metrics for a text.

    Returns the counts of words, word characters, symbols, duplicate lines and words in repeated
    8-grams, followed by whether the text fails the base quality rules.
    """
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(ngrams := windows(tokens, 8))
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens),
    )


def _splitmix64(value: int) -> int:
    """Apply the SplitMix64 finaliser."""
    value %= 2**64
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        value = (value ^ value >> shift) * factor % 2**64
    return value


@cache
def ngram_buckets(text: str | None) -> list[int]:
    """Hash each word suffix, unigram and bigram to an 18-bit bucket."""
    tokens = [word.encode() for word in words(text)]
    hashes = [xxhash.xxh3_64_intdigest(word) for word in tokens]
    values = [int.from_bytes(word[-3:], "little") for word in tokens]
    values += [1 + value for value in hashes]
    values += [
        2 + first + second * 0x9E3779B97F4A7C15 for first, second in windows(hashes, 2)
    ]
    return [_splitmix64(value) >> 46 for value in values]


def build_likelihood_ratio_scorer(
    target_texts: Iterable[str | None], raw_texts: Iterable[str | None]
) -> Callable:
    """Return a function that computes a text's mean log-likelihood ratio, with a prior of 20."""
    target_counts, raw_counts = (
        Counter(b for t in texts for b in ngram_buckets(t))
        for texts in (target_texts, raw_texts)
    )
    scale = target_counts.total() / max(raw_counts.total(), 1)

    def compute_log_ratio(text: str | None) -> float:
        terms = [
            math.log((target_counts[b] + 20) / (scale * raw_counts[b] + 20))
            for b in ngram_buckets(text)
        ]
        return sum(terms) / max(len(terms), 1)

    return compute_log_ratio


def features(text: str | None) -> list[float]:
    tokens, text = words(text), text or ""
    if not tokens:
        return [0.0] * 17
    n_words, n_chars, n_symbols, n_dup_lines, n_repeat_words, _ = compute_base_counts(
        text
    )
    word_level_counts = [
        n_repeat_words,
        len(set(tokens)),
        sum(a == b for a, b in windows(tokens, 2)),
        sum(len(word.encode()) <= 3 for word in tokens),
        sum(len(word.encode()) >= 12 for word in tokens),
    ]
    char_classes = [
        "[A-Z]",
        "[a-z]",
        "[0-9]",
        "[.]",
        "[,;:]",
        "[!?]",
        "\n",
        r"[^\x00-\x7F]",
    ]
    return [
        math.log1p(n_words),
        n_chars / n_words,
        n_symbols / n_chars,
        n_dup_lines / (text.count("\n") + 1),
        *(count / n_words for count in word_level_counts),
        *(len(re.findall(pattern, text)) / n_chars for pattern in char_classes),
    ]


def find_exact_duplicates(docs: Iterable[Doc]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (doc_id, min(ids, key=rank), len(ids), i == 0, sha256(content))
        for content, ids in groups.items()
        for i, doc_id in enumerate(sorted(ids, key=rank))
    ]


def simhash(text: str | None) -> int:
    tokens = lower_words(text)
    shingles = windows(tokens, min(3, len(tokens))) if tokens else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def components(
    nodes: Iterable[int], has_edge: Callable[[int, int], bool]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    roots, nodes = {}, sorted(set(nodes))
    for root in nodes:
        frontier = [] if root in roots else [root]
        roots.setdefault(root, root)
        while frontier:
            node = frontier.pop()
            neighbours = [
                other for other in nodes if other not in roots and has_edge(node, other)
            ]
            roots |= dict.fromkeys(neighbours, root)
            frontier += neighbours
    return roots


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def find_near_duplicates(docs: Sequence[Doc]) -> list[tuple]:
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in docs]
    roots = components(
        (value for _, value in fingerprints), lambda a, b: distance(a, b) <= 3
    )
    members = defaultdict(list)
    for doc_id, value in fingerprints:
        members[roots[value]].append(doc_id)
    return [
        (d, f"{value:016x}", min(members[roots[value]], key=rank))
        for d, value in fingerprints
    ]


def get_shingles(text: str | None, width: int) -> frozenset[tuple]:
    tokens = lower_words(text)
    return frozenset(windows(tokens, min(width, len(tokens))) if tokens else ())


def find_similar_documents(
    docs: Sequence[Doc], width: int = 3, threshold_percent: int = 85
) -> list[tuple]:
    """Cluster documents by the Jaccard similarity of their shingles.

    Returns each document's id, shingle count, component id, and whether the two ids are equal.
    """
    shingle_sets = [get_shingles(text, width) for _, text in docs]

    def is_similar(a: int, b: int) -> bool:
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return (
            100 * overlap
            >= threshold_percent
            * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            > 0
        )

    roots = components(range(len(docs)), is_similar)
    members = defaultdict(list)
    for i, (doc_id, _) in enumerate(docs):
        members[roots[i]].append(doc_id)
    component_ids = [min(members[roots[i]], key=rank) for i in range(len(docs))]
    return [
        (d, len(s), component_id, d == component_id)
        for (d, _), s, component_id in zip(
            docs, shingle_sets, component_ids, strict=True
        )
    ]


def count_phrases(rows: Iterable[tuple[str | None, str | None]]) -> dict[str, Counter]:
    """Count n-grams per language in ``(lang, text)`` rows. The key ``()`` holds the word total."""
    counts = defaultdict(Counter)
    for lang, text in rows:
        lang_counts = counts["und" if lang is None else lang]
        for tokens in map(lower_words, re.split(r"[.,;:!?\x0A-\x0D]", text or "")):
            lang_counts[()] += len(tokens)
            lang_counts.update(
                ngram for n in range(1, 6) for ngram in windows(tokens, n)
            )
    return counts


def find_collocations(
    rows: Iterable[tuple],
    min_count: int = 100,
    nested_percent: int = 100,
    top: int = 2000,
) -> list[tuple]:
    ranked = []
    for lang, freq in count_phrases(rows).items():
        candidates, scored = [
            p for p, count in freq.items() if len(p) > 1 and count >= min_count
        ], []
        subphrases = (
            (w, p) for p in candidates for n in range(2, len(p)) for w in windows(p, n)
        )
        nested = {
            w
            for w, longer in subphrases
            if 100 * freq[longer] >= nested_percent * freq[w]
        }
        for p in set(candidates) - nested:
            splits = ((k, freq[p[:k]], freq[p[k:]]) for k in range(1, len(p)))
            score, _, *split_counts = min(
                (1000 * freq[p] * freq[()] // (a * b), k, a, b) for k, a, b in splits
            )
            scored.append((" ".join(p), freq[p], *split_counts, freq[()], score))
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        ranked += [
            (lang, phrase_rank, *row) for phrase_rank, row in enumerate(scored[:top], 1)
        ]
    return ranked


def product_quantize(
    rows: Iterable[tuple],
    length: int,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
) -> tuple[np.ndarray, list[tuple]]:
    """Train codebooks with brute-force k-means (Lloyd's algorithm) and encode the valid vectors.

    Returns the codebooks and the ``(vec_id, label, code, error)`` rows.
    """
    valid_rows = [
        (vec_id, [math.floor(4096 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if vector and len(vector) == length
        if all(x is not None and math.isfinite(x) for x in vector)
    ]
    if not valid_rows:
        return np.empty(0), []
    valid_rows.sort(key=lambda row: (rank(row[0]), row[1]))
    points = np.array([vector for _, vector, _ in valid_rows]).reshape(
        len(valid_rows), parts, 1, -1
    )
    codebooks = points[:entries, :, 0].swapaxes(0, 1).copy()
    for _ in range(rounds):
        assignments = ((points - codebooks) ** 2).sum(axis=3).argmin(axis=2)
        for subspace, centroid_id in np.ndindex(codebooks.shape[:2]):
            if len(
                members := points[assignments[:, subspace] == centroid_id, subspace, 0]
            ):
                codebooks[subspace, centroid_id] = members.sum(axis=0) // len(members)
    distances = ((points - codebooks) ** 2).sum(axis=3)
    return codebooks, [
        (
            vec_id,
            label,
            bytes(sq_dists.argmin(axis=1).tolist()),
            int(sq_dists.min(axis=1).sum()),
        )
        for (vec_id, _, label), sq_dists in zip(valid_rows, distances, strict=True)
    ]


def compute_capped_targets(sizes: Counter, weights: dict, budget: float) -> dict:
    targets = {}
    while weights:
        scale = (budget - sum(targets.values())) / sum(weights.values())
        capped = {
            s: 3 * sizes[s]
            for s, weight in weights.items()
            if weight * scale > 3 * sizes[s]
        }
        targets |= capped or {s: weight * scale for s, weight in weights.items()}
        weights = {s: weight for s, weight in weights.items() if s not in targets}
    return targets


def build_archive_rows(pages: Iterable[tuple[int | None, str | None]]) -> list[tuple]:
    """Build WARC record metadata from ``(page_id, html)`` rows.

    Returns each page's id, payload size, digest, record type and, for revisits, the original's id.
    """
    ids_by_payload, rows = defaultdict(list), []
    for page_id, html in pages:
        ids_by_payload[html or ""].append(page_id)
    for html, ids in ids_by_payload.items():
        original_id = min(ids, key=rank)
        size = len(html.encode())
        for page_id in ids:
            record_fields = (
                ("revisit", original_id)
                if size >= 100 and page_id != original_id
                else ("response", None)
            )
            rows.append((page_id, size, sha256(html), *record_fields))
    return rows


def parse_warc_records(data: bytes) -> list[tuple[dict[str, str], bytes]]:
    """Strictly parse uncompressed WARC data into each record's header fields and content block."""
    records = []
    while data:
        header, _, data = data.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        size = int(fields["Content-Length"])
        assert version == "WARC/1.1" and data[size : size + 4] == b"\r\n\r\n"
        records.append((fields, data[:size]))
        data = data[size + 4 :]
    return records


def remove_repeated_spans(docs: Sequence[Doc], width: int = 50) -> list[tuple]:
    """Remove spans that also occur in a document with a smaller id (nulls last).

    Returns each document's id, word count, removed word count, and remaining text.
    """
    min_id_by_span = {}
    for doc_id, text in sorted(docs, key=lambda doc: rank(doc[0])):
        for span in windows(words(text), width):
            min_id_by_span.setdefault(span, rank(doc_id))
    rows = []
    for doc_id, text in docs:
        tokens = words(text)
        duplicate_starts = [
            i
            for i, span in enumerate(windows(tokens, width))
            if min_id_by_span[span] < rank(doc_id)
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        remaining_words = [
            word for i, word in enumerate(tokens) if i not in removed_positions
        ]
        rows.append(
            (doc_id, len(tokens), len(removed_positions), " ".join(remaining_words))
        )
    return rows


class NgramModel:
    """N-gram model with interpolated absolute discounting and additively smoothed unigrams."""

    def __init__(
        self, texts: Iterable[str | None], order: int = 2, discount: float = 0.9
    ) -> None:
        self.order = order
        self.discount = discount
        self.after = defaultdict(Counter)
        for text in texts:
            for token, contexts in self._tokens(text):
                for context in contexts:
                    self.after[context][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }

    def score(self, text: str | None) -> tuple[int, int, float, float]:
        """Return token and in-vocabulary counts, and unigram and full-model log10 probabilities."""
        unigrams = self.after[()]
        unigram_probs = []
        model_probs = []
        smoothed_total = self.totals.get((), 0) + 0.1 * (len(unigrams) + 1)
        for token, contexts in self._tokens(text):
            unigram_probs.append(p := (unigrams[token] + 0.1) / smoothed_total)
            for context in filter(self.totals.get, contexts[1:]):
                counts = self.after[context]
                p = (
                    max(counts[token] - self.discount, 0)
                    + self.discount * len(counts) * p
                )
                p /= self.totals[context]
            model_probs.append(p)
        n_in_vocab = sum(token in unigrams for token, _ in self._tokens(text))
        return (
            len(unigram_probs),
            n_in_vocab,
            sum(map(math.log10, unigram_probs)),
            sum(map(math.log10, model_probs)),
        )

    def _tokens(self, text: str | None) -> list[tuple]:
        tokens = [END, *lower_words(text), END]
        return [
            (
                tokens[i],
                [tuple(tokens[i - n : i]) for n in range(min(self.order, i + 1))],
            )
            for i in range(1, len(tokens))
        ]
