"""Train an n-gram language model on a full corpus and score texts by their probability.

No words or n-grams are pruned. They are stored in memory-mapped shards in a shared folder, and the
number of shards grows with the corpus, so that no task needs more than one.

Tokens are words, with A-Z lower-cased and compared bytewise, plus one end token per text. The end
token also serves as the initial context of each text.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.files import Folder
from tillroll.functions.columns import sum_columns
from tillroll.llm.arrays import (
    lengths_to_offsets,
    lexical_argsort,
    run_start_mask,
    stable_argsort,
)
from tillroll.llm.crowded_contexts import CrowdedContexts, find_skewed_contexts
from tillroll.llm.exchange import (
    MESSAGE_SCHEMA,
    Exchange,
    Records,
    answered,
    map_blocks,
    round_shards_for_hop,
    store_blocks,
    map_blocks_with_responses,
)
from tillroll.llm.frames import text_or_empty
from tillroll.llm.lexicon import (
    UNKNOWN_ID,
    Lexicon,
    is_predicted,
    build_lexicon,
    encode_words,
)
from tillroll.llm.ngram_trie import Smoothing, Trie, build_trie
from tillroll.llm.storage import mmap_arrays, read_arrays, write_arrays
from tillroll.llm.token_blocks import TokenBlock, block_totals, build_token_blocks
from tillroll.scale.scratch import ScratchSlot, new_scratch_path, scratch_scope

# Target number of tokens per text block and per shard. A task needs about 250 bytes per token.
DEFAULT_TASK_TOKENS = 1_000_000

# Additive smoothing constant for the unigram model. All unknown words share one pseudo-count.
PSEUDO_COUNT = 0.1

# End-of-text marker. It is upper case, so it cannot occur in lower-cased text.
_END_TOKEN = b"END"
# A context is split across several shards once it would fill this fraction of one shard.
_MAX_SHARE = 1 / 8
# N-grams per lookup batch, sized to keep the working arrays in the CPU cache.
_LOOKUP_BATCH_SIZE = 32_768


@dataclass(frozen=True)
class LanguageModel:
    """File locations and metadata of a trained n-gram model."""

    lexicon: Lexicon
    order: int
    shards: int
    n_tokens: int
    n_words: int
    smoothing: Smoothing

    def shard_file(self, shard: int) -> str:
        return f"{self.lexicon.folder}/trie-{shard:08d}"

    def crowded(self, filename: str = "contexts") -> CrowdedContexts:
        """Load the skewed contexts. The ``layout`` file holds them before totals are computed."""
        return CrowdedContexts(**mmap_arrays(f"{self.lexicon.folder}/{filename}"))

    def save(self) -> None:
        sizes = [
            self.lexicon.shards,
            self.order,
            self.shards,
            self.n_tokens,
            self.n_words,
        ]
        summary = {
            "sizes": np.array([*sizes, self.smoothing.largest_count]),
            "discount": np.array([self.smoothing.discount]),
        }
        write_arrays(f"{self.lexicon.folder}/summary", summary)

    @staticmethod
    def load(folder: str) -> "LanguageModel":
        """Load a trained model from ``folder``."""
        summary = mmap_arrays(f"{folder}/summary")
        lexicon_shards, *sizes, max_count = summary["sizes"].tolist()
        smoothing = Smoothing(summary["discount"].item(), max_count)
        return LanguageModel(Lexicon(folder, lexicon_shards), *sizes, smoothing)

    def look_up(self, shard: int, keys: Records) -> Records:
        """Look up the probability and backoff codes at each level for one shard's n-grams."""
        trie = Trie(mmap_arrays(self.shard_file(shard)))
        ngrams = _get_request_ngrams(keys)
        batches = np.array_split(ngrams, len(ngrams) // _LOOKUP_BATCH_SIZE + 1)
        codes = np.concatenate([trie.look_up(batch) for batch in batches])
        columns = codes.reshape(len(ngrams), 2 * (self.order - 1)).T
        return pa.record_batch({f"c{i}": column for i, column in enumerate(columns)})


def train_and_score(
    docs: DataFrame,
    training: Column,
    folder: str | None = None,
    order: int = 3,
    discount: float = 0.9,
    task_tokens: int = DEFAULT_TASK_TOKENS,
) -> tuple[LanguageModel, DataFrame]:
    """Train a model on the rows where ``training`` is true, and score all rows.

    This costs about as much as ``train_language_model`` or ``score_texts`` alone. Each text is
    tokenised once, and each block sends its n-grams once: a shard builds its trie from their counts
    and then responds to the same requests.
    """
    if order < 2 or not 0 < discount < 1:
        raise ValueError("order must be at least 2, and discount between 0 and 1")
    spark, slot = docs.sparkSession, ScratchSlot()
    folder = Folder(spark, folder or new_scratch_path(spark)).uri
    min_shards = spark.sparkContext.defaultParallelism

    raw_blocks = _build_token_blocks(slot, docs, training, order, task_tokens)
    n_tokens, vocabulary_weight = block_totals(raw_blocks)
    lexicon = Lexicon(folder, min_shards + vocabulary_weight // task_tokens)
    blocks = slot.replace(lambda: build_lexicon(raw_blocks, lexicon), store_blocks)

    *sizes, max_count = lexicon.totals(spark)
    n_shards = min_shards + n_tokens // task_tokens
    model = LanguageModel(
        lexicon, order, n_shards, *sizes, Smoothing(discount, max_count)
    )
    skewed_contexts = find_skewed_contexts(
        blocks, order - 1, int(_MAX_SHARE * task_tokens) + 1
    )
    write_arrays(f"{folder}/layout", skewed_contexts._asdict())
    responses = _write_tries(blocks, model)

    context_counts = read_arrays(
        spark, model.shard_file, n_shards, ["context", "count", "successors"]
    )
    write_arrays(
        f"{folder}/contexts", skewed_contexts.with_totals(context_counts)._asdict()
    )
    model.save()
    return model, _compute_scores(blocks, responses, model)


def train_language_model(
    docs: DataFrame,
    folder: str | None = None,
    order: int = 3,
    discount: float = 0.9,
    task_tokens: int = DEFAULT_TASK_TOKENS,
) -> LanguageModel:
    """Count all n-grams of up to ``order`` tokens in every row's text, and write the model.

    ``folder`` must be accessible from Python on every executor; it defaults to a scratch folder.
    ``task_tokens`` affects only task size and the rounding of probabilities. Duplicate rows are
    counted each time, and a null text contributes only an end token.
    """
    folder = folder or new_scratch_path(docs.sparkSession)
    with scratch_scope():
        return train_and_score(docs, F.lit(True), folder, order, discount, task_tokens)[
            0
        ]


def score_texts(
    docs: DataFrame, model: LanguageModel, task_tokens: int = DEFAULT_TASK_TOKENS
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities for each text.

    ``score`` uses the full model. ``base_score`` uses only the unigram level, which assigns a word
    ``(count + 0.1) / (N + 0.1 * (V + 1))`` for N training tokens and a vocabulary of size V.

    A null or empty text is a single end token, and a long text is scored in chunks across tasks.
    Duplicate rows and null ids are scored like any others, and other columns are ignored. A model
    trained on no texts gives 0 for both scores. Empty input returns no rows.
    """
    slot = ScratchSlot()
    raw_blocks = _build_token_blocks(slot, docs, F.lit(False), model.order, task_tokens)
    n_tokens, vocabulary_weight = block_totals(raw_blocks)

    def get_lookup_options(load: int, n_shards: int) -> dict[str, int]:
        """Size batches and replicas. Input larger than the training set needs extra tasks."""
        return {
            "batch_bytes": 4 * task_tokens,
            "copies": load // (n_shards * task_tokens) + 1,
        }

    lexicon_options = get_lookup_options(vocabulary_weight, model.lexicon.shards)
    blocks = slot.replace(
        lambda: encode_words(raw_blocks, model.lexicon, **lexicon_options), store_blocks
    )
    responses = _query_tries(
        blocks, model, model.look_up, **get_lookup_options(n_tokens, model.shards)
    )
    return _compute_scores(blocks, responses, model)


class _BlockNgrams:
    """A block's distinct n-grams as rows of word ``ids``, sorted by shard and then by words.

    The n-gram that starts at token ``t`` is ``ids[at[t]]``. It is padded with ``UNKNOWN_ID`` past
    the end of its chunk, and after an unknown word, where no trie lookup could continue.
    """

    def __init__(
        self, block: TokenBlock, model: LanguageModel, skewed_contexts: CrowdedContexts
    ) -> None:
        columns = [block.tokens]
        for offset in range(1, model.order):
            can_extend = (columns[-1] != UNKNOWN_ID) & (block.left >= offset)
            columns.append(
                np.where(can_extend, np.roll(block.tokens, -offset), UNKNOWN_ID)
            )
        order = lexical_argsort(columns)
        is_run_start = run_start_mask(*(column[order] for column in columns))
        word_ids = block.words["id"].to_numpy()
        unique_indices = order[is_run_start]
        ids = np.column_stack([word_ids[column[unique_indices]] for column in columns])

        shard_ids = round_shards_for_hop(
            skewed_contexts.shards_of(ids, model.shards), model.shards
        )
        shard_order = stable_argsort(shard_ids)
        inverse_order = np.empty(len(ids), np.int32)
        inverse_order[shard_order] = np.arange(len(ids))
        self.ids = ids.take(shard_order, axis=0)
        self.shards = shard_ids[shard_order]
        self.at = np.empty_like(block.tokens)
        self.at[order] = inverse_order[np.cumsum(is_run_start) - 1]


def _build_token_blocks(
    slot: ScratchSlot, docs: DataFrame, training: Column, order: int, task_tokens: int
) -> DataFrame:
    texts_df = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(training, F.lit(False)).alias("training"),
        text_or_empty().alias("text"),
    )

    def preprocess_text(text: bytes) -> bytes:
        return b" ".join([_END_TOKEN, text.lower(), _END_TOKEN])

    blocks = build_token_blocks(texts_df, preprocess_text, order - 1, task_tokens)
    return slot.replace(lambda: blocks, store_blocks)


def _build_requests(
    shard_ids: np.ndarray, ngrams: np.ndarray, counts: np.ndarray
) -> Records:
    word_columns = {f"w{i}": column for i, column in enumerate(ngrams.T)}
    return pa.record_batch({"shard": shard_ids, **word_columns, "count": counts})


def _get_request_ngrams(requests: Records) -> np.ndarray:
    return np.column_stack(requests.columns[1:-1])


def _query_tries(
    blocks: DataFrame,
    model: LanguageModel,
    handler: Callable[[int, Records], Records],
    empty_batch: Records | None = None,
    **lookup_options: int,
) -> DataFrame:
    """Query the shards with each block's distinct n-grams and their training counts."""

    def get_shard_ids(keys: Records) -> np.ndarray:
        return model.crowded("layout").shards_of(
            _get_request_ngrams(keys), model.shards
        )

    def build_messages(row: pa.Table) -> Records:
        block = TokenBlock(row)
        ngrams = _BlockNgrams(block, model, model.crowded("layout"))
        training_indices = ngrams.at[
            block.own & (block.left > 0) & block.of_tokens("training")
        ]
        counts = np.bincount(training_indices, minlength=len(ngrams.ids))
        return exchange.ask(row, _build_requests(ngrams.shards, ngrams.ids, counts))

    reducers = {"count": np.add}
    exchange = Exchange(
        model.shards,
        model.shards,
        reducers,
        handler,
        locate=get_shard_ids,
        **lookup_options,
    )
    return answered(
        exchange, map_blocks(blocks, build_messages, MESSAGE_SCHEMA), empty_batch
    )


def _write_tries(blocks: DataFrame, model: LanguageModel) -> DataFrame:
    """Write every shard's trie and return the lookup results for the blocks' n-grams."""

    def write_and_look_up(shard: int, keys: Records) -> Records:
        training_keys = keys.filter(keys["count"].to_numpy() > 0)
        ngrams = _get_request_ngrams(training_keys)
        counts = training_keys["count"].to_numpy()
        skewed_contexts = model.crowded("layout")
        trie = build_trie(
            ngrams, counts, skewed_contexts.numbers(ngrams) >= 0, model.smoothing
        )
        write_arrays(
            model.shard_file(shard), trie | skewed_contexts.tallies(ngrams, counts)
        )
        return model.look_up(shard, keys)

    empty_ngrams = np.empty((0, model.order), np.int64)
    empty_batch = _build_requests(empty_ngrams[:, 0], empty_ngrams, empty_ngrams[:, 0])
    return _query_tries(blocks, model, write_and_look_up, empty_batch)


def _compute_scores(
    blocks: DataFrame, responses: DataFrame, model: LanguageModel
) -> DataFrame:
    """Interpolate token probabilities from unigrams upward, and sum chunk scores per text."""

    def score_block(row: pa.Table, codes: Records) -> Records:
        block = TokenBlock(row)
        skewed_contexts = model.crowded()
        ngrams = _BlockNgrams(block, model, skewed_contexts)
        position = block.position
        counts = block.words["count"].to_numpy()[block.tokens]
        smoothed_total = model.n_tokens + PSEUDO_COUNT * (model.n_words + 1)
        unigram_prob = prob = (counts + PSEUDO_COUNT) / smoothed_total
        terms = skewed_contexts.terms(
            ngrams.ids, [c.to_numpy() for c in codes.columns], model.smoothing
        )
        for context_length, (discounted_prob, backoff) in enumerate(terms, start=1):
            contexts = np.roll(ngrams.at, context_length)
            interpolated = np.minimum(
                discounted_prob[contexts] + backoff[contexts] * prob, 1
            )
            prob = np.where(position >= context_length, interpolated, prob)

        is_scored = is_predicted(block)
        starts = lengths_to_offsets(block.lengths)[:-1]
        token_metrics = (1, np.sign(counts), np.log10(unigram_prob), np.log10(prob))
        totals = [
            np.add.reduceat(is_scored * values, starts) for values in token_metrics
        ]
        return pa.record_batch(
            [*map(block.pieces.field, key_cols), *totals], [*key_cols, *metric_cols]
        )

    key_cols = ("row", "doc_id")
    metric_cols = ("n_tokens", "n_known", "base_score", "score")
    schema = "row long, doc_id long, n_tokens long, n_known long, base_score double, score double"
    chunk_scores_df = map_blocks_with_responses(blocks, responses, score_block, schema)
    return (
        chunk_scores_df.groupBy(*key_cols).agg(*sum_columns(*metric_cols)).drop("row")
    )
