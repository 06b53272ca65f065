"""Corpus vocabulary mapping each word to its id and count, stored in memory-mapped shards.

Words are hash-partitioned into shards and matched by their exact bytes within a shard. Each shard
ranks its words by descending count, and ids are assigned round-robin across shards. Frequent words
therefore get small ids without a global sort of the vocabulary.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession

from tillroll.llm.arrays import stable_argsort
from tillroll.llm.exchange import (
    MESSAGE_SCHEMA,
    Exchange,
    Records,
    answered,
    sort_by_first_column,
    map_blocks,
    round_shards_for_hop,
    map_blocks_with_responses,
)
from tillroll.llm.parcels import (
    strings_from_buffers,
    serialize_batch,
    get_string_buffers,
)
from tillroll.llm.storage import mmap_arrays, read_arrays, write_arrays
from tillroll.llm.token_blocks import TokenBlock
from tillroll.llm.words import hash_words

# Id for out-of-vocabulary words, i.e. those absent from the training texts.
UNKNOWN_ID = 0

_REQUEST_SCHEMA = pa.schema(
    {"shard": pa.int64(), "word": pa.binary(), "count": pa.int64()}
)


def is_predicted(block: TokenBlock) -> np.ndarray:
    """Return a mask of predicted tokens. A text's first token and a piece's lead are context."""
    return block.position >= np.maximum(block.of_tokens("lead"), 1)


@dataclass(frozen=True)
class Lexicon:
    folder: str
    shards: int

    def shard_file(self, shard: int) -> str:
        return f"{self.folder}/words-{shard:08d}"

    def exchange(
        self, handler: Callable[[int, Records], Records], **read_options: int
    ) -> Exchange:
        def assign_shards(keys: Records) -> np.ndarray:
            return (hash_words(keys["word"]) % self.shards).astype(np.int64)

        reducers = {"count": np.add}
        return Exchange(
            self.shards,
            self.shards,
            reducers,
            handler,
            locate=assign_shards,
            **read_options,
        )

    def write_and_look_up(self, shard: int, keys: Records) -> Records:
        counts = keys["count"].to_numpy()
        ranked_indices = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        offsets, word_bytes = get_string_buffers(keys["word"].take(ranked_indices))
        arrays = {
            "bounds": offsets,
            "letters": word_bytes,
            "counts": counts[ranked_indices],
            "n_tokens": counts.sum(keepdims=True),
            "n_words": np.array([len(ranked_indices)]),
            "largest_count": counts.max(initial=0, keepdims=True),
        }
        write_arrays(self.shard_file(shard), arrays)
        return self.look_up(shard, keys)

    def look_up(self, shard: int, keys: Records) -> Records:
        arrays = mmap_arrays(self.shard_file(shard))
        ranks = pc.index_in(
            keys["word"], strings_from_buffers(arrays["bounds"], arrays["letters"])
        )
        ids = pc.add(
            pc.multiply(ranks.cast(pa.int64()), self.shards), UNKNOWN_ID + 1 + shard
        )
        counts = pa.array(arrays["counts"]).take(ranks)
        return pa.record_batch(
            {"id": ids.fill_null(UNKNOWN_ID), "count": counts.fill_null(0)}
        )

    def totals(self, spark: SparkSession) -> Row:
        """Return the total token count, the vocabulary size and the highest word count."""
        array_names = ["n_tokens", "n_words", "largest_count"]
        shard_stats = read_arrays(spark, self.shard_file, self.shards, array_names)
        return shard_stats.selectExpr(
            "sum(n_tokens)", "sum(n_words)", "max(largest_count)"
        ).first()


def build_lexicon(blocks: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Write the lexicon from ``training`` pieces, and encode the blocks as in ``encode_words``."""
    empty_request = Records.from_pylist([], _REQUEST_SCHEMA)
    return _numbered(blocks, lexicon.exchange(lexicon.write_and_look_up), empty_request)


def encode_words(blocks: DataFrame, lexicon: Lexicon, **read_options: int) -> DataFrame:
    """Replace each block's words with ``(id, count)``, sorted by id starting at ``UNKNOWN_ID``."""
    return _numbered(blocks, lexicon.exchange(lexicon.look_up, **read_options), None)


def _numbered(
    blocks: DataFrame, exchange: Exchange, empty_request: Records | None
) -> DataFrame:
    def get_word_shards(block: TokenBlock) -> np.ndarray:
        return round_shards_for_hop(exchange.locate(block.words), exchange.shards)

    def build_requests(row: pa.Table) -> Records:
        block = TokenBlock(row)
        training_tokens = block.tokens[
            is_predicted(block) & block.of_tokens("training")
        ]
        shards = get_word_shards(block)
        counts = np.bincount(training_tokens, minlength=len(block.words))
        requests = pa.record_batch(
            [shards, block.words["word"], counts], schema=_REQUEST_SCHEMA
        )
        return exchange.ask(row, sort_by_first_column(requests))

    def encode_block(row: pa.Table, responses: Records) -> pa.Table:
        block = TokenBlock(row)
        ids = np.append(UNKNOWN_ID, responses["id"])
        counts = np.append(0, responses["count"])
        ids, first_indices, inverse = np.unique(
            ids, return_index=True, return_inverse=True
        )
        index_map = np.empty(len(block.words), np.int64)
        index_map[stable_argsort(get_word_shards(block))] = inverse[1:]
        updated_columns = {
            "tokens": [
                serialize_batch(pa.record_batch({"token": index_map[block.tokens]}))
            ],
            "words": [
                serialize_batch(
                    pa.record_batch({"id": ids, "count": counts[first_indices]})
                )
            ],
        }
        return pa.table(
            dict(zip(row.column_names, row.columns, strict=True)) | updated_columns
        )

    responses = answered(
        exchange, map_blocks(blocks, build_requests, MESSAGE_SCHEMA), empty_request
    )
    return map_blocks_with_responses(
        blocks, responses, encode_block, blocks.schema.toDDL()
    )
