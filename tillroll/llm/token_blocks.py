"""Tokenize a corpus once into blocks of dictionary-encoded words."""

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.arrays import concat_ranges
from tillroll.llm.parcels import serialize_batch, deserialize_batches
from tillroll.llm.words import Words, batch_by_size, row_slices, iter_text_chunks


def build_token_blocks(
    df: DataFrame, preprocess: Callable[[bytes], bytes], overlap: int, block_tokens: int
) -> DataFrame:
    """Apply ``preprocess`` to each ``text`` and pack its words into blocks of about ``block_tokens`` tokens.

    Long texts are split into chunks that overlap by ``overlap`` words and may span many blocks.
    Each chunk carries the other columns of its source row. Use ``TokenBlock`` to read a block.
    """

    def tokenize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
        for metadata, texts in row_slices(batches):
            preprocessed = [preprocess(text) for text in texts]
            chunk_batches = [(preprocessed, 0, 0)]
            if len(texts) == 1:
                chunk_batches = (
                    ([c.text], c.lead, c.tail)
                    for c in iter_text_chunks(preprocessed[0], overlap)
                )
            for chunks, lead, tail in chunk_batches:
                words = Words(chunks)
                sizes = [
                    words.counts,
                    np.full(len(chunks), lead),
                    np.full(len(chunks), tail),
                ]
                names = [*metadata.column_names, "length", "lead", "tail"]
                yield pa.record_batch(
                    [*metadata.columns, *sizes], names
                ), words.spellings

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            _block,
            batch_by_size(
                tokenize(batches),
                lambda batch: _effective_token_count(batch[1]),
                block_tokens,
            ),
        )

    metadata_fields = ", ".join(
        f"{name}: {dtype}" for name, dtype in df.drop("text").dtypes
    )
    schema = f"""pieces array<struct<{metadata_fields}, length: long, lead: long, tail: long>>,
        tokens binary, words binary, n_tokens long, vocabulary_weight long"""
    return df.mapInArrow(build_blocks, schema)


def block_totals(blocks: DataFrame) -> tuple[int, int]:
    """Return the token count and vocabulary size (also in tokens), summed over all blocks."""
    return tuple(
        n or 0 for n in blocks.groupBy().sum("n_tokens", "vocabulary_weight").first()
    )


class TokenBlock:
    """A deserialized block. ``tokens`` holds indices into the ``words`` vocabulary, in chunk order."""

    def __init__(self, block: pa.Table) -> None:
        self.pieces = block["pieces"][0].values
        self.words = deserialize_batches(block["words"])
        self.tokens = (
            deserialize_batches(block["tokens"])[0].to_numpy().astype(np.int32)
        )
        self.lengths = self.pieces.field("length").to_numpy()

    def of_tokens(self, name: str) -> np.ndarray:
        """Expand a per-chunk column to one value per token."""
        return np.repeat(
            self.pieces.field(name).to_numpy(zero_copy_only=False), self.lengths
        )

    @property
    def position(self) -> np.ndarray:
        """Zero-based position of each token within its chunk."""
        return concat_ranges(0, self.lengths)

    @cached_property
    def left(self) -> np.ndarray:
        """Number of tokens remaining in the chunk after each token."""
        return -concat_ranges(1 - self.lengths, self.lengths).astype(np.int32)

    @property
    def own(self) -> np.ndarray:
        """Boolean mask of the tokens outside the overlap with the next chunk."""
        return self.left >= self.of_tokens("tail")


def _effective_token_count(words: pa.Array) -> int:
    """Return the word count, or a larger size-based estimate if the words are long."""
    return max(len(words), words.nbytes // 24)


def _block(runs: list[tuple[pa.RecordBatch, pa.Array]]) -> pa.RecordBatch:
    chunks, word_arrays = zip(*runs, strict=True)
    chunks = pa.concat_batches(chunks).to_struct_array()
    encoded = pa.concat_arrays(word_arrays).dictionary_encode()
    # Sort the vocabulary by descending frequency so most token ids are small and compress well.
    frequency_order = np.argsort(-np.bincount(encoded.indices), kind="stable")
    tokens = np.argsort(frequency_order)[encoded.indices]
    return pa.record_batch(
        {
            "pieces": pa.ListArray.from_arrays([0, len(chunks)], chunks),
            "tokens": [serialize_batch(pa.record_batch({"token": tokens}))],
            "words": [
                serialize_batch(
                    pa.record_batch({"word": encoded.dictionary.take(frequency_order)})
                )
            ],
            "n_tokens": [len(tokens)],
            "vocabulary_weight": [_effective_token_count(encoded.dictionary)],
        }
    )
