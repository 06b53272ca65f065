"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last preserve the columns of ``documents``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.exact_dedup import drop_exact_duplicates
from tillroll.llm.frames import column, end_of_phase, text_hash, word_count
from tillroll.llm.mixing import repeat_rows
from tillroll.llm.packing import pack_chunks
from tillroll.llm.recipe import (
    score_documents,
    mix_by_source,
    pieces_of,
    read_corpus_table,
)
from tillroll.llm.simhash import drop_near_duplicates
from tillroll.scale.scratch import ScratchSlot


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short, too repetitive, or unlike those labelled as good.

    Null and empty texts are dropped. The filter depends only on the text, so duplicates are either
    all kept or all dropped.
    """
    scored_df = score_documents(
        _nest_columns(docs), read_corpus_table(spark, sf_dir, "labels")
    )
    return _unnest_columns(scored_df.filter("kept"), docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalised text.

    Keeps the row with the smallest id, nulls last. Null and empty texts are treated as equal.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of near-duplicates, based on SimHash fingerprints.

    Keeps a single row with the smallest id, even if that row is duplicated. Texts without words
    form one cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample rows to match the source weights. Upsampled rows keep their id.

    A null source is treated as its own source, a null text counts as zero words, and duplicate rows
    are sampled individually.
    """
    return _unnest_columns(
        repeat_rows(mix_by_source(_nest_columns(docs), word_count(), text_hash())), docs
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences, treating duplicate rows separately.

    Chunks include their token ids, so ``assemble_sequences`` can turn them into training rows.
    A null or empty text yields a single end-of-text token, and a long text spans several sequences.
    """
    return pack_chunks(pieces_of(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet to the shared directory.

    Once an output is written, the stage's scratch tables and the previous output are released.

    The first stage drops null and empty texts, and the second drops duplicate rows. Null ids and
    sources pass through. Extra columns are preserved until packing. Empty input gives empty output.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_slot = ScratchSlot()
    for _, stage in STAGES:
        docs = output_slot.replace(partial(stage, spark, docs, sf_dir), end_of_phase)
    return docs


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Copy all columns except ``text`` into a struct so operator outputs cannot overwrite them."""
    passthrough_cols = [column(name) for name in docs.columns if name != "text"]
    return docs.select(
        "doc_id", "text", "source", F.struct(*passthrough_cols).alias("others")
    )


def _unnest_columns(nested_df: DataFrame, docs: DataFrame) -> DataFrame:
    return nested_df.select("text", "others.*").select(*map(column, docs.columns))
