"""Production settings for the operators, shared by the predefined queries and the pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.mixing import mix_sources
from tillroll.llm.packing import chunk_documents
from tillroll.llm.quality_rules import apply_quality_rules, fit_likelihood_ratios
from tillroll.scale.joins import broadcast_or_salted_join
from tillroll.scale.scratch import staged
from tillroll.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1

# Weights are assigned round-robin to the sources, sorted in code-point order.
SOURCE_WEIGHTS = (1, 2, 3)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Run ``apply_quality_rules`` with quality-1 documents as target and ``docs`` as raw corpus."""
    trusted_ids = staged(labels.filter("quality = 1").select("doc_id"))
    target = broadcast_or_salted_join(
        docs.select("doc_id", "text"), trusted_ids, ["doc_id"], "left_semi"
    )
    return apply_quality_rules(docs, fit_likelihood_ratios(target, docs))


def mix_by_source(docs: DataFrame, size: Column, text_hash: Column) -> DataFrame:
    """Run ``mix_sources`` on the ``source`` column, targeting the input's total word count."""
    return mix_sources(
        docs,
        lambda _, rank: F.lit([*SOURCE_WEIGHTS])[
            ((rank - 1) % len(SOURCE_WEIGHTS)).cast("int")
        ],
        sources=F.array("source"),
        size=size,
        identity=F.xxhash64("doc_id", text_hash),
    )


def pieces_of(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run ``chunk_documents`` and add the CRC-32 of each chunk's token ids as ``ids_crc32``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return chunk_documents(docs, tokenizer_path, END_OF_DOCUMENT_ID).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )
