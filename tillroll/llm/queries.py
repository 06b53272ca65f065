"""Queries that run each corpus operator with production settings on a data directory's full tables.

The directory holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label) as ``<name>.parquet``.
"""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.collocations import (
    find_frequent_phrases,
    score_collocations,
    get_top_collocations,
)
from tillroll.llm.exact_dedup import exact_duplicates
from tillroll.llm.frames import select_id_and_text, text_hash, word_count
from tillroll.llm.language_model import train_and_score
from tillroll.llm.minhash import SimilarityConfig, similar_documents
from tillroll.llm.packing import assemble_sequences, pack_chunks
from tillroll.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    extract_text_features,
)
from tillroll.llm.recipe import (
    score_documents,
    mix_by_source,
    pieces_of,
    read_corpus_table,
)
from tillroll.llm.sharding import DEFAULT_SHARD_BYTES, assign_shards, write_shards
from tillroll.llm.simhash import find_near_duplicates
from tillroll.llm.substring_dedup import remove_repeated_passages
from tillroll.llm.vector_codes import compress_vectors
from tillroll.llm.web_archive import archive_pages, restore_pages
from tillroll.scale.joins import broadcast_or_salted_join
from tillroll.scale.scratch import resolve_output_folder, new_scratch_path, staged

GOOD_QUALITY_SCORE = 0.3

# Maximum text bytes per shard file; small enough that a data loader can shuffle many files.
LOADER_FILE_BYTES = 8 * 1024 * 1024


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is close enough to trusted text."""
    docs = select_id_and_text(_read_documents(spark, sf_dir))
    return score_documents(docs, read_corpus_table(spark, sf_dir, "labels")).drop(
        "text"
    )


def simhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate cluster."""
    return find_near_duplicates(_read_documents(spark, sf_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def sequence_packing(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in packed sequences of 2,048 tokens."""
    return pack_chunks(
        pieces_of(_read_documents(spark, sf_dir), tokenizer_dir).drop("ids")
    )


def training_sequences(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed sequences in training format: padded token ids and chunk lengths."""
    return assemble_sequences(
        pack_chunks(pieces_of(_read_documents(spark, sf_dir), tokenizer_dir))
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on a 90% split."""
    held_out = _is_holdout(one_in=10)
    model, scores = train_and_score(
        _read_documents(spark, sf_dir), training=~held_out, order=3
    )
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def hash_shards(
    spark: SparkSession, sf_dir: str, max_bytes: int = DEFAULT_SHARD_BYTES
) -> DataFrame:
    """Assign each document to a shard holding at most ``max_bytes`` of text."""
    return assign_shards(
        select_id_and_text(_read_documents(spark, sf_dir)), max_bytes
    ).drop("text")


def shard_files(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    max_bytes: int = LOADER_FILE_BYTES,
) -> DataFrame:
    """Write the documents as one file per shard and read back their shard assignments."""
    docs = _read_documents(spark, sf_dir)
    shards_dir = f"{resolve_output_folder(spark, output)}/shards"
    write_shards(docs, shards_dir, max_bytes)
    schema = (
        "doc_id long, n_bytes long, shard_bytes long, oversized boolean, shard_id long"
    )
    return spark.read.schema(schema).parquet(shards_dir)


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, training on 80% of the labels."""
    features = extract_text_features(_read_documents(spark, sf_dir))
    held_out = _is_holdout(one_in=5)
    model = fit_quality_model(
        features, read_corpus_table(spark, sf_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= GOOD_QUALITY_SCORE).cast("int").alias("predicted")
    return score_quality(features, model).select("doc_id", held_out, "score", predicted)


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return exact_duplicates(_read_documents(spark, sf_dir)).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return counts and a digest of the rest."""
    return remove_repeated_passages(_read_documents(spark, sf_dir)).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how many words are sampled from each document to reach its source's target weight."""
    doc_sizes = _read_documents(spark, sf_dir).select(
        "doc_id", "source", word_count().alias("size"), text_hash().alias("text_hash")
    )
    return mix_by_source(
        staged(doc_sizes), F.col("size"), F.col("text_hash")
    ).selectExpr(
        "doc_id",
        "size",
        "shares[0].source_size AS source_size",
        "shares[0].target AS target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write pages to new WARC archives, with duplicates as revisit records, and read them back."""
    archive_dir = new_scratch_path(spark)
    archive_pages(read_corpus_table(spark, sf_dir, "pages"), archive_dir)

    def summarize_payload(payload: Column) -> dict[str, Column]:
        size = F.length(payload).cast("long")
        return {"payload_bytes": size, "payload_digest": F.sha2(payload, 256)}

    return restore_pages(spark, archive_dir, summarize_payload).drop("url")


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2-5 words that occur at least 100 times.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the two parts of its lowest-scoring
    split, and ``n`` is the total word count.
    """
    scored = score_collocations(find_frequent_phrases(_read_documents(spark, sf_dir)))
    counts = ("count AS a", "first_count AS l", "rest_count AS r", "total AS n")
    return get_top_collocations(scored).selectExpr(
        "lang", "rank", "phrase", *counts, "score"
    )


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's 8-byte hex code, error, label's total error and codebook digest."""
    vectors = read_corpus_table(spark, sf_dir, "embeddings")
    # Wrap the label in an array to make the join key null-safe.
    codebooks, codes = compress_vectors(
        vectors.selectExpr("vec_id", "embedding", "array(label) label")
    )
    label_errors = staged(
        codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    digest = sha256(",".join(map(str, codebooks.entries.flat)).encode()).hexdigest()
    return broadcast_or_salted_join(codes, label_errors, ["label"]).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{digest}' codebooks_sha256",
    )


def minhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, at 85% similarity of three-word shingles."""
    similarity = SimilarityConfig(shingle_words=3, percent=85)
    return similar_documents(_read_documents(spark, sf_dir), similarity).drop(
        "text_hash"
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_corpus_table(spark, sf_dir, "documents")


def _is_holdout(one_in: int) -> Column:
    """Flag rows held out from training, based only on id. Null ids are always held out."""
    remainder = F.crc32(F.col("doc_id").cast("string")) % one_in
    return F.coalesce(remainder == 0, F.lit(True)).alias("held_out")
