"""Exact deduplication, using a three-stage salted aggregation to avoid skew from large groups."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.frames import (
    end_of_phase,
    select_id_and_text,
    select_rows_by_key,
    text_hash,
)

DEFAULT_SALTS = 256

# Matches any whitespace run except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"

# Copies of the same row are distributed across tasks in blocks of this size.
_BLOCK_REPEATS = 65_536


def _sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def exact_duplicates(
    docs: DataFrame,
    salts: int = DEFAULT_SALTS,
    digest: Callable[[Column], Column] = _sha256,
) -> DataFrame:
    """Group texts that are identical after collapsing each whitespace run to a single space.

    Returns one row per input row with ``doc_id``, ``keep_id`` (the group's smallest id),
    ``group_size``, ``kept``, the ``digest`` of the normalised text and the ``text_hash`` of the
    original.

    Duplicates are aggregated within each task, then within each of ``salts`` groups of tasks, and
    finally across those groups. Every stage compares the full text, so digest collisions never
    merge different texts, and a task receives at most one copy of a text per upstream task or
    salt. Results are joined back to a group's rows on up to ``salts`` salted join keys.

    Null and empty texts form one group, which excludes whitespace-only texts. Exactly one row per
    group is kept, even if rows repeat or share the smallest id; ``text_hash`` is the tiebreaker. A
    null id is kept only if its group has no non-null id. Other columns are ignored, and empty
    input returns no rows.
    """
    hashed_df = _normalize_and_hash(docs, salts, digest)
    canonical_df = end_of_phase(
        _explode_by_salt(_aggregate_duplicates(hashed_df, salts))
    )

    # A collision-free digest identifies its text, so these rows are shuffled without the text.
    members_df = _join_canonical_rows(
        hashed_df, canonical_df.filter("content IS NULL").drop("content"), []
    )
    collisions_df = canonical_df.filter("content IS NOT NULL")
    if collisions_df.isEmpty():
        return members_df
    return members_df.unionByName(
        _join_canonical_rows(hashed_df, collisions_df, ["content"])
    )


def drop_exact_duplicates(
    docs: DataFrame,
    salts: int = DEFAULT_SALTS,
    digest: Callable[[Column], Column] = _sha256,
) -> DataFrame:
    """Return the rows that ``exact_duplicates`` keeps, with all columns and the original text."""
    groups_df = _aggregate_duplicates(_normalize_and_hash(docs, salts, digest), salts)
    return select_rows_by_key(
        docs, end_of_phase(groups_df.select("winner.doc_id", "winner.text_hash"))
    )


def _normalize_and_hash(
    docs: DataFrame, salts: int, digest: Callable[[Column], Column]
) -> DataFrame:
    content = F.regexp_replace("text", _IRREGULAR_WHITESPACE_PATTERN, " ")
    # Keep the join keys non-nullable, or Catalyst would recompute them to filter out nulls.
    return (
        select_id_and_text(docs)
        .select("doc_id", content.alias("content"), text_hash().alias("text_hash"))
        .withColumn(
            "digest", F.coalesce(digest(F.col("content")).cast("string"), F.lit(""))
        )
        .withColumn(
            "lane", F.expr(f"coalesce(pmod(hash(doc_id, text_hash), {salts}), 0)")
        )
    )


def _aggregate_duplicates(hashed_df: DataFrame, salts: int) -> DataFrame:
    """Return the canonical row, row count and join salts (``lanes``) of each distinct text."""
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    # The partial aggregation deduplicates within a task; the final aggregation merges per salt.
    salted_df = (
        hashed_df.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("digest", "salt", "content")
        .agg(
            F.min(sort_key).alias("winner"),
            F.count("*").alias("group_size"),
            F.collect_set("lane").alias("lanes"),
        )
    )
    return (
        salted_df.repartition("digest")
        .groupBy("digest", "content")
        .agg(
            F.min("winner").alias("winner"),
            F.sum("group_size").alias("group_size"),
            F.array_distinct(F.flatten(F.collect_list("lanes"))).alias("lanes"),
        )
    )


def _explode_by_salt(groups_df: DataFrame) -> DataFrame:
    """Return one row per group and join salt. ``content`` is set only for digest collisions."""
    has_collision = F.count("*").over(Window.partitionBy("digest")) > 1
    return (
        groups_df.withColumn("content", F.when(has_collision, F.col("content")))
        .withColumn("lane", F.explode("lanes"))
        .drop("lanes")
    )


def _join_canonical_rows(
    hashed_df: DataFrame, canonical_df: DataFrame, extra_keys: list[str]
) -> DataFrame:
    """Join each row to its group's canonical row and flag the one to keep.

    Rows with the same id and text share a join salt, so they are collapsed before the join.
    """
    join_keys = ["digest", "lane", *extra_keys]
    block_starts = f"sequence(1L, repeats, {_BLOCK_REPEATS}L)"
    copy_numbers = f"sequence(block, least(block + {_BLOCK_REPEATS - 1}, repeats))"
    is_canonical = "doc_id <=> winner.doc_id AND text_hash = winner.text_hash"
    return (
        hashed_df.groupBy(*join_keys, "doc_id", "text_hash")
        .agg(F.count("*").alias("repeats"))
        .join(canonical_df, join_keys)
        .withColumn("block", F.explode(F.expr(block_starts)))
        .repartition("doc_id", "text_hash", "block")
        .withColumn("copy", F.explode(F.expr(copy_numbers)))
        .selectExpr(
            "doc_id",
            "winner.doc_id AS keep_id",
            "group_size",
            f"{is_canonical} AND copy = 1 AS kept",
            "digest",
            "text_hash",
        )
    )
