"""Size-bounded sharding using extendible hashing.

A bucket is a prefix of the row hashes. Its id is that prefix with a leading 1 bit: the whole table
is bucket 1, and the children of bucket ``b`` are ``2b`` and ``2b + 1``. A shard therefore keeps its
id and its rows when other parts of the corpus grow.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import sum_columns
from tillroll.llm.frames import unique_column_name, text_or_empty
from tillroll.scale.joins import broadcast_if_small
from tillroll.scale.scratch import checkpointed, staged

HASH_BITS = 62
DEFAULT_SHARD_BYTES = 64 * 1024 * 1024

# Extra hash bits that each additional directory page resolves for slots that are still too large.
PAGE_BITS = 6

SHARD_COLUMNS = ("shard_id", "shard_depth", "shard_bytes", "oversized")


def assign_shards(docs: DataFrame, max_bytes: int = DEFAULT_SHARD_BYTES) -> DataFrame:
    """Assign each row to a shard holding at most ``max_bytes`` of UTF-8 text.

    Adds ``n_bytes``, ``shard_id``, ``shard_depth`` (the hash prefix length), ``shard_bytes`` and
    ``oversized``, replacing any input columns of the same name. Other columns are preserved.

    A bucket is split on the next bit only if it exceeds the limit. The hash covers id and text, so
    duplicate texts and duplicate or null ids are distributed like any other rows. Rows with the
    same id and text stay together if they fit in a shard; otherwise they are salted by position. A
    single text above the limit gets its own shard, flagged ``oversized``. Null text counts as zero
    bytes, and an empty table has no shards.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    address_col = unique_column_name(docs, "address")
    slot_col = unique_column_name(docs, "slot")
    df = docs.withColumn("n_bytes", F.octet_length(text_or_empty()).cast("long"))
    df = df.withColumn(
        address_col, _hash_address(F.col("doc_id").cast("long"), text_or_empty())
    )
    pages = _build_shard_directory(df.select(address_col, "n_bytes"), max_bytes)

    skewed_keys = reduce(DataFrame.union, pages.values()).select(
        F.col("entry.stuck").alias(address_col)
    )
    if not skewed_keys.dropna().isEmpty():
        df = _salt_skewed_rows(df, staged(skewed_keys.dropna().distinct()), address_col)
        pages = _build_shard_directory(df.select(address_col, "n_bytes"), max_bytes)

    entry_cols = [unique_column_name(docs, f"entry{depth}") for depth in pages]
    for name, (depth, page) in zip(entry_cols, pages.items(), strict=True):
        df = df.withColumn(slot_col, _bucket(F.col(address_col), depth))
        df = df.join(broadcast_if_small(page.toDF(slot_col, name)), slot_col, "left")
    shard_columns = {name: F.coalesce(*entry_cols)[name] for name in SHARD_COLUMNS}
    return df.withColumns(shard_columns).drop(address_col, slot_col, *entry_cols)


def write_shards(
    docs: DataFrame, path: str, max_bytes: int = DEFAULT_SHARD_BYTES
) -> None:
    """Write one Parquet file per shard under ``<path>/shard_id=<id>``. ``path`` must not exist."""
    sharded = assign_shards(docs, max_bytes).repartition("shard_id")
    sharded.write.parquet(path, partitionBy="shard_id")


def _hash_address(*values: Column) -> Column:
    """Return a row's address: the id of the deepest bucket that contains it."""
    return F.shiftrightunsigned(F.xxhash64(*values), 64 - HASH_BITS) + F.lit(
        1 << HASH_BITS
    )


def _salt_skewed_rows(
    df: DataFrame, skewed_keys: DataFrame, address_col: str
) -> DataFrame:
    """Salt the addresses listed in ``skewed_keys``, checkpointing so the new ones stay stable."""
    skewed_keys = broadcast_if_small(skewed_keys)
    skewed_rows, other_rows = (
        df.join(skewed_keys, address_col, how) for how in ("left_semi", "left_anti")
    )
    salted_address = _hash_address(F.col(address_col), F.monotonically_increasing_id())
    return other_rows.union(
        checkpointed(skewed_rows.withColumn(address_col, salted_address))
    )


def _bucket(address: Column, depth: int) -> Column:
    return F.shiftright(address, HASH_BITS - depth)


def _build_shard_directory(df: DataFrame, max_bytes: int) -> dict[int, DataFrame]:
    """Build ``(slot, entry)`` directory pages, keyed by the number of hash bits that index them.

    The first page has a few slots per shard and normally resolves every row. Later pages cover only
    unresolved rows, so two huge texts with a long common hash prefix cannot inflate the first page.
    """
    df = staged(df.toDF("address", "n_bytes"))
    total_bytes = df.agg(F.sum("n_bytes")).first()[0] or 0
    prev_depth = -1
    depth = min((total_bytes // max_bytes).bit_length() + 2, HASH_BITS)
    pages = {}
    while True:
        df = df.withColumn("slot", _bucket(F.col("address"), depth))
        pages[depth] = staged(_build_directory_page(df, prev_depth, depth, max_bytes))
        df = staged(df.join(broadcast_if_small(pages[depth]), "slot", "left_anti"))
        if df.isEmpty():
            return pages
        prev_depth = depth
        depth = min(depth + PAGE_BITS, HASH_BITS)


def _build_directory_page(
    df: DataFrame, prev_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Map each slot to its shard, for shards with a depth in ``(prev_depth, depth]``.

    ``stuck`` is the address of duplicate rows that exceed the limit but cannot be split on any bit.
    """
    slots = df.groupBy("slot").agg(
        F.count("*").alias("n_rows"),
        F.sum("n_bytes").alias("bytes"),
        F.min("address").alias("low"),
        F.max("address").alias("high"),
    )
    buckets = (
        slots.withColumn(
            "depth", F.explode(F.sequence(F.lit(prev_depth + 1), F.lit(depth)))
        )
        .groupBy("depth", F.expr(f"shiftright(slot, {depth} - depth)").alias("bucket"))
        .agg(
            *sum_columns("n_rows", "bytes"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
    parent_window = Window.partitionBy(F.shiftright("bucket", 1))
    parent_needs_split = (F.sum("bytes").over(parent_window) > max_bytes) & (
        F.min("low").over(parent_window) < F.max("high").over(parent_window)
    )
    needs_split = (F.col("bytes") > max_bytes) & (F.col("low") < F.col("high"))
    is_shard = ~needs_split & (parent_needs_split | (F.col("depth") == 0))
    first_slot, end_slot = (f"shiftleft(bucket + {n}, {depth} - depth)" for n in (0, 1))
    return (
        buckets.withColumn("is_shard", is_shard)
        .filter("is_shard")
        .select(
            F.expr(f"explode(sequence({first_slot}, {end_slot} - 1))").alias("slot"),
            F.struct(
                F.col("bucket").alias("shard_id"),
                F.col("depth").alias("shard_depth"),
                F.col("bytes").alias("shard_bytes"),
                (F.col("bytes") > max_bytes).alias("oversized"),
                F.expr(f"IF(bytes > {max_bytes} AND n_rows > 1, low, NULL) AS stuck"),
            ).alias("entry"),
        )
    )
