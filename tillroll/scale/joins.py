"""Skew-resistant joins: size-checked broadcasts and hot key salting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import column_exprs, aliased_columns
from tillroll.scale.scratch import staged

# Session config key for the maximum on-disk size of a small table, in bytes.
SMALL_BYTES_SETTING = "spark.tillroll.smallTableBytes"
DEFAULT_SMALL_BYTES = 8 * 1024 * 1024

# Keys with roughly this many rows or more are salted, largest first. AQE handles remaining skew.
HOT_KEY_ROWS = 20_000
MAX_SALTED_KEYS = 100
SAMPLE_FRACTION = 0.001
SALTS = 4096

# Size of the semi join prefilter bitmap: 4 MB, regardless of key cardinality.
SIEVE_BITS = 2**25


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, based on source file sizes; very large if unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(df: DataFrame) -> bool:
    """Return whether the source files of ``df`` are within the small-table threshold.

    Materialize a derived DataFrame with ``staged`` first.
    """
    max_bytes = df.sparkSession.conf.get(SMALL_BYTES_SETTING, str(DEFAULT_SMALL_BYTES))
    return _estimate_size_bytes(df) <= int(max_bytes)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small.

    Intended for tables that should not grow with sales volume, such as lookups. Above the
    threshold, the join shuffles and AQE splits its skewed partitions.
    """
    return df.hint("broadcast") if is_small(df) else df


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of ``left``.

    Unless Spark will auto-broadcast ``right``, the join keys of ``left`` are sampled eagerly. Rows
    with a hot key are distributed across salt values, and the matching rows of ``right`` are
    replicated for each salt. Sampling affects only partitioning, never the result. If ``left``
    has a JDBC source, it is staged first to avoid querying the database twice.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    hot_hashes = []
    if _can_benefit_from_salting(left, right, keys):
        left = staged(left) if _has_jdbc_source(left) else left
        hot_hashes = _find_hot_values(left, key_hash)
    if not hot_hashes:
        return left.join(right, [*keys], how)

    num_salts = f"IF({key_hash} IN ({', '.join(map(str, hot_hashes))}), {SALTS}, 1)"
    # Hashing the partition ID spreads exact duplicate rows and is stable across task retries.
    salt = f"pmod(hash(spark_partition_id(), {', '.join(left.columns)}), {num_salts})"
    replicated = right.withColumns(
        column_exprs(_salt=f"explode(sequence(0, {num_salts} - 1))")
    )
    return (
        left.withColumns(column_exprs(_salt=salt))
        .join(replicated, [*keys, "_salt"], how)
        .drop("_salt")
    )


def broadcast_or_salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a slowly growing table, broadcasting it if small and salting the join otherwise."""
    if is_small(right):
        return left.join(right.hint("broadcast"), [*keys], how)
    return salted_join(left, right, keys, how)


def prefiltered_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a selective semi join, filtering out most unmatched rows before the shuffle.

    Unless Spark will auto-broadcast ``right``, its keys are hashed into a broadcast bitmap (a
    single-hash Bloom filter). Only rows of ``left`` whose bit is set reach the exact join.
    """
    if _can_benefit_from_salting(left, right, keys):
        bit_index = f"pmod(xxhash64({', '.join(keys)}), {SIEVE_BITS})"
        word_index = f"{bit_index} DIV 64"
        bit_mask = f"shiftleft(1L, int({bit_index} % 64))"
        bitmap = right.groupBy(*aliased_columns(_word=word_index)).agg(
            *aliased_columns(_bits=f"bit_or({bit_mask})")
        )
        is_bit_set = F.expr(f"{word_index} = _word AND (_bits & {bit_mask}) != 0")
        left = left.join(bitmap.hint("broadcast"), is_bit_set, "semi")
    return salted_join(left, right, keys, "semi")


def _can_benefit_from_salting(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> bool:
    # A stream cannot be sampled, and equal keys of different types hash differently.
    if left.isStreaming or left.select(*keys).dtypes != right.select(*keys).dtypes:
        return False
    sql_conf = left.sparkSession._jsparkSession.sessionState().conf()
    return _estimate_size_bytes(right) > sql_conf.autoBroadcastJoinThreshold()


def _has_jdbc_source(df: DataFrame) -> bool:
    return (
        "JDBCRelation" in df._jdf.queryExecution().analyzed().collectLeaves().toString()
    )


def _find_hot_values(df: DataFrame, value: str) -> list[int]:
    counts = (
        df.select(*aliased_columns(value=value))
        .sample(SAMPLE_FRACTION, 0)
        .groupBy("value")
        .count()
    )
    hot_values = counts.filter(f"count >= {HOT_KEY_ROWS * SAMPLE_FRACTION}").orderBy(
        F.desc("count")
    )
    return [row.value for row in hot_values.take(MAX_SALTED_KEYS)]
