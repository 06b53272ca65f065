"""DataFrame helpers shared by the corpus operators."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.scale.scratch import staged
from tillroll.scale.settings import switched_on

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def text_hash() -> Column:
    """Hash the text, as a join key that distinguishes rows with a duplicate or null ``doc_id``."""
    return F.xxhash64(text_or_empty())


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, to avoid conflicts with other columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each query's shuffle files as soon as it finishes.

    This is a session setting, so it also applies to the session's other threads while active. Their
    results are unaffected, but a DataFrame that they evaluate twice will shuffle twice.
    """
    return switched_on(spark, _SHUFFLE_CLEANUP_KEY)


def end_of_phase(df: DataFrame) -> DataFrame:
    """Materialise the result of a large shuffle and delete its shuffle files to free disk space."""
    with eager_shuffle_cleanup(df.sparkSession):
        return staged(df)


def select_rows_by_key(docs: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each ``(doc_id, text_hash)`` in ``selected_df``.

    Rows are ranked before the join, so each task shuffles only one row per id and text, regardless
    of the number of duplicates. The join reuses that shuffle and its sort order.
    """
    key_col = unique_column_name(docs, "row_key")
    rank_col = unique_column_name(docs, "row_rank")
    tiebreakers = [
        column(name).cast("string") for name in docs.columns if name != "text"
    ]
    # Use an inner join on distinct keys, because Catalyst would push a semi join below the window.
    keys_df = selected_df.select(
        F.concat_ws(":", "doc_id", "text_hash").alias(key_col)
    ).distinct()
    return (
        docs.withColumn(
            key_col, F.concat_ws(":", F.col("doc_id").cast("long"), text_hash())
        )
        .withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(*tiebreakers)),
        )
        .filter(F.col(rank_col) == 1)
        .join(keys_df.hint("merge"), key_col)
        .select(*map(column, docs.columns))
    )
