"""Shared helpers for starting streaming jobs and writing micro-batches to stored tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.functions.columns import column_exprs, literal, aliased_columns
from tillroll.scale.scratch import scratch_scope
from tillroll.sinks.merge_table import MergeFunction, MergeTable

# The feed name under which a stored table records its last committed batch.
STREAM = "stream"

# A batch's order keys are grouped into ranges, which are split at gaps larger than this.
KEY_GAP = 10_000
# Only this many of the largest gaps split a range. The rest cause extra reads but no missed keys.
MOST_KEY_GAPS = 100


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its micro-batch handler and a reader for the current result.

    Checkpoints are stored under ``root``. Spark can replay a batch after a restart, so
    ``handle_batch`` must be idempotent for each batch id. Any scratch tables it creates are
    released as soon as it returns.
    """

    stream: DataFrame
    root: str
    handle_batch: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start the query with a processing-time trigger. It runs until stopped."""
        return self._writer().trigger(processingTime=every).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self._writer().trigger(availableNow=True).start().awaitTermination()
        return self.result()

    def _writer(self) -> DataStreamWriter:
        return (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.root}/progress")
            .foreachBatch(self._handle_and_tidy)
        )

    def _handle_and_tidy(self, batch_df: DataFrame, batch: int) -> None:
        with scratch_scope():
            self.handle_batch(batch_df, batch)


def replacing(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that upserts incoming rows on ``keys``. Null keys never match."""
    return lambda existing, updates: updates.unionByName(
        existing.join(updates, [*keys], "left_anti")
    )


def build_totals_upsert_job(
    totals: DataFrame, keys: Sequence[str], shard_by: str, root: str
) -> StreamJob:
    """Build a job that upserts a streaming aggregate into a table, writing only changed shards."""
    table = MergeTable(totals.sparkSession, f"{root}/totals", totals.schema, shard_by)

    def upsert_batch(updates: DataFrame, batch: int) -> None:
        table.merge(updates, replacing(keys))

    return StreamJob(totals, root, upsert_batch, table.read)


def filter_by_order_key_ranges(df: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter ``df`` to ranges covering the order keys in ``batch``, ahead of a join.

    The predicate is pushed down to the Parquet scan. A batch of recent orders skips older files,
    and a late-arriving row adds its own range instead of widening an existing one.
    """
    return df.filter(build_key_range_predicate(batch))


def build_key_range_predicate(batch: DataFrame) -> str:
    """Build the predicate for :func:`filter_by_order_key_ranges`, reusable across tables."""
    block_bounds = (
        batch.filter("order_key IS NOT NULL")
        .groupBy("source_db", *aliased_columns(block=f"order_key DIV {KEY_GAP}"))
        .agg(*aliased_columns(lowest="min(order_key)", highest="max(order_key)"))
    )
    window_spec = "PARTITION BY source_db ORDER BY lowest"
    gap_rank = "row_number() OVER (PARTITION BY source_db ORDER BY gap DESC NULLS LAST, lowest)"
    ranges = (
        block_bounds.withColumns(
            column_exprs(gap=f"double(lowest) - lag(highest) OVER ({window_spec})")
        )
        .withColumns(
            column_exprs(opens=f"gap > {KEY_GAP} AND {gap_rank} <= {MOST_KEY_GAPS}")
        )
        .withColumns(column_exprs(range_no=f"count_if(opens) OVER ({window_spec})"))
        .groupBy("source_db", "range_no")
        .agg(*aliased_columns(lowest="min(lowest)", highest="max(highest)"))
    )
    predicates = [
        f"(source_db = {literal(database)} AND order_key BETWEEN {min_key}L AND {max_key}L)"
        for database, _, min_key, max_key in ranges.collect()
    ]
    return " OR ".join(predicates) or "false"
