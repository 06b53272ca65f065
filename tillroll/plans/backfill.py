"""Backfill reports for every month in the order tables in one resumable run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.extract import (
    extract_all_periods,
    prune_headers,
    exclude_period_lines,
    window_months,
)
from tillroll.period import Period
from tillroll.plans.republishing import publish_extracts, republish_from_stored_lines
from tillroll.sinks.status import BLOCKED, REPLACING, read_statuses, read_status_table
from tillroll.sources.lookups import Lookups
from tillroll.sources.pos import PosTables


def backfill_reports(
    pos: PosTables,
    lookups: Lookups,
    root: str,
    fmt: str = "parquet",
    retry_blocked: bool = False,
) -> DataFrame:
    """Run the monthly job for each unfinished period with sales and return the status table.

    A period with unmapped products is marked as blocked and does not stop the others. Use
    ``retry_blocked`` to retry those periods after fixing the lookups. Retried and partially written
    periods are rebuilt from their stored lines, which preserves corrections from restatements.

    A restart skips reading the lines and headers that belong only to finished periods.
    """
    spark = pos.order_lines.sparkSession
    retry_states = [REPLACING] + [BLOCKED] * retry_blocked
    republish_from_stored_lines(
        spark, lookups, root, lambda status: status.state in retry_states
    )
    finished = {
        p
        for p, status in read_statuses(spark, root).items()
        if status.state != REPLACING
    }
    if finished:
        pos = _exclude_finished_periods(pos, finished)
    is_finished = F.col("month_start").isin([period.first_day for period in finished])
    publish_extracts(
        extract_all_periods(pos).filter(~is_finished), (), lookups, root, fmt
    )
    return read_backfill_ledger(spark, root)


def read_backfill_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Return the latest status of each period, regardless of which job wrote it."""
    return read_status_table(spark, root).drop("edition")


def _exclude_finished_periods(pos: PosTables, finished: set[Period]) -> PosTables:
    lines = exclude_period_lines(pos.order_lines, finished)
    months = lines.selectExpr(
        f"explode(array({', '.join(window_months('line_ts'))}))"
    ).distinct()
    pending_periods = {
        Period.containing(month) for (month,) in months.collect()
    } - finished
    if not pending_periods:
        lines = lines.filter("false")
    return PosTables(
        lines, prune_headers(pos.order_headers, pending_periods), pos.branches
    )
