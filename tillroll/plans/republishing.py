"""Republish the periods in an output directory after the lookups or orders change.

Each job compares a period's recorded status with the expected one and overwrites the whole period
if they differ. Jobs are therefore idempotent, and a rerun completes an interrupted run. A period
blocked by unmapped products does not block the others.
"""

from collections.abc import Callable, Iterable
from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.columns import aliased_columns, rows_checksum
from tillroll.operators.extract import extract_all_periods
from tillroll.period import Period
from tillroll.plans.monthly import (
    FIGURE_SCHEMA,
    Publisher,
    read_figures,
    report_stored_lines,
    snapshot_and_report,
)
from tillroll.scale.parallel import run_concurrently
from tillroll.scale.scratch import scratch_scope, staged
from tillroll.schemas import SALES_COLUMNS
from tillroll.sinks.reports import UnmatchedProductsError
from tillroll.sinks.status import Status, read_statuses, read_status_table
from tillroll.sources.lookups import Lookups, compute_lookup_version
from tillroll.sources.pos import PosTables


def roll_out_lookups(spark: SparkSession, lookups: Lookups, root: str) -> DataFrame:
    """Apply a lookup version to every stored period and return the status table.

    Each period is rebuilt in its existing format from the lines stored by its last run, including
    any corrections; the order tables are not read. If the new version blocks a period, its reports
    are withdrawn. A period without stored lines is skipped and keeps its previous lookup version.
    """
    version = compute_lookup_version(lookups)
    republish_from_stored_lines(
        spark, lookups, root, lambda status: status.edition != version
    )
    return read_status_table(spark, root)


def refresh_periods(
    pos: PosTables, lookups: Lookups, root: str, fmt: str = "parquet"
) -> DataFrame:
    """Sync all periods with the current order tables and return the status table.

    Existing periods are never dropped. One that no longer has lines is rebuilt from empty input.
    """
    spark = pos.order_lines.sparkSession
    publish_extracts(
        extract_all_periods(pos), read_statuses(spark, root), lookups, root, fmt
    )
    return read_status_table(spark, root)


def publish_extracts(
    extracts: DataFrame,
    periods: Iterable[Period],
    lookups: Lookups,
    root: str,
    fmt: str,
) -> None:
    """Publish each period from ``extract_all_periods``, plus ``periods`` even if they are empty.

    Lines are joined to headers once for all periods; each period then reads only its own partition.
    """
    spark = extracts.sparkSession
    statuses = read_statuses(spark, root)
    lookup_version = compute_lookup_version(lookups)
    with scratch_scope():
        extracts = staged(extracts, partition_by="month_start")
        by_month = extracts.groupBy("month_start").agg(
            *aliased_columns(digest=rows_checksum(*SALES_COLUMNS))
        )
        digests = {
            Period.containing(month): digest for month, digest in by_month.collect()
        }

        def publish_period(period: Period) -> None:
            status = statuses.get(period)
            expected = (digests.get(period), lookup_version, fmt)
            if (
                status
                and status.lines_folder
                and (status.lines_digest, status.edition, status.fmt) == expected
            ):
                return
            sales = extracts.filter(f"month_start = DATE '{period.first_day}'")
            publisher = Publisher(
                root, period, fmt, corrected=bool(status and status.corrected)
            )
            snapshot_and_report(sales, lookups, publisher)

        _for_each_period(spark, {*digests, *periods}, publish_period)


def republish_from_stored_lines(
    spark: SparkSession,
    lookups: Lookups,
    root: str,
    needs_rerun: Callable[[Status], bool],
) -> None:
    """Rerun the monthly job for each period that has stored lines and satisfies ``needs_rerun``."""
    pending = {
        p: s
        for p, s in read_statuses(spark, root).items()
        if s.lines_folder and needs_rerun(s)
    }
    _for_each_period(
        spark,
        pending,
        lambda period: report_stored_lines(lookups, root, period, pending[period]),
    )


def read_current_figures(spark: SparkSession, root: str) -> DataFrame:
    """Return the current status and ``read_figures`` output of every fully written period."""
    period_metrics = [
        read_figures(spark, root, period).selectExpr(
            f"DATE '{period.first_day}' AS month_start",
            f"'{status.state}' AS status",
            "*",
        )
        for period, status in read_statuses(spark, root).items()
        if status.is_whole
    ]
    empty_df = spark.createDataFrame(
        [], f"month_start DATE, status STRING, {FIGURE_SCHEMA}"
    )
    return reduce(DataFrame.union, period_metrics, empty_df.filter("false"))


def _for_each_period(
    spark: SparkSession, periods: Iterable[Period], publish: Callable[[Period], object]
) -> None:
    def run(period: Period) -> None:
        with scratch_scope(), suppress(UnmatchedProductsError):
            publish(period)

    run_concurrently(spark, [partial(run, period) for period in sorted(periods)])
