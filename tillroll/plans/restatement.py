"""Restate every closed month affected by a batch of header corrections."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.extract import (
    extract_all_periods,
    filter_extract_window,
    prune_headers,
)
from tillroll.period import Period
from tillroll.plans.backfill import backfill_reports
from tillroll.plans.corrections import apply_header_changes, correction_impact
from tillroll.plans.republishing import read_current_figures, publish_extracts
from tillroll.scale.parallel import run_concurrently
from tillroll.scale.scratch import staged
from tillroll.sinks.status import read_status_table
from tillroll.sources.lookups import Lookups
from tillroll.sources.pos import PosSource, PosTables, read_pos_tables
from tillroll.sources.tables import conform_table


def restate_reports(
    spark: SparkSession,
    sources: Sequence[PosSource],
    changes: DataFrame,
    lookups: Lookups,
    root: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Overwrite each affected period's snapshot and five reports, and return the new metrics.

    ``changes`` must contain every correction missing from the sources, including earlier batches.
    Periods with no completed run under ``root`` are first backfilled from the uncorrected headers.

    For a period with unmapped products, the new snapshot and the unmatched product list are written
    and the product names are returned. The period is marked as blocked and its previous reports are
    withdrawn; other periods still run. Reruns are idempotent and complete any interrupted run.
    """
    pos = read_pos_tables(spark, *sources)
    string_keys = (
        ["order_key"] if ("order_key", "string") in pos.order_headers.dtypes else []
    )
    changes = conform_table(changes, "header_changes", as_text=string_keys)
    run_backfill = partial(backfill_reports, pos, lookups, root, fmt)
    _, periods = run_concurrently(
        spark, [run_backfill, partial(touched_periods, pos, changes)]
    )
    if periods:
        publish_extracts(
            _corrected_extracts(pos, changes, periods), periods, lookups, root, fmt
        )

    totals_expr = "stack(2, 'line_count', double(line_count), 'sales', sales)"
    key_exprs = ("month_start", "'snapshot'", "''", "''", "''")
    snapshot_totals = read_status_table(spark, root).selectExpr(*key_exprs, totals_expr)
    metrics = read_current_figures(spark, root).drop("status").union(snapshot_totals)
    return staged(
        metrics.filter(F.col("month_start").isin([p.first_day for p in periods]))
    )


def touched_periods(pos: PosTables, changes: DataFrame) -> list[Period]:
    """Return the periods where a corrected order has sales lines, before or after correction."""
    months = correction_impact(pos, changes).select("month_start").distinct()
    return sorted(Period.containing(month) for (month,) in months.collect())


def _corrected_extracts(
    pos: PosTables, changes: DataFrame, periods: list[Period]
) -> DataFrame:
    """Extract the corrected periods in one join, pruning lines and headers from other months."""
    lines = filter_extract_window(pos.order_lines, *periods)
    headers = apply_header_changes(prune_headers(pos.order_headers, periods), changes)
    extracts = extract_all_periods(PosTables(lines, headers, pos.branches))
    return extracts.filter(
        F.col("month_start").isin([period.first_day for period in periods])
    )
