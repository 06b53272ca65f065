"""Store scorecard metrics.

Only Alacarte and Package checks are counted, but a store with neither still gets a row.
"""

from pyspark.sql import DataFrame

from tillroll.functions.columns import (
    column_exprs,
    aliased_columns,
    sum_if,
    sum_columns,
)
from tillroll.functions.numbers import ratio, ratio_or_zero
from tillroll.vocabulary import CHANNELS

SUMMARY_COLUMNS = (
    "store",
    "row_no",
    "ownership",
    "alacarte_days_open",
    "package_days_open",
    "daily_alacarte_visitors",
    "daily_package_visitors",
    "daily_visitors",
    *(
        f"{scope}_{measure}"
        for measure in ("sales", "visitors", "checks", "visitors_per_check")
        for scope in (*CHANNELS, "total")
    ),
)


def store_figures(checks: DataFrame) -> DataFrame:
    """Compute each store's sales, visitors, checks and days open by channel, and minimum check ID.

    Pre-aggregating by store and date avoids a distinct count for days open.
    """
    channel_aggs = {
        f"{channel}_{measure}": sum_if(f"order_type = '{label}'", value)
        for measure, value in {
            "sales": "sales",
            "visitors": "visitors",
            "checks": "1",
        }.items()
        for channel, label in CHANNELS.items()
    }
    return (
        checks.groupBy("store", "ownership", "business_date")
        .agg(*aliased_columns(**channel_aggs, first_check_id="min(check_id)"))
        .groupBy("store", "ownership")
        .agg(
            *sum_columns(*channel_aggs),
            *aliased_columns(
                alacarte_days_open="count_if(alacarte_checks > 0)",
                package_days_open="count_if(package_checks > 0)",
                days_open="count_if(alacarte_checks + package_checks > 0)",
                first_check_id="min(first_check_id)",
            ),
        )
    )


def store_channel_totals(checks: DataFrame) -> DataFrame:
    """Return each store's ownership, and its sales and visitors by channel."""
    total_cols = (
        f"{channel}_{measure}"
        for measure in ("sales", "visitors")
        for channel in CHANNELS
    )
    return store_figures(checks).select("store", "ownership", *total_cols)


def store_activity(checks: DataFrame) -> DataFrame:
    """Return each store's days open and check count by channel."""
    count_cols = (
        f"{channel}_{measure}"
        for measure in ("days_open", "checks")
        for channel in CHANNELS
    )
    return store_figures(checks).select("store", *count_cols)


def with_store_totals(metrics: DataFrame) -> DataFrame:
    """Add total sales, visitors and checks: Alacarte plus Package."""
    totals = {
        f"total_{m}": f"alacarte_{m} + package_{m}"
        for m in ("sales", "visitors", "checks")
    }
    return metrics.withColumns(column_exprs(**totals))


def with_store_ratios(metrics: DataFrame, corrected: bool = False) -> DataFrame:
    """Add visitors per open day and per check, using 0 when the denominator is 0.

    The published scorecard has two quirks. ``daily_visitors`` divides total visitors by Alacarte
    days only and is null if there are none, and a ``total_checks`` of 0 becomes null. ``corrected``
    divides by the days open for either channel and produces no nulls.
    """
    ratios = {
        f"daily_{channel}_visitors": ratio_or_zero(
            f"{channel}_visitors", f"{channel}_days_open"
        )
        for channel in CHANNELS
    } | {
        f"{scope}_visitors_per_check": ratio_or_zero(
            f"{scope}_visitors", f"{scope}_checks"
        )
        for scope in (*CHANNELS, "total")
    }
    if corrected:
        ratios["daily_visitors"] = ratio_or_zero("total_visitors", "days_open")
    else:
        ratios["daily_visitors"] = ratio("total_visitors", "alacarte_days_open")
        ratios["total_checks"] = "nullif(total_checks, 0)"
    return metrics.withColumns(column_exprs(**ratios))


def store_summary(checks: DataFrame, corrected: bool = False) -> DataFrame:
    """Build the scorecard, numbering stores in order of their minimum check ID.

    ``corrected`` fixes the quirks described in :func:`with_store_ratios` and adds ``days_open``.
    """
    scorecard = with_store_ratios(with_store_totals(store_figures(checks)), corrected)
    # The unpartitioned window is safe because its input is already aggregated to one row per store.
    numbered = scorecard.withColumns(
        column_exprs(row_no="row_number() OVER (ORDER BY first_check_id)")
    )
    return numbered.selectExpr(*SUMMARY_COLUMNS, *(["days_open"] if corrected else []))
