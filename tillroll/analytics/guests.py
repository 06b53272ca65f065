"""Guest analytics: spend, attach rates, peak hours and audit sampling."""

from itertools import combinations_with_replacement, permutations

from pyspark.sql import DataFrame

from tillroll.functions.columns import (
    column_exprs,
    aliased_columns,
    sum_if,
    sum_columns,
)
from tillroll.functions.dates import month_start
from tillroll.functions.numbers import percentage, ratio
from tillroll.operators.visitors import with_day_group
from tillroll.scale.running import exact_percentiles
from tillroll.scale.scratch import staged
from tillroll.vocabulary import CUTOFF_HOUR, PRODUCT_TYPES

# A quantile's rank error is at most the number of checks divided by this value.
QUANTILE_ACCURACY = 5000


def compute_attach_rates(checks: DataFrame) -> DataFrame:
    """Compute the attach rate for each store and ordered pair of product types.

    The rate is the percentage of checks with the base type that also contain the attached type.
    """

    def get_count_col(*types: str) -> str:
        return "_with_".join(sorted(types))

    count_exprs = {
        get_count_col(a, b): f"count_if({a} > 0 AND {b} > 0)"
        for a, b in combinations_with_replacement(PRODUCT_TYPES, 2)
    }
    stack_rows = [
        f"'{base}', '{attached}', {get_count_col(base, base)}, {get_count_col(base, attached)}"
        for base, attached in permutations(PRODUCT_TYPES, 2)
    ]
    stack_cols = "base_type, attached_type, base_checks, both_checks"
    return (
        checks.groupBy("store")
        .agg(*aliased_columns(**count_exprs))
        .selectExpr(
            "store",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({stack_cols})",
        )
        .withColumns(column_exprs(attach_pct=percentage("both_checks", "base_checks")))
    )


def compute_spend_percentiles(checks: DataFrame) -> DataFrame:
    """Compute exact percentiles of check-level spend per visitor, by store and order type."""
    percentiles = {f"p{percent}": percent for percent in (25, 50, 75, 95)}
    return exact_percentiles(
        checks.filter("visitors > 0"),
        ["store", "order_type"],
        ratio("sales", "visitors"),
        percentiles,
        totals={"check_count": "1", "sales": "sales", "visitors": "visitors"},
    ).selectExpr(
        "store",
        "order_type",
        "check_count",
        f"{ratio('sales', 'visitors')} AS overall_spend",
        *percentiles,
    )


def estimate_check_value_quantiles(
    checks: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate p50, p90 and p99 check values by month, region and order type in a single pass."""
    quantiles_expr = (
        f"percentile_approx(double(sales), array(0.5D, 0.9D, 0.99D), {accuracy:d})"
    )
    return (
        checks.groupBy(
            *aliased_columns(month_start=month_start("business_date")),
            "region",
            "order_type",
        )
        .agg(*aliased_columns(check_count="count(*)", quantiles=quantiles_expr))
        .withColumns(
            column_exprs(p50="quantiles[0]", p90="quantiles[1]", p99="quantiles[2]")
        )
        .drop("quantiles")
    )


def find_peak_hours(checks: DataFrame, window_hours: int = 3) -> DataFrame:
    """Find the busiest ``window_hours``-hour window of the business day, by store and day group."""
    hours = [(CUTOFF_HOUR + offset) % 24 for offset in range(24)]
    hourly_exprs = {
        f"hour_{hour}": sum_if(f"hour = {hour}", "visitors") for hour in hours
    }
    hour_cols = list(hourly_exprs)
    window_sums = (
        " + ".join(hour_cols[i : i + window_hours])
        for i in range(len(hours) - window_hours + 1)
    )
    hourly_visitors = (
        checks.filter("hour BETWEEN 0 AND 23")
        .groupBy("store", "business_date", "hour")
        .agg(*sum_columns("visitors"))
    )
    total_exprs = {
        "total_visitors": "sum(visitors)",
        "days_open": "count(DISTINCT business_date)",
    }
    return (
        with_day_group(hourly_visitors)
        .groupBy("store", "day_group")
        .agg(*aliased_columns(**hourly_exprs, **total_exprs))
        .withColumns(column_exprs(spans=f"array({', '.join(window_sums)})"))
        .withColumns(column_exprs(peak_visitors="array_max(spans)"))
        .selectExpr(
            "store",
            "day_group",
            f"int((array_position(spans, peak_visitors) - 1 + {CUTOFF_HOUR}) % 24) AS start_hour",
            "peak_visitors",
            *total_exprs,
            "peak_visitors / days_open AS daily_peak_visitors",
        )
    )


def sample_checks_for_audit(checks: DataFrame, sample_size: int = 20) -> DataFrame:
    """Return a stratified sample of up to ``sample_size`` checks per store and month, with weights.

    The weights scale the sample up to its stratum. Checks are selected in order of the SHA-256
    hash of their id, so the sample is reproducible. Each task keeps only its first
    ``sample_size`` rows per stratum before the shuffle.
    """
    stratum_keys = ["store", "month_start"]
    population = staged(
        checks.select("check_id", "store", "business_date", "sales")
    ).withColumns(column_exprs(month_start=month_start("business_date")))
    hash_window = "PARTITION BY store, month_start ORDER BY sha2(string(check_id), 256)"
    weights = population.groupBy(*stratum_keys).agg(
        *aliased_columns(weight=f"count(*) / least(count(*), {sample_size:d})")
    )
    return (
        population.withColumns(
            column_exprs(draw_no=f"row_number() OVER ({hash_window})")
        )
        .filter(f"draw_no <= {sample_size:d}")
        .join(weights, stratum_keys)
        .select(
            "check_id", *stratum_keys, "draw_no", "business_date", "sales", "weight"
        )
    )
