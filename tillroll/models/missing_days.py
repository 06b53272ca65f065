"""Impute check counts for the days on which a store reported no data."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import column_exprs, aliased_columns, sum_columns
from tillroll.operators.sales import reportable_lines
from tillroll.quality.sales import find_trading_gaps
from tillroll.scale.graphs import connected_components
from tillroll.scale.scratch import checkpointed

# The fit has converged when the relative error of every date's fitted total is below this.
TOLERANCE = 1e-11
MAX_PASSES = 1000

# Number of previous iterations used by Anderson acceleration.
ANDERSON_HISTORY_SIZE = 10


def estimate_missing_checks(sales: DataFrame) -> DataFrame:
    """Estimate the check count for each date in a store's trading gaps.

    Store and date factors are fitted so that their products reproduce every store's and every
    date's observed total. The estimate is null if the store and the date are in different connected
    components of the observed store-date graph, because their relative scale is then undetermined.
    """
    daily_checks = checkpointed(
        reportable_lines(sales)
        .groupBy("store", "business_date")
        .agg(*aliased_columns(checks="count(DISTINCT check_id)"))
    )
    # One row per calendar date, regardless of the number of stores and checks.
    dates = checkpointed(
        daily_checks.groupBy("business_date")
        .agg(*aliased_columns(date_checks="sum(checks)"))
        .withColumns(column_exprs(day="row_number() OVER (ORDER BY business_date) - 1"))
    )
    stores = checkpointed(
        daily_checks.join(dates, "business_date")
        .groupBy("store")
        .agg(
            *sum_columns("checks"),
            *aliased_columns(days="sort_array(collect_list(day))"),
        )
    )
    date_totals = np.array(
        [checks for _, checks in sorted(dates["day", "date_checks"].collect())]
    )
    fitted = _with_factors(stores, _fit_date_factors(stores, date_totals))

    components = connected_components(
        stores.selectExpr("days[0] AS a", "explode(days) AS b")
    )
    store_factors = fitted.selectExpr("store", "store_factor", "days[0] AS node").join(
        components, "node"
    )
    date_factors = (
        fitted.selectExpr(
            "inline(arrays_zip(days, date_factors)) AS (day, date_factor)"
        )
        .distinct()
        .join(dates, "day")
        .join(components.toDF("day", "component"), "day")
    )
    return (
        find_trading_gaps(daily_checks)
        .selectExpr("*", "explode(sequence(0, gap_days - 1)) AS days_later")
        .selectExpr("store", "gap_start + days_later AS business_date")
        .join(store_factors, "store")
        .join(date_factors, ["business_date", "component"], "left")
        .selectExpr(
            "store", "business_date", "store_factor * date_factor AS estimated_checks"
        )
    )


def _with_factors(stores: DataFrame, date_factors: np.ndarray) -> DataFrame:
    """Add each store's date factors and the store factor that reproduces its observed total."""
    factor_array = F.from_json(F.lit(str(date_factors.tolist())), "ARRAY<DOUBLE>")
    enriched = stores.withColumn(
        "date_factors", F.transform("days", lambda day: factor_array[day])
    )
    factor_sum = "aggregate(date_factors, 0D, (total, factor) -> total + factor)"
    return enriched.withColumns(column_exprs(store_factor=f"checks / {factor_sum}"))


def _fit_date_factors(stores: DataFrame, date_totals: np.ndarray) -> np.ndarray:
    """Fit date factors to the observed date totals by iterative proportional fitting."""
    if not len(date_totals):
        return date_totals
    log_factors = np.log(date_totals)
    iterates, residuals = [], []
    for _ in range(MAX_PASSES):
        totals = (
            _with_factors(stores, np.exp(log_factors))
            .selectExpr("explode(days) AS day", "store_factor")
            .groupBy("day")
            .agg(*sum_columns("store_factor"))
        )
        iterate = np.log(date_totals / [total for _, total in sorted(totals.collect())])
        residual = iterate - log_factors
        if np.abs(residual).max() < TOLERANCE:
            return np.exp(log_factors)
        iterates = [*iterates[-ANDERSON_HISTORY_SIZE:], iterate]
        residuals = [*residuals[-ANDERSON_HISTORY_SIZE:], residual]
        log_factors = _extrapolate(iterates, residuals)
    raise ArithmeticError(
        f"store and date factors did not settle in {MAX_PASSES} passes"
    )


def _extrapolate(iterates: list[np.ndarray], residuals: list[np.ndarray]) -> np.ndarray:
    """Apply Anderson acceleration: combine the latest iterates to minimise the residual.

    Plain fitting converges slowly when stores overlap on only a few days. Residual differences are
    normalised to weight all iterations equally, and the correction is capped to limit overshoot.
    """
    residual_diffs = np.diff(residuals, axis=0).T
    norms = np.linalg.norm(residual_diffs, axis=0) + np.finfo(float).tiny
    weights = (
        np.linalg.lstsq(residual_diffs / norms, residuals[-1], rcond=1e-10)[0] / norms
    )
    correction = np.diff(iterates, axis=0).T @ weights
    return iterates[-1] - correction / max(1, np.abs(correction).max())
