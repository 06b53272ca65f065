"""Visitor and product demand forecasts, each with a four-week mean as a baseline.

Each forecast is a store's recent level times a weekday seasonality or product mix factor. These
factors are noisy for small stores, so they are shrunk towards the chain-wide factors; the higher a
store's volume, the more weight its own data gets.
"""

from pyspark.sql import DataFrame

from tillroll.analytics.menu import aggregate_product_sales
from tillroll.functions.columns import (
    column_exprs,
    aliased_columns,
    sum_if,
    sum_columns,
)
from tillroll.functions.numbers import ratio_or_zero
from tillroll.models.holdout import Holdout
from tillroll.scale.scratch import checkpointed, staged
from tillroll.sources.lookups import Lookups

BASELINE_WEEKS = 4

# Half-lives of the exponential recency weights. Product shares change faster, as they follow prices.
STORE_HALF_LIFE_DAYS = 10
PRODUCT_HALF_LIFE_DAYS = 7

# A trading gap less probable than this, given how often the store trades, is treated as a closure.
CLOSURE_CHANCE = 0.002

# Closure length at which an established store has a 50% probability of reopening.
LONG_CLOSURE_DAYS = 14

# Prior strength: the units per weekday or product at which store and chain have equal weight.
WEEKDAY_PRIOR_UNITS = 50
PRODUCT_PRIOR_UNITS = 10


def _recency_weighted(value: str, holdout: Holdout, half_life: int) -> str:
    return f"{value} * pow(0.5D, {holdout.age} / {half_life})"


def _smoothed_store_factor(observed: str, expected: str, prior: int) -> str:
    """Return SQL for a store's observed-to-expected ratio, shrunk towards 1 when data is sparse."""
    return (
        f"(greatest({observed}, 0D) + {prior}) / (greatest({expected}, 0D) + {prior})"
    )


def _chain_weekday_factors(history: DataFrame) -> str:
    """Return a SQL array of weekday factors relative to the chain's daily mean, Monday first."""
    by_weekday = history.groupBy(
        *aliased_columns(weekday="weekday(business_date)")
    ).agg(
        *aliased_columns(
            mean="greatest(sum(amount), 0D) / count(DISTINCT business_date)"
        )
    )
    means = dict(by_weekday.collect())
    overall = sum(means.values()) / len(means) if means else 0
    factors = (means.get(day, overall) / overall if overall else 1 for day in range(7))
    return f"array({', '.join(f'{factor}D' for factor in factors)})"


def _open_days(history: DataFrame, holdout: Holdout) -> DataFrame:
    """Return each store's open days, zero-filling days without sales and excluding closures.

    ``still_open`` is 1, except on the last day before an ongoing closure, where it is the
    probability that the store reopens.
    """
    by_store = "PARTITION BY store"
    gap_days = f"age - lead(age, 1, 0) OVER ({by_store} ORDER BY business_date) - 1"
    span = f"max(age) OVER ({by_store}) - min(age) OVER ({by_store}) + 1"
    trading_share = f"count(*) OVER ({by_store}) / (span + 7)"
    reopen_probability = (
        f"1 / (1 + pow(silence / least({LONG_CLOSURE_DAYS}, span / 4), 3))"
    )
    return (
        history.withColumns(column_exprs(age=holdout.age))
        .withColumns(column_exprs(silence=gap_days, span=span))
        .withColumns(
            column_exprs(closes=f"pow(1 - {trading_share}, silence) < {CLOSURE_CHANCE}")
        )
        .selectExpr("*", "explode(sequence(0, IF(closes, 0, silence))) AS days_later")
        .selectExpr(
            "store",
            "business_date + days_later AS business_date",
            "IF(days_later = 0, amount, 0D) AS amount",
            f"IF(closes AND silence = age - 1, {reopen_probability}, 1D) AS still_open",
        )
    )


def _store_weekday_forecasts(history: DataFrame, holdout: Holdout) -> DataFrame:
    """Return ``(store, week)``: the expected ``amount`` per weekday, given daily store amounts."""
    chain_factors = _chain_weekday_factors(history)
    by_store = "OVER (PARTITION BY store)"
    chain_factor = f"{chain_factors}[weekday(business_date)]"
    weekday_totals = aliased_columns(
        amount="sum(amount)",
        days=f"sum({chain_factor})",
        recent_amount=f"sum({_recency_weighted('amount', holdout, STORE_HALF_LIFE_DAYS)})",
        recent_days=f"sum({_recency_weighted(chain_factor, holdout, STORE_HALF_LIFE_DAYS)})",
        still_open="min(still_open)",
    )
    expected_amount = ratio_or_zero(
        f"days * sum(amount) {by_store}", f"sum(days) {by_store}"
    )
    level = ratio_or_zero("sum(recent_amount)", "sum(recent_days * habit)")
    week = f"transform({chain_factors}, (factor, day) -> level * factor * coalesce(habits[day], 1D))"
    return (
        _open_days(history, holdout)
        .groupBy("store", *aliased_columns(weekday="weekday(business_date)"))
        .agg(*weekday_totals)
        .withColumns(
            column_exprs(
                habit=_smoothed_store_factor(
                    "amount", expected_amount, WEEKDAY_PRIOR_UNITS
                )
            )
        )
        .groupBy("store")
        .agg(
            *aliased_columns(
                level=f"greatest({level}, 0D) * min(still_open)",
                habits="map_from_entries(collect_list(struct(weekday, habit)))",
            )
        )
        .select("store", *aliased_columns(week=week))
    )


def visitor_forecast(checks: DataFrame, days: int = 14) -> DataFrame:
    """Return actual, baseline and forecast visitors per known store for the last ``days`` dates."""
    daily = checkpointed(
        checks.groupBy("store", "business_date").agg(
            *aliased_columns(amount="sum(visitors)")
        )
    )
    holdout = Holdout.latest(daily, days)
    history = daily.filter(holdout.is_training)
    baselines = (
        history.filter(f"{holdout.age} <= {7 * BASELINE_WEEKS}")
        .groupBy("store", *aliased_columns(weekday="weekday(business_date)"))
        .agg(*aliased_columns(baseline=f"sum(amount) / {BASELINE_WEEKS}"))
    )
    return (
        _store_weekday_forecasts(history, holdout)
        .selectExpr("*", f"explode(sequence(0, {days - 1})) AS ahead")
        .withColumns(column_exprs(business_date=f"{holdout.start} + ahead"))
        .withColumns(column_exprs(weekday="weekday(business_date)"))
        .join(daily, ["store", "business_date"], "left")
        .join(baselines, ["store", "weekday"], "left")
        .selectExpr(
            "store",
            "business_date",
            "coalesce(amount, 0D) AS actual_visitors",
            "coalesce(baseline, 0D) AS baseline_visitors",
            "week[weekday] AS forecast_visitors",
        )
    )


def demand_forecast(sales: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the last week's actual, baseline and forecast quantity per known store-product pair.

    The forecast is the store's units, times the product's recent share of the chain's units, times
    the smoothed ratio of the store's sales of the product to those expected for its volume.
    """
    daily = staged(
        aggregate_product_sales(sales, lookups, "store", "business_date").drop("sales")
    )
    holdout = Holdout.latest(daily, 7)
    units = "greatest(quantity, 0D)"
    recent_units = _recency_weighted(units, holdout, PRODUCT_HALF_LIFE_DAYS)
    store_days = checkpointed(
        daily.filter(holdout.is_training)
        .groupBy("store", "business_date")
        .agg(*aliased_columns(amount=f"sum({units})"))
    )
    in_baseline = f"{holdout.age} BETWEEN 1 AND {7 * BASELINE_WEEKS}"
    store_products = checkpointed(
        daily.groupBy("store", "product")
        .agg(
            *aliased_columns(
                actual_quantity=sum_if(holdout.is_test, "quantity"),
                baseline_quantity=f"{sum_if(in_baseline, 'quantity')} / {BASELINE_WEEKS}",
                units=sum_if(holdout.is_training, units),
                recent=sum_if(holdout.is_training, recent_units),
                known=f"bool_or({holdout.is_training})",
            )
        )
        .filter("known")
    )
    chain_totals = store_products.agg(*sum_columns("units", "recent")).fillna(0).first()
    store_totals = store_products.groupBy("store").agg(
        *aliased_columns(store_units="sum(units)")
    )
    product_shares = store_products.groupBy("product").agg(
        *aliased_columns(
            usual_share=ratio_or_zero("sum(units)", f"{chain_totals.units}D"),
            recent_share=ratio_or_zero("sum(recent)", f"{chain_totals.recent}D"),
        )
    )
    store_factor = _smoothed_store_factor(
        "units", "store_units * usual_share", PRODUCT_PRIOR_UNITS
    )
    weekly_units = "aggregate(week, 0D, (total, day) -> total + day)"
    return (
        store_products.join(product_shares, "product")
        .join(store_totals, "store")
        .join(_store_weekday_forecasts(store_days, holdout), "store")
        .selectExpr(
            "store",
            "product",
            "actual_quantity",
            "baseline_quantity",
            f"{weekly_units} * recent_share * {store_factor} AS forecast_quantity",
        )
    )
