"""Pricing analytics: prices actually charged and the gross-to-net sales breakdown."""

from pyspark.sql import DataFrame

from tillroll.functions.columns import (
    column_exprs,
    aliased_columns,
    sum_if,
    sum_columns,
)
from tillroll.functions.dates import business_date, month_start
from tillroll.functions.numbers import paid_share, unit_price_cents
from tillroll.operators.extract import live_lines
from tillroll.scale.scratch import checkpointed
from tillroll.schemas import BRANCH_KEY, ORDER_KEY

ITEM_DAY = ("item_text", "business_date")


def aggregate_price_points(lines: DataFrame, *keys: str) -> DataFrame:
    """Count lines and sum units by ``keys``, item, business date and unit price in ``cents``."""
    price_point_cols = aliased_columns(
        business_date=business_date("line_ts"),
        cents=unit_price_cents("extended_price", "quantity"),
    )
    return (
        live_lines(lines, "item_text", "line_ts")
        .filter("quantity > 0 AND extended_price > 0")
        .groupBy(*keys, "item_text", *price_point_cols)
        .agg(*aliased_columns(line_count="count(*)"), *sum_columns("quantity"))
    )


def compute_daily_prices(price_points: DataFrame) -> DataFrame:
    """Compute each item's daily units and modal price (``list_cents``); ties go to the lowest."""
    return (
        price_points.groupBy(*ITEM_DAY, "cents")
        .agg(*sum_columns("line_count", "quantity"))
        .groupBy(*ITEM_DAY)
        .agg(
            *aliased_columns(list_cents="min_by(cents, struct(-line_count, cents))"),
            *sum_columns("quantity"),
        )
    )


def build_price_periods(daily_prices: DataFrame) -> DataFrame:
    """Collapse consecutive equal daily prices into validity periods (SCD Type 2).

    Dates without sales do not end a period. Each item's latest period has a null ``valid_to``.
    """
    by_date = "OVER (PARTITION BY item_text ORDER BY business_date)"
    return (
        daily_prices.withColumns(
            column_exprs(changed=f"NOT list_cents <=> lag(list_cents) {by_date}")
        )
        .withColumns(
            column_exprs(valid_from=f"max(IF(changed, business_date, NULL)) {by_date}")
        )
        .groupBy("item_text", "valid_from", "list_cents")
        .agg(*aliased_columns(days_seen="count(*)"))
        .selectExpr(
            "item_text",
            "valid_from",
            "lead(valid_from) OVER (PARTITION BY item_text ORDER BY valid_from) - 1 AS valid_to",
            "list_cents / 100 AS unit_price",
            "days_seen",
        )
    )


def compute_price_compliance(lines: DataFrame) -> DataFrame:
    """Compute the count and value of deviations from the daily list price, by branch and month."""
    price_points = checkpointed(aggregate_price_points(lines, *BRANCH_KEY))
    deviation_expr = "quantity * abs(cents - list_cents) / 100"
    return (
        price_points.join(
            compute_daily_prices(price_points).drop("quantity"), [*ITEM_DAY]
        )
        .groupBy(
            *BRANCH_KEY, *aliased_columns(month_start=month_start("business_date"))
        )
        .agg(
            *sum_columns("line_count"),
            *aliased_columns(
                lines_above=sum_if("cents > list_cents", "line_count"),
                lines_below=sum_if("cents < list_cents", "line_count"),
                overcharged=sum_if("cents > list_cents", deviation_expr),
                undercharged=sum_if("cents < list_cents", deviation_expr),
            ),
        )
    )


def estimate_price_elasticities(lines: DataFrame, min_days: int = 10) -> DataFrame:
    """Estimate each item's elasticity by OLS regression of log daily unit share on log price."""
    daily_prices = checkpointed(compute_daily_prices(aggregate_price_points(lines)))
    daily_totals = daily_prices.groupBy("business_date").agg(
        *aliased_columns(day_quantity="sum(quantity)")
    )
    log_cols = column_exprs(
        log_price="ln(list_cents / 100)", log_share="ln(quantity / day_quantity)"
    )
    regression_aggs = aliased_columns(
        day_count="count(*)",
        price_count="count(DISTINCT list_cents)",
        elasticity="regr_slope(log_share, log_price)",
        intercept="regr_intercept(log_share, log_price)",
    )
    return (
        daily_prices.filter("list_cents > 0")
        .join(daily_totals, "business_date")
        .withColumns(log_cols)
        .groupBy("item_text")
        .agg(*regression_aggs)
        .filter(f"day_count >= {min_days:d} AND price_count > 1")
    )


def summarize_discounts_and_voids(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Summarize voids, discounts and surcharges by branch and month.

    A line is counted once per matching header. Both sides are pre-aggregated by order and their
    totals multiplied, avoiding join fan-out for orders with many lines and duplicate headers.
    """
    is_live_line = "line_deleted <=> 0"
    is_live_header = "header_deleted <=> 0"
    line_totals = lines.groupBy(*ORDER_KEY, "branch_id").agg(
        *aliased_columns(
            lines="count(*)",
            live_lines=f"count_if({is_live_line})",
            live_price=sum_if(is_live_line, "extended_price"),
            void_price=sum_if(f"NOT {is_live_line}", "extended_price"),
        )
    )
    header_totals = (
        headers.filter("order_ts IS NOT NULL")
        .withColumns(column_exprs(share=paid_share()))
        .groupBy(
            *ORDER_KEY,
            *aliased_columns(month_start=month_start(business_date("order_ts"))),
        )
        .agg(
            *aliased_columns(
                headers="count(*)",
                live_headers=f"count_if({is_live_header})",
                paid=sum_if(is_live_header, "share"),
                taken_off=sum_if(f"{is_live_header} AND share < 1", "1 - share"),
                added_on=sum_if(f"{is_live_header} AND share > 1", "share - 1"),
            )
        )
    )
    return (
        line_totals.join(header_totals, [*ORDER_KEY])
        .groupBy(*BRANCH_KEY, "month_start")
        .agg(
            *aliased_columns(
                line_count="sum(lines * headers)",
                void_lines="sum(lines * headers - live_lines * live_headers)",
                void_gross="sum(void_price * headers + live_price * (headers - live_headers))",
                gross="sum(live_price * live_headers)",
                discounts="sum(live_price * taken_off)",
                surcharges="sum(live_price * added_on)",
                net_sales="sum(live_price * paid)",
            )
        )
    )
