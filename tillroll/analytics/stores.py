"""Store performance trends and comparisons.

All window functions run over pre-aggregated daily or monthly store totals, so window size depends
on the date range and the number of stores rather than on check volume.
"""

from itertools import combinations

from pyspark.sql import DataFrame

from tillroll.functions.columns import column_exprs, aliased_columns, sum_columns
from tillroll.functions.dates import month_start
from tillroll.functions.numbers import ratio
from tillroll.operators.sales import sum_sales
from tillroll.operators.visitors import with_day_group
from tillroll.schemas import STORE_ATTRIBUTES

_MONTH = month_start("business_date")

# Scales a deviation in median absolute deviation (MAD) units to be comparable to a z-score.
_MAD_TO_Z = 0.6745


def compute_daily_trend(checks: DataFrame) -> DataFrame:
    """Compute daily store metrics with rolling 7-day, 7-day lagged and month-to-date sales.

    Missing dates between a store's trading days are filled with zeros.
    """
    measures = ("check_count", "visitors", "sales")
    store_window = "PARTITION BY store ORDER BY business_date"
    return (
        checks.groupBy("store", "business_date")
        .agg(
            *aliased_columns(check_count="count(*)"), *sum_columns("visitors", "sales")
        )
        .withColumns(
            column_exprs(
                days=f"datediff(lead(business_date) OVER ({store_window}), business_date)"
            )
        )
        .selectExpr("*", "explode(sequence(0, coalesce(days, 1) - 1)) AS days_later")
        .selectExpr(
            "store",
            "business_date + days_later AS business_date",
            *(f"IF(days_later = 0, {measure}, 0) AS {measure}" for measure in measures),
        )
        .withColumns(
            column_exprs(
                sales_7d=f"sum(sales) OVER ({store_window} ROWS 6 PRECEDING)",
                sales_week_before=f"lag(sales, 7) OVER ({store_window})",
                sales_month_to_date=(
                    f"sum(sales) OVER (PARTITION BY store, {_MONTH} ORDER BY business_date)"
                ),
            )
        )
    )


def detect_outlier_days(
    sales: DataFrame, threshold: float = 3.5, min_days: int = 8
) -> DataFrame:
    """Return the days on which a store's sales deviate strongly from its day group median.

    The score is a modified z-score, which is robust to the outliers themselves.
    """
    day_group_window = "OVER (PARTITION BY store, day_group)"
    return (
        with_day_group(sum_sales(sales, "store", "business_date"))
        .selectExpr("store", "business_date", "day_group", "double(sales) AS sales")
        .withColumns(
            column_exprs(
                median_sales=f"median(sales) {day_group_window}",
                days=f"count(*) {day_group_window}",
            )
        )
        .withColumns(
            column_exprs(mad=f"median(abs(sales - median_sales)) {day_group_window}")
        )
        .withColumns(
            column_exprs(score=ratio(f"{_MAD_TO_Z} * (sales - median_sales)", "mad"))
        )
        .filter(f"days >= {min_days:d} AND abs(score) > {threshold}")
        .drop("days")
    )


def build_monthly_cube(checks: DataFrame) -> DataFrame:
    """Aggregate monthly totals for every grouping set of region, ownership and order type.

    The ``by_`` flags distinguish unknown values from subtotals, since both are null.
    """
    dimensions = ("region", "ownership", "order_type")
    grouping_sets = [
        ["month_start", *subset]
        for n in range(4)
        for subset in combinations(dimensions, n)
    ]
    grouping_flags = {
        f"by_{dimension}": f"grouping({dimension}) = 0" for dimension in dimensions
    }
    measures = ("check_count", "visitors", "sales")
    return (
        checks.groupBy(*aliased_columns(month_start=_MONTH), "store", *dimensions)
        .agg(
            *aliased_columns(check_count="count(*)"), *sum_columns("visitors", "sales")
        )
        .groupingSets(grouping_sets, "month_start", *dimensions)
        .agg(
            *aliased_columns(**grouping_flags, store_count="count(DISTINCT store)"),
            *sum_columns(*measures),
        )
        .select("month_start", *grouping_flags, *dimensions, "store_count", *measures)
        .withColumns(column_exprs(sales_per_visitor=ratio("sales", "visitors")))
    )


def _aggregate_store_months(checks: DataFrame) -> DataFrame:
    return checks.groupBy(
        *aliased_columns(month_start=_MONTH), "store", *STORE_ATTRIBUTES
    ).agg(
        *sum_columns("sales"),
        *aliased_columns(days_open="count(DISTINCT business_date)"),
    )


def _previous_month_value(column: str) -> str:
    """Return SQL for the store's value in the previous calendar month, null if it did not trade."""
    store_window = "OVER (PARTITION BY store ORDER BY month_start)"
    is_consecutive_month = (
        f"lag(month_start) {store_window} = add_months(month_start, -1)"
    )
    return f"IF({is_consecutive_month}, lag({column}) {store_window}, NULL)"


def compute_like_for_like_growth(checks: DataFrame) -> DataFrame:
    """Compute month-on-month growth in sales per open day for stores that traded in both months."""
    growth_index = (
        "IF(prior_daily_sales > 0, 100 * daily_sales / prior_daily_sales, NULL)"
    )
    return (
        _aggregate_store_months(checks)
        .withColumns(column_exprs(daily_sales=ratio("sales", "days_open")))
        .withColumns(
            column_exprs(prior_daily_sales=_previous_month_value("daily_sales"))
        )
        .filter("prior_daily_sales IS NOT NULL")
        .groupBy("month_start", "region", "ownership")
        .agg(
            *aliased_columns(store_count="count(*)"),
            *sum_columns("daily_sales", "prior_daily_sales"),
        )
        .withColumns(column_exprs(growth_index=growth_index))
    )


def rank_stores_by_sales(checks: DataFrame) -> DataFrame:
    """Rank stores by monthly sales, chain-wide and within each region. Ties share a rank."""
    return (
        _aggregate_store_months(checks)
        .selectExpr(
            "month_start",
            "store",
            "region",
            "sales",
            "rank() OVER (PARTITION BY month_start ORDER BY sales DESC) AS chain_rank",
            "rank() OVER (PARTITION BY month_start, region ORDER BY sales DESC) AS region_rank",
        )
        .withColumns(column_exprs(prior_chain_rank=_previous_month_value("chain_rank")))
    )
