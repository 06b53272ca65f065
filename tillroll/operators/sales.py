"""Conform sales feeds to the common eight-column schema and aggregate them."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DecimalType

from tillroll.functions.columns import (
    all_not_null,
    column_exprs,
    literal,
    aliased_columns,
    sum_columns,
)
from tillroll.functions.dates import in_period
from tillroll.period import Period
from tillroll.schemas import SALES_KEYS, SALES_LABELS


def conform_sales(
    df: DataFrame, date_format: str | None = None, check_id_type: str = "BIGINT"
) -> DataFrame:
    """Select and cast the sales columns, accepting either canonical names or CSV headers.

    NaN is replaced with null because it would propagate through sums. Decimal sales stay decimal
    to keep sums exact. Dates are parsed as ISO unless ``date_format`` gives a Spark pattern.
    """
    df = df.withColumnsRenamed({label: name for name, label in SALES_LABELS.items()})
    is_decimal = isinstance(df.schema["sales"].dataType, DecimalType)
    format_arg = f", {literal(date_format)}" if date_format else ""
    return df.select(
        *aliased_columns(
            store="string(store)",
            business_date=f"to_date(business_date{format_arg})",
            hour="int(hour)",
            check_id=f"CAST(check_id AS {check_id_type})",
            order_type="string(order_type)",
            product="string(product)",
            quantity="nanvl(double(quantity), NULL)",
            sales="sales" if is_decimal else "nanvl(double(sales), NULL)",
        )
    )


def union_sales(*feeds: DataFrame) -> DataFrame:
    """Union feeds by column name. Duplicates are kept because they may be separate sales."""
    return reduce(DataFrame.unionByName, feeds)


def filter_business_month(
    sales: DataFrame, period: Period, any_year: bool = False
) -> DataFrame:
    """Keep rows whose business date is in the period. With ``any_year``, match on month only."""
    if any_year:
        return sales.filter(f"month(business_date) = {period.month}")
    return sales.filter(in_period("business_date", period))


def reportable_lines(sales: DataFrame) -> DataFrame:
    """Drop lines with a null in any of the six keys and fill missing measures with 0.

    Summing these lines gives the same result as summing consolidated lines. Jobs that only compute
    sums start here to avoid the full shuffle that consolidation requires.
    """
    is_decimal = isinstance(sales.schema["sales"].dataType, DecimalType)
    return sales.filter(all_not_null(*SALES_KEYS)).withColumns(
        column_exprs(
            quantity="coalesce(nanvl(quantity, 0D), 0D)",
            sales=(
                "coalesce(sales, 0)" if is_decimal else "coalesce(nanvl(sales, 0D), 0D)"
            ),
        )
    )


def sum_sales(sales: DataFrame, *keys: str | Column) -> DataFrame:
    """Sum quantity and sales over the reportable lines, grouped by ``keys``."""
    return reportable_lines(sales).groupBy(*keys).agg(*sum_columns("quantity", "sales"))


def consolidate_sales(sales: DataFrame) -> DataFrame:
    """Aggregate sales lines by store, date, hour, check, order type and product."""
    return sum_sales(sales, *SALES_KEYS)


def count_consolidated_lines(sales: DataFrame, *keys: str) -> DataFrame:
    """Count consolidated lines and sum their sales, grouped by ``keys``."""
    totals = aliased_columns(line_count="count(*)", sales="sum(sales)")
    return consolidate_sales(sales).groupBy(*keys).agg(*totals)
