"""Data quality audits for sales lines and the checks built from them."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, StructField

from tillroll.functions.columns import (
    all_not_null,
    column_exprs,
    literal,
    sql_literals,
    aliased_columns,
    sum_if,
    sum_columns,
)
from tillroll.operators.checks import MIN_HEADING_EXPR
from tillroll.operators.enrich import apply_product_aliases, enrich_sales
from tillroll.operators.sales import consolidate_sales, reportable_lines, sum_sales
from tillroll.scale.joins import salted_join
from tillroll.scale.scratch import staged
from tillroll.schemas import HEADER_COLUMNS, TAXONOMY
from tillroll.sources.lookups import Lookups
from tillroll.vocabulary import CHANNELS


def find_conflicting_check_ids(sales: DataFrame) -> DataFrame:
    """Find check IDs with multiple headers, and the sales the rollup moves to the lowest header."""
    agg_exprs = aliased_columns(
        heading_count="count(*)",
        store_count="count(DISTINCT store)",
        date_count="count(DISTINCT business_date)",
        sales="sum(sales)",
        moved_sales=f"sum(sales) - min_by(sales, struct({', '.join(HEADER_COLUMNS)}))",
    )
    header_totals = staged(
        sum_sales(sales, "check_id", *HEADER_COLUMNS).drop("quantity")
    )
    # Conflicts are rare, so apply this cheap filter before the expensive distinct counts.
    conflicts = header_totals.groupBy("check_id").count().filter("count > 1")
    return (
        header_totals.join(conflicts, "check_id", "left_semi")
        .groupBy("check_id")
        .agg(*agg_exprs)
    )


def find_duplicate_checks(
    sales: DataFrame, lookups: Lookups, min_products: int = 3
) -> DataFrame:
    """Find checks with the same header and basket as a check with a lower ID.

    ``min_products`` excludes small baskets, which can match by chance. Baskets are compared by
    size, sales and an order-independent 128-bit fingerprint, which avoids collecting baskets or
    comparing checks pairwise.
    """
    fingerprints = {
        f"fingerprint_{salt}": f"bit_xor(xxhash64({salt}, product, quantity + 0D, sales))"
        for salt in (1, 2)
    }
    basket_aggs = {"product_count": "count(*)", "sales": "sum(sales)", **fingerprints}
    lines = reportable_lines(sales)
    checks = staged(
        apply_product_aliases(lines, lookups.alias_map)
        .groupBy("check_id", "product")
        .agg(*sum_columns("quantity", "sales"))
        .groupBy("check_id")
        .agg(*aliased_columns(**basket_aggs))
        .filter(f"product_count >= {min_products:d}")
        .join(
            lines.groupBy("check_id").agg(*aliased_columns(heading=MIN_HEADING_EXPR)),
            "check_id",
        )
        .select("check_id", "heading.*", *basket_aggs)
    )
    originals = staged(
        checks.groupBy(*HEADER_COLUMNS, *basket_aggs)
        .agg(*aliased_columns(original_check_id="min(check_id)", postings="count(*)"))
        .filter("postings > 1")
    )
    return (
        salted_join(checks, originals, [*HEADER_COLUMNS, *basket_aggs])
        .filter("check_id > original_check_id")
        .select(
            "check_id",
            "original_check_id",
            "store",
            "business_date",
            "product_count",
            "sales",
        )
    )


def find_trading_gaps(trading_days: DataFrame) -> DataFrame:
    """Find gaps in each store's trading dates, given rows with ``store`` and ``business_date``."""
    next_date = "lead(business_date) OVER (PARTITION BY store ORDER BY business_date)"
    return (
        trading_days.select("store", "business_date")
        .distinct()
        .withColumns(column_exprs(next_date=next_date))
        .selectExpr(
            "store",
            "business_date + 1 AS gap_start",
            "next_date - 1 AS gap_end",
            "datediff(next_date, business_date) - 1 AS gap_days",
        )
        .filter("gap_days > 0")
    )


def reconcile_sales_totals(sales: DataFrame, lookups: Lookups) -> DataFrame:
    """Break down each store's consolidated lines by which reports include them.

    The product mix includes ``counted`` lines, and the store mix adds ``other_order_type`` lines.
    The store summary includes lines flagged ``in_store_summary``, based on the check's order type.
    """
    channels = sql_literals(CHANNELS.values())
    mix_status_expr = f"""CASE WHEN NOT product_matched THEN 'unmatched_product'
                          WHEN NOT ({all_not_null(*TAXONOMY)}) THEN 'blank_attribute'
                          WHEN ownership IS NULL THEN 'no_ownership'
                          WHEN order_type NOT IN ({channels}) THEN 'other_order_type'
                          ELSE 'counted' END"""
    # The window runs on pre-aggregated rows (one per check, store, order type and status).
    check_order_type = (
        "first(order_type) OVER (PARTITION BY check_id ORDER BY store, order_type)"
    )
    return (
        enrich_sales(consolidate_sales(sales), lookups)
        .groupBy(
            "check_id",
            "store",
            "order_type",
            *aliased_columns(mix_status=mix_status_expr),
        )
        .agg(*aliased_columns(line_count="count(*)"), *sum_columns("quantity", "sales"))
        .withColumns(
            column_exprs(in_store_summary=f"{check_order_type} IN ({channels})")
        )
        .groupBy("store", "mix_status", "in_store_summary")
        .agg(*sum_columns("line_count", "quantity", "sales"))
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, missing and exact distinct counts for every column.

    Each column is profiled separately. With Parquet this reads no more than a single full scan, and
    it avoids expanding every row once per column, as multiple distinct counts in one pass would.
    """
    profiles = (
        _profile_column(name, df, field)
        for name, df in tables.items()
        for field in df.schema
    )
    return reduce(DataFrame.union, profiles)


def _profile_column(table_name: str, df: DataFrame, field: StructField) -> DataFrame:
    value_expr = f"`{field.name}`"
    if isinstance(field.dataType, (DoubleType, FloatType)):
        value_expr = f"nanvl({value_expr}, NULL)"
    agg_exprs = aliased_columns(
        table_name=literal(table_name),
        column_name=literal(field.name),
        row_count="coalesce(sum(count), 0)",
        missing_count=sum_if("value IS NULL", "count"),
        distinct_count="count(value)",
    )
    return df.groupBy(*aliased_columns(value=value_expr)).count().agg(*agg_exprs)
