"""Aggregate sales lines into checks (bills) and baskets."""

from pyspark.sql import DataFrame

from tillroll.functions.columns import column_exprs, aliased_columns, sum_columns
from tillroll.operators.enrich import (
    apply_product_aliases,
    classify_products,
    classify_stores,
    enrich_products,
)
from tillroll.operators.sales import reportable_lines
from tillroll.schemas import HEADER_COLUMNS, STORE_ATTRIBUTES, TAXONOMY
from tillroll.sources.lookups import Lookups
from tillroll.vocabulary import PRODUCT_TYPES

CHECK_MEASURES = (*PRODUCT_TYPES, "sales")

# Rows are unordered, so take the minimum header struct, which keeps all four fields from one line.
MIN_HEADING_EXPR = f"min(struct({', '.join(HEADER_COLUMNS)}))"


def with_product_type_quantities(sales: DataFrame, lookups: Lookups) -> DataFrame:
    """Return reportable lines with product attributes and one quantity column per counted type."""
    quantities = {
        column: f"IF(product_type = '{label}', quantity, 0D)"
        for column, label in PRODUCT_TYPES.items()
    }
    return enrich_products(reportable_lines(sales), lookups).withColumns(
        column_exprs(**quantities)
    )


def merge_checks(parts: DataFrame) -> DataFrame:
    """Aggregate lines with per-type quantities, or partial checks, into one row per ``check_id``.

    Map-side partial aggregation keeps the shuffle small, even for a check with billions of lines.
    """
    return (
        parts.groupBy("check_id")
        .agg(*aliased_columns(heading=MIN_HEADING_EXPR), *sum_columns(*CHECK_MEASURES))
        .selectExpr("check_id", "heading.*", *CHECK_MEASURES)
    )


def with_store_attributes(checks: DataFrame, store_map: DataFrame) -> DataFrame:
    """Enrich merged checks with the ownership and region of their store."""
    return classify_stores(checks, store_map).selectExpr(
        "check_id", *HEADER_COLUMNS, *STORE_ATTRIBUTES, *CHECK_MEASURES
    )


def rollup_checks(sales: DataFrame, lookups: Lookups) -> DataFrame:
    """Return one row per check with its header, store attributes, units per product type and sales.

    ``check_id`` is the only grouping key, even if it was reused at another store or on another day.
    Products with any other type, or no type, contribute only to sales.
    """
    return with_store_attributes(
        merge_checks(with_product_type_quantities(sales, lookups)), lookups.store_map
    )


def check_baskets(sales: DataFrame, lookups: Lookups) -> DataFrame:
    """Return one row per check and product, with the taxonomy. Aliases of a product are merged."""
    totals = (
        apply_product_aliases(reportable_lines(sales), lookups.alias_map)
        .groupBy("check_id", "product")
        .agg(*sum_columns("quantity", "sales"))
    )
    return classify_products(totals, lookups.product_map).select(
        "check_id", "product", *TAXONOMY, "quantity", "sales"
    )


def nest_baskets(baskets: DataFrame) -> DataFrame:
    """Return one row per check, whose ``basket`` maps each product to its attributes and totals.

    The input is already aggregated by product, so basket size is bounded by the number of products
    rather than the number of lines.
    """
    entry = f"struct(product, struct({', '.join(TAXONOMY)}, quantity, sales))"
    return baskets.groupBy("check_id").agg(
        *aliased_columns(basket=f"map_from_entries(collect_list({entry}))")
    )


def flatten_baskets(nested: DataFrame) -> DataFrame:
    """Explode baskets into one row per check and product; the inverse of :func:`nest_baskets`."""
    return nested.selectExpr("check_id", "explode(basket) AS (product, item)").select(
        "check_id", "product", "item.*"
    )
