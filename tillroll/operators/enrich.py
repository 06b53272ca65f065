"""Enrich sales with product aliases and product and store attributes from the lookup tables.

These functions accept any DataFrame with a ``product`` or ``store`` column and preserve its row
count. Aggregate before enriching where possible, so the joins process fewer rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import column_exprs, aliased_columns
from tillroll.functions.names import match_key
from tillroll.scale.joins import broadcast_if_small, is_small
from tillroll.schemas import STORE_ATTRIBUTES, TAXONOMY
from tillroll.sources.lookups import Lookups


def first_match_lookup(lookup: DataFrame, key_col: str) -> DataFrame:
    """Deduplicate a lookup on ``key_col``, ignoring case, and add the ``match_key`` join key.

    Keeps the row with the lowest ordinal for each non-null key. Grouping tells Catalyst that the
    key is unique, so it can eliminate the join when no lookup columns are used.
    """
    if is_small(lookup):
        # Aggregate a small lookup in one partition to avoid a shuffle that would delay every report.
        lookup = lookup.coalesce(1)
    return (
        lookup.filter(f"{key_col} IS NOT NULL")
        .groupBy(*aliased_columns(match_key=match_key(key_col)))
        .agg(*aliased_columns(winner="min_by(struct(*), ordinal)"))
        .select("winner.*", "match_key")
    )


def active_aliases(alias_map: DataFrame) -> DataFrame:
    """Return the first alias per name. Null targets are skipped and do not shadow later rows."""
    return first_match_lookup(alias_map.filter("new_name IS NOT NULL"), "old_name")


def join_lookup(
    df: DataFrame, key_col: str, lookup: DataFrame, how: str = "left"
) -> DataFrame:
    """Join column ``key_col`` of ``df`` to the ``match_key`` of a deduplicated lookup."""
    join_condition = F.expr(f"{match_key(key_col)} = match_key")
    return df.join(broadcast_if_small(lookup), join_condition, how).drop("match_key")


def apply_product_aliases(sales: DataFrame, alias_map: DataFrame) -> DataFrame:
    """Replace product names with their aliases, non-recursively. Unmatched names are unchanged."""
    aliases = active_aliases(alias_map).select("match_key", "new_name")
    return (
        join_lookup(sales, "product", aliases)
        .withColumns(column_exprs(product="coalesce(new_name, product)"))
        .drop("new_name")
    )


def classify_products(sales: DataFrame, product_map: DataFrame) -> DataFrame:
    """Add the taxonomy and ``product_matched``, which is true even if the match has null values."""
    products = first_match_lookup(product_map, "product").selectExpr(
        "match_key", *TAXONOMY, "true AS product_matched"
    )
    return join_lookup(sales, "product", products).withColumns(
        column_exprs(product_matched="product_matched IS NOT NULL")
    )


def classify_stores(sales: DataFrame, store_map: DataFrame) -> DataFrame:
    """Add ``ownership`` and ``region``. Unmatched stores get nulls rather than raising an error."""
    stores = first_match_lookup(store_map, "store").select(
        "match_key", *STORE_ATTRIBUTES
    )
    return join_lookup(sales, "store", stores)


def enrich_products(sales: DataFrame, lookups: Lookups) -> DataFrame:
    """Apply the aliases, then classify the resulting names."""
    return classify_products(
        apply_product_aliases(sales, lookups.alias_map), lookups.product_map
    )


def enrich_sales(sales: DataFrame, lookups: Lookups) -> DataFrame:
    """Apply the alias, product and store lookups."""
    return classify_stores(enrich_products(sales, lookups), lookups.store_map)


def unmatched_products(enriched: DataFrame) -> DataFrame:
    """Return the distinct product names missing from the product lookup."""
    return enriched.filter("NOT product_matched").select("product").distinct()
