"""Menu analytics: sales rollups, rankings, price-volume variance, mix and assortment gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import (
    column_exprs,
    sql_literals,
    aliased_columns,
    sum_if,
    sum_columns,
)
from tillroll.functions.dates import in_period, month_start
from tillroll.functions.numbers import ratio
from tillroll.operators.enrich import enrich_products
from tillroll.operators.sales import consolidate_sales, reportable_lines, sum_sales
from tillroll.period import Period
from tillroll.scale.running import with_running_totals
from tillroll.scale.scratch import checkpointed
from tillroll.sources.lookups import Lookups
from tillroll.vocabulary import OWNERSHIPS, PRODUCT_TYPES

MENU_LEVELS = ("category", "product_group", "detail", "product")

# A product gets the first class whose threshold exceeds the cumulative sales percentage of the
# products ranked above it.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def aggregate_product_sales(
    sales: DataFrame, lookups: Lookups, *keys: str | Column
) -> DataFrame:
    """Sum quantity and sales by ``keys`` and aliased product, including its type and match flag."""
    raw_product_sales = sum_sales(sales, *keys, "product")
    group_cols = [
        col for col in raw_product_sales.columns if col not in ("quantity", "sales")
    ]
    return (
        enrich_products(raw_product_sales, lookups)
        .groupBy(*group_cols, "product_type", "product_matched")
        .agg(*sum_columns("quantity", "sales"))
    )


def roll_up_menu_hierarchy(sales: DataFrame, lookups: Lookups) -> DataFrame:
    """Compute sales, exact distinct check count and share of parent sales for each menu node.

    Distinct checks are counted with bitmaps of 64 consecutive ids per word. The upper levels
    cover nearly every check, so they shuffle one row where a plain distinct count would need 64.
    """
    depths = range(len(MENU_LEVELS) + 1)
    nodes = checkpointed(
        enrich_products(reportable_lines(sales), lookups)
        .withColumns(
            column_exprs(
                word="shiftright(check_id, 6)", bit="shiftleft(1L, int(check_id & 63))"
            )
        )
        .groupingSets(
            [[*MENU_LEVELS[:depth], "word"] for depth in depths], *MENU_LEVELS, "word"
        )
        .agg(
            *aliased_columns(
                depth=f"{len(MENU_LEVELS)} - bit_count(grouping_id())",
                bits="bit_or(bit)",
            ),
            *sum_columns("quantity", "sales"),
        )
        .groupBy("depth", *MENU_LEVELS)
        .agg(
            *sum_columns("quantity", "sales"),
            *aliased_columns(check_count="sum(bit_count(bits))"),
        )
    )
    path_expr = f"array({', '.join(MENU_LEVELS)})"
    parents = nodes.filter(f"depth < {len(MENU_LEVELS)}").selectExpr(
        f"slice({path_expr}, 1, depth) AS parent", "sales AS parent_sales"
    )
    return (
        nodes.withColumns(
            column_exprs(
                parent=f"IF(depth > 0, slice({path_expr}, 1, depth - 1), NULL)"
            )
        )
        .join(parents, "parent", "left")
        .select(
            *nodes.columns,
            *aliased_columns(share_of_parent=ratio("sales", "parent_sales")),
        )
    )


def find_best_sellers(sales: DataFrame, lookups: Lookups, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by sales for each store and month, with their sales share."""
    keys = ["store", "month_start"]
    month_cols = aliased_columns(month_start=month_start("business_date"))
    product_sales = checkpointed(
        aggregate_product_sales(sales, lookups, "store", *month_cols).filter(
            "sales > 0"
        )
    )
    rank_expr = "row_number() OVER (PARTITION BY store, month_start ORDER BY sales DESC, product)"
    return (
        product_sales.withColumns(column_exprs(sales_rank=rank_expr))
        .filter(f"sales_rank <= {top_n:d}")
        .join(
            product_sales.groupBy(*keys).agg(
                *aliased_columns(store_sales="sum(sales)")
            ),
            keys,
        )
        .withColumns(column_exprs(sales_share=ratio("sales", "store_sales")))
        .select(*keys, "sales_rank", "product", "quantity", "sales", "sales_share")
    )


def assign_abc_classes(sales: DataFrame, lookups: Lookups) -> DataFrame:
    """Compute each product's sales rank, cumulative share and ABC class within its product type.

    All unmatched products have a null type. That group is unbounded, so the ranking is
    range-partitioned.
    """
    ranked = with_running_totals(
        aggregate_product_sales(sales, lookups).filter("sales > 0"),
        ["product_type"],
        [F.desc("sales"), "product"],
        {"sales_rank": "1", "sales_so_far": "sales"},
    )
    when_clauses = " ".join(
        f"WHEN (sales_so_far - sales) * 100 < sales_so_far_overall * {threshold} THEN '{abc_class}'"
        for abc_class, threshold in ABC_THRESHOLDS.items()
    )
    return ranked.selectExpr(
        "product",
        "product_type",
        "sales",
        "int(sales_rank) AS sales_rank",
        f"{ratio('sales_so_far', 'sales_so_far_overall')} AS cumulative_share",
        f"CASE {when_clauses} ELSE 'C' END AS abc_class",
    )


def compute_price_volume_variance(
    sales: DataFrame, lookups: Lookups, period: Period
) -> DataFrame:
    """Decompose each product's month-over-month sales change into volume and price effects.

    The volume effect is ``sales_at_prior_price - prior_sales``; the remainder is the price effect.
    """
    is_current = in_period("business_date", period)
    two_month_sales = sales.filter(
        f"{in_period('business_date', period.previous)} OR {is_current}"
    )
    total_exprs = {
        f"{prefix}{measure}": sum_if(condition, measure)
        for prefix, condition in {"prior_": "NOT is_current", "": "is_current"}.items()
        for measure in ("quantity", "sales")
    }
    status = """CASE WHEN quantity > 0 AND prior_quantity > 0 THEN 'continuing'
                     WHEN quantity > 0 THEN 'new'
                     WHEN prior_quantity > 0 THEN 'dropped'
                     ELSE 'other' END"""
    repriced_sales = ratio("quantity * prior_sales", "prior_quantity")
    return (
        aggregate_product_sales(
            two_month_sales, lookups, *aliased_columns(is_current=is_current)
        )
        .groupBy("product")
        .agg(*aliased_columns(**total_exprs))
        .selectExpr("product", f"{status} AS status", *total_exprs)
        .withColumns(
            column_exprs(
                sales_at_prior_price=f"IF(status = 'continuing', {repriced_sales}, NULL)"
            )
        )
        .withColumns(
            column_exprs(price_index=ratio("100 * sales", "sales_at_prior_price"))
        )
    )


def compute_ownership_mix(enriched_sales: DataFrame) -> DataFrame:
    """Compare each product group's units per 100 visitors in owned and franchised stores."""
    is_visitor = f"product_type = '{PRODUCT_TYPES['visitors']}'"
    total_exprs, rate_exprs = {}, {}
    for prefix, label in OWNERSHIPS.items():
        total_exprs[f"{prefix}_quantity"] = sum_if(f"ownership = '{label}'", "quantity")
        total_exprs[f"{prefix}_visitors"] = sum_if(
            f"ownership = '{label}' AND {is_visitor}", "quantity"
        )
        visitors = f"sum({prefix}_visitors) OVER (PARTITION BY order_type)"
        rate_exprs[f"{prefix}_per_100"] = ratio(
            f"100 * {prefix}_quantity", f"greatest({visitors}, 0D)"
        )
    return (
        enriched_sales.filter(f"ownership IN ({sql_literals(OWNERSHIPS.values())})")
        .groupBy("order_type", "category", "product_group")
        .agg(*aliased_columns(**total_exprs))
        .withColumns(column_exprs(**rate_exprs))
        .withColumns(column_exprs(fr_index=ratio("100 * fr_per_100", "own_per_100")))
        .drop("own_visitors", "fr_visitors")
    )


def find_missing_common_products(sales: DataFrame, lookups: Lookups) -> DataFrame:
    """Find products each store lacks that at least half of all stores sell, with expected sales.

    Stores are numbered sequentially, and gaps between the numbers of the stores selling a product
    identify those that do not. This generates only the missing pairs, avoiding a cross join.
    """
    product_sales = checkpointed(
        enrich_products(consolidate_sales(sales).filter("quantity > 0"), lookups)
        .filter("product_matched")
        .groupBy("store", "product")
        .agg(*sum_columns("sales"))
    )
    store_totals = product_sales.groupBy("store").agg(
        *aliased_columns(store_sales="sum(sales)")
    )
    stores = checkpointed(
        with_running_totals(store_totals, [], ["store"], {"store_no": "1"})
    )

    by_product = "PARTITION BY product"
    # Wrap around from the last store selling the product to the first.
    next_seller = f"""coalesce(lead(store_no) OVER ({by_product} ORDER BY store_no),
                               min(store_no) OVER ({by_product}) + store_no_overall)"""
    return (
        product_sales.join(stores, "store")
        .withColumns(
            column_exprs(
                selling_stores=f"count(*) OVER ({by_product})",
                share=ratio(
                    f"sum(sales) OVER ({by_product})",
                    f"sum(store_sales) OVER ({by_product})",
                ),
                next_seller=next_seller,
            )
        )
        .filter("2 * selling_stores >= store_no_overall AND next_seller > store_no + 1")
        .selectExpr("*", "explode(sequence(store_no, next_seller - 2)) AS hole")
        .selectExpr(
            "product",
            "selling_stores",
            "share",
            "hole % store_no_overall + 1 AS store_no",
        )
        .join(stores, "store_no")
        .selectExpr(
            "store",
            "product",
            "selling_stores",
            "store_sales * share AS expected_sales",
        )
    )
