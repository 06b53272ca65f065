"""Detect temporary price cuts in POS prices and estimate their effect on net sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.analytics.prices import (
    compute_daily_prices,
    build_price_periods,
    aggregate_price_points,
)
from tillroll.baskets.affinity import compute_pair_affinity
from tillroll.baskets.counting import held_products
from tillroll.functions.columns import (
    column_exprs,
    aliased_columns,
    sum_if,
    sum_columns,
)
from tillroll.functions.names import match_key
from tillroll.functions.numbers import ratio
from tillroll.operators.enrich import (
    apply_product_aliases,
    first_match_lookup,
    join_lookup,
)
from tillroll.operators.extract import net_sales_lines
from tillroll.operators.sales import reportable_lines
from tillroll.scale.joins import broadcast_or_salted_join
from tillroll.scale.scratch import checkpointed, staged
from tillroll.sources.lookups import Lookups
from tillroll.sources.pos import PosTables

# A promotion's minimum discount, relative to the prices before and after it, and minimum duration.
MIN_PRICE_CUT = 0.1
MIN_DAYS = 3

# Number of days on either side of a promotion used as its baseline.
COMPARISON_DAYS = 14

# Minimum association rule confidence and lift for a product from another group to count as a
# companion.
COMPANION_CONFIDENCE = 0.05
COMPANION_LIFT = 2


def sold_products(lines: DataFrame, lookups: Lookups) -> DataFrame:
    """Return ``(item_text, product, rivals)`` for every item name in ``lines``.

    All spellings and aliases of a product map to the same ``product``. ``rivals`` identifies its
    group of substitutes; a product missing from the product map gets a group of its own.
    """
    product_lookup = first_match_lookup(lookups.product_map, "product").selectExpr(
        "match_key",
        "product AS listed_name",
        "array(product_type, category, coalesce(product_group, product)) AS rivals",
    )
    names = lines.filter("item_text IS NOT NULL").selectExpr(
        "item_text", "item_text AS product"
    )
    aliased = apply_product_aliases(names.distinct(), lookups.alias_map)
    first_spelling = f"min(product) OVER (PARTITION BY {match_key('product')})"
    return staged(
        join_lookup(aliased, "product", product_lookup).selectExpr(
            "item_text",
            f"coalesce(listed_name, {first_spelling}) AS product",
            f"to_json(coalesce(rivals, array({match_key('product')}))) AS rivals",
        )
    )


def find_promotions(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``(product, promo_start, promo_end, regular_price, promo_price)`` per temporary cut.

    Price cuts are detected per spelling and per product; the latter catches cuts during which the
    item was renamed in the POS. Aliases can also merge items with different prices, so a
    product-level cut counts only if a single item had both prices. A product's overlapping cuts
    are deduplicated by keeping the one with the most units sold.
    """
    price_points = checkpointed(
        aggregate_price_points(lines).join(products.drop("rivals"), "item_text")
    )
    item_prices = _filter_stable_prices(price_points)
    item_cuts = (
        _find_price_cuts(item_prices)
        .join(products.drop("rivals"), "item_text")
        .drop("item_text")
    )

    price_lists = (
        item_prices.join(products, "item_text")
        .groupBy("product", *aliased_columns(item=match_key("item_text")))
        .agg(*aliased_columns(prices="collect_set(list_cents / 100)"))
    )
    product_cuts = (
        _find_price_cuts(
            _filter_stable_prices(
                price_points.withColumns(column_exprs(item_text="product"))
            )
        )
        .withColumnRenamed("item_text", "product")
        .join(price_lists, "product")
        .filter("array_contains(prices, promo_price)")
        .filter("arrays_overlap(prices, array(regular_price, price_after))")
        .select(*item_cuts.columns)
    )

    columns = ("promo_start", "promo_end", "regular_price", "promo_price")
    cut_struct = f"struct(units, {', '.join(columns)}) AS cut"
    candidates = checkpointed(
        item_cuts.union(product_cuts).selectExpr("product", cut_struct).distinct()
    )
    outranked = """product = same_product AND other > cut
                   AND other.promo_start <= cut.promo_end AND other.promo_end >= cut.promo_start"""
    deduplicated = candidates.join(
        candidates.toDF("same_product", "other"), F.expr(outranked), "left_anti"
    )
    return deduplicated.select("product", *(f"cut.{column}" for column in columns))


def _filter_stable_prices(price_points: DataFrame) -> DataFrame:
    """Keep daily prices seen twice in a row, as one mis-keyed line can set a slow day's price."""
    by_date = "OVER (PARTITION BY item_text ORDER BY business_date)"
    is_stable = f"list_cents IN (lag(list_cents) {by_date}, lead(list_cents) {by_date})"
    return checkpointed(
        compute_daily_prices(price_points)
        .withColumns(column_exprs(steady=is_stable))
        .filter("steady")
    )


def _find_price_cuts(prices: DataFrame) -> DataFrame:
    """Return the periods priced well below both adjacent periods, with their ``units`` sold."""
    by_period = "OVER (PARTITION BY item_text ORDER BY valid_from)"
    cuts = (
        build_price_periods(prices)
        .selectExpr(
            "item_text",
            "valid_from AS promo_start",
            "valid_to AS promo_end",
            f"lag(unit_price) {by_period} AS regular_price",
            "unit_price AS promo_price",
            f"lead(unit_price) {by_period} AS price_after",
        )
        .filter(f"promo_price <= (1 - {MIN_PRICE_CUT}) * regular_price")
        .filter(f"promo_price <= (1 - {MIN_PRICE_CUT}) * price_after")
        .filter(f"datediff(promo_end, promo_start) + 1 >= {MIN_DAYS}")
    )
    return (
        cuts.join(prices, "item_text")
        .filter("business_date BETWEEN promo_start AND promo_end")
        .groupBy(*cuts.columns)
        .agg(*aliased_columns(units="sum(quantity)"))
    )


def _find_companion_products(sales: DataFrame, groups: DataFrame) -> DataFrame:
    directed_pairs = """stack(2, product_a, product_b, confidence_a_to_b,
                            product_b, product_a, confidence_b_to_a)
                   AS (product, companion, confidence)"""
    return (
        compute_pair_affinity(
            held_products(
                sales.groupBy("check_id", "product").agg(*sum_columns("quantity"))
            )
        )
        .filter(f"lift >= {COMPANION_LIFT}")
        .selectExpr(directed_pairs)
        .join(groups, "product")
        .join(groups.toDF("companion", "companion_rivals"), "companion")
        .filter(f"confidence >= {COMPANION_CONFIDENCE} AND rivals != companion_rivals")
        .select("product", "companion")
    )


def estimate_promotion_effects(pos: PosTables, lookups: Lookups) -> DataFrame:
    """Estimate each promotion's effect on the product, on similar products and on its companions.

    An effect is the net sales during the promotion minus a baseline: the chain's check count on
    those days times the sales per check on the surrounding days, excluding the product's other
    promotions. ``net_effect`` sums the three effects. Price changes of other products in those
    weeks confound it; ``net_effect_error`` is its standard error based on day-to-day variation,
    and an effect within two standard errors of zero is not worth acting on.
    """
    products = sold_products(pos.order_lines, lookups)
    groups = products.select("product", "rivals").distinct()
    lines = reportable_lines(net_sales_lines(pos)).withColumnRenamed(
        "product", "item_text"
    )
    lines = broadcast_or_salted_join(lines, products, ["item_text"])
    sales = staged(
        lines.select("check_id", "business_date", "product", "quantity", "sales")
    )
    daily = checkpointed(
        sales.groupBy("product", "business_date")
        .agg(*sum_columns("quantity", "sales"))
        .join(groups, "product")
    )
    traffic = sales.groupBy("business_date").agg(
        *aliased_columns(checks="count(DISTINCT check_id)")
    )
    group_daily = daily.groupBy("rivals", "business_date").agg(
        *aliased_columns(group_sales="sum(sales)")
    )
    companion_daily = (
        daily.selectExpr("product AS companion", "business_date", "sales")
        .join(_find_companion_products(sales, groups), "companion")
        .groupBy("product", "business_date")
        .agg(*aliased_columns(companion_sales="sum(sales)"))
    )

    promotions = checkpointed(find_promotions(pos.order_lines, products))
    promo_dates = promotions.selectExpr(
        "product",
        "explode(sequence(promo_start, promo_end)) AS business_date",
        "true AS on_offer",
    )
    day_offsets = f"sequence(-{COMPARISON_DAYS}, datediff(promo_end, promo_start) + {COMPARISON_DAYS})"
    analysis_days = (
        promotions.join(groups, "product")
        .selectExpr("*", f"explode({day_offsets}) AS day")
        .withColumns(column_exprs(business_date="promo_start + day"))
        .join(traffic, "business_date")
        .join(group_daily, ["rivals", "business_date"], "left")
        .join(daily.drop("rivals"), ["product", "business_date"], "left")
        .join(companion_daily, ["product", "business_date"], "left")
        .fillna(0, ["quantity", "sales", "group_sales", "companion_sales"])
        .withColumns(
            column_exprs(during="business_date BETWEEN promo_start AND promo_end")
        )
        .join(promo_dates, ["product", "business_date"], "left")
        .filter("during OR on_offer IS NULL")
    )
    return analysis_days.groupBy(*promotions.columns).agg(
        *aliased_columns(**_effect_aggregates())
    )


def _effect_aggregates() -> dict[str, str]:
    promo_checks = sum_if("during", "checks")

    def uplift_expr(metric: str) -> str:
        baseline_rate = ratio(
            sum_if("NOT during", metric), sum_if("NOT during", "checks")
        )
        return f"{sum_if('during', metric)} - {promo_checks} * {baseline_rate}"

    affected_sales = "group_sales + companion_sales"
    baseline_stddev = f"stddev(IF(during, NULL, ({affected_sales}) / checks))"
    sample_size_factor = (
        f"sqrt({ratio('count(*)', 'count_if(during) * count_if(NOT during)')})"
    )
    return {
        "promo_quantity": sum_if("during", "quantity"),
        "promo_sales": sum_if("during", "sales"),
        "extra_quantity": uplift_expr("quantity"),
        "own_effect": uplift_expr("sales"),
        "similar_products_effect": uplift_expr("group_sales - sales"),
        "companions_effect": uplift_expr("companion_sales"),
        "net_effect": uplift_expr(affected_sales),
        "net_effect_error": f"{promo_checks} * {baseline_stddev} * {sample_size_factor}",
    }
