"""Product pair affinity, frequent itemsets, association rules and product families."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame

from tillroll.baskets.counting import FrequentBaskets
from tillroll.functions.columns import column_exprs, aliased_columns, sum_columns
from tillroll.functions.numbers import exact_product, fraction_sort_key, ratio
from tillroll.scale.graphs import find_root_nodes
from tillroll.scale.joins import broadcast_or_salted_join
from tillroll.scale.scratch import checkpointed, staged


def compute_pair_affinity(
    check_products: DataFrame, min_checks: int = 3, one_in: int = 2000
) -> DataFrame:
    """Compute lift and confidence in both directions for frequent product pairs.

    The two products in each pair are in code point order.
    """
    frequent = FrequentBaskets.of(check_products, min_checks, one_in)
    pairs = frequent.pairs().withColumnRenamed("check_count", "pair_checks")
    lift = ratio(
        exact_product("pair_checks", str(frequent.check_count)),
        exact_product("a_checks", "b_checks"),
    )
    return (
        pairs.join(frequent.product_counts.toDF("product_a", "a_checks"), "product_a")
        .join(frequent.product_counts.toDF("product_b", "b_checks"), "product_b")
        .selectExpr(
            *pairs.columns,
            "a_checks",
            "b_checks",
            "pair_checks / a_checks AS confidence_a_to_b",
            "pair_checks / b_checks AS confidence_b_to_a",
            f"{lift} AS lift",
        )
    )


def cluster_product_families(pairs: DataFrame) -> DataFrame:
    """Cluster products into families by linking each to its highest-lift partner.

    ``pairs`` is the output of :func:`compute_pair_affinity`. Lift is symmetric and tie-breaking is
    consistent, so every path of best partners ends in a two-node cycle. Removing one edge of that
    cycle leaves one tree per family.
    """
    directed_pairs_expr = """stack(2, product_a, product_b, b_checks, product_b, product_a, a_checks)
                   AS (product, best_partner, partner_checks)"""
    # For a given product, lift is proportional to this fraction.
    lift_sort_key = fraction_sort_key("pair_checks", "partner_checks")
    partner_rank = f"row_number() OVER (PARTITION BY product ORDER BY {lift_sort_key} DESC, best_partner)"
    best_partners = checkpointed(
        pairs.selectExpr("pair_checks", directed_pairs_expr)
        .withColumns(column_exprs(place=partner_rank))
        .filter("place = 1")
        .select("product", "best_partner")
    )
    edges = best_partners.join(
        best_partners.toDF("best_partner", "its_choice"), "best_partner"
    ).selectExpr(
        "product AS node",
        "IF(its_choice = product AND product < best_partner, NULL, best_partner) AS next",
    )
    members = find_root_nodes(edges).selectExpr("node AS product", "root")
    families = members.groupBy("root").agg(
        *aliased_columns(family="min(product)", family_size="count(*)")
    )
    return best_partners.join(members, "product").join(families, "root").drop("root")


def mine_frequent_itemsets(frequent: FrequentBaskets) -> DataFrame:
    """Return frequent itemsets of every size, with their check count and support.

    Baskets are stored as ``(prefix, tail)`` rows: a frequent itemset in the basket, and the
    subsequent products that could extend it. Each iteration joins these rows to the previous
    iteration's itemsets on the prefix, then moves one product from the tail to the prefix.
    Identical rows are aggregated, and no single process collects all itemsets or all baskets that
    share a product.
    """
    frequent = replace(frequent, baskets=staged(frequent.baskets))
    initial_baskets = frequent.baskets.selectExpr(
        "CAST(array() AS ARRAY<STRING>) AS prefix",
        "products AS tail",
        "1L AS check_count",
    )
    baskets = _extend_prefixes(initial_baskets)
    pairs = frequent.pairs().withColumnRenamed("product_b", "last")
    itemsets = staged(
        pairs.selectExpr("array(product_a) AS prefix", "last", "check_count")
    )
    itemsets_by_size = [
        frequent.product_counts.selectExpr("array(product) AS products", "check_count")
    ]
    while not itemsets.isEmpty():
        itemsets_by_size.append(
            itemsets.selectExpr("array_append(prefix, last)", "check_count")
        )
        extensions = itemsets.groupBy("prefix").agg(
            *aliased_columns(endings="collect_list(last)")
        )
        pruned_baskets = broadcast_or_salted_join(
            baskets, staged(extensions), ["prefix"]
        ).withColumns(column_exprs(tail="sort_array(array_intersect(endings, tail))"))
        baskets = staged(
            _extend_prefixes(pruned_baskets)
            .groupBy("prefix", "tail")
            .agg(*sum_columns("check_count"))
        )
        itemsets = staged(
            baskets.selectExpr("prefix", "explode(tail) AS last", "check_count")
            .groupBy("prefix", "last")
            .agg(*sum_columns("check_count"))
            .filter(f"check_count >= {frequent.threshold}")
        )
    return reduce(DataFrame.union, itemsets_by_size).selectExpr(
        "products",
        "size(products) AS set_size",
        "check_count",
        f"{ratio('check_count', str(frequent.check_count))} AS support",
    )


def _extend_prefixes(baskets: DataFrame) -> DataFrame:
    """Extend the prefix with each tail product except the last, emitting one row per extension.

    The products that follow the appended product become the new tail.
    """
    extensions_expr = (
        "posexplode(slice(tail, 1, greatest(size(tail) - 1, 0))) AS (place, product)"
    )
    return baskets.selectExpr("*", extensions_expr).selectExpr(
        "array_append(prefix, product) AS prefix",
        "slice(tail, place + 2, size(tail)) AS tail",
        "check_count",
    )


def mine_association_rules(
    frequent: FrequentBaskets, min_confidence_pct: int = 30
) -> DataFrame:
    """Return ``ordered -> suggestion`` rules that meet the minimum confidence and have lift > 1."""
    itemsets = mine_frequent_itemsets(frequent)
    lift_numerator = exact_product("check_count", str(frequent.check_count))
    lift_denominator = exact_product("ordered_checks", "suggestion_checks")
    return (
        itemsets.filter("set_size > 1")
        .selectExpr("products", "check_count", "explode(products) AS suggestion")
        .withColumns(column_exprs(ordered="array_remove(products, suggestion)"))
        .join(
            itemsets.selectExpr("products AS ordered", "check_count AS ordered_checks"),
            "ordered",
        )
        .join(
            frequent.product_counts.toDF("suggestion", "suggestion_checks"),
            "suggestion",
        )
        .filter(f"100 * check_count >= {min_confidence_pct:d} * ordered_checks")
        .filter(f"{lift_numerator} > {lift_denominator}")
        .selectExpr(
            "ordered",
            "suggestion",
            "check_count",
            "check_count / ordered_checks AS confidence",
            f"{ratio(lift_numerator, lift_denominator)} AS lift",
        )
    )
