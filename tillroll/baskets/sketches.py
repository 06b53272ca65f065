"""Approximate basket metrics from mergeable sketches, for when exact counts are too expensive."""

from pyspark.sql import DataFrame

from tillroll.functions.columns import aliased_columns
from tillroll.functions.dates import month_label, month_start
from tillroll.operators.enrich import apply_product_aliases
from tillroll.operators.sales import consolidate_sales
from tillroll.scale.joins import broadcast_if_small
from tillroll.scale.scratch import staged
from tillroll.sources.lookups import Lookups

# 2^14 HyperLogLog registers: at most 16 kB per sketch, with a standard error of 0.8%.
REGISTER_BITS = 14

# Number of intermediate groups for merging per-task frequent-items sketches before the final merge.
MERGE_GROUPS = 64


def reach_summaries(sales: DataFrame, lookups: Lookups) -> DataFrame:
    """Return ``(product, month, summary)`` with a HyperLogLog sketch of the product's check IDs."""
    return (
        apply_product_aliases(
            consolidate_sales(sales).filter("quantity > 0"), lookups.alias_map
        )
        .groupBy("product", *aliased_columns(month_start=month_start("business_date")))
        .agg(*aliased_columns(summary=f"hll_sketch_agg(check_id, {REGISTER_BITS})"))
        .selectExpr("product", f"{month_label('month_start')} AS month", "summary")
    )


def write_summaries(
    sketches: DataFrame, path: str, keep_others: bool = True
) -> DataFrame:
    """Overwrite the month partitions that the sketches cover and return all stored sketches.

    If ``keep_others`` is false, all other partitions are deleted.
    """
    overwrite_mode = "dynamic" if keep_others else "static"
    writer = sketches.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    )
    writer.partitionBy("month").parquet(path)
    return sketches.sparkSession.read.schema(sketches.schema).parquet(path)


def estimate_product_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct checks per product and overall, by month and across ``all`` months."""
    estimate_expr = "hll_sketch_estimate(hll_union_agg(summary))"
    period_sketches = sketches.selectExpr(
        "product", "summary", "explode(array(month, 'all')) AS period"
    )
    period_totals = period_sketches.groupBy("period").agg(
        *aliased_columns(approx_period_checks=estimate_expr)
    )
    return (
        period_sketches.groupBy("product", "period")
        .agg(*aliased_columns(approx_checks=estimate_expr))
        .join(period_totals, "period")
        .select("product", "period", "approx_checks", "approx_period_checks")
    )


def find_common_baskets(check_products: DataFrame, one_in: int = 500) -> DataFrame:
    """Return complete baskets making up at least ``1 / one_in`` of checks, with estimated counts.

    Each basket is hashed and added to a frequent-items sketch. With twelve counters for every
    basket that can qualify, the sketch never underestimates, and overestimates by less than a
    quarter of the threshold. Product lists are looked up only for the reported baskets.
    """
    check_products = staged(check_products)
    basket_hashes = staged(
        check_products.groupBy("check_id").agg(
            *aliased_columns(basket="bit_xor(xxhash64(product))")
        )
    )
    num_counters = 12 * one_in
    common_baskets = staged(
        basket_hashes.selectExpr(
            "basket", f"spark_partition_id() % {MERGE_GROUPS} AS merge_group"
        )
        .groupBy("merge_group")
        .agg(
            *aliased_columns(
                sketch=f"approx_top_k_accumulate(basket, {num_counters})",
                checks="count(*)",
            )
        )
        # Group by a constant so empty input yields no rows; Spark cannot combine zero sketches.
        .groupBy(*aliased_columns(scope="'all'"))
        .agg(
            *aliased_columns(
                sketch=f"approx_top_k_combine(sketch, {num_counters})",
                checks="sum(checks)",
            )
        )
        .selectExpr("checks", f"inline(approx_top_k_estimate(sketch, {2 * one_in}))")
        .filter(f"count * {one_in} >= checks")
        .selectExpr("item AS basket", "count AS approx_checks")
    )
    representative_checks = staged(
        basket_hashes.join(broadcast_if_small(common_baskets), "basket")
        .groupBy("basket", "approx_checks")
        .agg(*aliased_columns(check_id="min(check_id)"))
    )
    return (
        check_products.join(broadcast_if_small(representative_checks), "check_id")
        .groupBy("check_id", "approx_checks")
        .agg(*aliased_columns(products="sort_array(collect_list(product))"))
        .select("products", "approx_checks")
    )
