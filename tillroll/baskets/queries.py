"""Market basket query entry points that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.baskets import affinity, sketches
from tillroll.baskets.counting import FrequentBaskets, held_products
from tillroll.inputs import Inputs
from tillroll.scale.scratch import resolve_output_folder


def _held(spark: SparkSession, data_dir: str) -> DataFrame:
    return held_products(Inputs(spark, data_dir).baskets)


def _load_frequent_baskets(spark: SparkSession, data_dir: str) -> FrequentBaskets:
    return FrequentBaskets.of(_held(spark, data_dir), min_checks=5, one_in=500)


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs frequently bought on the same check, with confidence and lift."""
    return affinity.compute_pair_affinity(_held(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products that sell together into families, for menu layout and bundles."""
    return affinity.cluster_product_families(
        affinity.compute_pair_affinity(_held(spark, data_dir))
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets with at least 0.2% support, as candidates for set menus."""
    return affinity.mine_frequent_itemsets(_load_frequent_baskets(spark, data_dir))


def upsell_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules for point-of-sale upsell prompts."""
    return affinity.mine_association_rules(_load_frequent_baskets(spark, data_dir))


def approx_product_penetration(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a sketch per product and month, then estimate product reach from the sketches alone."""
    inputs = Inputs(spark, data_dir)
    reach_sketches = sketches.reach_summaries(inputs.sales, inputs.lookups)
    path = f"{resolve_output_folder(spark, output)}/reach_summaries"
    return sketches.estimate_product_reach(
        sketches.write_summaries(reach_sketches, path, keep_others=False)
    )


def approx_common_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent complete baskets without counting every distinct basket."""
    return sketches.find_common_baskets(_held(spark, data_dir))
