"""Entry points that run each model on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.baskets.counting import held_products
from tillroll.inputs import Inputs
from tillroll.models.classifiers import predict_dessert_probability, predict_order_types
from tillroll.models.forecasts import demand_forecast, visitor_forecast
from tillroll.models.missing_days import estimate_missing_checks
from tillroll.models.product_types import type_suggestions
from tillroll.models.promotions import estimate_promotion_effects
from tillroll.models.recommendations import evaluate_leave_one_out
from tillroll.models.segments import segment_centres, segment_checks
from tillroll.models.suspicion import order_losses, rank_suspicious_orders
from tillroll.operators.queries import unmatched_products
from tillroll.scale.scratch import resolve_output_folder


def forecast_store_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each store's daily visitors two weeks ahead, alongside the actuals."""
    return visitor_forecast(Inputs(spark, data_dir).checks)


def forecast_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one week of demand per store and product, alongside the actuals."""
    inputs = Inputs(spark, data_dir)
    return demand_forecast(inputs.sales, inputs.lookups)


def dessert_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict how likely each recent Alacarte check is to include a dessert, to target offers."""
    return predict_dessert_probability(Inputs(spark, data_dir).checks)


def impute_order_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each Undefined check as Alacarte or Package so that reports can count it."""
    return predict_order_types(Inputs(spark, data_dir).checks)


def check_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each check to one of six segments, and write their centroids and sizes to Parquet."""
    segmented = segment_checks(Inputs(spark, data_dir).checks)
    path = f"{resolve_output_folder(spark, output)}/segment_centres"
    segment_centres(segmented).write.mode("overwrite").parquet(path)
    return segmented


def suggest_product_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a product type for each unmatched name, to help resolve validation failures."""
    product_map = Inputs(spark, data_dir).table("product_map")
    return type_suggestions(unmatched_products(spark, data_dir), product_map)


def basket_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products for each recent check, with leave-one-out evaluation."""
    inputs = Inputs(spark, data_dir)
    return evaluate_leave_one_out(held_products(inputs.baskets), inputs.checks)


def missing_day_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the checks that a store lost or failed to upload on each day of a trading gap."""
    return estimate_missing_checks(Inputs(spark, data_dir).sales)


def promotion_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the net sales uplift of each temporary price cut, including cross-product effects."""
    inputs = Inputs(spark, data_dir)
    return estimate_promotion_effects(inputs.pos, inputs.lookups)


def suspicious_order_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all orders by how unusual their voids, refunds, prices, discounts and edits are."""
    inputs = Inputs(spark, data_dir)
    table_names = ("order_lines", "order_headers", "header_changes")
    return rank_suspicious_orders(order_losses(*map(inputs.table, table_names)))
