"""Analytics query entry points that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import guests, menu, peers, prices, service, stores
from tillroll.functions.columns import cast_decimals_to_double
from tillroll.inputs import Inputs
from tillroll.period import DEFAULT_PERIOD, Period


def daily_store_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily store metrics with rolling 7-day, 7-day lagged and month-to-date sales."""
    return cast_decimals_to_double(
        stores.compute_daily_trend(Inputs(spark, data_dir).checks)
    )


def daily_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in daily sales for each store and day group."""
    return stores.detect_outlier_days(Inputs(spark, data_dir).sales)


def region_ownership_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals by region, ownership and order type, with all subtotals."""
    return cast_decimals_to_double(
        stores.build_monthly_cube(Inputs(spark, data_dir).checks)
    )


def same_store_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute like-for-like monthly sales growth by region and ownership."""
    return stores.compute_like_for_like_growth(Inputs(spark, data_dir).checks)


def store_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by monthly sales and include the previous month's rank."""
    return cast_decimals_to_double(
        stores.rank_stores_by_sales(Inputs(spark, data_dir).checks)
    )


def menu_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales and check penetration at each level of the menu hierarchy."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        menu.roll_up_menu_hierarchy(inputs.sales, inputs.lookups)
    )


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per store and month."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(menu.find_best_sellers(inputs.sales, inputs.lookups))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative sales share within their product type."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        menu.assign_abc_classes(inputs.sales, inputs.lookups)
    )


def price_volume_bridge(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Decompose each product's month-on-month sales change into volume and price effects."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        menu.compute_price_volume_variance(inputs.sales, inputs.lookups, period)
    )


def own_vs_franchise_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the product group mix per 100 visitors of company-owned and franchised stores."""
    return menu.compute_ownership_mix(Inputs(spark, data_dir).mix_totals)


def assortment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find common products that a store never sells and estimate the missed sales."""
    inputs = Inputs(spark, data_dir)
    return menu.find_missing_common_products(inputs.sales, inputs.lookups)


def store_mix_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each store's three nearest neighbours by product mix similarity."""
    inputs = Inputs(spark, data_dir)
    return peers.find_nearest_stores(inputs.sales, inputs.lookups)


def attach_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per store, how often a check with one product type also contains another."""
    return guests.compute_attach_rates(Inputs(spark, data_dir).checks)


def spend_per_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of spend per visitor by store and order type."""
    return guests.compute_spend_percentiles(Inputs(spark, data_dir).checks)


def approx_check_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of check value by month, region and order type."""
    return guests.estimate_check_value_quantiles(Inputs(spark, data_dir).checks)


def store_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each store's busiest three hours by day group, for shift planning."""
    return guests.find_peak_hours(Inputs(spark, data_dir).checks)


def audit_check_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible weighted sample of checks per store and month for auditing."""
    return cast_decimals_to_double(
        guests.sample_checks_for_audit(Inputs(spark, data_dir).checks)
    )


def menu_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each item's list price history from order line prices."""
    price_points = prices.aggregate_price_points(
        Inputs(spark, data_dir).table("order_lines")
    )
    return prices.build_price_periods(prices.compute_daily_prices(price_points))


def branch_price_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which branches deviate from the chain's daily price, and by how much."""
    return prices.compute_price_compliance(Inputs(spark, data_dir).table("order_lines"))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of each item's share of units sold."""
    return prices.estimate_price_elasticities(
        Inputs(spark, data_dir).table("order_lines")
    )


def branch_discounts_and_voids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gross-to-net sales breakdown per branch and month."""
    inputs = Inputs(spark, data_dir)
    return prices.summarize_discounts_and_voids(
        inputs.table("order_lines"), inputs.table("order_headers")
    )


def peak_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrently open orders per branch and business day."""
    return service.find_peak_open_orders(Inputs(spark, data_dir).table("order_lines"))


def course_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median time from order opening to each product type's first line, by branch."""
    inputs = Inputs(spark, data_dir)
    return service.compute_course_wait_times(
        inputs.table("order_lines"), inputs.lookups
    )
