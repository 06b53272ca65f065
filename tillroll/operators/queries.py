"""Run individual steps of the monthly job to inspect a data directory, without publishing."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.columns import cast_decimals_to_double, aliased_columns
from tillroll.functions.names import match_key
from tillroll.inputs import Inputs
from tillroll.operators import enrich, extract, mix, sales, stores, visitors
from tillroll.period import DEFAULT_PERIOD, Period
from tillroll.scale.scratch import checkpointed


def filter_extract_window(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the order lines in the month's extract window."""
    return extract.filter_extract_window(
        Inputs(spark, data_dir).table("order_lines"), period
    )


def drop_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-deleted lines of non-deleted orders, joined to their header and branch."""
    pos = Inputs(spark, data_dir).pos
    lines, headers = extract.drop_deleted(pos.order_lines, pos.order_headers)
    return extract.join_order_lines(lines, headers, pos.branches)


def join_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join order lines to their header and branch, including deleted records."""
    return extract.join_order_lines(*Inputs(spark, data_dir).pos)


def with_business_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order headers with their business date and clock hour."""
    return extract.with_business_time(Inputs(spark, data_dir).table("order_headers"))


def with_order_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order headers with their order type label."""
    return extract.with_order_type(Inputs(spark, data_dir).table("order_headers"))


def with_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return joined order lines with their prorated share of the order's amount due."""
    return extract.with_net_sales(join_order_lines(spark, data_dir))


def extract_sales(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Extract one business month of net sales lines from the order tables."""
    return extract.extract_sales(Inputs(spark, data_dir).pos, period)


def conform_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the sales export to the common sales schema, replacing NaN with null."""
    return cast_decimals_to_double(sales.conform_sales(Inputs(spark, data_dir).sales))


def filter_business_month(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the exported sales lines for one business month."""
    return sales.filter_business_month(conform_sales(spark, data_dir), period)


def union_sales(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Union a month's lines from the databases and the export, keeping duplicates."""
    return sales.union_sales(
        extract_sales(spark, data_dir, period),
        filter_business_month(spark, data_dir, period),
    )


def consolidate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales lines by store, date, hour, check, order type and product."""
    return cast_decimals_to_double(
        sales.consolidate_sales(Inputs(spark, data_dir).sales)
    )


def first_match_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated product lookup with each product's count of exported sales lines."""
    inputs = Inputs(spark, data_dir)
    line_counts = inputs.sales.groupBy(
        *aliased_columns(match_key=match_key("product"))
    ).count()
    products = enrich.first_match_lookup(inputs.lookups.product_map, "product")
    return products.join(line_counts, "match_key", "left").selectExpr(
        *inputs.lookups.product_map.columns, "coalesce(count, 0) AS sold_lines"
    )


def apply_product_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consolidated lines with product aliases applied."""
    alias_map = Inputs(spark, data_dir).table("alias_map")
    return enrich.apply_product_aliases(consolidate_sales(spark, data_dir), alias_map)


def classify_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consolidated, aliased lines with their product's taxonomy."""
    product_map = Inputs(spark, data_dir).table("product_map")
    return enrich.classify_products(apply_product_aliases(spark, data_dir), product_map)


def classify_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consolidated lines with their store's ownership and region."""
    store_map = Inputs(spark, data_dir).table("store_map")
    return enrich.classify_stores(consolidate_sales(spark, data_dir), store_map)


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consolidated lines with aliases applied and all product and store attributes added."""
    return enrich.enrich_sales(
        consolidate_sales(spark, data_dir), Inputs(spark, data_dir).lookups
    )


def unmatched_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sold product names that are missing from the product lookup after aliasing."""
    inputs = Inputs(spark, data_dir)
    product_totals = sales.sum_sales(inputs.sales, "product")
    return enrich.unmatched_products(
        enrich.enrich_products(product_totals, inputs.lookups)
    )


def product_segment_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum quantity and sales by product, ownership and order type."""
    return cast_decimals_to_double(
        mix.product_segment_sales(Inputs(spark, data_dir).mix_totals)
    )


def store_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum quantity and sales by product, store and order type."""
    return cast_decimals_to_double(
        mix.store_product_sales(Inputs(spark, data_dir).mix_totals)
    )


def product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's quantity and sales, pivoted by ownership and channel."""
    return cast_decimals_to_double(mix.product_mix(Inputs(spark, data_dir).mix_totals))


def monthly_product_mix(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Build a month's product mix directly from the order tables, as a single lazy plan."""
    totals = mix.mix_totals(
        extract_sales(spark, data_dir, period), Inputs(spark, data_dir).lookups
    )
    return mix.product_mix(totals)


def store_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zero-filled pivot of products by store, in long format."""
    return mix.store_mix(checkpointed(Inputs(spark, data_dir).mix_totals)).long()


def rollup_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per check, with its sales and the units of each product type."""
    return cast_decimals_to_double(Inputs(spark, data_dir).checks)


def with_day_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each check as Weekday, Friday or Weekend."""
    return visitors.with_day_group(rollup_checks(spark, data_dir))


def with_party_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each check with its party-size bucket."""
    return visitors.with_party_size(rollup_checks(spark, data_dir))


def store_channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's sales and visitors by channel."""
    return cast_decimals_to_double(
        stores.store_channel_totals(Inputs(spark, data_dir).checks)
    )


def store_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's days open and check count by channel."""
    return stores.store_activity(Inputs(spark, data_dir).checks)


def with_store_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's metrics by channel and in total."""
    metrics = stores.store_figures(Inputs(spark, data_dir).checks)
    return cast_decimals_to_double(stores.with_store_totals(metrics))


def with_store_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's metrics and totals, with visitors per day and per check."""
    return stores.with_store_ratios(with_store_totals(spark, data_dir))


def store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store scorecard as published."""
    return cast_decimals_to_double(stores.store_summary(Inputs(spark, data_dir).checks))


def store_summary_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorecard with daily visitors over all open days, covering takeaway-only stores."""
    checks = Inputs(spark, data_dir).checks
    return cast_decimals_to_double(stores.store_summary(checks, corrected=True))


def party_size_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the units of each product type by party size."""
    return visitors.party_size_totals(Inputs(spark, data_dir).checks)


def visitor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the party-size report as published."""
    return visitors.visitor_summary(Inputs(spark, data_dir).checks)


def visitor_summary_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the party-size report with its percentage computed from all checks in each group."""
    return visitors.visitor_summary(Inputs(spark, data_dir).checks, corrected=True)


def attach_rate(
    spark: SparkSession,
    data_dir: str,
    base: str = "dessert",
    attached: str = "hot_drink",
) -> DataFrame:
    """Return the share of checks with ``base`` that also have ``attached``, by exact party size."""
    return visitors.attach_rate(Inputs(spark, data_dir).checks, base, attached)


def soup_beverage_attach_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of checks with soup that also have a beverage, by exact party size."""
    return attach_rate(spark, data_dir, "soup", "beverage")


def hourly_visitors_by_order_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum visitors by day group, order type and hour."""
    return visitors.hourly_visitors_by_order_type(Inputs(spark, data_dir).checks)


def hourly_visitors_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum visitors by day group and hour."""
    return visitors.hourly_visitors_total(Inputs(spark, data_dir).checks)


def hourly_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly visitors by order type and in total, in one DataFrame."""
    return visitors.hourly_visitors(Inputs(spark, data_dir).checks)
