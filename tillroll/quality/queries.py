"""Data quality audit entry points that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.columns import cast_decimals_to_double
from tillroll.inputs import Inputs
from tillroll.operators.sales import reportable_lines
from tillroll.period import DEFAULT_PERIOD, Period
from tillroll.quality import lookups, orders, sales, spelling


def extract_loss_audit(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count the raw lines kept by the month's extract, and the dropped lines by reason."""
    return orders.count_lines_by_extract_outcome(Inputs(spark, data_dir).pos, period)


def header_line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose header and lines disagree, causing lost or misattributed net sales."""
    inputs = Inputs(spark, data_dir)
    return orders.find_unreconciled_orders(
        inputs.table("order_lines"), inputs.table("order_headers")
    )


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each reversal to prior sales to identify refunds with no original sale."""
    return orders.match_reversals(Inputs(spark, data_dir).table("order_lines"))


def check_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find check IDs spanning stores, order types, dates or hours, and the misattributed sales."""
    return cast_decimals_to_double(
        sales.find_conflicting_check_ids(Inputs(spark, data_dir).sales)
    )


def double_posted_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find checks that are likely duplicates of another check."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        sales.find_duplicate_checks(inputs.sales, inputs.lookups)
    )


def store_trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a store has no sales, indicating closures or missing uploads."""
    return sales.find_trading_gaps(reportable_lines(Inputs(spark, data_dir).sales))


def report_totals_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the product mix, store mix and store summary totals for each store."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        sales.reconcile_sales_totals(inputs.sales, inputs.lookups)
    )


def profile_sales_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, missing and distinct counts for every column of the sales inputs."""
    inputs = Inputs(spark, data_dir)
    table_names = ("sales_export", "order_lines", "order_headers")
    return sales.profile_tables({name: inputs.table(name) for name in table_names})


def lookup_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, incomplete and unused lookup entries, with the affected sales."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        lookups.find_coverage_gaps(inputs.sales, inputs.lookups)
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products and stores split across report rows by names that differ only in case."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        lookups.find_case_variants(inputs.sales, inputs.lookups)
    )


def resolve_alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each alias to its final name, flag cycles and count the affected lines."""
    inputs = Inputs(spark, data_dir)
    return lookups.alias_chains(inputs.sales, inputs.lookups)


def suggest_product_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest known product by edit distance for each unmatched name."""
    inputs = Inputs(spark, data_dir)
    return spelling.suggest_aliases(inputs.sales, inputs.lookups)
