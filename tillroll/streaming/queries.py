"""Queries that run the streaming jobs by replaying a data directory. Each returns its final table.

A replay always starts from scratch in the cluster's shared directory. To consume a live feed and
resume after a restart, pass the job a stream from ``read_file_stream`` and a persistent ``root``.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.columns import cast_decimals_to_double
from tillroll.inputs import Inputs
from tillroll.scale.scratch import new_shared_path
from tillroll.streaming import branches, corrections, orders, sales
from tillroll.streaming.sources import replay_table


def stream_sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert streaming order lines to net sales lines, writing each exactly once."""
    lines = replay_table(spark, data_dir, "order_lines")
    pos = Inputs(spark, data_dir).pos
    root = new_shared_path(spark, "stream")
    return orders.sales_ingest_job(
        lines, pos.order_headers, pos.branches, root
    ).catch_up()


def stream_line_header_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the line and header streams and compute net sales, regardless of arrival order."""
    lines, headers = (
        replay_table(spark, data_dir, t) for t in ("order_lines", "order_headers")
    )
    return orders.line_header_match_job(
        lines, headers, new_shared_path(spark, "stream")
    ).catch_up()


def stream_unmatched_product_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track product names missing from the lookup, alerting on the first sale of each."""
    lines = replay_table(spark, data_dir, "order_lines")
    lookups = Inputs(spark, data_dir).lookups
    return orders.unmatched_alerts_job(
        lines, lookups, new_shared_path(spark, "stream")
    ).catch_up()


def stream_header_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each corrected order's latest state and change counts, ignoring duplicate events."""
    changes = replay_table(spark, data_dir, "header_changes")
    return orders.header_changes_job(
        changes, new_shared_path(spark, "stream")
    ).catch_up()


def stream_corrected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each store's daily net sales as orders are voided, repriced or redated."""
    changes = replay_table(spark, data_dir, "header_changes")
    pos = Inputs(spark, data_dir).pos
    return corrections.corrected_sales_job(
        changes, pos, new_shared_path(spark, "stream")
    ).catch_up()


def stream_hourly_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain visitor and sales totals by store, business date and hour."""
    lines = replay_table(spark, data_dir, "sales_export")
    lookups = Inputs(spark, data_dir).lookups
    job = sales.hourly_visitors_job(lines, lookups, new_shared_path(spark, "stream"))
    return cast_decimals_to_double(job.catch_up())


def stream_check_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert checks as their sales lines arrive."""
    lines = replay_table(spark, data_dir, "sales_export")
    lookups = Inputs(spark, data_dir).lookups
    job = sales.check_upsert_job(lines, lookups, new_shared_path(spark, "stream"))
    return cast_decimals_to_double(job.catch_up())


def stream_branch_sales_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each branch's sales and voids over a one-hour window sliding every 15 minutes."""
    lines = replay_table(spark, data_dir, "order_lines")
    return branches.sales_pace_job(lines, new_shared_path(spark, "stream")).catch_up()


def stream_trading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each branch's trading activity to show actual opening hours and outages."""
    lines = replay_table(spark, data_dir, "order_lines")
    return branches.trading_sessions_job(
        lines, new_shared_path(spark, "stream")
    ).catch_up()
