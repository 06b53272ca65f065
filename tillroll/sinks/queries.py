"""Standalone queries for the publishing steps. Each returns the output as a consumer sees it."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.inputs import Inputs
from tillroll.operators.queries import (
    extract_sales,
    hourly_visitors,
    product_mix,
    store_summary,
)
from tillroll.operators.visitors import visitor_summary
from tillroll.period import DEFAULT_PERIOD, Period
from tillroll.scale.scratch import resolve_output_folder
from tillroll.sinks import layouts, reports
from tillroll.sources.sales_csv import read_sales_csv


def order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store summary in its published sort order."""
    return layouts.order_report(store_summary(spark, data_dir), layouts.STORE_SUMMARY)


def label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visitor summary by party size, with its published column labels."""
    summary = visitor_summary(Inputs(spark, data_dir).checks)
    return layouts.label_report(summary, layouts.VISITOR_SUMMARY)


def write_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Write the product mix to its period partition and read it back."""
    root = resolve_output_folder(spark, output)
    reports.write_report(
        product_mix(spark, data_dir), layouts.PRODUCT_MIX, root, period
    )
    return reports.read_report(spark, layouts.PRODUCT_MIX, root, period)


def write_sales_snapshot(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Write the monthly sales extract as a CSV snapshot and read it back."""
    sales = extract_sales(spark, data_dir, period)
    root = resolve_output_folder(spark, output)
    return read_sales_csv(spark, reports.write_sales_snapshot(sales, root, period))


def write_hourly_visitors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Write the hourly visitors report as partitioned CSV and read it back."""
    root = resolve_output_folder(spark, output)
    reports.write_hourly_visitors(hourly_visitors(spark, data_dir), root, period)
    return reports.read_hourly_visitors(spark, root, period)
