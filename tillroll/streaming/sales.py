"""Streaming jobs that aggregate sales lines into hourly totals and checks."""

from pyspark.sql import DataFrame

from tillroll.functions.columns import sum_columns
from tillroll.functions.dates import month_start
from tillroll.operators.checks import (
    merge_checks,
    with_product_type_quantities,
    with_store_attributes,
)
from tillroll.sinks.merge_table import MergeTable, id_block_expr
from tillroll.sources.lookups import Lookups
from tillroll.streaming.jobs import STREAM, StreamJob, build_totals_upsert_job


def hourly_visitors_job(sales: DataFrame, lookups: Lookups, root: str) -> StreamJob:
    """Maintain visitor and sales totals by store, business date and hour."""
    keys = ["store", "business_date", "hour"]
    totals = (
        with_product_type_quantities(sales, lookups)
        .groupBy(*keys)
        .agg(*sum_columns("visitors", "sales"))
    )
    return build_totals_upsert_job(totals, keys, month_start("business_date"), root)


def check_upsert_job(sales: DataFrame, lookups: Lookups, root: str) -> StreamJob:
    """Maintain the checks table. A late line adds to its check and may update its header fields.

    Each batch appends only its partial aggregate for each check. The partial aggregates are merged
    on read or during compaction.
    """

    def aggregate_partial_checks(lines: DataFrame) -> DataFrame:
        return merge_checks(with_product_type_quantities(lines, lookups))

    schema = aggregate_partial_checks(sales).schema
    table = MergeTable(
        sales.sparkSession, f"{root}/checks", schema, id_block_expr("check_id")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(aggregate_partial_checks(batch_df), merge_checks, STREAM, batch_id)

    def read_checks() -> DataFrame:
        return with_store_attributes(merge_checks(table.read()), lookups.store_map)

    return StreamJob(sales, root, write_batch, read_checks)
