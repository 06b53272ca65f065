"""Incrementally update daily net sales from the order header change feed."""

from pyspark.sql import DataFrame

from tillroll.functions.columns import (
    cast_decimals_to_double,
    column_exprs,
    aliased_columns,
    sum_columns,
)
from tillroll.functions.dates import month_start
from tillroll.operators.extract import net_sales_lines
from tillroll.plans.corrections import apply_header_changes
from tillroll.scale.joins import salted_join
from tillroll.scale.scratch import staged
from tillroll.schemas import ORDER_KEY
from tillroll.sinks.merge_table import MergeTable, id_block_expr
from tillroll.sources.pos import PosTables
from tillroll.streaming.jobs import STREAM, StreamJob, build_key_range_predicate

_SEED = "seed"
_DAILY_KEYS = ("store", "business_date", "order_type")

# Totals are stored as decimals so that rounding errors do not accumulate across batches.
_DECIMAL_TYPE = "DECIMAL(38, 12)"
_TOTALS_SCHEMA = f"""store STRING, business_date DATE, order_type STRING, line_count BIGINT,
    order_count BIGINT, quantity {_DECIMAL_TYPE}, sales {_DECIMAL_TYPE}"""


def corrected_sales_job(changes: DataFrame, pos: PosTables, root: str) -> StreamJob:
    """Apply header corrections to each store's daily line count, order count, quantity and sales.

    The table is seeded from the uncorrected headers. Each batch recomputes only the affected
    orders, retracting their previous contribution and adding the new one. Redelivered or stale
    changes therefore have no net effect, and days with no remaining lines are removed.
    """
    spark = changes.sparkSession
    totals = MergeTable(
        spark, f"{root}/totals", _TOTALS_SCHEMA, month_start("business_date")
    )
    change_log = MergeTable(
        spark, f"{root}/log", changes.schema, id_block_expr("order_key")
    )
    if not totals.holds(_SEED, 0):
        uncorrected = pos._replace(order_headers=_with_sign(pos.order_headers, 1))
        totals.merge(_aggregate_daily_totals(uncorrected), _apply_deltas, _SEED)

    def apply_corrections(batch_df: DataFrame, batch_id: int) -> None:
        new_changes = staged(batch_df)
        # The change log is written last, so it holds only prior batches until the totals commit.
        if not totals.holds(STREAM, batch_id):
            totals.merge(
                _compute_deltas(pos, change_log.read(near=new_changes), new_changes),
                _apply_deltas,
                STREAM,
                batch_id,
            )
        change_log.append(new_changes, lambda df: df.distinct(), STREAM, batch_id)

    return StreamJob(
        changes, root, apply_corrections, lambda: cast_decimals_to_double(totals.read())
    )


def _compute_deltas(
    pos: PosTables, prior_changes: DataFrame, new_changes: DataFrame
) -> DataFrame:
    """Compute daily deltas for ``new_changes``, relative to the totals after ``prior_changes``."""
    range_predicate = build_key_range_predicate(new_changes)
    affected_orders = staged(new_changes.select(*ORDER_KEY).distinct())
    headers, prior_changes = (
        salted_join(table.filter(range_predicate), affected_orders, ORDER_KEY, "semi")
        for table in (pos.order_headers, prior_changes)
    )
    prior_headers = staged(apply_header_changes(headers, prior_changes))
    signed_headers = staged(
        _with_sign(prior_headers, -1).unionByName(
            _with_sign(apply_header_changes(prior_headers, new_changes), 1)
        )
    )
    return _aggregate_daily_totals(
        PosTables(pos.order_lines.filter(range_predicate), signed_headers, pos.branches)
    )


def _with_sign(headers: DataFrame, sign: int) -> DataFrame:
    return headers.withColumns(column_exprs(sign=str(sign)))


def _aggregate_daily_totals(pos: PosTables) -> DataFrame:
    """Aggregate daily totals, weighting each line by the ``sign`` of its header."""
    amount_columns = ("quantity", "sales")
    order_aggs = {
        c: f"sign * coalesce(sum(nanvl({c}, NULL)), 0D)" for c in amount_columns
    }
    daily_aggs = {c: f"sum(CAST({c} AS {_DECIMAL_TYPE}))" for c in amount_columns}
    return (
        net_sales_lines(pos, "source_db", "sign")
        .groupBy(*_DAILY_KEYS, "source_db", "check_id", "sign")
        .agg(*aliased_columns(line_count="sign * count(*)", **order_aggs))
        .groupBy(*_DAILY_KEYS)
        .agg(
            *aliased_columns(
                line_count="sum(line_count)", order_count="sum(sign)", **daily_aggs
            )
        )
    )


def _apply_deltas(stored: DataFrame, moves: DataFrame) -> DataFrame:
    metrics = sum_columns("line_count", "order_count", "quantity", "sales")
    return (
        stored.unionByName(moves)
        .groupBy(*_DAILY_KEYS)
        .agg(*metrics)
        .filter("line_count > 0")
    )
