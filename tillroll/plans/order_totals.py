"""Maintain a table of order totals, updated incrementally by each load of order lines."""

from pyspark.sql import Column, DataFrame, SparkSession

from tillroll.functions.columns import column_exprs, aliased_columns, sum_columns
from tillroll.functions.dates import month_start
from tillroll.operators.extract import live_lines
from tillroll.period import Period
from tillroll.scale.scratch import staged
from tillroll.schemas import ORDER_KEY
from tillroll.sinks.merge_table import MergeTable, id_block_expr

_TOTALS_SCHEMA = """source_db STRING, order_key BIGINT, line_count BIGINT, quantity DOUBLE, gross DOUBLE,
    first_line_ts TIMESTAMP_NTZ, last_line_ts TIMESTAMP_NTZ, load_count INT"""


class OrderTotals:
    """Totals per order. Loads are idempotent and may arrive in any order."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = MergeTable(
            spark, f"{root}/order_totals", _TOTALS_SCHEMA, id_block_expr("order_key")
        )

    def add_load(self, load_name: str, lines: DataFrame) -> None:
        """Aggregate the live lines of one load and upsert them into the order totals."""
        self._table.merge(_aggregate_order_lines(lines), _merge_totals, feed=load_name)

    def add_monthly_loads(self, lines: DataFrame) -> None:
        """Merge lines from closed months as one load per calendar month, named like ``2023-06``.

        The lines are scanned once, regardless of how many months they span.
        """
        monthly_totals = staged(
            _aggregate_order_lines(
                lines, *aliased_columns(month=month_start("date(line_ts)"))
            ),
            "month",
        )
        for (month,) in sorted(monthly_totals.select("month").distinct().collect()):
            load = monthly_totals.filter(f"month = DATE '{month}'").drop("month")
            self._table.merge(load, _merge_totals, feed=str(Period.containing(month)))

    def totals(self) -> DataFrame:
        """Return current totals. ``gross`` is rounded only on read to avoid cumulative error."""
        return self._table.read().withColumns(column_exprs(gross="round(gross, 2)"))


def _aggregate_order_lines(lines: DataFrame, *load_keys: Column) -> DataFrame:
    agg_exprs = aliased_columns(
        line_count="count(*)",
        quantity="coalesce(sum(quantity), 0D)",
        gross="coalesce(sum(extended_price), 0D)",
        first_line_ts="min(line_ts)",
        last_line_ts="max(line_ts)",
        load_count="1",
    )
    return (
        live_lines(lines, "order_key", "line_ts")
        .groupBy(*load_keys, *ORDER_KEY)
        .agg(*agg_exprs)
    )


def _merge_totals(stored: DataFrame, load: DataFrame) -> DataFrame:
    return (
        stored.unionByName(load)
        .groupBy(*ORDER_KEY)
        .agg(
            *sum_columns("line_count", "quantity", "gross"),
            *aliased_columns(
                first_line_ts="min(first_line_ts)",
                last_line_ts="max(last_line_ts)",
                load_count="sum(load_count)",
            ),
        )
    )
