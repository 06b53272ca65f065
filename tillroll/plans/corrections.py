"""Apply late voids and corrections to order headers and measure their impact on closed months."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.columns import column_exprs, aliased_columns, sum_if
from tillroll.operators.checks import rollup_checks
from tillroll.operators.extract import extract_all_periods, extract_sales, live_lines
from tillroll.plans.monthly import Publisher
from tillroll.scale.joins import salted_join, prefiltered_semi_join
from tillroll.scale.scratch import checkpointed, staged
from tillroll.schemas import ORDER_KEY, TABLES
from tillroll.sinks.layouts import STORE_SUMMARY
from tillroll.sinks.merge_table import MergeTable, id_block_expr
from tillroll.sinks.reports import read_report
from tillroll.sources.lookups import Lookups
from tillroll.sources.pos import PosTables

HEADER_COLUMNS = (*TABLES["order_headers"].names, "change_id")


def _to_change_schema(headers: DataFrame) -> DataFrame:
    """Conform headers to the change schema. Unchanged headers have a null ``change_id``."""
    if "changed_ts" not in headers.columns:
        headers = headers.withColumns(
            column_exprs(
                change_id="bigint(NULL)", changed_ts="CAST(NULL AS TIMESTAMP_NTZ)"
            )
        )
    return headers.select(*TABLES["header_changes"].names)


def apply_header_changes(headers: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the latest change for each order, replacing all existing rows for that order.

    The result retains ``changed_ts`` and ``change_id``, so applying changes is idempotent and
    order-independent. Only the changed orders are ranked.
    """
    headers = _to_change_schema(headers)
    window_spec = (
        f"PARTITION BY {', '.join(ORDER_KEY)} ORDER BY changed_ts DESC, change_id DESC"
    )
    latest_changes = staged(
        headers.filter("change_id IS NOT NULL")
        .unionByName(changes)
        .withColumns(column_exprs(place=f"row_number() OVER ({window_spec})"))
        .filter("place = 1")
        .drop("place")
    )
    originals = headers.filter("change_id IS NULL")
    changed_keys = latest_changes.select(*ORDER_KEY)
    return latest_changes.unionByName(
        salted_join(originals, changed_keys, ORDER_KEY, "anti")
    )


class HeaderStore:
    """Persistent table of order headers, updated by atomic merges."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        path = f"{root}/order_headers"
        self._table = MergeTable(
            spark, path, TABLES["header_changes"], id_block_expr("order_key")
        )

    def seed(self, headers: DataFrame) -> None:
        """Load the initial headers, before any changes. Subsequent calls are no-ops."""
        self._table.merge(
            _to_change_schema(headers), DataFrame.unionByName, feed="seed"
        )

    def apply(self, changes: DataFrame) -> None:
        """Upsert corrections, rewriting only the shards that contain changed orders."""
        self._table.merge(changes, apply_header_changes)

    def headers(self) -> DataFrame:
        """Return the current headers, each with the ``change_id`` that produced it, if any."""
        return self._table.read().select(*HEADER_COLUMNS)


def correction_impact(pos: PosTables, changes: DataFrame) -> DataFrame:
    """Compare line counts and net sales before and after corrections, by period and order type.

    This shows which closed months are worth restating. Only the corrected orders are extracted.
    """
    changed_keys = staged(changes.select(*ORDER_KEY).distinct())
    lines, headers = (
        staged(prefiltered_semi_join(table, changed_keys, ORDER_KEY))
        for table in (live_lines(pos.order_lines), pos.order_headers)
    )

    def extract_measures(order_headers: DataFrame) -> DataFrame:
        extract = extract_all_periods(PosTables(lines, order_headers, pos.branches))
        return extract.selectExpr("month_start", "order_type", "1L AS lines", "sales")

    before = extract_measures(headers)
    after = extract_measures(apply_header_changes(headers, changes))
    return _compare_totals(before, after, "month_start", "order_type")


def publish_store_summary(
    pos: PosTables, lookups: Lookups, publisher: Publisher
) -> DataFrame:
    """Publish only the store summary for a period. Unmatched products do not block it."""
    return publisher.store_summary(
        rollup_checks(extract_sales(pos, publisher.period), lookups)
    )


def restate_store_summary(
    pos: PosTables, changes: DataFrame, lookups: Lookups, publisher: Publisher
) -> DataFrame:
    """Republish a period's store summary from corrected headers, and compare it with the old one.

    The "before" values are read from the published report. Other periods are unaffected.
    """

    def select_measures(summary: DataFrame) -> DataFrame:
        # CSV columns are all read as strings, and an empty store name is read as null.
        return summary.selectExpr(
            "coalesce(store, '') AS store",
            "double(total_sales) AS sales",
            "double(total_visitors) AS visitors",
            "bigint(total_checks) AS checks",
        )

    published = read_report(
        changes.sparkSession,
        STORE_SUMMARY,
        publisher.root,
        publisher.period,
        publisher.fmt,
    )
    before = checkpointed(select_measures(published))
    corrected_pos = pos._replace(
        order_headers=apply_header_changes(pos.order_headers, changes)
    )
    after = select_measures(publish_store_summary(corrected_pos, lookups, publisher))
    return _compare_totals(before, after, "store")


def _compare_totals(before: DataFrame, after: DataFrame, *keys: str) -> DataFrame:
    """Sum each non-key column as ``<name>_before`` and ``<name>_after``, defaulting to 0."""
    agg_exprs = {
        f"{column}_{side}": sum_if(f"moment = '{side}'", column)
        for column in before.drop(*keys).columns
        for side in ("before", "after")
    }
    combined = before.selectExpr("*", "'before' AS moment").union(
        after.selectExpr("*", "'after'")
    )
    return combined.groupBy(*keys).agg(*aliased_columns(**agg_exprs))
