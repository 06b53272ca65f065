"""Data quality audits for the raw order tables."""

from pyspark.sql import DataFrame

from tillroll.functions.columns import aliased_columns
from tillroll.functions.dates import business_date
from tillroll.operators.extract import in_extract_window, live_lines
from tillroll.period import Period
from tillroll.scale.joins import broadcast_if_small, salted_join
from tillroll.scale.running import with_running_totals
from tillroll.scale.scratch import staged
from tillroll.schemas import BRANCH_KEY, ORDER_KEY
from tillroll.sources.pos import PosTables

# A header subtotal reconciles with its line total if they differ by at most half a cent.
SUBTOTAL_TOLERANCE = 0.005


def count_lines_by_extract_outcome(pos: PosTables, period: Period) -> DataFrame:
    """Count raw lines by branch and by their outcome in the period's extract.

    Lines and headers are pre-aggregated by order before the join, so duplicate headers cannot fan
    out lines and a very large order contributes only a few rows.
    """
    line_drop_reason = f"""CASE WHEN NOT line_deleted <=> 0 THEN 'line_deleted'
                         WHEN ({in_extract_window(period)}) IS NOT TRUE THEN 'outside_window' END"""
    line_totals = pos.order_lines.groupBy(
        *ORDER_KEY, "branch_id", *aliased_columns(own_fault=line_drop_reason)
    ).agg(*aliased_columns(line_count="count(*)", gross="sum(extended_price)"))
    in_month = f"month({business_date('order_ts')}) <=> {period.month}"
    order_flags = pos.order_headers.groupBy(*ORDER_KEY).agg(
        *aliased_columns(
            is_live="bool_or(header_deleted <=> 0)",
            is_in_month=f"bool_or(header_deleted <=> 0 AND {in_month})",
        )
    )
    branches = pos.branches.selectExpr(*BRANCH_KEY, "true AS has_branch").distinct()
    outcome_expr = """CASE WHEN is_live IS NULL THEN 'no_header'
                      WHEN NOT is_live THEN 'header_deleted'
                      WHEN NOT is_in_month THEN 'other_month'
                      WHEN own_fault IS NOT NULL THEN own_fault
                      WHEN has_branch IS NULL THEN 'no_branch'
                      ELSE 'kept' END"""
    return (
        line_totals.join(order_flags, [*ORDER_KEY], "left")
        .join(broadcast_if_small(branches), [*BRANCH_KEY], "left")
        .groupBy(*BRANCH_KEY, *aliased_columns(outcome=outcome_expr))
        .agg(
            *aliased_columns(
                line_count="sum(line_count)", gross="round(coalesce(sum(gross), 0D), 2)"
            )
        )
    )


def find_unreconciled_orders(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Find orders whose header and non-deleted lines disagree, with the first applicable issue.

    A union followed by one aggregation replaces a full outer join and needs only one shuffle.
    """
    combined = (
        live_lines(lines)
        .selectExpr(*ORDER_KEY, "extended_price", "false AS is_header")
        .unionByName(
            headers.selectExpr(
                *ORDER_KEY, "sub_total", "header_deleted", "true AS is_header"
            ),
            allowMissingColumns=True,
        )
    )
    agg_exprs = aliased_columns(
        header_rows="count_if(is_header)",
        live_lines="count_if(NOT is_header)",
        sub_total="IF(count_if(is_header) = 1, max(sub_total), NULL)",
        line_total="round(coalesce(sum(extended_price), 0D), 2)",
        is_live="max(header_deleted) <=> 0",
    )
    issue_expr = f"""CASE WHEN header_rows = 0 THEN 'no_header'
                     WHEN header_rows > 1 THEN 'many_headers'
                     WHEN NOT is_live THEN NULL
                     WHEN live_lines = 0 THEN 'no_lines'
                     WHEN sub_total IS NULL THEN 'no_sub_total'
                     WHEN abs(sub_total - line_total) > {SUBTOTAL_TOLERANCE} THEN 'mismatch' END"""
    return (
        combined.filter("order_key IS NOT NULL")
        .groupBy(*ORDER_KEY)
        .agg(*agg_exprs)
        .selectExpr(
            *ORDER_KEY,
            f"{issue_expr} AS issue",
            "header_rows",
            "live_lines",
            "sub_total",
            "line_total",
        )
        .filter("issue IS NOT NULL")
    )


def match_reversals(lines: DataFrame) -> DataFrame:
    """Return each reversal with its item's last sale time and quantity sold as of that reversal.

    ``sale_ts`` is null for a refund with no matching sale. Running totals over a single timeline
    avoid a range join, which would pair every reversal with every earlier sale.
    """
    item_key = [*ORDER_KEY, "item_text"]
    detail_cols = [
        *ORDER_KEY,
        "branch_id",
        "item_text",
        "line_ts",
        "quantity",
        "extended_price",
    ]
    lines = live_lines(lines, "order_key", "item_text", "line_ts")
    reversals = staged(lines.filter("quantity < 0").select(*detail_cols))
    reversed_items = staged(reversals.select(*item_key).distinct())
    events = lines.select(*item_key, "line_ts", "quantity")
    sold_by_timestamp = (
        salted_join(events, reversed_items, item_key, "semi")
        .groupBy(*item_key, "line_ts")
        .agg(*aliased_columns(sold="sum(IF(quantity > 0, quantity, 0D))"))
    )
    running_totals = with_running_totals(
        sold_by_timestamp,
        item_key,
        ["line_ts"],
        totals={"sold_quantity": "sold"},
        maxima={"sale_ts": "IF(sold > 0, line_ts, NULL)"},
    )
    matched = salted_join(reversals, running_totals, [*item_key, "line_ts"])
    return matched.select(*detail_cols, "sale_ts", "sold_quantity")
