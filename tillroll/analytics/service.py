"""Speed-of-service metrics derived from order line timestamps."""

from pyspark.sql import DataFrame

from tillroll.functions.columns import column_exprs, aliased_columns, sum_columns
from tillroll.functions.dates import business_date, seconds_between
from tillroll.operators.enrich import enrich_products
from tillroll.operators.extract import live_lines
from tillroll.scale.running import exact_percentiles
from tillroll.schemas import BRANCH_KEY
from tillroll.sources.lookups import Lookups


def _select_line_timestamps(lines: DataFrame) -> DataFrame:
    return live_lines(lines, "order_key", "branch_id", "line_ts")


def find_peak_open_orders(lines: DataFrame) -> DataFrame:
    """Return peak concurrent orders per branch and business day, and when the peak first occurred.

    An order is open from its first line to its last, inclusive. A sweep line runs over the open
    and close events of each ten-minute slot independently. Each slot's peak is then offset by the
    orders still open from earlier slots, so even a single branch-day is spread across many tasks.
    """
    day_keys = (*BRANCH_KEY, "business_date")
    day_partition = f"PARTITION BY {', '.join(day_keys)}"
    open_in_slot = (
        f"sum(opened - closed) OVER ({day_partition}, slot ORDER BY instant) + closed"
    )
    open_before_slot = f"sum(opened - closed) OVER ({day_partition} ORDER BY instant) - (opened - closed)"
    first_peak_ts = "min_by(instant, struct(-open, instant))"
    return (
        _select_line_timestamps(lines)
        .groupBy(
            *BRANCH_KEY,
            *aliased_columns(business_date=business_date("line_ts")),
            "order_key",
        )
        .agg(*aliased_columns(opens="min(line_ts)", closes="max(line_ts)"))
        .selectExpr(
            *day_keys,
            "stack(2, opens, 1, 0, closes, 0, 1) AS (instant, opened, closed)",
        )
        .groupBy(*day_keys, "instant")
        .agg(*sum_columns("opened", "closed"))
        .withColumns(column_exprs(slot="hour(instant) * 6 + minute(instant) DIV 10"))
        .withColumns(column_exprs(open=open_in_slot))
        .groupBy(*day_keys, "slot")
        .agg(
            *sum_columns("opened", "closed"),
            *aliased_columns(open="max(open)", instant=first_peak_ts),
        )
        .withColumns(column_exprs(open=f"open + {open_before_slot}"))
        .groupBy(*day_keys)
        .agg(
            *aliased_columns(
                order_count="sum(opened)", peak_open="max(open)", peak_ts=first_peak_ts
            )
        )
    )


def compute_course_wait_times(lines: DataFrame, lookups: Lookups) -> DataFrame:
    """Compute median seconds from order opening to each product type's first line, by branch."""
    order_keys = (*BRANCH_KEY, "order_key")
    order_start_ts = f"min(first_ts) OVER (PARTITION BY {', '.join(order_keys)})"
    wait_times = (
        enrich_products(
            _select_line_timestamps(lines).withColumnRenamed("item_text", "product"),
            lookups,
        )
        .groupBy(*order_keys, "product_type")
        .agg(*aliased_columns(first_ts="min(line_ts)"))
        .withColumns(column_exprs(wait=seconds_between(order_start_ts, "first_ts")))
        .filter("product_type IS NOT NULL")
    )
    return exact_percentiles(
        wait_times,
        [*BRANCH_KEY, "product_type"],
        "wait",
        {"median_wait_seconds": 50},
        totals={"order_count": "1", "opening_orders": "int(wait = 0)"},
    )
