"""Extract net sales lines from the raw POS order tables."""

from collections.abc import Collection, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from tillroll.functions.columns import all_not_null, column_exprs, literal
from tillroll.functions.dates import business_date, month_start
from tillroll.functions.numbers import paid_share
from tillroll.operators.sales import filter_business_month
from tillroll.period import Period
from tillroll.scale.joins import broadcast_if_small, salted_join
from tillroll.schemas import BRANCH_KEY, ORDER_KEY, SALES_COLUMNS
from tillroll.sources.pos import LANDING_DATE, PosTables
from tillroll.vocabulary import CUTOFF_HOUR, ORDER_TYPE_CODES, UNDEFINED

# Year offsets from a period that the header range predicates cover. Other years are not filtered.
_RANGED_YEARS = range(-15, 6)


def in_extract_window(period: Period) -> str:
    """Return a SQL predicate for lines in the period's extract window.

    The window runs from 00:00 on the 1st to 00:00 on the 2nd of the next month, inclusive. The
    extra day captures after-midnight sales from the month's last business day.
    """
    end_date = period.next.first_day + timedelta(days=1)
    return f"line_ts BETWEEN TIMESTAMP_NTZ '{period.first_day}' AND TIMESTAMP_NTZ '{end_date}'"


def filter_extract_window(lines: DataFrame, *periods: Period) -> DataFrame:
    """Filter lines to the periods' extract windows, pruning landing-date partitions if present."""
    if LANDING_DATE in lines.columns:
        date_ranges = (
            f"DATE '{p.first_day}' AND DATE '{p.next.first_day}' + 1" for p in periods
        )
        date_filters = (
            f"{LANDING_DATE} BETWEEN {date_range}" for date_range in date_ranges
        )
        lines = lines.filter(f"{LANDING_DATE} IS NULL OR {' OR '.join(date_filters)}")
    return lines.filter(" OR ".join(map(in_extract_window, periods)))


def prune_headers(headers: DataFrame, periods: Collection[Period]) -> DataFrame:
    """Push down filters that skip headers outside the periods' calendar months, in any year.

    A business-month predicate cannot be pushed down, so it is rewritten as timestamp ranges for
    databases and as a partition filter for landed data. The result may include extra rows. Spark's
    Parquet reader also receives the ranges but does no data skipping on ``TIMESTAMP_NTZ``, so land
    a long history into date partitions first.
    """
    months = sorted({period.month for period in periods})
    if len(months) in (0, 12):
        return headers
    if LANDING_DATE in headers.columns:
        date_filters = (
            f"month({LANDING_DATE} - {n}) IN ({', '.join(map(str, months))})"
            for n in (0, 1)
        )
        headers = headers.filter(
            f"{LANDING_DATE} IS NULL OR {' OR '.join(date_filters)}"
        )

    def format_start_ts(period: Period) -> str:
        return f"TIMESTAMP_NTZ '{period.first_day} {CUTOFF_HOUR:02d}:00:00'"

    covered = {
        Period(max(periods).year + n, month) for n in _RANGED_YEARS for month in months
    }
    starts = [
        format_start_ts(period)
        for period in sorted(covered)
        if period.previous not in covered
    ]
    ends = [
        format_start_ts(period.next)
        for period in sorted(covered)
        if period.next not in covered
    ]
    inner_bounds = zip(starts[1:-1], ends[1:-1], strict=True)
    range_filters = [
        f"(order_ts >= {start} AND order_ts < {end})" for start, end in inner_bounds
    ]
    range_filters = [
        f"order_ts < {ends[0]}",
        *range_filters,
        f"order_ts >= {starts[-1]}",
    ]
    return headers.filter(" OR ".join(range_filters))


def exclude_period_lines(lines: DataFrame, periods: Collection[Period]) -> DataFrame:
    """Push down filters that exclude lines belonging only to these periods' extract windows."""
    starts = [
        period.first_day for period in sorted(periods) if period.previous not in periods
    ]
    ends = [
        period.next.first_day
        for period in sorted(periods)
        if period.next not in periods
    ]
    for start, end in zip(starts, ends, strict=True):
        overlap_end = start + timedelta(days=1)
        if LANDING_DATE in lines.columns:
            date_filter = f"{LANDING_DATE} <= DATE '{overlap_end}' OR {LANDING_DATE} >= DATE '{end}'"
            lines = lines.filter(f"{LANDING_DATE} IS NULL OR {date_filter}")
        ts_filter = f"line_ts <= TIMESTAMP_NTZ '{overlap_end}' OR line_ts >= TIMESTAMP_NTZ '{end}'"
        lines = lines.filter(ts_filter)
    return lines


def window_months(timestamp: str) -> tuple[str, str]:
    """Return SQL expressions for the first days of the two months whose windows can contain a line.

    The two are usually equal. A line is always in its own month's extract window and, up to 00:00
    on the 2nd, also in the previous month's.
    """
    shifted_date = f"date({timestamp} - INTERVAL 1 DAY - INTERVAL 1 MICROSECOND)"
    return month_start(f"date({timestamp})"), month_start(shifted_date)


def live_lines(lines: DataFrame, *required_cols: str) -> DataFrame:
    """Return the non-deleted lines that have no nulls in ``required_cols``."""
    return lines.filter(
        f"line_deleted = 0 AND {all_not_null('line_deleted', *required_cols)}"
    )


def drop_deleted(lines: DataFrame, headers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep the lines and headers whose deleted flag is 0. A null flag counts as deleted."""
    return live_lines(lines), headers.filter("header_deleted = 0")


def join_order_lines(
    lines: DataFrame, headers: DataFrame, branches: DataFrame
) -> DataFrame:
    """Inner join each line to its order headers and its own branch, within each source database.

    Unmatched lines are dropped. Duplicate header or branch keys produce duplicate lines.
    """
    with_headers = salted_join(lines, headers.drop(LANDING_DATE), ORDER_KEY)
    return with_headers.join(broadcast_if_small(branches), [*BRANCH_KEY])


def with_business_time(headers: DataFrame, cutoff_hour: int = CUTOFF_HOUR) -> DataFrame:
    """Add the order's ``business_date`` and its unshifted clock ``hour``."""
    return headers.withColumns(
        column_exprs(
            business_date=business_date("order_ts", cutoff_hour), hour="hour(order_ts)"
        )
    )


def with_order_type(
    headers: DataFrame, codes: Mapping[str, Sequence[int]] = ORDER_TYPE_CODES
) -> DataFrame:
    """Map the POS code to an ``order_type`` label. Unknown and null codes map to Undefined."""
    cases = " ".join(
        f"WHEN order_type_code IN ({', '.join(map(str, values))}) THEN {literal(name)}"
        for name, values in codes.items()
    )
    return headers.withColumns(
        column_exprs(order_type=f"CASE {cases} ELSE '{UNDEFINED}' END")
    )


def with_net_sales(joined_lines: DataFrame) -> DataFrame:
    """Add ``sales``: the line's price after prorating the order's discount or surcharge."""
    return joined_lines.withColumns(
        column_exprs(sales=f"extended_price * {paid_share()}")
    )


def net_sales_lines(pos: PosTables, *extra_cols: str) -> DataFrame:
    """Return the sales columns and ``line_ts`` for non-deleted lines of non-deleted orders.

    Orders with a null timestamp are dropped. ``extra_cols`` lists additional line or header
    columns to keep.
    """
    lines, headers = drop_deleted(pos.order_lines, pos.order_headers)
    headers = with_order_type(
        with_business_time(headers.filter("order_ts IS NOT NULL"))
    )
    return (
        with_net_sales(join_order_lines(lines, headers, pos.branches))
        .withColumnsRenamed(
            {"branch_name": "store", "order_key": "check_id", "item_text": "product"}
        )
        .select(*SALES_COLUMNS, "line_ts", *extra_cols)
    )


def extract_sales(pos: PosTables, period: Period) -> DataFrame:
    """Extract the sales lines for one business month.

    The line timestamp determines the extract window and the header timestamp determines the
    business date. The business date filter ignores the year, so sales are not lost when a POS
    terminal's clock is off by a year.
    """
    lines = filter_extract_window(pos.order_lines, period)
    headers = with_business_time(prune_headers(pos.order_headers, [period]))
    headers = filter_business_month(headers, period, any_year=True)
    return net_sales_lines(PosTables(lines, headers, pos.branches)).drop("line_ts")


def extract_all_periods(pos: PosTables) -> DataFrame:
    """Extract all periods in one pass, adding each period's first day as ``month_start``.

    A line's business date can match only one of its :func:`window_months`.
    """
    line_month, earliest_month = window_months("line_ts")
    period_expr = f"""CASE month(business_date) WHEN month({line_month}) THEN {line_month}
                                           WHEN month({earliest_month}) THEN {earliest_month} END"""
    return (
        net_sales_lines(pos)
        .selectExpr(*SALES_COLUMNS, f"{period_expr} AS month_start")
        .filter("month_start IS NOT NULL")
    )
