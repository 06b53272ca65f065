"""Visitors by party size and hour. No head count is recorded, so each main dish is one visitor."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillroll.functions.columns import (
    column_exprs,
    sql_literals,
    aliased_columns,
    sum_columns,
)
from tillroll.functions.dates import day_group
from tillroll.functions.numbers import percentage
from tillroll.vocabulary import DAY_GROUPS, PARTY_SIZES, TOTAL

PARTY_MEASURES = ("visitors", "beverage", "starter", "dessert", "soup", "hot_drink")


def with_party_size(checks: DataFrame) -> DataFrame:
    """Add the ``party_size`` bucket, which is null for negative counts and fractions below four."""
    *exact_sizes, largest_bucket = PARTY_SIZES
    cases = " ".join(
        f"WHEN visitors = {n} THEN '{label}'" for n, label in enumerate(exact_sizes)
    )
    party_size = f"CASE {cases} WHEN visitors > {len(exact_sizes) - 1} THEN '{largest_bucket}' END"
    return checks.withColumns(column_exprs(party_size=party_size))


def party_size_totals(checks: DataFrame, **extra_aggs: str) -> DataFrame:
    """Sum the units of each product type by party size and in total.

    Always returns seven numbered rows. The total includes checks with a null party size.
    ``extra_aggs`` are additional SQL aggregates to compute for the same groups in the same pass.
    """
    placeholder_rows = checks.sparkSession.sql(
        f"SELECT explode(array({sql_literals(PARTY_SIZES)})) AS party_size"
    )
    totals = {measure: f"coalesce(sum({measure}), 0D)" for measure in PARTY_MEASURES}
    return (
        with_party_size(checks)
        .unionByName(placeholder_rows, allowMissingColumns=True)
        .rollup("party_size")
        .agg(
            *aliased_columns(
                label=f"IF(grouping(party_size) = 1, '{TOTAL}', party_size)"
            ),
            *aliased_columns(**totals, **extra_aggs),
        )
        .filter("label IS NOT NULL")
        .selectExpr(
            "label AS party_size",
            f"int(array_position(array({sql_literals([*PARTY_SIZES, TOTAL])}), label)) AS row_no",
            *totals,
            *extra_aggs,
        )
    )


def visitor_summary(checks: DataFrame, corrected: bool = False) -> DataFrame:
    """Return party-size totals with the percentage of soup checks that also have a beverage.

    The published percentage has two quirks: the largest bucket covers only parties of exactly five,
    and the total row is always 0. ``corrected`` uses all checks in each group.
    """
    has_soup = (
        "soup > 0" if corrected else "soup > 0 AND (visitors <= 4 OR visitors = 5)"
    )
    attach_pct = percentage("both_checks", "soup_checks")
    if not corrected:
        attach_pct = f"IF(party_size = '{TOTAL}', 0D, {attach_pct})"
    return party_size_totals(
        checks,
        soup_checks=f"count_if({has_soup})",
        both_checks=f"count_if({has_soup} AND beverage > 0)",
    ).selectExpr(
        "party_size", "row_no", *PARTY_MEASURES, f"{attach_pct} AS soup_beverage_pct"
    )


def attach_rate(
    checks: DataFrame, base: str = "soup", attached: str = "beverage"
) -> DataFrame:
    """Return the share of checks with ``base`` that also have ``attached``, by visitor count."""
    counts = {
        "check_count": "count(*)",
        f"{base}_checks": f"count_if({base} > 0)",
        "both_checks": f"count_if({base} > 0 AND {attached} > 0)",
    }
    return (
        checks.groupBy("visitors")
        .agg(*aliased_columns(**counts))
        .withColumns(
            column_exprs(attach_pct=percentage("both_checks", f"{base}_checks"))
        )
    )


def with_day_group(
    df: DataFrame, groups: Mapping[str, Sequence[int]] = DAY_GROUPS
) -> DataFrame:
    """Add ``day_group`` based on the business date, so 01:00 on a Saturday counts as Friday."""
    return df.withColumns(column_exprs(day_group=day_group("business_date", groups)))


def hourly_visitors_by_order_type(checks: DataFrame) -> DataFrame:
    """Sum visitors by day group, order type and hour across all dates."""
    return (
        with_day_group(checks)
        .groupBy("day_group", "order_type", "hour")
        .agg(*sum_columns("visitors"))
    )


def hourly_visitors_total(checks: DataFrame) -> DataFrame:
    """Sum visitors by day group and hour across all order types."""
    return (
        with_day_group(checks)
        .groupBy("day_group", "hour")
        .agg(*sum_columns("visitors"))
    )


def hourly_visitors(checks: DataFrame) -> DataFrame:
    """Return hourly visitors by order type, plus subtotal rows with the order type Total.

    An input order type named Total is included in the subtotals and gets no separate rows.
    """
    explode_expr = (
        f"explode(array_distinct(array(order_type, '{TOTAL}'))) AS order_type"
    )
    return (
        hourly_visitors_by_order_type(checks)
        .selectExpr("day_group", explode_expr, "hour", "visitors")
        .groupBy("day_group", "order_type", "hour")
        .agg(*sum_columns("visitors"))
    )
