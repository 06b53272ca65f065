"""Rank orders for loss prevention. A high score warrants review but is not proof of fraud."""

from functools import partial, reduce
from math import log10

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.analytics.prices import (
    ITEM_DAY,
    compute_daily_prices,
    aggregate_price_points,
)
from tillroll.functions.columns import column_exprs, aliased_columns
from tillroll.functions.dates import business_date
from tillroll.functions.numbers import ratio_or_zero
from tillroll.scale.joins import broadcast_or_salted_join
from tillroll.scale.running import with_running_totals
from tillroll.scale.scratch import staged
from tillroll.schemas import ORDER_KEY

# Types of revenue loss on an order.
SIGNALS = ("voided", "reversed", "underpriced", "discounted", "corrected")

# Each signal is measured as a share of the order's value and discretised into this many buckets.
STEPS = 20


def order_losses(lines: DataFrame, headers: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per order with its branch, gross value and the amount lost to each signal."""
    prices = staged(
        compute_daily_prices(aggregate_price_points(lines)).drop("quantity")
    )
    is_active = "line_deleted <=> 0"
    price = "extended_price"
    amounts = aliased_columns(
        rung_up=f"greatest({price}, 0D)",
        void=f"IF({is_active}, 0D, greatest({price}, 0D))",
        refund=f"IF({is_active} AND quantity < 0, abs({price}), 0D)",
        shortfall=f"IF({is_active} AND quantity > 0, quantity * list_cents / 100 - {price}, 0D)",
    )
    dated_lines = lines.withColumns(
        column_exprs(business_date=business_date("line_ts"))
    )
    priced_lines = broadcast_or_salted_join(dated_lines, prices, ITEM_DAY, "left")
    line_amounts = priced_lines.select(*ORDER_KEY, "branch_id", *amounts)
    change_aggregates = aliased_columns(
        final_due="max_by(IF(header_deleted <=> 0, amount_due, 0D), struct(changed_ts, change_id))",
        change_count="count(*)",
    )
    change_summary = changes.distinct().groupBy(*ORDER_KEY).agg(*change_aggregates)
    # As in the extract, a null flag means deleted. An order without any header is not voided.
    flagged_headers = headers.withColumns(
        column_exprs(is_void="NOT header_deleted <=> 0")
    )
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    losses = {
        "voided": "IF(bool_and(is_void), sum(rung_up), sum(void))",
        "reversed": "sum(refund)",
        "underpriced": "sum(greatest(shortfall, 0D))",
        "discounted": "max(sub_total - amount_due) FILTER (WHERE header_deleted = 0)",
        "corrected": "max(amount_due) - max(final_due)",
    }
    return (
        reduce(union_by_name, [line_amounts, flagged_headers, change_summary])
        .filter("order_key IS NOT NULL")
        .groupBy(*ORDER_KEY)
        .agg(
            *aliased_columns(
                branch_id="min(branch_id)",
                order_value="round(greatest(sum(rung_up), max(sub_total), 0D), 2)",
                **{
                    name: f"round(greatest({sql}, 0D), 2)"
                    for name, sql in losses.items()
                },
                change_count="coalesce(max(change_count), 0)",
            )
        )
    )


def rank_suspicious_orders(losses: DataFrame) -> DataFrame:
    """Add ``score``, ``main_signal`` and ``suspicion_rank`` to every row of :func:`order_losses`.

    A signal's score is -log10 of the fraction of orders that lose at least as large a share to it:
    2 means one order in a hundred. Scores are summed, so several anomalies on one order outrank a
    single large but common loss. Ties are broken by the amount at stake.
    """
    buckets = {
        f"{s}_step": f"int(ceil({STEPS} * {ratio_or_zero(s, f'greatest(order_value, {s})')}))"
        for s in SIGNALS
    }
    orders = staged(losses).withColumns(column_exprs(**buckets))
    histogram = (
        orders.unpivot([], list(buckets), "signal", "step")
        .groupBy("signal", "step")
        .count()
    )
    counts = {(signal, bucket): count for signal, bucket, count in histogram.collect()}

    def rarity_expr(column: str) -> str:
        bucket_counts = [counts.get((column, i), 0) for i in range(STEPS + 1)]
        inverse_tail_probs = (
            max(sum(bucket_counts), 1) / max(sum(bucket_counts[i:]), 1)
            for i in range(STEPS + 1)
        )
        return (
            f"array({', '.join(f'{log10(x)}D' for x in inverse_tail_probs)})[{column}]"
        )

    rarities = {f"{s}_rarity": rarity_expr(f"{s}_step") for s in SIGNALS}
    signal_structs = ", ".join(
        f"struct({s}_rarity AS rarity, '{s}' AS signal)" for s in SIGNALS
    )
    scored = (
        orders.withColumns(column_exprs(**rarities))
        .withColumns(column_exprs(score=" + ".join(rarities)))
        .selectExpr(
            *losses.columns,
            f"round({' + '.join(SIGNALS)}, 2) AS amount_at_stake",
            "score",
            f"IF(score > 0, greatest({signal_structs}).signal, NULL) AS main_signal",
        )
    )
    sort_order = [F.desc("score"), F.desc("amount_at_stake"), *ORDER_KEY]
    ranked = with_running_totals(scored, [], sort_order, {"suspicion_rank": "1"})
    return ranked.drop("suspicion_rank_overall")
