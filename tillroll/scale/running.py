"""Running totals and exact percentiles for groups too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import column_exprs, aliased_columns, sum_columns
from tillroll.scale.scratch import checkpointed


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    totals: Mapping[str, str],
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and maxima within each group of ``keys``, including the current row.

    ``totals`` and ``maxima`` map output column names to the SQL expressions to aggregate. Each
    also gets a ``<name>_overall`` column with the aggregate over the whole group.

    A plain window would sort a whole group in one task. Instead, the rows are range-partitioned,
    and each partition is seeded with an offset row that aggregates the preceding partitions.
    """
    value_exprs = {**totals, **(maxima or {})}
    agg_exprs = {
        name: f"{'sum' if name in totals else 'max'}({name})" for name in value_exprs
    }
    partitioned = checkpointed(
        df.repartitionByRange(*keys, *order_by).withColumns(
            column_exprs(**value_exprs, _range="spark_partition_id()", _is_data="true")
        )
    )

    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(*aliased_columns(**agg_exprs, _is_data="false"))
        .withColumns(
            {
                f"{name}_overall": F.expr(expr).over(group_window)
                for name, expr in agg_exprs.items()
            }
            | {
                name: F.expr(expr).over(preceding_window)
                for name, expr in agg_exprs.items()
            }
        )
    )

    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy("_is_data", *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    agg_exprs |= {f"{name}_overall": f"first({name}_overall)" for name in value_exprs}
    return (
        partitioned.unionByName(offsets, allowMissingColumns=True)
        .withColumns(
            {
                name: F.expr(expr).over(running_window)
                for name, expr in agg_exprs.items()
            }
        )
        .filter("_is_data")
        .drop("_range", "_is_data")
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    percentiles: Mapping[str, int],
    totals: Mapping[str, str],
) -> DataFrame:
    """Return one row per group with linearly interpolated percentiles of ``value_expr``.

    ``value_expr`` is a non-null SQL expression. ``percentiles`` maps output column names to
    percentages, and ``totals`` maps them to SQL expressions to sum in the same pass. Spark's
    built-in ``percentile`` would buffer all of a group's distinct values in one task.
    """
    frequencies = df.groupBy(*keys, *aliased_columns(_value=value_expr)).agg(
        *aliased_columns(
            _rows="count(*)", **{name: f"sum({expr})" for name, expr in totals.items()}
        )
    )
    ranked = with_running_totals(frequencies, keys, ["_value"], {"_rank": "_rows"})

    def build_percentile_expr(percent: int) -> str:
        position = f"((_rank_overall - 1) * {percent} / 100)"
        lower = f"min(IF(_rank > floor({position}), _value, NULL))"
        upper = f"min(IF(_rank > ceil({position}), _value, NULL))"
        return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"

    return ranked.groupBy(*keys).agg(
        *sum_columns(*totals),
        *aliased_columns(
            **{name: build_percentile_expr(p) for name, p in percentiles.items()}
        ),
    )
