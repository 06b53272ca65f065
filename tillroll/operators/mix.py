"""Product mix and store mix reports.

Both exclude rows with a null product attribute or ownership, which the check reports include.
Report totals can therefore differ; ``quality.sales.reconcile_sales_totals`` reconciles them.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.columns import (
    all_not_null,
    aliased_columns,
    sum_if,
    sum_columns,
)
from tillroll.operators.enrich import enrich_sales
from tillroll.operators.sales import sum_sales
from tillroll.scale.joins import broadcast_if_small
from tillroll.scale.scratch import checkpointed
from tillroll.schemas import TAXONOMY
from tillroll.sources.lookups import Lookups
from tillroll.vocabulary import CHANNELS, OWNERSHIPS

MEASURES = ("quantity", "sales")
STORE_MIX_KEYS = ("product", "order_type", *TAXONOMY)

# Above this many columns, planning an expression for each costs more than starting a Python task.
PLANNED_CELLS = 400


def mix_totals(sales: DataFrame, lookups: Lookups) -> DataFrame:
    """Aggregate by store, raw product name and order type, then enrich.

    This single pass provides the input for every mix report.
    """
    return enrich_sales(sum_sales(sales, "store", "product", "order_type"), lookups)


def _filter_fully_classified(enriched: DataFrame) -> DataFrame:
    return enriched.filter(all_not_null(*TAXONOMY, "ownership"))


def product_segment_sales(enriched: DataFrame) -> DataFrame:
    """Sum quantity and sales by product, ownership and order type."""
    keys = ("product", *TAXONOMY, "ownership", "order_type")
    return (
        _filter_fully_classified(enriched).groupBy(*keys).agg(*sum_columns(*MEASURES))
    )


def store_product_sales(enriched: DataFrame) -> DataFrame:
    """Sum quantity and sales by product, store and order type, for any number of stores."""
    keys = ("product", "store", *TAXONOMY, "ownership", "order_type")
    return (
        _filter_fully_classified(enriched).groupBy(*keys).agg(*sum_columns(*MEASURES))
    )


def product_mix(enriched: DataFrame) -> DataFrame:
    """Pivot to one row per product: {own, fr, total} x {alacarte, package} x {quantity, sales}.

    Totals include every ownership type, so they can exceed own plus franchised. A product sold only
    under other order types gets a row of zeros.
    """
    owner_filters = {
        prefix: f"ownership = '{label}'" for prefix, label in OWNERSHIPS.items()
    }
    agg_exprs = {
        f"{owner}_{channel}_{measure}": sum_if(
            f"{condition} AND order_type = '{label}'", measure
        )
        for measure in MEASURES
        for channel, label in CHANNELS.items()
        for owner, condition in {**owner_filters, "total": "true"}.items()
    }
    return (
        _filter_fully_classified(enriched)
        .groupBy("product", *TAXONOMY)
        .agg(*aliased_columns(**agg_exprs))
    )


@dataclass(frozen=True)
class StoreMix:
    """A pivot table of products by store.

    ``grid`` has one row per product and order type. Its zero-filled ``quantity`` and ``sales``
    arrays have one element per entry in ``stores``, which avoids using store names as column names.
    """

    grid: DataFrame
    stores: Sequence[str]

    def wide(self) -> DataFrame:
        """Return wide format: the keys, ``quantity_<n>`` per store index, then each ``sales_<n>``.

        Rows are sorted into report order before the arrays are expanded into columns.
        """
        pivot_cols = {
            f"{m}_{n}": f"{m}[{n}]" for m in MEASURES for n in range(len(self.stores))
        }
        sorted_df = self.grid.orderBy("product", "order_type")
        if len(pivot_cols) <= PLANNED_CELLS:
            return sorted_df.selectExpr(
                *STORE_MIX_KEYS, *(f"{v} AS {k}" for k, v in pivot_cols.items())
            )

        def expand_arrays(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                *keys, measure_arrays = batch.columns
                values = (
                    measure_arrays.flatten().to_numpy().reshape(-1, len(pivot_cols))
                )
                yield pa.record_batch(
                    [*keys, *values.T], [*STORE_MIX_KEYS, *pivot_cols]
                )

        schema = [
            *(f"{key} STRING" for key in STORE_MIX_KEYS),
            *(f"{c} DOUBLE" for c in pivot_cols),
        ]
        packed_df = sorted_df.selectExpr(
            *STORE_MIX_KEYS, f"concat({', '.join(MEASURES)}) AS cells"
        )
        return packed_df.mapInArrow(expand_arrays, ", ".join(schema))

    def long(self) -> DataFrame:
        """Return long format: one row per ``grid`` row and store, including zeros."""
        explode_expr = (
            f"posexplode(arrays_zip({', '.join(MEASURES)})) AS (number, cell)"
        )
        return (
            self.grid.selectExpr(*STORE_MIX_KEYS, explode_expr)
            .join(_numbered(self.grid.sparkSession, self.stores), "number")
            .select("product", "order_type", "store", *TAXONOMY, "cell.*")
        )


def store_mix(enriched: DataFrame, stores: Sequence[str] | None = None) -> StoreMix:
    """Pivot sales by store, for any number of stores.

    ``stores`` defaults to all stores with sales, sorted by code point. Inferring them scans
    ``enriched`` a second time, so pass checkpointed :func:`mix_totals`.
    """
    classified = _filter_fully_classified(enriched)
    if stores is None:
        stores = sorted(
            classified.select("store").distinct().toArrow()["store"].to_pylist()
        )
    stores = tuple(dict.fromkeys(stores))

    fields = ", ".join(["number", *(f"double({m}) AS {m}" for m in MEASURES)])
    sparse_array = (
        f"sort_array(collect_list(struct({fields})) FILTER (WHERE number IS NOT NULL))"
    )
    grid = (
        classified.join(_numbered(enriched.sparkSession, stores), "store", "left")
        .groupBy(*STORE_MIX_KEYS, "number")
        .agg(*sum_columns(*MEASURES))
        .groupBy(*STORE_MIX_KEYS)
        .agg(*aliased_columns(sold=sparse_array))
        .select(
            *STORE_MIX_KEYS,
            *aliased_columns(
                **{m: _dense_measure_array(m, len(stores)) for m in MEASURES}
            ),
        )
    )
    return StoreMix(checkpointed(grid), stores)


def _numbered(spark: SparkSession, stores: Sequence[str]) -> DataFrame:
    names = pa.array(stores, pa.string())
    indices = pa.array(range(len(stores)), pa.int32())
    return broadcast_if_small(
        spark.createDataFrame(pa.table({"store": names, "number": indices}))
    )


def _dense_measure_array(measure: str, num_stores: int) -> str:
    """Return SQL expanding a measure in the sparse ``sold`` array to a dense per-store array."""
    gap = "cell.number - coalesce(get(sold, place - 1).number, -1) - 1"
    padded = f"array_repeat(0D, {gap}) || array(cell.{measure})"
    last_gap = f"{num_stores} - coalesce(try_element_at(sold, -1).number, -1) - 1"
    return f"flatten(transform(sold, (cell, place) -> {padded})) || array_repeat(0D, {last_gap})"
