"""Nearest-neighbour search for stores with a similar product mix."""

from collections.abc import Callable
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tillroll.analytics.menu import aggregate_product_sales
from tillroll.functions.columns import column_exprs
from tillroll.scale.scratch import checkpointed
from tillroll.sources.lookups import Lookups

STORES_PER_BLOCK = 256

# Minimum block count, even for a small chain. Four blocks yield ten tiles (block pairs).
MIN_BLOCKS = 4

# Products per matrix multiplication. Bounds the matrix width regardless of how many distinct
# product spellings a tile contains.
PRODUCTS_PER_SLICE = 1024


def find_nearest_stores(
    sales: DataFrame,
    lookups: Lookups,
    count: int = 3,
    stores_per_block: int = STORES_PER_BLOCK,
) -> DataFrame:
    """Find each store's ``count`` nearest neighbours by cosine similarity of product quantities.

    Nearly all stores share products, so a self-join on product would emit every pair of stores
    once per product. Instead, stores are hashed into blocks. Each task multiplies the quantity
    matrices of two blocks and emits only each store's top ``count`` candidates, from which the
    exact global nearest neighbours are selected.
    """
    quantities = checkpointed(
        aggregate_product_sales(sales, lookups, "store")
        .where("product_matched AND quantity > 0")
        .select("store", "product", "quantity")
    )
    num_blocks = max(
        MIN_BLOCKS,
        ceil(quantities.select("store").distinct().count() / stores_per_block),
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY store ORDER BY closeness DESC, neighbour)"
    )
    return (
        quantities.withColumns(
            column_exprs(block=f"int(pmod(xxhash64(store), {num_blocks}))")
        )
        .selectExpr("*", f"explode(sequence(0, {num_blocks - 1})) AS other")
        .withColumns(
            column_exprs(low="least(block, other)", high="greatest(block, other)")
        )
        .groupBy("low", "high")
        .applyInPandas(
            _make_tile_knn(count, PRODUCTS_PER_SLICE),
            "store STRING, neighbour STRING, similarity DOUBLE, closeness DOUBLE",
        )
        .selectExpr(
            "store", f"{rank_expr} AS neighbour_rank", "neighbour", "similarity"
        )
        .where(f"neighbour_rank <= {count:d}")
    )


def _make_tile_knn(
    count: int, slice_size: int
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def find_neighbours(tile: pd.DataFrame) -> pd.DataFrame:
        stores, first_row, row_idx = np.unique(
            tile["store"], return_index=True, return_inverse=True
        )
        slice_ids, col_idx = np.divmod(
            np.unique(tile["product"], return_inverse=True)[1], slice_size
        )
        dot_products = np.zeros((len(stores), len(stores)))
        for indices in tile.groupby(slice_ids).indices.values():
            quantities = np.zeros((len(stores), slice_size))
            quantities[row_idx[indices], col_idx[indices]] = tile[
                "quantity"
            ].to_numpy()[indices]
            dot_products += quantities @ quantities.T
        norms = np.sqrt(dot_products.diagonal())
        similarity = dot_products / np.outer(norms, norms)

        block, other_block = (
            tile[name].to_numpy()[first_row] for name in ("block", "other")
        )
        is_candidate = (
            (other_block[:, None] == block)
            & (dot_products > 0)
            & ~np.eye(len(stores), dtype=bool)
        )
        # Round to nine decimals so ties are broken by store name, not by floating-point error.
        scores = np.where(is_candidate, similarity.round(9), -1)
        top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :count]
        store_idx, rank_idx = np.nonzero(
            np.take_along_axis(is_candidate, top_idx, axis=1)
        )
        neighbour_idx = top_idx[store_idx, rank_idx]
        return pd.DataFrame(
            {
                "store": stores[store_idx],
                "neighbour": stores[neighbour_idx],
                "similarity": similarity[store_idx, neighbour_idx],
                "closeness": scores[store_idx, neighbour_idx],
            }
        )

    return find_neighbours
