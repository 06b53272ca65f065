"""Connected components using per-partition union-find, iterated until convergence."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import run_start_mask
from tillroll.scale.scratch import staged

EDGES_PER_PARTITION = 500_000


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the edges ``(a, b)`` into ``roots`` and return each node's smallest reachable node."""
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed_roots := roots[roots], roots):
            roots = compressed_roots
    return roots


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each endpoint of the undirected edges ``(a, b)``.

    The root is the smallest node in the component. Self-loops are ignored.

    Each node is hashed to a home partition, which receives all of its edges. A partition contracts
    its edges into two-level stars: each node points to the smallest connected node with the same
    home, and only those local roots point to the overall root. This keeps large components spread
    across partitions and prevents their roots from becoming hot keys.
    """
    edges = staged(edges.filter("a <> b"))
    min_partitions = edges.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(min_partitions, edges.count() // EDGES_PER_PARTITION)
    partition_cols = {
        f"home_{endpoint}": F.pmod(F.xxhash64(endpoint), F.lit(n_partitions))
        for endpoint in "ab"
    }
    while True:
        stars = staged(
            edges.withColumns(partition_cols)
            .withColumn("part", F.explode(F.array_distinct(F.array(*partition_cols))))
            .groupBy("part")
            .applyInArrow(
                _contract_to_stars,
                "a long, b long, root long, at_home boolean, changed boolean",
            )
        )
        if stars.filter("changed").isEmpty():
            return stars.filter("at_home").selectExpr("a AS node", "root")
        edges = stars.filter("a <> b").select("a", "b")


def _contract_to_stars(key: tuple, edges: pa.Table) -> pa.Table:
    endpoints, endpoint_partitions = (
        np.concatenate([edges[f"{prefix}a"], edges[f"{prefix}b"]])
        for prefix in ("", "home_")
    )
    nodes, first_indices, inverse = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    partitions, (a, b), node_indices = (
        endpoint_partitions[first_indices],
        np.split(inverse, 2),
        np.arange(len(nodes)),
    )
    roots = union_components(node_indices.copy(), a, b)

    order = np.lexsort((partitions, roots))
    is_run_start = run_start_mask(roots[order], partitions[order])
    local_roots = np.empty_like(node_indices)
    local_roots[order] = order[is_run_start][np.cumsum(is_run_start) - 1]
    parents = np.where(local_roots == node_indices, roots, local_roots)
    changed = (parents[np.maximum(a, b)] != np.minimum(a, b)).any()
    return pa.table(
        {
            "a": nodes,
            "b": nodes[parents],
            "root": nodes[roots],
            "at_home": partitions == key[0].as_py(),
            "changed": np.full(len(nodes), changed),
        }
    )
