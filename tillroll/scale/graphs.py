"""Root finding and connected components using iterative joins, in O(log n) iterations."""

from pyspark.sql import DataFrame

from tillroll.functions.columns import aliased_columns
from tillroll.scale.scratch import checkpointed


def find_root_nodes(edges: DataFrame) -> DataFrame:
    """Find the root of each node by pointer jumping.

    ``edges`` has one ``(node, next)`` row per node, with a null ``next`` for roots. Returns
    ``(node, root, steps)``; ``root`` and ``steps`` are null for nodes that lead into a cycle.

    Each iteration doubles the distance covered. An unresolved path has nodes at every distance
    from its root, so if an iteration resolves no nodes, all remaining nodes lead into cycles.
    """
    state = checkpointed(
        edges.selectExpr(
            "node",
            "coalesce(next, node) AS root",
            "bigint(next IS NOT NULL) AS steps",
            "next IS NULL AS arrived",
        )
    )
    unresolved_count = state.filter("NOT arrived").count()
    previous_count = None
    while unresolved_count and unresolved_count != previous_count:
        next_hops = state.selectExpr(
            "node AS root", "root AS next_root", "steps AS more_steps", "arrived"
        )
        state = checkpointed(
            state.drop("arrived")
            .join(next_hops, "root")
            .selectExpr(
                "node", "next_root AS root", "steps + more_steps AS steps", "arrived"
            )
        )
        unresolved_count, previous_count = (
            state.filter("NOT arrived").count(),
            unresolved_count,
        )
    return state.selectExpr(
        "node", "IF(arrived, root, NULL) AS root", "IF(arrived, steps, NULL) AS steps"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for the undirected edges ``(a, b)``.

    A component is identified by its smallest node. Each iteration links every node to its smallest
    neighbour, if that is smaller than the node itself, and contracts the resulting trees.
    """
    edges = checkpointed(
        edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    )
    labels = edges.selectExpr("explode(array(a, b)) AS node").distinct()
    labels = labels.selectExpr("node", "node AS component")
    edges = edges.filter("a < b")
    while not edges.isEmpty():
        parents = edges.selectExpr("stack(2, b, a, a, NULL) AS (node, next)")
        roots = find_root_nodes(
            parents.groupBy("node").agg(*aliased_columns(next="min(next)"))
        )
        joined = labels.join(
            roots.selectExpr("node AS component", "root"), "component", "left"
        )
        labels = checkpointed(
            joined.selectExpr("node", "coalesce(root, component) AS component")
        )
        edges = checkpointed(
            edges.join(roots.selectExpr("node AS a", "root AS root_a"), "a")
            .join(roots.selectExpr("node AS b", "root AS root_b"), "b")
            .selectExpr("least(root_a, root_b) AS a", "greatest(root_a, root_b) AS b")
            .filter("a < b")
            .distinct()
        )
    return labels
