"""Data quality audits for maintaining the lookup tables."""

from functools import reduce

from pyspark.sql import DataFrame

from tillroll.functions.columns import (
    all_not_null,
    column_exprs,
    aliased_columns,
    sum_columns,
)
from tillroll.functions.names import match_key
from tillroll.operators.enrich import (
    active_aliases,
    apply_product_aliases,
    first_match_lookup,
    join_lookup,
)
from tillroll.operators.sales import count_consolidated_lines
from tillroll.scale.graphs import find_root_nodes
from tillroll.scale.scratch import checkpointed
from tillroll.schemas import STORE_ATTRIBUTES, TAXONOMY
from tillroll.sources.lookups import Lookups


def _listed_products(product_map: DataFrame) -> DataFrame:
    return first_match_lookup(product_map, "product").selectExpr(
        "match_key", "true AS listed"
    )


def classify_lookup_rows(lookups: Lookups) -> DataFrame:
    """Classify each lookup row as ``no_key``, ``no_target``, ``shadowed`` or ``active``.

    A row is shadowed when an earlier row with the same match key takes precedence.
    ``target_listed`` indicates whether an active alias points to a product in the product map.
    """
    name_and_target = {
        "alias_map": ("old_name AS name", "new_name"),
        "product_map": ("product", "NULL"),
        "store_map": ("store", "NULL"),
    }
    lookup_rows = reduce(
        DataFrame.union,
        (
            lookup.selectExpr(f"'{name}' AS lookup", "ordinal", *name_and_target[name])
            for name, lookup in lookups._asdict().items()
        ),
    )
    defect_expr = """CASE WHEN name IS NULL THEN 'no_key'
                     WHEN lookup = 'alias_map' AND new_name IS NULL THEN 'no_target' END"""
    first_ordinal = (
        f"min(ordinal) OVER (PARTITION BY lookup, defect, {match_key('name')})"
    )
    return (
        join_lookup(lookup_rows, "new_name", _listed_products(lookups.product_map))
        .withColumns(column_exprs(defect=defect_expr))
        .withColumns(
            column_exprs(winning_ordinal=f"IF(defect IS NULL, {first_ordinal}, NULL)")
        )
        .selectExpr(
            "lookup",
            "ordinal",
            "name",
            "coalesce(defect, IF(ordinal = winning_ordinal, 'active', 'shadowed')) AS status",
            "winning_ordinal",
            """IF(lookup = 'alias_map' AND ordinal = winning_ordinal, listed IS NOT NULL, NULL)
               AS target_listed""",
        )
    )


def sold_names(sales: DataFrame, lookups: Lookups) -> DataFrame:
    """Return ``(kind, name, line_count, sales)`` per spelling of a store or aliased product."""
    store_product_totals = count_consolidated_lines(sales, "store", "product")
    return (
        apply_product_aliases(store_product_totals, lookups.alias_map)
        .unpivot(["line_count", "sales"], ["product", "store"], "kind", "name")
        .groupBy("kind", "name")
        .agg(*sum_columns("line_count", "sales"))
    )


def find_coverage_gaps(sales: DataFrame, lookups: Lookups) -> DataFrame:
    """Find unknown, incomplete and unused products and stores, with their line counts and sales."""
    name_totals = checkpointed(sold_names(sales, lookups))

    def find_gaps(
        kind: str, lookup: DataFrame, attributes: tuple[str, ...]
    ) -> DataFrame:
        totals = name_totals.filter(f"kind = '{kind}'").withColumns(
            column_exprs(match_key=match_key("name"))
        )
        gap_type = f"""CASE WHEN ordinal IS NULL THEN 'unknown'
                       WHEN name IS NULL THEN 'unused'
                       WHEN NOT ({all_not_null(*attributes)}) THEN 'incomplete' END"""
        return totals.join(
            first_match_lookup(lookup, kind), "match_key", "full"
        ).select(
            *aliased_columns(
                kind=f"{gap_type} || '_{kind}'",
                name=f"coalesce(name, {kind})",
                line_count="coalesce(line_count, 0)",
                sales="coalesce(sales, 0)",
            )
        )

    return (
        find_gaps("product", lookups.product_map, TAXONOMY)
        .union(find_gaps("store", lookups.store_map, STORE_ATTRIBUTES))
        .filter("kind IS NOT NULL")
    )


def find_case_variants(sales: DataFrame, lookups: Lookups) -> DataFrame:
    """Find case variants that split a report row, with the most frequent spelling of each name."""
    partition_clause = f"PARTITION BY kind, {match_key('name')}"
    return (
        sold_names(sales, lookups)
        .withColumns(
            column_exprs(
                preferred=f"first(name) OVER ({partition_clause} ORDER BY line_count DESC, name)",
                spellings=f"count(*) OVER ({partition_clause})",
            )
        )
        .filter("spellings > 1")
        .selectExpr("kind", "name AS spelling", "preferred", "line_count", "sales")
    )


def alias_chains(sales: DataFrame, lookups: Lookups) -> DataFrame:
    """Resolve each active alias transitively to its final name and flag cycles.

    Reports resolve only one hop, so multi-hop aliases with sales lines should be flattened. An
    alias that only changes case terminates the chain and is not treated as a cycle.
    """
    aliases = checkpointed(active_aliases(lookups.alias_map))
    renames = aliases.filter(f"{match_key('new_name')} != match_key")
    edges = join_lookup(
        aliases.selectExpr("ordinal AS node", "new_name"),
        "new_name",
        renames.selectExpr("match_key", "ordinal AS next"),
    )
    resolved = find_root_nodes(edges).join(
        aliases.selectExpr("ordinal AS root", "new_name AS final_name"), "root", "left"
    )
    line_counts = (
        sales.groupBy("product")
        .count()
        .groupBy(*aliased_columns(match_key=match_key("product")))
        .agg(*aliased_columns(sold_lines="sum(count)"))
    )
    return (
        join_lookup(resolved, "final_name", _listed_products(lookups.product_map))
        .withColumnRenamed("node", "ordinal")
        .join(aliases, "ordinal")
        .join(line_counts, "match_key", "left")
        .selectExpr(
            "ordinal",
            "old_name",
            "final_name",
            "int(steps + 1) AS hops",
            "root IS NULL AS loops",
            "IF(root IS NULL, NULL, listed IS NOT NULL) AS final_listed",
            "coalesce(sold_lines, 0) AS sold_lines",
        )
    )
