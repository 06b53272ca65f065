"""Fuzzy matching of unmatched product names against the product map."""

from pyspark.sql import DataFrame

from tillroll.functions.columns import column_exprs, aliased_columns
from tillroll.functions.names import match_key
from tillroll.operators.enrich import enrich_products, first_match_lookup
from tillroll.operators.sales import reportable_lines
from tillroll.scale.joins import broadcast_if_small
from tillroll.scale.scratch import checkpointed
from tillroll.schemas import SALES_KEYS
from tillroll.sources.lookups import Lookups

MAX_EDIT_DISTANCE = 3


def find_nearest_products(
    names: DataFrame, product_map: DataFrame, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Return ``(product, suggestion, distance)`` for names within ``max_edits`` of a known product.

    Uses case-insensitive Levenshtein distance, breaking ties by the lowest ordinal.

    To avoid a cross join, each known name is split into ``max_edits + 1`` segments. Within
    ``max_edits`` edits, at least one segment stays intact and shifts by no more positions than the
    number of segments before it. Joining on segments therefore finds every match, and distance is
    computed only for those candidate pairs (Li, Deng, Wang and Feng, "Pass-Join", 2011).
    """

    def build_segment_expr(column: str, shift: str) -> str:
        start = f"(piece_no * listed_length DIV {max_edits + 1})"
        end = f"((piece_no + 1) * listed_length DIV {max_edits + 1})"
        return f"substring({column}, int({start} + {shift} + 1), int({end} - {start}))"

    product_segments = (
        first_match_lookup(product_map, "product")
        .selectExpr(
            "ordinal",
            "product AS suggestion",
            "match_key",
            "length(match_key) AS listed_length",
            f"explode(sequence(0, {max_edits})) AS piece_no",
        )
        .withColumns(column_exprs(piece=build_segment_expr("match_key", "0")))
    )
    candidate_lengths = (
        f"sequence(greatest(length(sold) - {max_edits}, 0), length(sold) + {max_edits})"
    )
    probes = (
        names.selectExpr("product", f"{match_key('product')} AS sold")
        .selectExpr("*", f"explode({candidate_lengths}) AS listed_length")
        .selectExpr("*", f"explode(sequence(0, {max_edits})) AS piece_no")
        .selectExpr("*", "explode(sequence(-piece_no, piece_no)) AS shift")
        .withColumns(column_exprs(piece=build_segment_expr("sold", "shift")))
    )
    return (
        probes.join(
            broadcast_if_small(product_segments), ["listed_length", "piece_no", "piece"]
        )
        .withColumns(
            column_exprs(distance=f"levenshtein(sold, match_key, {max_edits})")
        )
        .filter("distance >= 0")
        .groupBy("product")
        .agg(*aliased_columns(best="min(struct(distance, ordinal, suggestion))"))
        .select("product", "best.suggestion", "best.distance")
    )


def suggest_aliases(sales: DataFrame, lookups: Lookups) -> DataFrame:
    """Return each unmatched name with its consolidated line count and closest known product."""
    lines = reportable_lines(sales).withColumns(column_exprs(sold_as="product"))
    # Unmatched lines are rare, so filter to them before the consolidation shuffle.
    unmatched = checkpointed(
        enrich_products(lines, lookups)
        .filter("NOT product_matched")
        .select(*SALES_KEYS, "sold_as")
        .distinct()
        .groupBy("product")
        .agg(*aliased_columns(line_count="count(*)"))
    )
    return unmatched.join(
        find_nearest_products(unmatched, lookups.product_map), "product", "left"
    )
