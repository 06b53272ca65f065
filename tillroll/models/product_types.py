"""Predict the type of an unmatched product from its name."""

from pyspark.sql import DataFrame

from tillroll.functions.columns import column_exprs, aliased_columns, sum_columns
from tillroll.functions.names import match_key
from tillroll.operators.enrich import first_match_lookup, join_lookup
from tillroll.quality.spelling import find_nearest_products
from tillroll.scale.joins import broadcast_if_small
from tillroll.scale.scratch import checkpointed, staged

# A word has about five character trigrams, which together weigh as much as the word.
TRIGRAM_WEIGHT = 0.2

# Raising agreement to this power downweights flavour words, which occur with many types.
AGREEMENT_POWER = 6


def _explode_name_features(names: DataFrame) -> DataFrame:
    """Return one row per word and trigram of ``product``, plus an empty token for every name."""
    name = match_key("product")
    words = rf"array_append(split({name}, r'[^\p{{L}}\p{{M}}]+'), '')"
    trigrams = f"regexp_extract_all(' ' || {name} || ' ', '(?s)(?=(...))', 1)"
    return names.selectExpr(
        "*", f"stack(2, {words}, 1D, {trigrams}, {TRIGRAM_WEIGHT}D) AS (clues, weight)"
    ).selectExpr(*names.columns, "weight", "explode(array_distinct(clues)) AS clue")


def type_suggestions(names: DataFrame, product_map: DataFrame) -> DataFrame:
    """Return ``(product, suggested_type, confidence)`` for each distinct ``product`` in ``names``.

    A name within one edit of a product in ``product_map`` takes that product's type. Otherwise,
    each of its features votes for the types of the mapped names that share it, with much more
    weight when those types agree. A name with no shared features defaults to the most common type.
    """
    names = checkpointed(names.select("product"))
    labelled = first_match_lookup(product_map, "product").filter(
        "product_type IS NOT NULL"
    )
    agreement = "count / (1 + sum(count) OVER (PARTITION BY clue, weight))"
    feature_votes = staged(
        _explode_name_features(labelled)
        .groupBy("clue", "weight", "product_type")
        .count()
        .withColumns(
            column_exprs(votes=f"weight * pow({agreement}, {AGREEMENT_POWER})")
        )
    )
    voted_types = (
        _explode_name_features(names)
        .join(broadcast_if_small(feature_votes), ["clue", "weight"])
        .groupBy("product", "product_type")
        .agg(*sum_columns("votes"))
        .groupBy("product")
        .agg(
            *aliased_columns(
                voted_type="min_by(product_type, struct(-float(votes), product_type))",
                vote_share="max(votes) / (1 + sum(votes))",
            )
        )
    )
    fuzzy_matches = join_lookup(
        find_nearest_products(names, product_map, max_edits=1),
        "suggestion",
        labelled.select("match_key", "product_type"),
        "inner",
    ).withColumns(
        column_exprs(
            likeness="1 - distance / (1 + greatest(length(product), distance))"
        )
    )
    return (
        names.join(voted_types, "product", "left")
        .join(fuzzy_matches, "product", "left")
        .selectExpr(
            "product",
            "coalesce(product_type, voted_type) AS suggested_type",
            "coalesce(likeness, vote_share, 0D) AS confidence",
        )
    )
