"""Product recommendations for open checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.baskets.counting import FrequentBaskets
from tillroll.functions.columns import column_exprs, aliased_columns
from tillroll.functions.numbers import ratio
from tillroll.models.holdout import Holdout
from tillroll.scale.joins import broadcast_if_small, broadcast_or_salted_join
from tillroll.scale.running import with_running_totals
from tillroll.scale.scratch import staged

TEST_DAYS = 14

# Minimum increase in purchase probability, and its significance, for one product to boost another.
MIN_BOOST = 0.02
MIN_STANDARD_ERRORS = 3

# Smoothing term: a product seen on about this many checks has its boosts halved.
SMOOTHING_CHECKS = 10


def _rank_by_popularity(training: DataFrame, check_count: int) -> DataFrame:
    shares = training.groupBy("product").agg(
        *aliased_columns(share=ratio("count(*)", str(check_count)))
    )
    ranked = with_running_totals(
        shares, [], [F.desc("share"), "product"], {"place": "1"}
    )
    return staged(ranked.selectExpr("place", "product AS candidate", "share"))


def _compute_pair_boosts(frequent: FrequentBaskets) -> DataFrame:
    directed_pairs = "stack(2, product_a, product_b, product_b, product_a)"
    return staged(
        frequent.pairs()
        .selectExpr(f"{directed_pairs} AS (product, candidate)", "check_count")
        .join(frequent.product_counts.toDF("product", "product_checks"), "product")
        .join(
            frequent.product_counts.toDF("candidate", "candidate_checks"), "candidate"
        )
        .withColumns(
            column_exprs(share=ratio("candidate_checks", str(frequent.check_count)))
        )
        .withColumns(column_exprs(excess="check_count - product_checks * share"))
        .filter(f"excess > {MIN_STANDARD_ERRORS} * sqrt(product_checks * share)")
        .withColumns(
            column_exprs(boost=f"excess / (product_checks + {SMOOTHING_CHECKS})")
        )
        .filter(f"boost >= {MIN_BOOST}")
        .select("product", "candidate", "share", "boost")
    )


def recommend(
    training: DataFrame, open_checks: DataFrame, top_k: int = 5, one_in: int = 5000
) -> DataFrame:
    """Return ``(check_id, recommendations)``, best first; both inputs are ``(check_id, product)``.

    A product's score is the share of training checks that contain it, plus the boost from each
    product already on the check. Unboosted products rank by share alone, so for a check with n
    products only the n + ``top_k`` most popular of them need to be considered as candidates.

    A boost requires a minimum pair support of three checks and of 1 / ``one_in`` of all checks.
    Raise ``one_in`` to let rarer products boost each other, at the cost of counting more pairs.
    """
    frequent = FrequentBaskets.of(training, min_checks=3, one_in=one_in)
    boosted = open_checks.join(
        broadcast_if_small(_compute_pair_boosts(frequent)), "product"
    )
    basket_sizes = open_checks.groupBy("check_id").agg(
        *aliased_columns(size="count(*)")
    )
    ranks = basket_sizes.selectExpr(
        "check_id", f"explode(sequence(1L, size + {top_k:d})) AS place"
    )
    popularity_ranking = _rank_by_popularity(training, frequent.check_count)
    popular = broadcast_or_salted_join(ranks, popularity_ranking, ["place"])
    score_rank = (
        "row_number() OVER (PARTITION BY check_id ORDER BY score DESC, candidate)"
    )
    return (
        boosted.selectExpr(
            "check_id", "candidate", "share", "boost", "false AS on_check"
        )
        .union(popular.selectExpr("check_id", "candidate", "share", "0D", "false"))
        .union(open_checks.selectExpr("check_id", "product", "0D", "0D", "true"))
        .groupBy("check_id", "candidate")
        .agg(
            *aliased_columns(
                score="float(max(share) + sum(boost))", on_check="bool_or(on_check)"
            )
        )
        .filter("NOT on_check")
        .withColumns(column_exprs(place=score_rank))
        .filter(f"place <= {top_k:d}")
        .groupBy("check_id")
        .agg(
            *aliased_columns(
                recommendations="sort_array(collect_list(struct(place, candidate))).candidate"
            )
        )
    )


def evaluate_leave_one_out(basket_items: DataFrame, checks: DataFrame) -> DataFrame:
    """Hold out one product per recent check and test whether it is recommended from the others."""
    dates = staged(checks.select("check_id", "business_date"))
    holdout = Holdout.latest(dates, TEST_DAYS)
    test_checks = dates.filter(holdout.is_test).selectExpr(
        "check_id", "true AS is_test"
    )
    basket_items = staged(basket_items.join(test_checks, "check_id", "left"))

    position = "row_number() OVER (PARTITION BY check_id ORDER BY product) - 1"
    test_items = staged(
        basket_items.filter("is_test")
        .withColumns(
            column_exprs(
                size="count(*) OVER (PARTITION BY check_id)", position=position
            )
        )
        .filter("size > 1")
        .selectExpr("check_id", "product", "position = pmod(check_id, size) AS hidden")
    )
    recommendations = recommend(
        basket_items.filter("is_test IS NULL"), test_items.filter("NOT hidden")
    )
    return (
        test_items.filter("hidden")
        .selectExpr("check_id", "product AS hidden_product")
        .join(recommendations, "check_id", "left")
        .withColumns(column_exprs(recommendations="coalesce(recommendations, array())"))
        .withColumns(
            column_exprs(hit="array_contains(recommendations, hidden_product)")
        )
    )
