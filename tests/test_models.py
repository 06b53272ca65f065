"""Evaluate the models on held-out dates and unseen product names."""

import random
import shutil
from collections import Counter
from datetime import date, datetime, timedelta
from functools import partial

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, assert_matches_csv, frame, run_sql, tuples
from tillroll.crosscheck import get_reference_sql
from tillroll.inputs import Inputs
from tillroll.models import queries
from tillroll.models.classifiers import count_bin, predict_dessert_probability
from tillroll.models.forecasts import visitor_forecast
from tillroll.models.product_types import type_suggestions
from tillroll.models.recommendations import recommend
from tillroll.models.segments import segment_checks
from tillroll.quality.queries import suggest_product_aliases
from tillroll.scale.parallel import run_concurrently
from tillroll.sources.lookups import Lookups
from tillroll.vocabulary import PRODUCT_TYPES

# Per model: key columns, prediction column, and a SQL expression that perturbs the last week's
# quantities. The perturbation must not affect the predictions.
HOLDOUT_TARGETS = {
    "forecast_store_visitors": (
        ["store", "business_date"],
        "forecast_visitors",
        "quantity * 9",
    ),
    "forecast_product_demand": (
        ["store", "product"],
        "forecast_quantity",
        "quantity * 9",
    ),
    "dessert_propensity": (["check_id"], "probability", "if(is_dessert, 0, quantity)"),
}


def run_reference_query(data_dir: str, name: str) -> pd.DataFrame:
    return run_sql(data_dir, get_reference_sql(name)).to_pandas()


def run(spark, name: str, data_dir: str) -> pd.DataFrame:
    return getattr(queries, name)(spark, data_dir).toArrow().to_pandas()


@pytest.fixture(scope="module")
def results(spark, medium_dir) -> dict[str, pd.DataFrame]:
    names = [
        *HOLDOUT_TARGETS,
        "impute_order_type",
        "check_segments",
        "basket_recommendations",
    ]
    outputs = run_concurrently(
        spark, [partial(run, spark, name, medium_dir) for name in names]
    )
    return dict(zip(names, outputs, strict=True))


def error_ratio(actual: pd.Series, predicted: pd.Series, baseline: pd.Series) -> float:
    return ((predicted - actual) ** 2).sum() / ((baseline - actual) ** 2).sum()


def test_visitor_forecast_outperforms_four_week_mean(results, medium_dir):
    result = results["forecast_store_visitors"]
    daily = (
        run_reference_query(medium_dir, "rollup_checks")
        .groupby(["store", "business_date"])
        .visitors.sum()
    )
    daily = daily.to_dict()
    cutoff = max(day for _, day in daily) - timedelta(13)
    assert len(result) == 14 * len({store for store, day in daily if day < cutoff})
    for store, day, actual, baseline, forecast in result.itertuples(index=False):
        lag_dates = (
            cutoff + timedelta((day - cutoff).days % 7 - 7 * week)
            for week in range(1, 5)
        )
        assert actual == daily.get((store, day), 0)
        assert (
            baseline
            == sum(daily.get((store, lag_date), 0) for lag_date in lag_dates) / 4
        )
        assert forecast >= 0
    assert (
        error_ratio(
            result.actual_visitors, result.forecast_visitors, result.baseline_visitors
        )
        < 1
    )


def test_visitor_forecast_handles_per_store_weekly_seasonality_and_closures(spark):
    def get_visitors(store: str, day: int) -> float:
        is_closed = {"refitted": 60 <= day < 74, "gone": day >= 40}.get(store)
        return (
            0.0
            if is_closed
            else 3000.0 if (day % 7 < 5) == (store == "office") else 1000.0
        )

    monday = date(2023, 3, 6)
    stores = ["office", "mall", "refitted", "gone"]
    rows = [
        (s, monday + timedelta(day), get_visitors(s, day))
        for s in stores
        for day in range(98)
    ]
    checks = frame(spark, rows, "store STRING, business_date DATE, visitors DOUBLE")
    for _, _, actual, _, forecast in tuples(
        visitor_forecast(checks.where("visitors > 0"))
    ):
        assert forecast == pytest.approx(actual, abs=50)


def test_demand_forecast_outperforms_four_week_mean(results, medium_dir):
    result = (
        results["forecast_product_demand"].set_index(["store", "product"]).sort_index()
    )
    lines = run_reference_query(medium_dir, "enrich_sales")
    age = (lines.business_date.max() - lines.business_date).map(
        lambda delta: delta.days
    )
    lines = lines.assign(
        actual=lines.quantity * (age < 7),
        usual=lines.quantity * age.between(7, 34),
        known=age >= 7,
    )
    expected = lines.groupby(["store", "product"])[["actual", "usual", "known"]].sum()
    expected = expected[expected.known > 0]
    assert result.actual_quantity.to_dict() == expected.actual.to_dict()
    assert result.baseline_quantity.to_dict() == (expected.usual / 4).to_dict()
    assert result.forecast_quantity.min() >= 0
    assert (
        error_ratio(
            result.actual_quantity, result.forecast_quantity, result.baseline_quantity
        )
        < 1
    )


def test_dessert_propensity_outperforms_base_rate(results, medium_dir):
    result = results["dessert_propensity"]
    checks = run_reference_query(medium_dir, "rollup_checks").query(
        "order_type == 'Alacarte'"
    )
    is_test = checks.business_date > checks.business_date.max() - timedelta(14)
    assert sorted(result.check_id) == sorted(checks.check_id[is_test])
    assert result.base_rate.unique() == pytest.approx(
        [(checks.dessert[~is_test] > 0).mean()]
    )
    assert error_ratio(result.has_dessert, result.probability, result.base_rate) < 0.85


def test_holdout_targets_do_not_leak_into_predictions(
    spark, results, medium_dir, tmp_path
):
    def assert_no_leakage(name: str) -> None:
        key_cols, pred_col, quantity_expr = HOLDOUT_TARGETS[name]
        perturbed_sql = f"""
            WITH desserts AS (
                SELECT lower(product) FROM ({get_reference_sql("active_products")})
                WHERE product_type = 'Dessert'),
            marked AS (
                SELECT s.*, lower(coalesce(new_name, product)) IN (FROM desserts) AS is_dessert,
                       min(business_date) OVER (PARTITION BY check_id)
                           > max(business_date) OVER () - 7 AS is_recent
                FROM sales_export s
                LEFT JOIN ({get_reference_sql("active_aliases")}) ON lower(old_name) = lower(product))
            SELECT * REPLACE (if(is_recent, {quantity_expr}, quantity) AS quantity) FROM marked
        """
        (tmp_path / name).mkdir()
        pq.write_table(
            run_sql(medium_dir, perturbed_sql), tmp_path / name / "sales_export.parquet"
        )
        for lookup in Lookups._fields:
            shutil.copy(f"{medium_dir}/{lookup}.parquet", tmp_path / name)
        before = results[name].sort_values(key_cols, ignore_index=True)
        after = run(spark, name, str(tmp_path / name)).sort_values(
            key_cols, ignore_index=True
        )
        assert not after.drop(columns=pred_col).equals(before.drop(columns=pred_col))
        np.testing.assert_allclose(
            after[pred_col], before[pred_col], rtol=1e-9, err_msg=name
        )

    run_concurrently(
        spark, [partial(assert_no_leakage, name) for name in HOLDOUT_TARGETS]
    )


def test_order_type_imputation_ranks_package_above_alacarte(results, medium_dir):
    result = results["impute_order_type"]
    undefined = run_reference_query(medium_dir, "rollup_checks").query(
        "order_type == 'Undefined'"
    )
    assert set(undefined.check_id) <= set(result.check_id)
    assert (
        (result.package_probability >= 0.5) == (result.predicted_type == "Package")
    ).all()
    scores = {
        name: list(rows)
        for name, rows in result.groupby("order_type").package_probability
    }
    assert np.greater.outer(scores["Package"], scores["Alacarte"]).mean() > 0.9


def test_segments_are_compact(results):
    result = results["check_segments"]
    mixes = np.stack(result.mix)
    centroids = np.array(
        [mixes[result.segment == segment].mean(0) for segment in range(6)]
    )
    sq_distances = ((mixes[:, None] - centroids) ** 2).sum(2)
    assigned_sq_distances = sq_distances[np.arange(len(mixes)), result.segment]
    np.testing.assert_allclose(mixes.sum(1), 1)
    assert (assigned_sq_distances == sq_distances.min(1)).mean() > 0.99
    assert assigned_sq_distances.sum() < ((mixes - mixes.mean(0)) ** 2).sum() / 2


def test_segments_are_independent_of_row_order(spark, small_dir):
    checks = Inputs(spark, small_dir).checks.checkpoint()
    orderings = [checks, checks.orderBy("sales").repartition(5)]
    first, second = run_concurrently(
        spark, [partial(segment_checks, df) for df in orderings]
    )
    assert_rows_equal(first, tuples(second))


def test_segment_centroids_are_written(spark, inputs, tmp_path):
    products = ["Burger", "Burger", "Tea"]
    lines = [
        ("A", "2023-06-01", 12, n, "Package", name, 2, 1)
        for n, name in enumerate(products)
    ]
    queries.check_segments(spark, inputs(sales_export=lines).folder, str(tmp_path))
    centroids = spark.read.parquet(str(tmp_path / "segment_centres"))
    assert_matches_csv(centroids, "check_count,visitors,hot_drink \n 2,1,0 \n 1,0,1")


def test_six_distinct_mixes_produce_six_segments(spark):
    visitors = [0.0] * 50 + [1.0, 1000.0, 1001.0, 1002.0, 1003.0]
    rows = [
        (check_id, count, 1.0, -1.0, 0.0, 0.0, 0.0, 0.0)
        for check_id, count in enumerate(visitors)
    ]
    checks = frame(
        spark, rows, f"check_id BIGINT, {' DOUBLE, '.join(PRODUCT_TYPES)} DOUBLE"
    )
    assert {segment for _, _, segment in tuples(segment_checks(checks))} == set(
        range(6)
    )


def test_recommendations_outperform_popularity_baseline(results, medium_dir):
    result = results["basket_recommendations"]
    checks = run_reference_query(medium_dir, "rollup_checks")
    items = run_reference_query(medium_dir, "held_products")
    test_ids = checks.check_id[
        checks.business_date > checks.business_date.max() - timedelta(14)
    ]
    is_test = items.check_id.isin(test_ids)
    popular = [
        name for name, _ in Counter(sorted(items["product"][~is_test])).most_common()
    ]
    baskets = items[is_test].groupby("check_id")["product"].agg(sorted)
    assert sorted(result.check_id) == [
        check_id for check_id, names in baskets.items() if len(names) > 1
    ]

    baseline_hits = 0
    for check_id, held_out, recommended, hit in result.itertuples(index=False):
        observed = list(baskets[check_id])
        assert held_out == observed.pop(check_id % len(observed))
        assert (
            len(set(recommended) & set(popular) - set(observed))
            == len(recommended)
            == 5
        )
        assert hit == (held_out in list(recommended))
        baseline_hits += (
            held_out in [name for name in popular if name not in observed][:5]
        )
    assert result.hit.sum() > 1.2 * baseline_hits


def test_recommends_all_candidates_when_catalog_is_small(spark):
    make_items_df = partial(frame, spark, schema="check_id BIGINT, product STRING")
    train_df = make_items_df([(1, "a"), (1, "b"), (2, "b"), (3, "c")])
    assert_rows_equal(
        recommend(train_df, make_items_df([(9, "c"), (9, "never sold")])),
        [(9, ["b", "a"])],
    )


def test_predicts_types_of_held_out_products(spark, small_dir):
    product_map = Inputs(spark, small_dir).table("product_map")
    holdout = (
        run_reference_query(small_dir, "active_products")
        .dropna()
        .sort_values("ordinal")[::5]
    )
    names_df = frame(spark, [(name,) for name in holdout["product"]], "product STRING")
    train_df = product_map.where(
        ~F.lower("product").isin(list(holdout["product"].str.lower()))
    )
    suggested = {
        name: label for name, label, _ in tuples(type_suggestions(names_df, train_df))
    }
    assert (holdout["product"].map(suggested) == holdout.product_type).mean() > 0.85


def test_suggested_types_mostly_agree_with_fuzzy_matches(spark, medium_dir):
    types = (
        run_reference_query(medium_dir, "active_products")
        .set_index("product")
        .product_type
    )
    matches = (
        suggest_product_aliases(spark, medium_dir)
        .toArrow()
        .to_pandas()
        .set_index("product")
    )
    expected = matches.suggestion.map(types).dropna()
    suggested = (
        run(spark, "suggest_product_types", medium_dir)
        .set_index("product")
        .suggested_type
    )
    assert len(expected) >= 20
    assert (suggested[expected.index] == expected).mean() >= 0.75


def test_count_bin_distinguishes_small_and_large_counts(spark):
    units = frame(
        spark, zip([-1.0, 0.5, 3.0, 4.0, 5.0, 8.0, 9.0, 300.0]), "units DOUBLE"
    )
    assert_rows_equal(
        units.selectExpr(count_bin("units")), zip([0, 1, 3, 4, 5, 5, 6, 11])
    )


def test_warns_when_model_does_not_converge(spark, small_dir):
    with pytest.warns(RuntimeWarning, match="had not converged after 2 iterations"):
        predict_dessert_probability(Inputs(spark, small_dir).checks, max_iterations=2)


def test_type_suggestions_handle_empty_misspelled_and_long_names(spark, inputs):
    long_name = "x " * 3000 + "cake"
    expected = [
        ("", "Beverage"),
        ("Lentl", "Soup"),
        ("LENTL", "Soup"),
        (long_name, "Dessert"),
    ]
    names_df = frame(spark, [(name,) for name, _ in expected], "product STRING")
    suggestions = tuples(type_suggestions(names_df, inputs().lookups.product_map))
    assert_rows_equal([row[:2] for row in suggestions], expected)
    assert all(0 <= confidence <= 1 for _, _, confidence in suggestions)


def test_detects_synthetic_promotion_and_measures_effects(spark, inputs):
    # Ten checks a day. For a week the Burger drops from 10 to 8 and cannibalizes two Wrap orders
    # a day. Every Burger order includes a Cola. Tea has a permanent price increase and a one-day
    # data entry error.
    lines, headers = [], []
    for day in range(35):
        opened_ts, is_promo = datetime(2023, 6, 1, 12) + timedelta(day), 14 <= day < 21
        burger = {"burger": 8 if is_promo else 10, "Cola": 2}
        tea = {"Tea": 1 if day == 5 else 3 + day // 20}
        for basket in (
            [burger] * (4 if is_promo else 2)
            + [{"Wrap": 9}] * (2 if is_promo else 4)
            + [tea] * 4
        ):
            headers.append((len(headers), "a", opened_ts, 1, 1, 1, 0))
            lines += [
                (headers[-1][0], "a", 1, opened_ts, item, 1, p, 0)
                for item, p in basket.items()
            ]
    product_map = """
        1,Burger,Visitor,Food,Main,Beef
        2,Wrap,Visitor,Food,Main,Veggie
        3,Cola,Beverage,Drink,Cold,Can
        4,Tea,Hot Drink,Drink,Hot,Pot
    """
    data = inputs(order_lines=lines, order_headers=headers, product_map=product_map)
    promotion = ("Burger", date(2023, 6, 15), date(2023, 6, 21), 10, 8, 7 * 4, 7 * 32)
    effects = (7 * 2, 7 * (32 - 20), 7 * -18, 7 * 4, 7 * -2, 0)
    assert_rows_equal(
        queries.promotion_effects(spark, data.folder), [promotion + effects]
    )


def test_promotion_detection_handles_edge_cases(spark, inputs):
    def make_line_items(day: int) -> list[tuple]:
        """Return (name, units, unit price) for each line on the day's only check."""
        is_promo = 7 <= day < 14
        is_cake_promo = day // 7 in (1, 3)
        return [
            ("BURGER" if day < 18 else "Burger", 1, 7 if is_promo else 10),
            ("Cola Zero" if day < 14 else "Cola", 1, 7 if is_promo else 10),
            ("Wings", 9, 10),
            ("Wings", 9, 10),
            ("wings", 1, 7 if is_promo else 10),
            ("Tea", 1, 7 if 5 <= day < 35 else 10),
            ("Unlisted", 1, 7 if is_promo else 10),
            ("Cake", *((3, 7) if is_cake_promo else (1, 10))),
            # Alternate between two items that map to the same product. Neither is discounted.
            ("Small Lentil", 1, 7) if is_promo else ("Lentil", 1, 10),
        ]

    timestamps = [datetime(2023, 6, 1, 12) + timedelta(day) for day in range(42)]
    data = inputs(
        alias_map="1,Cola Zero,Cola \n 2,Small Lentil,Lentil",
        order_headers=[(day, "a", ts, 1, 1, 1, 0) for day, ts in enumerate(timestamps)],
        order_lines=[
            (day, "a", 1, ts, name, units, units * price, 0)
            for day, ts in enumerate(timestamps)
            for name, units, price in make_line_items(day)
        ],
    )
    assert_matches_csv(
        queries.promotion_effects(spark, data.folder),
        """
        product,promo_start,promo_end,regular_price,promo_price,extra_quantity,own_effect
        Burger,2023-06-08,2023-06-14,10,7,0,-21
        Cola,2023-06-08,2023-06-14,10,7,0,-21
        Wings,2023-06-08,2023-06-14,10,7,0,-21
        Tea,2023-06-06,2023-07-05,10,7,0,-90
        Unlisted,2023-06-08,2023-06-14,10,7,0,-21
        Cake,2023-06-08,2023-06-14,10,7,14,77
        Cake,2023-06-22,2023-06-28,10,7,14,77
        """,
    )


def test_null_deleted_flag_voids_order_but_missing_header_does_not(spark, inputs):
    data = inputs(
        order_lines=[
            (key, "a", 1, "2023-06-01 12:00:00", "Tea", 1, 10, 0) for key in (1, 2, 3)
        ],
        order_headers="1,a,,1,10,10, \n 3,a,,1,10,10, \n 3,a,,1,10,10,0",
    )
    scores = queries.suspicious_order_scores(spark, data.folder)
    assert_matches_csv(scores, "order_key,voided \n 1,10 \n 2,0 \n 3,0")


def test_synthetic_abuse_ranks_above_routine_discounts(spark, inputs):
    rng, ts = random.Random(4), "2023-06-01 12:00:00"
    lines = [(key, "a", 1, ts, "Burger", 1, 10, 0) for key in range(200)]
    headers = [(key, "a", ts, 1, rng.choice([10, 10, 9]), 10, 0) for key in range(200)]
    lines += [(key, "a", 1, ts, "Burger", 3, 30, 1) for key in (1, 5)]
    lines += [(key, "a", 1, ts, "Burger", -1, -10, 0) for key in (2, 5)]
    lines += [(3, "a", 1, ts, "Burger", 1, 1, 0)]
    changes = [(1, 4, "a", ts, ts, 1, 10, 10, 1)] * 2
    data = inputs(order_lines=lines, order_headers=headers, header_changes=changes)
    ranking = queries.suspicious_order_scores(spark, data.folder).checkpoint()
    assert_rows_equal(
        ranking.select("suspicion_rank"), [(rank,) for rank in range(1, 201)]
    )
    assert_matches_csv(
        ranking.where("suspicion_rank = 1"), "order_key,voided,reversed \n 5,30,10"
    )
    assert_matches_csv(
        ranking.where("suspicion_rank BETWEEN 2 AND 5"),
        """
        order_key,main_signal,change_count
        1,voided,0
        2,reversed,0
        3,underpriced,0
        4,corrected,1
        """,
    )


def test_confirmed_abuse_is_overrepresented_in_top_decile(spark, medium_dir):
    verdicts = (
        spark.read.parquet(f"{medium_dir}/order_reviews.parquet")
        .groupBy("order_key", "source_db")
        .agg(F.max_by("verdict", F.struct("reviewed_ts", "review_id")).alias("verdict"))
        .where("verdict IN ('abuse', 'cleared')")
    )
    ranking = queries.suspicious_order_scores(spark, medium_dir)
    reviewed_orders = ranking.join(verdicts, ["order_key", "source_db"]).orderBy(
        "suspicion_rank"
    )
    is_abuse = [
        row.verdict == "abuse" for row in reviewed_orders.select("verdict").collect()
    ]
    assert np.mean(is_abuse[: len(is_abuse) // 10]) > 2 * np.mean(is_abuse)
