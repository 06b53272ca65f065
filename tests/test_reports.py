"""Test report metrics against manually calculated results."""

import pytest

from tests import example
from tests.support import assert_rows_equal, assert_matches_csv, tuples
from tillroll.inputs import Inputs
from tillroll.operators import mix
from tillroll.operators.checks import nest_baskets, rollup_checks
from tillroll.operators.enrich import enrich_sales, unmatched_products
from tillroll.operators.sales import consolidate_sales
from tillroll.operators.stores import store_summary
from tillroll.operators.visitors import hourly_visitors, visitor_summary
from tillroll.quality.sales import reconcile_sales_totals
from tillroll.sinks.layouts import label_report, build_store_mix_layout
from tillroll.sources.lookups import Lookups


@pytest.fixture(scope="module")
def data(inputs):
    return inputs()


@pytest.fixture(scope="module")
def checks(data):
    return data.checks.checkpoint()


@pytest.fixture(scope="module")
def totals(data):
    return data.mix_totals.checkpoint()


def sold(*products: str, store: str = "Alpha") -> list[tuple]:
    return [
        (store, "2023-06-01", 12, 1, "Alacarte", product, 1, 10) for product in products
    ]


def test_consolidation_merges_duplicates_drops_null_keys_and_is_idempotent(data):
    consolidated = consolidate_sales(data.sales)
    assert consolidated.count() == 21
    assert_rows_equal(consolidate_sales(consolidated), tuples(consolidated))


def test_checks(checks):
    for expected_csv in example.CHECKS:
        assert_matches_csv(checks, expected_csv)


def test_baskets_merge_aliased_lines(data):
    basket = nest_baskets(data.baskets).filter("check_id = 1").first().basket
    assert {
        name: (item.product_type, item.quantity) for name, item in basket.items()
    } == {
        "Burger": ("Visitor", 2),
        "Cola": ("Beverage", 2),
        "Lentil": ("Soup", 1),
    }


def test_product_mix(totals):
    for expected_csv in example.PRODUCT_MIX:
        assert_matches_csv(mix.product_mix(totals), expected_csv)


@pytest.mark.parametrize("planned_cells", [0, mix.PLANNED_CELLS])
def test_store_mix(totals, monkeypatch, planned_cells):
    monkeypatch.setattr(mix, "PLANNED_CELLS", planned_cells)
    grid = mix.store_mix(totals)
    for expected_csv in example.STORE_MIX:
        assert_matches_csv(
            label_report(grid.wide(), build_store_mix_layout(grid.stores)), expected_csv
        )


def test_store_mix_for_selected_stores(totals):
    cake_df = (
        mix.store_mix(totals, ["Gamma", "Closed"]).long().filter("product = 'Cake'")
    )
    assert_matches_csv(cake_df, "store,quantity,sales \n Gamma,1,5 \n Closed,0,0")


def test_store_summary(checks):
    summary = store_summary(checks).checkpoint()
    for expected_csv in example.STORE_SUMMARY:
        assert_matches_csv(summary, expected_csv)


def test_corrected_store_summary_has_no_nulls(checks):
    assert_matches_csv(
        store_summary(checks, corrected=True).filter(
            "store IN ('Alpha', 'Beta', 'Zeta')"
        ),
        """
        store,days_open,daily_visitors,total_checks
        Alpha,3,1.666667,3
        Beta,1,11,2
        Zeta,0,0,0
        """,
    )


def test_visitor_summary(checks):
    assert_matches_csv(visitor_summary(checks), example.VISITOR_SUMMARY)


def test_corrected_visitor_summary_includes_all_checks_in_each_group(checks):
    assert_matches_csv(
        visitor_summary(checks, corrected=True).filter("row_no > 5"),
        "party_size,soup_beverage_pct \n 4+ Visitors,50 \n Total,50",
    )


def test_hourly_visitors(checks):
    assert_matches_csv(hourly_visitors(checks), example.HOURLY_VISITORS)


def test_aliases_are_not_transitive_and_names_are_not_trimmed(inputs):
    totals = inputs(sales_export=sold("Pop", "Burger ", "COLA zero", "Tea")).mix_totals
    assert_rows_equal(unmatched_products(totals), [("Cola Zero",), ("Burger ",)])


def test_lookups_use_full_unicode_lowercasing(inputs):
    names = ["İSKENDER", "ΟΔΟΣ"]
    product_map = [
        (n, name.lower(), "Visitor", "", "", "") for n, name in enumerate(names)
    ]
    totals = inputs(
        sales_export=sold(*names, "iskender"), product_map=product_map
    ).mix_totals
    assert tuples(unmatched_products(totals)) == [("iskender",)]


def test_reused_check_id_takes_all_header_fields_from_first_line_in_sort_order(inputs):
    lines = """
        Beta,2023-06-01,9,1,Alacarte,Burger,1,10
        Alpha,2023-06-09,20,1,Package,Burger,-2,-20
    """
    checks = inputs(sales_export=lines).checks.checkpoint()
    assert_matches_csv(
        checks,
        "store,order_type,business_date,hour,ownership \n Alpha,Package,2023-06-09,20,OWN",
    )
    assert_matches_csv(
        visitor_summary(checks).filter("visitors != 0"),
        "party_size,visitors \n Total,-1",
    )


def test_duplicate_lookup_keys_do_not_cause_join_fanout(spark, awkward_dir):
    data = Inputs(spark, awkward_dir)
    assert (
        enrich_sales(data.sales, data.lookups).toArrow().num_rows == data.sales.count()
    )


def test_check_rollup_is_independent_of_partitioning(spark, awkward_dir):
    data = Inputs(spark, awkward_dir)
    repartitioned = Lookups(*(lookup.repartition(3) for lookup in data.lookups))
    assert_rows_equal(
        rollup_checks(data.sales.repartition(7), repartitioned), tuples(data.checks)
    )


def test_sales_totals_reconcile_exactly_across_pipeline_steps(spark, awkward_dir):
    data = Inputs(spark, awkward_dir)

    def sum_sales(df, amount_expr="sales"):
        return df.selectExpr(f"sum({amount_expr})").first()[0]

    lines = consolidate_sales(data.sales)
    reconciliation = reconcile_sales_totals(data.sales, data.lookups).checkpoint()
    steps = [
        lines,
        enrich_sales(lines, data.lookups),
        data.baskets,
        data.checks,
        reconciliation,
    ]
    assert len({sum_sales(step) for step in steps}) == 1
    assert sum_sales(reconciliation.filter("mix_status = 'counted'")) == sum_sales(
        mix.product_mix(data.mix_totals), "total_alacarte_sales + total_package_sales"
    )
    assert sum_sales(reconciliation.filter("in_store_summary")) == sum_sales(
        store_summary(data.checks), "total_sales"
    )
