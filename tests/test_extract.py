from datetime import date

import pytest

from tests import example
from tests.support import assert_rows_equal, assert_matches_csv, tuples
from tillroll.operators.extract import (
    extract_all_periods,
    extract_sales,
    with_business_time,
    with_order_type,
)
from tillroll.operators.sales import union_sales
from tillroll.period import Period

JUNE = Period(2023, 6)


def test_extract_matches_worked_example(inputs):
    assert_matches_csv(extract_sales(inputs().pos, JUNE), example.JUNE_EXTRACT)


def test_union_sales_preserves_duplicates(inputs):
    extract = extract_sales(inputs().pos, JUNE)
    assert_rows_equal(union_sales(extract, extract), tuples(extract) * 2)


def test_orders_join_only_within_source_database(inputs):
    pos = inputs(
        branches="1,a,Alpha \n 1,b,Beta",
        order_headers="1,a,2023-06-05 12:00:00,1,5,10,0 \n 1,b,2023-06-05 12:00:00,5,10,10,0",
        order_lines="1,a,1,2023-06-05 12:00:00,Tea,1,10,0 \n 1,b,1,2023-06-05 12:00:00,Tea,1,10,0",
    ).pos
    assert_matches_csv(
        extract_sales(pos, JUNE),
        "store,order_type,sales \n Alpha,Alacarte,5 \n Beta,Package,10",
    )


def test_december_period_includes_new_year_sales_before_cutoff(inputs):
    pos = inputs(
        order_headers="1,a,2024-01-01 03:00:00,1,10,10,0",
        order_lines="1,a,1,2024-01-01 03:00:00,Burger,1,10,0",
    ).pos
    assert_matches_csv(
        extract_sales(pos, Period(2023, 12)), "business_date,hour \n 2023-12-31,3"
    )
    assert_matches_csv(extract_all_periods(pos), "month_start \n 2023-12-01")


def test_retains_sales_when_pos_clock_is_one_year_behind(inputs):
    pos = inputs(
        order_headers="1,a,2022-06-10 12:00:00,1,10,10,0",
        order_lines="1,a,1,2023-06-10 12:00:00,Burger,1,10,0",
    ).pos
    assert_matches_csv(extract_sales(pos, JUNE), "business_date \n 2022-06-10")


def test_extract_all_periods_matches_per_period_extracts(inputs):
    all_periods = extract_all_periods(inputs().pos)
    assert_matches_csv(
        all_periods.filter("month_start = '2023-06-01'"), example.JUNE_EXTRACT
    )
    assert_matches_csv(
        all_periods.filter("month_start != '2023-06-01'"),
        "month_start,check_id \n 2023-05-01,1 \n 2023-07-01,4",
    )


def test_business_rules_are_configurable(inputs):
    first_order = inputs().pos.order_headers.filter("order_key = 1")
    actual = with_order_type(
        with_business_time(first_order, cutoff_hour=4), {"Kids' party": [1]}
    )
    assert tuples(actual["business_date", "order_type"]) == [
        (date(2023, 6, 1), "Kids' party")
    ]


def test_period_navigation_and_month_validation():
    assert Period(2023, 12).next == Period(2024, 1)
    assert Period(2024, 1).previous == Period(2023, 12)
    assert Period(2023, 2).next == Period(2023, 3)
    with pytest.raises(ValueError, match="month"):
        Period(2023, 13)
