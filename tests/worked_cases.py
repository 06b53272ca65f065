"""Minimal synthetic inputs and hand-computed results for each analysis, audit and stream.

Tables that a case does not override default to ``tests.example``. 2023-06-01 is a Thursday.
"""

from collections.abc import Iterable
from typing import NamedTuple

from tests.support import parse_rows


class Case(NamedTuple):
    """A test case. ``expected`` is CSV of the rows matching ``where``; lists are ``+``-joined."""

    expected: str
    tables: dict[str, object]
    where: str


def make_case(expected: str, where: str = "true", **tables: object) -> Case:
    return Case(expected, tables, where)


def checks(text: str) -> list[tuple]:
    """Build a one-line noon Alacarte check in 2023 per ``store,MM-DD,product,quantity,sales``."""
    rows = enumerate(parse_rows(text), 1)
    return [
        (store, f"2023-{day}", 12, n, "Alacarte", *item)
        for n, (store, day, *item) in rows
    ]


def baskets(contents: Iterable[str]) -> list[tuple]:
    """Build one check per string, with one product per character."""
    lines = [
        (check, product) for check, items in enumerate(contents, 1) for product in items
    ]
    return [
        ("Alpha", "2023-06-01", 12, check, "Package", product, 1, 1)
        for check, product in lines
    ]


def make_weekday_sales(store: str, amounts: list[int]) -> str:
    days = ["05", "06", "07", "08", "12", "13", "14", "15"][-len(amounts) :]
    return "".join(
        f"{store},06-{day},Tea,1,{n}\n" for day, n in zip(days, amounts, strict=True)
    )


REPORT_STEP_CASES = {
    "product_segment_sales": make_case(
        where="lower(product) IN ('burger', 'tea', 'cake', 'bag')",
        expected="""
            product,product_type,detail,ownership,order_type,quantity,sales
            Burger,Visitor,Beef,OWN,Alacarte,4,40
            Burger,Visitor,Beef,OWN,Undefined,1.5,15
            Burger,Visitor,Beef,FR,Alacarte,4,40
            Burger,Visitor,Beef,FR,Package,11,110
            burger,Visitor,Beef,OWN,Package,1,10
            Cake,Dessert,Slice,JV,Alacarte,1,5
            Bag,Other,Paper,OWN,Package,1,0
        """,
    ),
    "store_product_sales": make_case(
        where="product IN ('Cola', 'Wings', 'Tea')",
        expected="""
            product,store,category,product_group,ownership,order_type,quantity,sales
            Cola,Alpha,Drink,Cold,OWN,Alacarte,2,4
            Cola,Beta,Drink,Cold,FR,Package,1,2
            Wings,Zeta,Food,Side,OWN,Undefined,1,6
        """,
    ),
    "soup_beverage_attach_rate": make_case(
        expected="""
            visitors,check_count,soup_checks,both_checks,attach_pct
            0,1,0,0,0
            1,1,0,0,0
            1.5,1,0,0,0
            2,2,2,1,50
            3,1,0,0,0
            4,1,0,0,0
            5,1,1,1,100
            6,1,1,0,0
        """,
    ),
    "attach_rate": make_case(
        sales_export="""
            Alpha,2023-06-01,12,1,Package,Cake,5,1
            Alpha,2023-06-01,12,1,Package,Tea,3,1
            Alpha,2023-06-01,12,2,Package,Cake,1,1
            Alpha,2023-06-01,12,2,Package,Tea,-1,1
            Alpha,2023-06-01,12,3,Package,Cake,0.5,1
            Alpha,2023-06-01,12,4,Package,Tea,1,1
            Alpha,2023-06-01,12,5,Package,Burger,-1,1
        """,
        expected="""
            visitors,check_count,dessert_checks,both_checks,attach_pct
            0,4,3,1,33.333333
            -1,1,0,0,0
        """,
    ),
    "hourly_visitors_total": make_case(
        expected="""
            day_group,hour,visitors
            Weekday,12,6.5
            Weekday,20,4
            Friday,19,2
            Weekend,13,12
            Weekend,1,0
        """,
    ),
    "months_to_restate": make_case(
        header_changes="1,2,a,2023-07-05 00:00:00,2023-06-01 06:00:00,5,50,100,0",
        expected="""
            month_start,order_type,lines_before,lines_after,sales_before,sales_after
            2023-06-01,Alacarte,2,0,18,0
            2023-06-01,Package,0,2,0,10
        """,
    ),
    "union_sales_sources": make_case(
        order_lines="2,a,1,2023-06-01 06:00:00,Burger,2,20,0",
        sales_export=checks(
            "Alpha,05-31,Tea,1,1 \n Alpha,06-30,Tea,NaN,2 \n Alpha,07-01,Tea,1,3"
        ),
        sales_csv=[
            ("f", 1, "Store,Date,Hour,Check,Order Type,Product,Quantity,Sales"),
            ("f", 2, ",2023-06-01,9,7,Package,Tea,1,4"),
            ("f", 3, ",2023-06-01,9,7,Package,Tea,1,4"),
            ("f", 4, "Alpha,2022-06-01,9,8,Package,Tea,1,5"),
            ("f", 5, "Alpha,2023-06-01,9,9,Package,Tea,one,6"),
        ],
        expected="""
            origin,store,business_date,check_id,quantity,sales
            database,Alpha,2023-06-01,2,2,18
            export,Alpha,2023-06-30,2,,2
            csv,,2023-06-01,7,1,4
            csv,,2023-06-01,7,1,4
        """,
    ),
    "pos_control_totals": make_case(
        order_headers="1,a,2023-06-01 05:00:00,1,1,1,1 \n 1,a,2023-06-01 07:00:00,1,1,1,0",
        order_lines="1,a,1,,Tea,1,1,0 \n ,b,1,2023-06-02 00:00:00,Tea,1,1,0",
        expected="""
            source_db,table_name,calendar_date,row_count,order_count
            a,order_headers,2023-06-01,2,1
            a,order_lines,,1,1
            b,order_lines,2023-06-02,1,0
            a,branches,,1,0
        """,
    ),
}

STORE_CASES = {
    "daily_store_sales_trend": make_case(
        sales_export=checks(
            "A,05-30,Burger,1,10 \n A,06-01,Burger,2,20 \n A,06-06,Cola,1,5"
        ),
        expected="""
            business_date,check_count,visitors,sales,sales_7d,sales_week_before,sales_month_to_date
            2023-05-30,1,1,10,10,,10
            2023-05-31,0,0,0,10,,10
            2023-06-01,1,2,20,30,,20
            2023-06-02,0,0,0,30,,20
            2023-06-03,0,0,0,30,,20
            2023-06-04,0,0,0,30,,20
            2023-06-05,0,0,0,30,,20
            2023-06-06,1,0,5,25,10,25
        """,
    ),
    "daily_sales_anomalies": make_case(
        sales_export=checks(
            make_weekday_sales("Eight days", [8, 9, 10, 10, 12, 12, 13, 100])
            + make_weekday_sales("Seven days", [9, 10, 10, 12, 12, 13, 100])
            + make_weekday_sales("No scatter", [10] * 7 + [100])
        ),
        expected="""
            store,business_date,day_group,sales,median_sales,mad,score
            Eight days,2023-06-15,Weekday,100,11,1.5,40.020333
        """,
    ),
    "region_ownership_cube": make_case(
        sales_export=checks("Alpha,06-01,Burger,2,20 \n Delta,06-02,Cola,1,3"),
        where="NOT by_order_type",
        expected="""
            by_region,by_ownership,region,ownership,store_count,visitors,sales,sales_per_visitor
            false,false,,,2,2,23,11.5
            true,false,North,,1,2,20,10
            true,false,,,1,0,3,
            false,true,,OWN,1,2,20,10
            false,true,,,1,0,3,
            true,true,North,OWN,1,2,20,10
            true,true,,,1,0,3,
        """,
    ),
    "same_store_sales_growth": make_case(
        sales_export=checks("""
            Beta,05-01,Tea,1,10 \n Beta,05-02,Tea,1,30 \n Beta,06-01,Tea,1,30
            Delta,05-01,Tea,1,0 \n Delta,06-01,Tea,1,5
            Alpha,04-01,Tea,1,10 \n Alpha,06-01,Tea,1,10
        """),
        expected="""
            month_start,region,ownership,store_count,daily_sales,prior_daily_sales,growth_index
            2023-06-01,South,FR,1,30,20,150
            2023-06-01,,,1,5,0,
        """,
    ),
    "store_league_table": make_case(
        sales_export=checks("""
            Beta,04-01,Tea,1,1 \n Alpha,05-01,Tea,1,5
            Alpha,06-01,Tea,1,0.1 \n Alpha,06-02,Tea,1,0.2 \n Beta,06-01,Tea,1,0.3
            Echo,06-01,Tea,1,0.2 \n Delta,06-01,Tea,1,0.1
        """),
        expected="""
            month_start,store,region,sales,chain_rank,region_rank,prior_chain_rank
            2023-04-01,Beta,South,1,1,1,
            2023-05-01,Alpha,North,5,1,1,
            2023-06-01,Alpha,North,0.3,1,1,1
            2023-06-01,Beta,South,0.3,1,1,
            2023-06-01,Echo,North,0.2,3,2,
            2023-06-01,Delta,,0.1,4,1,
        """,
    ),
    "store_mix_neighbours": make_case(
        sales_export=checks("""
            A,06-01,Burger,3,1 \n A,06-01,Cola,4,1 \n B,06-01,Burger,6,1 \n B,06-01,Cola,8,1
            C,06-01,Burger,1,1 \n D,06-01,Burger,2,1 \n E,06-01,Cola,1,1 \n F,06-01,Tea,1,1
        """),
        where="store IN ('A', 'E', 'F')",
        expected="""
            store,neighbour_rank,neighbour,similarity
            A,1,B,1
            A,2,E,0.8
            A,3,C,0.6
            E,1,A,0.8
            E,2,B,0.8
        """,
    ),
}

MENU_CASES = {
    "menu_hierarchy_rollup": make_case(
        sales_export="""
            A,2023-06-01,12,1,Package,Cola,1,6
            A,2023-06-01,12,1,Package,Tea,1,2
            A,2023-06-01,12,2,Package,Tea,1,2
        """,
        expected="""
            depth,category,product_group,detail,product,quantity,sales,check_count,share_of_parent
            0,,,,,3,10,2,
            1,Drink,,,,3,10,2,1
            2,Drink,Cold,,,1,6,1,0.6
            2,Drink,Hot,,,2,4,2,0.4
            3,Drink,Cold,Can,,1,6,1,1
            3,Drink,Hot,,,2,4,2,1
            4,Drink,Cold,Can,Cola,1,6,1,1
            4,Drink,Hot,,Tea,2,4,2,1
        """,
    ),
    "top_products_per_store": make_case(
        sales_export=checks(
            "A,06-01,Z,1,9 \n A,06-01,Refund,-1,-5 \n"
            + "".join(f"A,06-01,{name},1,1\n" for name in "aBCDEFGHIJK")
        ),
        where="sales_rank NOT BETWEEN 3 AND 9",
        expected="sales_rank,product,sales,sales_share \n 1,Z,9,0.45 \n 2,B,1,0.05 \n 10,J,1,0.05",
    ),
    "product_abc_classes": make_case(
        sales_export=checks("""
            A,06-01,P,1,0.8 \n A,06-01,Q,1,0.15 \n A,06-01,R,1,0.05
            A,06-01,Burger,1,1 \n A,06-01,burger,1,1 \n A,06-01,Cola,1,0
        """),
        expected="""
            product,product_type,sales_rank,cumulative_share,abc_class
            P,,1,0.8,A
            Q,,2,0.95,B
            R,,3,1,C
            Burger,Visitor,1,0.5,A
            burger,Visitor,2,1,A
        """,
    ),
    "price_volume_bridge": make_case(
        sales_export=checks("""
            A,05-01,Burger,2,20 \n A,06-01,Burger,3,33 \n A,05-01,Bag,1,0 \n A,06-01,Bag,1,1
            A,06-01,Cola,1,2 \n A,05-31,Tea,1,3 \n A,06-01,Cake,-1,-5 \n A,04-30,Toy,1,7
        """),
        expected="""
            product,status,prior_quantity,prior_sales,quantity,sales_at_prior_price,price_index
            Burger,continuing,2,20,3,30,110
            Bag,continuing,1,0,1,0,
            Cola,new,0,0,1,,
            Tea,dropped,1,3,0,,
            Cake,other,0,0,-1,,
        """,
    ),
    "own_vs_franchise_mix": make_case(
        sales_export="""
            Alpha,2023-06-01,12,1,Alacarte,Burger,4,1
            Alpha,2023-06-01,12,1,Alacarte,Cola,1,1
            Beta,2023-06-01,12,2,Alacarte,Burger,2,1
            Beta,2023-06-01,12,2,Alacarte,Cola,1,1
            Beta,2023-06-01,12,3,Package,Cola,1,1
            Gamma,2023-06-01,12,4,Alacarte,Cake,1,1
        """,
        expected="""
            order_type,product_group,own_quantity,fr_quantity,own_per_100,fr_per_100,fr_index
            Alacarte,Main,4,2,100,100,100
            Alacarte,Cold,1,1,25,50,200
            Package,Cold,0,1,,,
        """,
    ),
    "assortment_gaps": make_case(
        sales_export=checks("""
            A,06-01,Burger,1,30 \n A,06-01,Cola,1,10 \n B,06-01,Burger,1,50 \n B,06-01,Cola,1,10
            C,06-01,Burger,1,20 \n C,06-01,Cola,-1,-2 \n D,06-01,Burger,1,5 \n D,06-01,Tea,1,5
        """),
        expected="store,product,selling_stores,expected_sales \n C,Cola,2,4 \n D,Cola,2,2",
    ),
    "product_families": make_case(
        sales_export=baskets(["AB"] * 4 + ["BC", "DE"] * 3 + ["AD"] * 2),
        expected="""
            product,best_partner,family,family_size
            A,B,A,3
            B,C,A,3
            C,B,A,3
            D,E,D,2
            E,D,D,2
        """,
    ),
    # The rule A -> B has a confidence of exactly 0.3. D and E have a lift of exactly 1.
    "upsell_rules": make_case(
        sales_export=baskets(
            ["AB"] * 6 + ["A"] * 14 + ["DE"] * 5 + ["C", "D"] * 10 + ["E"] * 15
        ),
        expected="ordered,suggestion,check_count,confidence,lift \n A,B,6,0.3,3 \n B,A,6,1,3",
    ),
}

GUEST_CASES = {
    "attach_rate_matrix": make_case(
        where="""store = 'Alpha'
            AND (base_type = 'soup' OR base_type = 'dessert' AND attached_type = 'soup')""",
        expected="""
            base_type,attached_type,base_checks,both_checks,attach_pct
            soup,visitors,2,2,100
            soup,beverage,2,1,50
            soup,starter,2,0,0
            soup,other,2,0,0
            soup,dessert,2,0,0
            soup,hot_drink,2,1,50
            dessert,soup,0,0,0
        """,
    ),
    "spend_per_visitor": make_case(
        sales_export=checks(
            "A,06-01,Burger,1,10 \n A,06-01,Burger,2,40 \n A,06-01,Burger,1,-10 \n A,06-01,Tea,1,9"
        ),
        expected="check_count,overall_spend,p25,p50,p75,p95 \n 3,10,0,10,15,19",
    ),
    "store_peak_hours": make_case(
        sales_export="""
            A,2023-06-01,23,1,Package,Burger,2,1
            A,2023-06-01,1,2,Package,Burger,2,1
            A,2023-06-05,12,3,Package,Burger,3,1
            A,2023-06-06,24,4,Package,Burger,9,1
            A,2023-06-02,5,5,Package,Burger,1,1
            A,2023-06-02,9,6,Package,Burger,1,1
        """,
        expected="""
            day_group,start_hour,peak_visitors,total_visitors,days_open,daily_peak_visitors
            Weekday,23,4,7,2,2
            Friday,7,1,2,1,1
        """,
    ),
    # Among ids 1 to 21, 9 and 8 have the lowest hashes, and 6, 5 and 20 the highest.
    "audit_check_sample": make_case(
        sales_export=baskets("T" * 21),
        where="draw_no NOT BETWEEN 3 AND 18",
        expected="draw_no,check_id,weight \n 1,9,1.05 \n 2,8,1.05 \n 19,6,1.05 \n 20,5,1.05",
    ),
    "peak_open_orders": make_case(
        order_lines="""
            1,a,1,2023-06-01 12:00:00,Tea,1,1,0
            1,a,1,2023-06-01 13:00:00,Tea,1,1,0
            2,a,1,2023-06-01 13:00:00,Tea,1,1,0
            2,a,1,2023-06-02 05:00:00,Tea,1,1,0
            3,a,1,2023-06-02 05:00:00,Tea,1,1,0
            4,a,1,2023-06-02 05:00:00,Tea,1,1,1
        """,
        expected="""
            business_date,order_count,peak_open,peak_ts
            2023-06-01,3,2,2023-06-01 13:00:00
        """,
    ),
    "course_timing": make_case(
        order_lines="""
            1,a,1,2023-06-01 12:00:00,Unlisted,1,1,0
            1,a,1,2023-06-01 12:01:10,Burger,1,1,0
            1,a,1,2023-06-01 12:30:00,Burger,1,1,0
            2,a,1,2023-06-01 13:00:00,Burger,1,1,0
            2,a,1,2023-06-01 13:00:30,cola zero,1,1,0
        """,
        expected="""
            product_type,order_count,opening_orders,median_wait_seconds
            Visitor,2,1,35
            Beverage,1,0,30
        """,
    ),
}

PRICE_CASES = {
    "menu_price_history": make_case(
        order_lines="""
            1,a,1,2023-06-01 12:00:00,Tea,2,4.01,0
            1,b,1,2023-06-02 05:59:59,Tea,1,3,0
            1,a,1,2023-06-04 12:00:00,Tea,1,2.01,0
            1,a,1,2023-06-07 12:00:00,Tea,1,3,0
            1,a,1,2023-06-08 12:00:00,Tea,1,9,1
        """,
        expected="""
            valid_from,valid_to,unit_price,days_seen
            2023-06-01,2023-06-06,2.01,2
            2023-06-07,,3,1
        """,
    ),
    "branch_price_compliance": make_case(
        order_lines="""
            1,a,1,2023-06-01 12:00:00,Tea,1,2,0
            1,a,1,2023-06-01 12:00:00,Tea,1,2,0
            2,a,,2023-06-01 12:00:00,Tea,2,5,0
            2,a,,2023-06-01 12:00:00,Tea,1,1.5,0
        """,
        expected="""
            branch_id,month_start,line_count,lines_above,lines_below,overcharged,undercharged
            1,2023-06-01,2,0,0,0,0
            ,2023-06-01,2,1,1,1,0.5
        """,
    ),
    # Tea is half of all units at a price of 1 and an eighth at 2. Cola always costs 1.
    "price_elasticity": make_case(
        order_lines=[
            (1, "a", 1, f"2023-06-{10 + day} 12:00:00", *item, 0)
            for day in range(10)
            for item in (
                [("Tea", 4, 4), ("Cola", 4, 4)],
                [("Tea", 1, 2), ("Cola", 7, 7)],
            )[day % 2]
        ],
        expected="item_text,day_count,price_count,elasticity,intercept \n Tea,10,2,-2,-0.693147",
    ),
    "branch_discounts_and_voids": make_case(
        where="branch_id = 1",
        expected="""
            month_start,line_count,void_lines,void_gross,gross,discounts,surcharges,net_sales
            2023-05-01,1,0,0,10,0,0,10
            2023-06-01,9,3,14,60,22,2,40
            2023-07-01,1,0,0,10,0,0,10
        """,
    ),
}

AUDIT_CASES = {
    "extract_loss_audit": make_case(
        expected="""
            branch_id,outcome,line_count,gross
            1,no_header,1,10
            1,header_deleted,1,10
            1,other_month,2,20
            1,line_deleted,2,4
            1,outside_window,1,10
            99,no_branch,1,5
            1,kept,5,50
        """,
    ),
    "header_line_reconciliation": make_case(
        order_headers="""
            2,a,,1,1,10,0 \n 2,a,,1,1,10,1 \n 3,a,,1,1,10,0 \n 4,a,,1,1,,0
            5,a,,1,1,10.01,0 \n 6,a,,1,1,10.004,0 \n 7,a,,1,1,99,1
        """,
        order_lines=[
            (key, "a", 1, None, "Tea", 1, 10, int(key == 3)) for key in range(1, 8)
        ],
        expected="""
            order_key,issue,header_rows,live_lines,sub_total,line_total
            1,no_header,0,1,,10
            2,many_headers,2,1,,10
            3,no_lines,1,0,10,0
            4,no_sub_total,1,1,,10
            5,mismatch,1,1,10.01,10
        """,
    ),
    "reversal_matching": make_case(
        order_lines="""
            1,a,1,2023-06-01 11:00:00,Tea,-1,-2,0
            1,a,1,2023-06-01 12:00:00,Tea,1,2,0
            1,a,1,2023-06-01 13:00:00,Tea,2,4,0
            1,a,1,2023-06-01 13:00:00,Tea,-1,-2,0
            1,a,1,2023-06-01 13:00:00,Tea,-1,-2,0
            1,a,1,2023-06-01 14:00:00,tea,-1,-2,0
        """,
        expected="""
            item_text,line_ts,sale_ts,sold_quantity
            Tea,2023-06-01 11:00:00,,0
            Tea,2023-06-01 13:00:00,2023-06-01 13:00:00,3
            Tea,2023-06-01 13:00:00,2023-06-01 13:00:00,3
            tea,2023-06-01 14:00:00,,0
        """,
    ),
    "check_id_conflicts": make_case(
        sales_export="""
            a,2023-06-01,12,1,Package,Tea,1,1
            B,2023-06-02,12,1,Package,Tea,1,2
            B,2023-06-02,13,1,Package,Tea,1,4
            B,2023-06-02,12,2,Package,Tea,1,8
            B,2023-06-02,12,2,Package,Cola,1,8
        """,
        expected="check_id,heading_count,store_count,date_count,sales,moved_sales \n 1,3,2,2,7,5",
    ),
    "double_posted_checks": make_case(
        sales_export=baskets(["ABC", "CBA", "ABCC", "AB", "AB", "BCA"]),
        expected="check_id,original_check_id,product_count,sales \n 2,1,3,3 \n 6,1,3,3",
    ),
    "store_trading_gaps": make_case(
        sales_export=checks("""
            A,05-30,Tea,1,1 \n A,06-02,Tea,0,0 \n A,06-03,Tea,1,1 \n A,06-05,Tea,1,1
            a,06-04,Tea,1,1
        """),
        expected="""
            store,gap_start,gap_end,gap_days
            A,2023-05-31,2023-06-01,2
            A,2023-06-04,2023-06-04,1
        """,
    ),
    "profile_sales_inputs": make_case(
        sales_export=[
            (store, None, 12, 1, "Package", "Tea", quantity, 1)
            for store, quantity in (("A", 0.0), ("a", -0.0), ("", "NaN"), (None, None))
        ],
        where="""table_name = 'sales_export'
            AND column_name IN ('store', 'business_date', 'quantity')""",
        expected="""
            column_name,row_count,missing_count,distinct_count
            store,4,1,3
            business_date,4,4,0
            quantity,4,2,1
        """,
    ),
    "lookup_coverage_gaps": make_case(
        sales_export=checks(
            "ALPHA,06-01,tea,1,1 \n Delta,06-01,Pop,1,2 \n Delta,06-01,tea,1,4"
        ),
        store_map="1,Alpha,,OWN \n 2,Beta,South,FR \n 3,BETA,South,FR \n 4,,South,FR",
        product_map="1,Tea,Hot Drink,Drink,Hot, \n 2,Cola,Beverage,Drink,Cold,Can",
        expected="""
            kind,name,line_count,sales
            unknown_store,Delta,2,6
            incomplete_store,ALPHA,1,1
            unknown_product,Cola Zero,1,2
            incomplete_product,tea,2,5
            unused_product,Cola,0,0
            unused_store,Beta,0,0
        """,
    ),
    "spelling_variants": make_case(
        sales_export=checks("""
            a,06-01,tea,1,1 \n a,06-01,tea,1,2 \n A,06-01,Tea,1,4 \n A,06-01,cola zero,1,8
        """),
        expected="""
            kind,spelling,preferred,line_count,sales
            product,tea,tea,2,3
            product,Tea,tea,1,4
            store,a,A,2,3
            store,A,A,2,12
        """,
    ),
    "resolve_alias_chains": make_case(
        alias_map="1,Pop,Cola Zero \n 2,cola zero,cola \n 3,COLA,Cola \n 4,X,Y \n 5,y,x \n 6,Toy,Z",
        expected="""
            ordinal,old_name,final_name,hops,loops,final_listed,sold_lines
            1,Pop,cola,2,false,true,0
            2,cola zero,cola,1,false,true,1
            3,COLA,Cola,1,false,true,2
            4,X,,,true,,0
            5,y,,,true,,0
            6,Toy,Z,1,false,false,1
        """,
    ),
}

STREAMING_CASES = {
    "stream_sales_ingest": make_case(
        order_headers="1,a,2023-06-01 05:59:59,5,9,10,0 \n 2,a,,1,1,1,0",
        order_lines="1,a,1,,Tea,1,10,0 \n 2,a,1,,Tea,1,10,0 \n 1,a,1,,Tea,1,10,0",
        expected="""
            store,business_date,hour,check_id,order_type,sales
            Alpha,2023-05-31,5,1,Package,9
            Alpha,2023-05-31,5,1,Package,9
        """,
    ),
    "stream_line_header_match": make_case(
        order_headers="""
            2,a,2023-06-01 12:00:00,1,1,0,0
            1,a,2023-06-01 12:00:00,1,5,10,0
            1,a,2023-06-01 12:00:00,1,9,10,1
        """,
        order_lines="""
            1,a,1,2023-06-01 10:59:59,Too early,1,10,0
            1,a,1,2023-06-01 11:00:00,Earliest,1,10,0
            1,a,1,2023-06-02 12:00:00,Latest,1,,0
            1,a,1,2023-06-02 12:00:01,Too late,1,10,0
            1,b,1,2023-06-01 12:00:00,Other database,1,10,0
            2,a,1,2023-06-01 12:00:00,No subtotal,1,10,0
        """,
        expected="order_key,item_text,sales \n 1,Earliest,5 \n 1,Latest, \n 2,No subtotal,0",
    ),
    "stream_header_changes": make_case(
        header_changes="""
            5,1,a,2023-06-03 00:00:00,,1,,10,
            9,1,a,2023-06-02 00:00:00,,1,9,10,1
            4,1,a,2023-06-03 00:00:00,,1,4,10,-1
            6,1,b,2023-06-01 00:00:00,,1,6,10,0
            9,1,a,2023-06-02 00:00:00,,1,9,10,1
        """,
        expected="""
            source_db,change_id,amount_due,header_deleted,change_count,void_count
            a,5,,,3,2
            b,6,6,0,1,0
        """,
    ),
    "stream_hourly_visitors": make_case(
        sales_export="""
            A,2023-06-01,12,1,Package,Burger,2,20
            A,2023-06-01,13,1,Package,Unlisted,1,5
            A,2023-06-01,12,,Package,Burger,9,90
            A,2023-06-01,12,1,Package,Burger,NaN,
            A,2023-06-01,12,1,Package,Burger,2,20
        """,
        expected="""
            store,business_date,hour,visitors,sales
            A,2023-06-01,12,4,40
            A,2023-06-01,13,0,5
        """,
    ),
    "stream_check_upsert": make_case(
        sales_export="""
            Beta,2023-06-01,12,1,Package,Burger,2,20
            Beta,2023-06-01,12,1,Package,Burger,2,20
            Alpha,2023-06-09,15,1,Undefined,Cola,1,2
        """,
        expected="""
            check_id,store,order_type,business_date,hour,ownership,region,visitors,beverage,sales
            1,Alpha,Undefined,2023-06-09,15,OWN,North,4,1,42
        """,
    ),
    "stream_branch_sales_pace": make_case(
        order_lines="""
            1,a,1,2023-06-01 12:14:59,Tea,1,0.004,0
            1,a,1,2023-06-01 12:15:00,Tea,1,5,
            1,a,1,2023-06-01 12:00:00,Tea,1,0.004,0
        """,
        expected="""
            period_start,live_lines,void_lines,gross
            2023-06-01 11:15:00,2,0,0.01
            2023-06-01 11:30:00,2,1,0.01
            2023-06-01 11:45:00,2,1,0.01
            2023-06-01 12:00:00,2,1,0.01
            2023-06-01 12:15:00,0,1,0
        """,
    ),
}

CASES = (
    STREAMING_CASES
    | REPORT_STEP_CASES
    | STORE_CASES
    | MENU_CASES
    | GUEST_CASES
    | PRICE_CASES
    | AUDIT_CASES
)
