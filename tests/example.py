"""Synthetic example tables and their hand-calculated expected results.

2023-06-01 is a Thursday. Store Delta is missing from the store lookup, and Tea has a null detail.
"""

TABLES = {
    "sales_export": """
        Alpha,2023-06-01,12,1,Alacarte,Burger,1,10
        Alpha,2023-06-01,12,1,Alacarte,Burger,1,10
        Alpha,2023-06-01,12,1,Alacarte,Lentil,1,4
        Alpha,2023-06-01,12,1,Alacarte,Cola Zero,1,2
        Alpha,2023-06-01,12,1,Alacarte,Cola,1,2
        Alpha,2023-06-02,19,2,Alacarte,Burger,2,20
        Alpha,2023-06-02,19,2,Alacarte,Lentil,2,8
        Alpha,2023-06-02,19,2,Alacarte,Tea,2,3
        Alpha,2023-06-03,13,3,Package,burger,1,10
        Alpha,2023-06-03,13,3,Package,Bag,1,
        Beta,2023-06-03,13,4,Package,Burger,5,50
        Beta,2023-06-03,13,4,Package,Lentil,1,4
        Beta,2023-06-03,13,4,Package,Cola,1,2
        Beta,2023-06-03,13,5,Package,Burger,6,60
        Beta,2023-06-03,13,5,Package,Lentil,1,4
        Gamma,2023-06-04,1,6,Alacarte,Cake,1,5
        Gamma,2023-06-04,1,6,Alacarte,Toy,1,7
        Delta,2023-06-05,12,7,Alacarte,Burger,3,30
        Delta,2023-06-05,12,7,Alacarte,Wings,1,6
        Zeta,2023-06-05,12,8,Undefined,Wings,1,6
        Zeta,2023-06-05,12,8,Undefined,Burger,1.5,15
        Echo,2023-06-05,20,9,Alacarte,Burger,4,40
        Alpha,2023-06-05,12,,Alacarte,Burger,9,90
    """,
    "alias_map": """
        1,cola zero,Cola
        2,COLA ZERO,Tea
        3,,Cake
        4,Pop,Cola Zero
    """,
    "product_map": """
        1,Burger,Visitor,Food,Main,Beef
        2,Cola,Beverage,Drink,Cold,Can
        3,Lentil,Soup,Food,Soup,Bowl
        4,Tea,Hot Drink,Drink,Hot,
        5,Cake,Dessert,Food,Sweet,Slice
        6,Wings,Starter,Food,Side,Six
        7,Bag,Other,Misc,Pack,Paper
        8,Toy,Merch,Misc,Gift,Small
        9,BURGER,Other,Wrong,Wrong,Wrong
    """,
    "store_map": """
        1,alpha,North,OWN
        2,Beta,South,FR
        3,Gamma,South,JV
        4,Echo,North,FR
        5,Zeta,North,OWN
        6,ALPHA,South,FR
    """,
    "branches": """
        1,a,Alpha
    """,
    "order_headers": """
        1,a,2023-06-01 05:59:59,1,10,10,0
        2,a,2023-06-01 06:00:00,4,90,100,0
        3,a,2023-07-01 05:59:59,5,10,0,0
        4,a,2023-07-01 06:00:00,1,10,10,0
        5,a,2023-06-10 12:00:00,,,10,0
        6,a,2023-06-10 12:00:00,1,10,10,1
        7,a,2023-06-30 23:00:00,9,22,20,0
    """,
    "order_lines": """
        1,a,1,2023-06-01 05:59:59,Burger,1,10,0
        2,a,1,2023-06-01 06:00:00,Burger,2,20,0
        2,a,1,2023-06-01 06:00:00,Cola,1,2,1
        2,a,1,2023-06-01 06:00:00,Tea,1,2,
        2,a,99,2023-06-01 06:00:00,Cake,1,5,0
        2,a,1,2023-06-01 06:00:00,Bag,1,,0
        3,a,1,2023-07-01 05:59:59,Burger,1,10,0
        4,a,1,2023-07-01 06:00:00,Burger,1,10,0
        5,a,1,2023-06-10 12:00:00,Burger,1,10,0
        6,a,1,2023-06-10 12:00:00,Burger,1,10,0
        7,a,1,2023-07-02 00:00:00,Burger,1,10,0
        7,a,1,2023-07-02 00:00:01,Cola,1,10,0
        8,a,1,2023-06-10 12:00:00,Burger,1,10,0
    """,
}

JUNE_EXTRACT = """
    store,business_date,hour,check_id,order_type,product,quantity,sales
    Alpha,2023-06-01,6,2,Alacarte,Bag,1,
    Alpha,2023-06-01,6,2,Alacarte,Burger,2,18
    Alpha,2023-06-30,5,3,Package,Burger,1,0
    Alpha,2023-06-10,12,5,Undefined,Burger,1,0
    Alpha,2023-06-30,23,7,Undefined,Burger,1,11
"""

# Expected results for wide tables are split into groups of columns.

CHECKS = (
    """
    check_id,store,order_type,business_date,hour,ownership,region
    1,Alpha,Alacarte,2023-06-01,12,OWN,North
    2,Alpha,Alacarte,2023-06-02,19,OWN,North
    3,Alpha,Package,2023-06-03,13,OWN,North
    4,Beta,Package,2023-06-03,13,FR,South
    5,Beta,Package,2023-06-03,13,FR,South
    6,Gamma,Alacarte,2023-06-04,1,JV,South
    7,Delta,Alacarte,2023-06-05,12,,
    8,Zeta,Undefined,2023-06-05,12,OWN,North
    9,Echo,Alacarte,2023-06-05,20,FR,North
    """,
    """
    check_id,visitors,beverage,starter,other,soup,dessert,hot_drink,sales
    1,2,2,0,0,1,0,0,28
    2,2,0,0,0,2,0,2,31
    3,1,0,0,1,0,0,0,10
    4,5,1,0,0,1,0,0,56
    5,6,0,0,0,1,0,0,64
    6,0,0,0,0,0,1,0,12
    7,3,0,1,0,0,0,0,36
    8,1.5,0,1,0,0,0,0,21
    9,4,0,0,0,0,0,0,40
    """,
)

PRODUCT_MIX = (
    """
    product,own_alacarte_quantity,fr_alacarte_quantity,total_alacarte_quantity
    Bag,0,0,0
    Burger,4,4,8
    Cake,0,0,1
    Cola,2,0,2
    Lentil,3,0,3
    Toy,0,0,1
    Wings,0,0,0
    burger,0,0,0
    """,
    """
    product,own_package_quantity,fr_package_quantity,total_package_quantity
    Bag,1,0,1
    Burger,0,11,11
    Cake,0,0,0
    Cola,0,1,1
    Lentil,0,2,2
    Toy,0,0,0
    Wings,0,0,0
    burger,1,0,1
    """,
    """
    product,own_alacarte_sales,fr_alacarte_sales,total_alacarte_sales
    Bag,0,0,0
    Burger,40,40,80
    Cake,0,0,5
    Cola,4,0,4
    Lentil,12,0,12
    Toy,0,0,7
    Wings,0,0,0
    burger,0,0,0
    """,
    """
    product,own_package_sales,fr_package_sales,total_package_sales
    Bag,0,0,0
    Burger,0,110,110
    Cake,0,0,0
    Cola,0,2,2
    Lentil,0,8,8
    Toy,0,0,0
    Wings,0,0,0
    burger,10,0,10
    """,
)

STORE_MIX = (
    """
    Product,Order Type,Quantity_Alpha,Quantity_Beta,Quantity_Echo,Quantity_Gamma,Quantity_Zeta
    Bag,Package,1,0,0,0,0
    Burger,Alacarte,4,0,4,0,0
    Burger,Package,0,11,0,0,0
    Burger,Undefined,0,0,0,0,1.5
    Cake,Alacarte,0,0,0,1,0
    Cola,Alacarte,2,0,0,0,0
    Cola,Package,0,1,0,0,0
    Lentil,Alacarte,3,0,0,0,0
    Lentil,Package,0,2,0,0,0
    Toy,Alacarte,0,0,0,1,0
    Wings,Undefined,0,0,0,0,1
    burger,Package,1,0,0,0,0
    """,
    """
    Product,Order Type,Sales_Alpha,Sales_Beta,Sales_Echo,Sales_Gamma,Sales_Zeta
    Bag,Package,0,0,0,0,0
    Burger,Alacarte,40,0,40,0,0
    Burger,Package,0,110,0,0,0
    Burger,Undefined,0,0,0,0,15
    Cake,Alacarte,0,0,0,5,0
    Cola,Alacarte,4,0,0,0,0
    Cola,Package,0,2,0,0,0
    Lentil,Alacarte,12,0,0,0,0
    Lentil,Package,0,8,0,0,0
    Toy,Alacarte,0,0,0,7,0
    Wings,Undefined,0,0,0,0,6
    burger,Package,10,0,0,0,0
    """,
)

STORE_SUMMARY = (
    """
    ownership,alacarte_days_open,package_days_open,store,alacarte_sales,package_sales,total_sales
    OWN,2,1,Alpha,59,10,69
    FR,0,1,Beta,0,120,120
    JV,1,0,Gamma,12,0,12
    ,1,0,Delta,36,0,36
    OWN,0,0,Zeta,0,0,0
    FR,1,0,Echo,40,0,40
    """,
    """
    store,daily_alacarte_visitors,daily_package_visitors,daily_visitors
    Alpha,2,1,2.5
    Beta,0,11,
    Gamma,0,0,0
    Delta,3,0,3
    Zeta,0,0,
    Echo,4,0,4
    """,
    """
    store,alacarte_visitors,package_visitors,total_visitors
    Alpha,4,1,5
    Beta,0,11,11
    Gamma,0,0,0
    Delta,3,0,3
    Zeta,0,0,0
    Echo,4,0,4
    """,
    """
    store,alacarte_checks,package_checks,total_checks
    Alpha,2,1,3
    Beta,0,2,2
    Gamma,1,0,1
    Delta,1,0,1
    Zeta,0,0,
    Echo,1,0,1
    """,
    """
    store,alacarte_visitors_per_check,package_visitors_per_check,total_visitors_per_check
    Alpha,2,1,1.666667
    Beta,0,5.5,5.5
    Gamma,0,0,0
    Delta,3,0,3
    Zeta,0,0,0
    Echo,4,0,4
    """,
)

VISITOR_SUMMARY = """
    party_size,visitors,beverage,starter,dessert,soup,hot_drink,soup_beverage_pct
    0 Visitors,0,0,0,1,0,0,0
    1 Visitors,1,0,0,0,0,0,0
    2 Visitors,4,2,0,0,3,2,50
    3 Visitors,3,0,1,0,0,0,0
    4 Visitors,4,0,0,0,0,0,0
    4+ Visitors,11,1,0,0,2,0,100
    Total,24.5,3,2,1,5,2,0
"""

HOURLY_VISITORS = """
    day_group,order_type,hour,visitors
    Friday,Alacarte,19,2
    Friday,Total,19,2
    Weekday,Alacarte,12,5
    Weekday,Alacarte,20,4
    Weekday,Total,12,6.5
    Weekday,Total,20,4
    Weekday,Undefined,12,1.5
    Weekend,Alacarte,1,0
    Weekend,Package,13,12
    Weekend,Total,1,0
    Weekend,Total,13,12
"""
