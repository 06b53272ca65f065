"""Small edge-case tables with many ties, boundary values, nulls and duplicates.

All data is synthetic, including the deliberately malformed CSV lines.
"""

import random
from datetime import date, datetime, timedelta

LONG_NAME = "Platter, " + '"very" long ' * 400
MAPPED_PRODUCTS = [
    "Burger",
    "Wrap",
    "Cola",
    "Lentil",
    "Tea",
    "Cake",
    "Wings",
    "Bag",
    'Pizza 12"',
    "Чай",
]
SOLD_PRODUCTS = [
    *MAPPED_PRODUCTS * 4,
    "burger",
    "TEA",
    "Tea ",
    "",
    "Pop",
    "Fizz",
    "Ping",
    "Café",
    LONG_NAME,
]
STORES = [
    *["Alpha", "St. `B`"] * 4,
    "ALPHA",
    "Dravé, Upper/1",
    " Padded ",
    "",
    "O'Hara\\",
    "😀",
]
ORDER_TYPES = [*["Alacarte", "Package"] * 4, "Undefined", "alacarte", "Total"]
QUANTITIES = [1, 1, 1, 1, 2, 2, 3, 0.5, 0.0, -0.0, -1]

# Covers month ends, the cutoff hour, the year end, and the daylight saving time gap.
TIMESTAMPS = [
    "2023-03-12 01:30:00",
    "2023-05-31 23:59:59",
    "2023-06-01 00:00:00",
    "2023-06-01 05:59:59",
    "2023-06-01 06:00:00",
    "2023-06-30 23:00:00",
    "2023-07-01 00:00:00",
    "2023-07-01 05:59:59",
    "2023-07-01 06:00:00",
    "2024-01-01 03:00:00",
    *(f"2023-06-{day} 12:00:00" for day in range(10, 22)),
]
LINE_DELAYS = [0, 0, 0, 0.25, 599, 600, 900, 3600, 3601, -3600, -3601, 86400, 86401]

CSV_HEADER = "Store,Date,Hour,Check,Order Type,Product,Quantity,Sales"
CSV_FILES = {
    "plain.csv": [
        CSV_HEADER,
        "Alpha,2023-06-01,12,1,Alacarte,Burger,1,10",
        "Alpha,2023-06-01,12,1,Alacarte,Burger,1,10",
        '"Dravé, Upper/1",2023-05-31,-0,-2,Package,"Pizza 12""",-1.5,1.25E+2',
        'Alpha,2023-06-02,"7",3,Total,Tea,,""',
        ",,,,,,,",
        "",
        " ",
        CSV_HEADER,
        'Alpha,2023-06-01,12,1,Alacarte,Pizza 12",1,10',
        'Alpha,2023-06-01,12,1,Alacarte,"Burger"x,1,10',
        "Alpha,2023-06-01,12,1,Alacarte,Burger,1,10,",
        "Alpha,2023-02-29,12,1,Alacarte,Burger,1,10",
        "Alpha,2023-06-01,2147483648,1,Alacarte,Burger,1,10",
        "Alpha,2023-06-01,12,1,Alacarte,Burger,NaN,10",
        "Alpha,2023-06-01,12,1,Alacarte,Burger,1,1e999",
        'Alpha,01.06.2023,12,A-007,Alacarte,Burger,"1,5","1,5e1"',
        "Alpha,01.06.0000,12,1,Alacarte,Burger,1,10",
    ],
    "reordered.csv": [
        'sales,Till,"Order Type",check_id,Hour,business_date,Store,product,Quantity,Till',
        "4,T1,Alacarte,1,12,2023-06-01,ALPHA,lentil,1,T2",
    ],
    "header only.csv": [CSV_HEADER],
    "repeated column.csv": [
        f"{CSV_HEADER},store",
        "A,2023-06-01,12,1,Alacarte,Burger,1,10,A",
    ],
    "empty header.csv": ["", "Alpha,2023-06-01,12,1,Alacarte,Burger,1,10"],
}

LOOKUPS = {
    "alias_map": [
        (9, "POP", "Tea"),
        (2, "Pop", None),
        (4, "pop", "Cola"),
        (5, None, "Cake"),
        (11, "Fizz", "Pop"),
        (12, "Ping", "Pong"),
        (13, "Pong", "PING"),
        (14, "Pang", "Ping"),
        (15, "wings", "WINGS"),
        (16, "Drumsticks", "Wings"),
    ],
    "product_map": [
        (30, "BURGER", "Other", "Wrong", "Wrong", "Wrong"),
        (1, "Burger", "Visitor", "Food", "Main", "Beef"),
        (2, "Cola", "Beverage", "Drink", "Cold", "Can"),
        (3, "Lentil", "Soup", "Food", "Soup", "Bowl"),
        (4, "Tea", "Hot Drink", "Drink", "Hot", None),
        (5, "Cake", "Dessert", "Food", None, "Slice"),
        (6, "Wings", "Starter", "Food", "Side", ""),
        (7, "Bag", "Other", "Misc", "Pack", "Paper"),
        (8, 'pizza 12"', "visitor", "Food", "Main", "Beef"),
        (9, "ЧАЙ", None, None, None, None),
        (10, "Wrap", "Visitor", "Food", "Main", "Veggie"),
        (11, None, "Soup", "Food", "Soup", "Bowl"),
        (12, "Never sold", "Soup", "Food", "Soup", "Bowl"),
    ],
    "store_map": [
        (7, "ALPHA", "South", "FR"),
        (1, "alpha", "North", "OWN"),
        (2, "St. `B`", "South", "FR"),
        (3, "DRAVÉ, UPPER/1", None, "JV"),
        (4, "Padded", "North", "OWN"),
        (5, "", "North", "own"),
        (6, "O'Hara\\", "North", None),
        (8, None, "North", "OWN"),
    ],
}

SHEETS = {
    "alias_map": [
        "Pop,",
        "POP,Tea,a note",
        "",
        "pop,Cola",
        '"",Cake',
        "Ping,Wrap",
        "Ping,Wrap",
    ],
    "product_map": [
        "detail,product_group,category,product_type,product",
        "Burger,Other,Food,Main,Beef",
        '"Pizza 12""",Visitor,"Food, hot",Main,NA',
        "Tea,Beverage,Drink,Hot,007",
        "Wrap,Visitor",
        "ЧАЙ,Soup,Food,Soup,Bowl",
        "чай",
    ],
    "store_map": ["", "alpha,North,FR", " Padded ,null,OWN", ",North,OWN"],
    "Store_Map": ["ignored", "Alpha,South,JV"],
}


def tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def add_noise(rows: list[tuple], non_nullable: tuple[int, ...] = ()) -> list[tuple]:
        rows = [
            tuple(
                v if i in non_nullable or rng.random() > 0.02 else None
                for i, v in enumerate(r)
            )
            for r in rows
        ]
        rows += rng.sample(rows, len(rows) // 12)
        return rng.sample(rows, len(rows))

    lines, headers, changes = _generate_orders(rng)
    branches = [
        (n, db, STORES[-n - len(db)]) for n in (1, 2, 3, 3, 7) for db in ("a", "b/'")
    ]
    csv_rows = [
        (name, n, line)
        for name, file in CSV_FILES.items()
        for n, line in enumerate(file, 1)
    ]
    sheet_rows = [
        (name, n, line)
        for name, file in SHEETS.items()
        for n, line in enumerate(file, 1)
    ]
    return LOOKUPS | {
        "lookup_sheets": sheet_rows[::-1],
        "order_lines": add_noise(lines, non_nullable=(1,)),
        "order_headers": add_noise(headers, non_nullable=(1,)),
        "header_changes": add_noise(changes, non_nullable=(0, 1, 2, 3)),
        "branches": [*branches, (None, "a", "Alpha"), (4, "a", None)],
        "sales_export": add_noise(_generate_sales(rng)),
        "sales_csv": [
            *csv_rows,
            ("headless.csv", 2, "Alpha,2023-06-01,12,1,Alacarte,Burger,1,10"),
        ],
    }


def _generate_sales(rng: random.Random) -> list[tuple]:
    rows = []
    for i in range(400):
        business_date = date(2023, 5, 10) + timedelta(
            days=rng.choice([*range(45), -60])
        )
        store_date_hour = (
            rng.choice(STORES),
            business_date,
            rng.choice([0, 5, 6, 12, 13, 23, 24, -1]),
        )
        order_type, check_ids = rng.choice(ORDER_TYPES), [rng.randrange(-500, 2000)]
        if i % 15 == 0:
            check_ids += [2**63 - 1 - i, i - 2**63]
        for product in rng.choices(SOLD_PRODUCTS, k=rng.choice([1, 2, 3, 4, 6])):
            quantity = rng.choice([*QUANTITIES, "nan"])
            sales = rng.choice(["5", "5", "10", "0", "-5", "0.000001", "7.333333"])
            rows += [
                (*store_date_hour, check_id, order_type, product, quantity, sales)
                for check_id in check_ids
            ]
    return rows


def _generate_orders(
    rng: random.Random,
) -> tuple[list[tuple], list[tuple], list[tuple]]:
    def make_header(opened_at: datetime) -> tuple:
        header_time = opened_at.replace(year=2022) if rng.random() < 0.05 else opened_at
        amounts = rng.choice([0, 9, 10, 11, -10]), rng.choice([0, 10, 10, 30])
        return header_time, rng.randrange(7), *amounts, rng.choice([0] * 8 + [1, -1])

    lines, headers, changes = [], [], []
    for order_index in range(300):
        order_key = rng.randrange(-300, 900) * 100_003
        database = rng.choice(["a", "b/'"])
        opened_at = datetime.fromisoformat(rng.choice(TIMESTAMPS))
        branch = rng.choice([1, 1, 1, 2, 3, 4, 7, 99])
        products = SOLD_PRODUCTS if opened_at.month == 3 else MAPPED_PRODUCTS
        if rng.random() < 0.95:
            headers.append((order_key, database, *make_header(opened_at)))
        for product in rng.choices(products, k=rng.choice([0, 1, 2, 4, 9])):
            line_time = opened_at + timedelta(seconds=rng.choice(LINE_DELAYS))
            quantity = rng.choice([*QUANTITIES, 6])
            price = rng.choice([10, 4.45, 13.35, 0, -5])
            deleted = rng.choice([0] * 8 + [1, -1])
            lines.append(
                (
                    order_key,
                    database,
                    branch,
                    line_time,
                    product,
                    quantity,
                    price,
                    deleted,
                )
            )
        for change_index in range(rng.choice([0, 0, 0, 1, 3])):
            changed_at = opened_at + timedelta(hours=rng.randrange(2))
            new_opened_at = datetime.fromisoformat(rng.choice(TIMESTAMPS))
            changes.append(
                (
                    10 * order_index - change_index,
                    order_key,
                    database,
                    changed_at,
                    *make_header(new_opened_at),
                )
            )
    return lines, headers, changes
