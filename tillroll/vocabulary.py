"""Business labels and codes used in the restaurant chain's reports."""

# A business day starts at this clock hour and ends just before it on the next day.
CUTOFF_HOUR = 6

# Order types and their POS codes. Any other code is undefined.
ALACARTE = "Alacarte"
PACKAGE = "Package"
UNDEFINED = "Undefined"
ORDER_TYPE_CODES = {ALACARTE: (1, 2, 3, 4), PACKAGE: (5,)}

# Column prefix and label of the order types and ownership types that reports break out.
CHANNELS = {"alacarte": ALACARTE, "package": PACKAGE}
OWNERSHIPS = {"own": "OWN", "fr": "FR"}

# Check column and label of each counted product type. A "Visitor" is a main dish, counted as one guest.
PRODUCT_TYPES = {
    "visitors": "Visitor",
    "beverage": "Beverage",
    "starter": "Starter",
    "other": "Other",
    "soup": "Soup",
    "dessert": "Dessert",
    "hot_drink": "Hot Drink",
}

# Days of the week in each day group; Monday is 0.
DAY_GROUPS = {"Weekday": (0, 1, 2, 3), "Friday": (4,), "Weekend": (5, 6)}

# Party-size row labels in report order. "4+ Visitors" means more than four.
PARTY_SIZES = (
    "0 Visitors",
    "1 Visitors",
    "2 Visitors",
    "3 Visitors",
    "4 Visitors",
    "4+ Visitors",
)

# Label of a report's total row.
TOTAL = "Total"
