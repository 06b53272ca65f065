"""Report layouts: the columns, labels and sort order of each published report."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ReportLayout:
    """A report's folder name, column labels in output order, and sort columns."""

    name: str
    labels: Mapping[str, str]
    row_order: Sequence[str]


# Downstream consumers and their spreadsheets depend on the column headers below.

_TAXONOMY_LABELS = {
    "product_type": "Type",
    "category": "Category",
    "product_group": "Group",
    "detail": "Detail",
}
_STORE_MIX_KEY_LABELS = {
    "product": "Product",
    "order_type": "Order Type",
    **_TAXONOMY_LABELS,
}

PRODUCT_MIX = ReportLayout(
    "product_mix",
    {
        "product": "Product",
        **_TAXONOMY_LABELS,
        **{
            f"{ownership}_{channel}_{measure}".lower(): f"{ownership} {channel} {measure}"
            for measure in ("Quantity", "Sales")
            for channel in ("Alacarte", "Package")
            for ownership in ("OWN", "FR", "Total")
        },
    },
    ["product"],
)

STORE_SUMMARY = ReportLayout(
    "store_summary",
    {
        "ownership": "OWN FR",
        "alacarte_days_open": "Alacarte Days Open",
        "package_days_open": "Package Days Open",
        "store": "Stores",
        "daily_alacarte_visitors": "Daily Alacarte Visitor",
        "daily_package_visitors": "Daily Package Visitor",
        "daily_visitors": "Daily Visitors",
        "alacarte_sales": "Alacarte Sales",
        "package_sales": "Package Sales",
        "total_sales": "Total Sales",
        "alacarte_visitors": "Alacarte Visitors",
        "package_visitors": "Package Visitors",
        "total_visitors": "Total Visitors",
        "alacarte_checks": "Alacarte Check Count",
        "package_checks": "Package Check Count",
        "total_checks": "Total Check Count",
        "alacarte_visitors_per_check": "Alacarte Visitors / Check Count",
        "package_visitors_per_check": "Package Visitors / Check Count",
        "total_visitors_per_check": "Total Visitors / Check Count",
    },
    ["row_no"],
)

VISITOR_SUMMARY = ReportLayout(
    "visitor_summary",
    {
        "party_size": "VisitorCount",
        "visitors": "Visitors",
        "beverage": "Beverage",
        "starter": "Starter",
        "dessert": "Dessert",
        "soup": "Soup",
        "hot_drink": "Hot Drink",
        "soup_beverage_pct": "SoupBeveragePerc",
    },
    ["row_no"],
)

HOURLY_VISITORS = ReportLayout(
    "hourly_visitors", {"hour": "Hour", "visitors": "Visitor"}, ["hour"]
)

UNMATCHED_PRODUCTS = ReportLayout(
    "unmatched_products", {"product": "Product"}, ["product"]
)

# Folder names of the reports that are published together for each period.
REPORTS = (
    "product_mix",
    "store_mix",
    "store_summary",
    "visitor_summary",
    "hourly_visitors",
)


def build_store_mix_layout(stores: Sequence[str]) -> ReportLayout:
    """Build the ``StoreMix.wide`` layout: all ``Quantity_<store>``, then all ``Sales_<store>``."""
    store_labels = _resolve_case_collisions(stores)
    pivot_labels = {
        f"{measure.lower()}_{index}": f"{measure}_{store_label}"
        for measure in ("Quantity", "Sales")
        for index, store_label in enumerate(store_labels)
    }
    return ReportLayout("store_mix", _STORE_MIX_KEY_LABELS | pivot_labels, row_order=())


def _resolve_case_collisions(names: Iterable[str]) -> list[str]:
    """Add numeric suffixes to colliding names, since column names are case-insensitive."""
    labels: dict[str, str] = {}
    for name in names:
        label, suffix = name, 1
        while label.casefold() in labels:
            suffix += 1
            label = f"{name} ({suffix})"
        labels[label.casefold()] = label
    return list(labels.values())


def order_report(report: DataFrame, layout: ReportLayout) -> DataFrame:
    """Sort the report by the layout's ``row_order``, if it has one."""
    return report.orderBy(*layout.row_order) if layout.row_order else report


def label_report(report: DataFrame, layout: ReportLayout) -> DataFrame:
    """Select, order and rename the columns to match the layout."""
    if report.columns != list(layout.labels):
        report = report.selectExpr(*layout.labels)
    return report.toDF(*layout.labels.values())
