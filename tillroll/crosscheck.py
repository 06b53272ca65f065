"""DuckDB reference SQL for validating query results on small datasets.

Each statement is in the ``sql`` directory next to its query and expects each input as a view of
the same name. A ``-- uses: a, b`` line includes statements ``a`` and ``b`` as CTEs, and
``-- uses: a AS sales_export`` makes subsequent statements read ``a`` in place of that input.
``(anew a)`` inlines ``a`` and its dependencies as a subquery, for scopes where its input names
resolve to different tables.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INLINE_QUERY_PATTERN = re.compile(r"\(anew (\w+)\)")

# Queries whose reference SQL has a different name, usually because they also publish those rows.
_SQL_ALIASES = {
    "extract_sales_month": "extract_sales",
    "hourly_visitors_report": "hourly_visitors",
    "label_report": "labelled_visitor_summary",
    "land_pos_databases": "pos_control_totals",
    "order_report": "store_summary",
    "product_mix_report": "product_mix",
    "require_mapped_products": "running_month_unmatched",
    "run_monthly_reports": "report_row_counts",
    "store_mix_report": "store_mix",
    "store_summary_report": "store_summary",
    "stream_check_upsert": "rollup_checks",
    "unmatched_products_gate": "unmatched_products",
    "visitor_summary_report": "visitor_summary",
    "write_hourly_visitors": "hourly_visitors",
    "write_report": "product_mix",
    "write_sales_snapshot": "sales_snapshot",
}


def get_reference_sql(query_name: str) -> str | None:
    """Return a query's runnable reference SQL, or None for estimates with no SQL equivalent."""
    name = _SQL_ALIASES.get(query_name, query_name)
    if name not in _load_sql_statements():
        return None
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in _resolve_ctes(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_sql_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_ctes(name: str) -> dict[str, str]:
    ctes: dict[str, str] = {}
    for line in _USES_PATTERN.findall(_load_sql_statements()[name]):
        for entry in line.split(", "):
            dependency, _, alias = entry.partition(" AS ")
            ctes |= _resolve_ctes(dependency)
            if alias:
                ctes[alias] = f"SELECT * FROM {dependency}"
    return ctes | {
        name: _INLINE_QUERY_PATTERN.sub(
            lambda match: f"({get_reference_sql(match[1])})",
            _load_sql_statements()[name],
        )
    }
