"""Readers for the three manually maintained lookups that name and classify products and stores."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.columns import column_exprs, aliased_columns, rows_checksum
from tillroll.scale.scratch import staged
from tillroll.schemas import TABLES
from tillroll.sources.sales_csv import csv_fields_expr, read_strict_csv, read_text_lines
from tillroll.sources.tables import cast_table, conform_table, read_table

# Sheets whose first line is always treated as a header. The alias sheet starts with data.
_SHEETS_WITH_HEADER = ("product_map", "store_map")


class Lookups(NamedTuple):
    """The raw lookup tables. ``ordinal`` is the row position; the first match takes precedence."""

    alias_map: DataFrame
    product_map: DataFrame
    store_map: DataFrame


def read_lookup_tables(
    spark: SparkSession, location: str, fmt: str = "parquet", verify: bool = False
) -> Lookups:
    """Read the lookups from a folder of ``parquet`` or ``csv`` files, or a ``catalog`` database.

    Files and tables are named after the fields of :class:`Lookups`. ``verify`` is passed to
    :func:`read_table`; the other formats are always validated. The ``ordinal`` column is optional
    in CSV files and defaults to the line number.
    """
    readers = {
        "parquet": lambda name: read_table(spark, location, name, verify),
        "csv": lambda name: _read_sheet(spark, f"{location}/{name}.csv", name),
        "catalog": lambda name: conform_table(spark.table(f"{location}.{name}"), name),
    }
    if fmt not in readers:
        raise ValueError(
            f"lookup format must be one of {', '.join(readers)}, not {fmt!r}"
        )
    return Lookups(*map(readers[fmt], Lookups._fields))


def compute_lookup_version(lookups: Lookups) -> str:
    """Return a short checksum of the lookups that changes whenever any row changes."""
    entry_dfs = (
        lookup.selectExpr(f"'{name}' AS lookup", "to_json(struct(*)) AS entry")
        for name, lookup in lookups._asdict().items()
    )
    return (
        reduce(DataFrame.union, entry_dfs)
        .selectExpr(rows_checksum("lookup", "entry"))
        .first()[0]
    )


def append_lookups(primary: Lookups, fallback: Lookups) -> Lookups:
    """Append ``fallback`` rows to each lookup; they apply only where ``primary`` has no match."""

    def append_rows(primary_df: DataFrame, fallback_df: DataFrame) -> DataFrame:
        combined = primary_df.selectExpr("0 AS edition", "*").union(
            fallback_df.selectExpr("1", *primary_df.columns)
        )
        ordinal_expr = "bigint(row_number() OVER (ORDER BY edition, ordinal))"
        return staged(
            combined.withColumns(column_exprs(ordinal=ordinal_expr)).drop("edition")
        )

    return Lookups(*map(append_rows, primary, fallback))


def read_sheet_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``<sheet>.csv`` as ``(sheet, line_no, raw_line)``. All three files must exist."""

    def read_lines(name: str) -> DataFrame:
        lines = read_text_lines(spark, f"{folder}/{name}.csv")
        if len(lines.filter("line_no = 1").take(2)) > 1:
            raise ValueError(
                f"{folder}/{name}.csv has several files, so its lines have no order"
            )
        return lines.selectExpr(f"'{name}' AS sheet", "line_no", "raw_line")

    return reduce(DataFrame.union, map(read_lines, Lookups._fields))


def parse_lookup_sheets(sheets: DataFrame) -> Lookups:
    """Parse ``(sheet, line_no, raw_line)`` rows into lookups, using line numbers as ordinals.

    Fields are mapped by position, regardless of the header. Empty and missing fields are null,
    extra fields and other sheets are ignored, and nothing is trimmed. Malformed quoting raises.
    """

    def parse_sheet(name: str) -> DataFrame:
        records = _parse_csv_records(sheets.filter(f"sheet = '{name}'"), origin="sheet")
        return _map_fields_to_columns(
            records, name, TABLES[name].names[1:], name in _SHEETS_WITH_HEADER
        )

    return Lookups(*map(parse_sheet, Lookups._fields))


def _read_sheet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a lookup CSV, mapping columns by name if line 1 names them all, else by position."""
    records = _parse_csv_records(read_text_lines(spark, path), origin="file_name")
    first_lines = records.filter("line_no = 1").take(2)
    header_fields = first_lines[0].fields if first_lines else []
    if "ordinal" in header_fields:
        return cast_table(read_strict_csv(spark, path), name)
    if len(first_lines) > 1:
        raise ValueError(
            f"{path} has several files, so it needs an ordinal column for its order"
        )

    columns = TABLES[name].names[1:]
    has_column_names = set(columns) <= set(header_fields)
    field_order = header_fields if has_column_names else columns
    return staged(
        _map_fields_to_columns(
            records, name, field_order, has_column_names or name in _SHEETS_WITH_HEADER
        )
    )


def _parse_csv_records(lines: DataFrame, origin: str) -> DataFrame:
    error_expr = (
        f"raise_error('broken quoting in line ' || line_no || ' of ' || {origin})"
    )
    return lines.select(
        "line_no",
        *aliased_columns(
            fields=f"coalesce({csv_fields_expr('raw_line')}, {error_expr})"
        ),
    )


def _map_fields_to_columns(
    records: DataFrame, name: str, field_order: Sequence[str], has_header: bool
) -> DataFrame:
    """Map record fields, laid out in ``field_order``, to the columns of lookup ``name``."""
    if has_header:
        records = records.filter("line_no != 1")
    field_exprs = {
        column: f"get(fields, {field_order.index(column)})"
        for column in TABLES[name].names[1:]
    }
    return records.select(*aliased_columns(ordinal="line_no", **field_exprs))
