"""Helpers for building SQL expressions and converting them to DataFrame columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def aliased_columns(**exprs: str) -> list[Column]:
    """Build columns for ``select``, ``groupBy`` and ``agg``, each aliased to its keyword."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in exprs.items()]


def column_exprs(**exprs: str) -> dict[str, Column]:
    """Build a name-to-column mapping for ``withColumns``."""
    return {name: F.expr(expr) for name, expr in exprs.items()}


def literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_literals(values: Iterable[str]) -> str:
    """Format ``values`` as a comma-separated list of SQL string literals."""
    return ", ".join(map(literal, values))


def all_not_null(*columns: str) -> str:
    """Build a predicate that is true when none of the columns is null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def sum_if(condition: str, value: str) -> str:
    """Sum ``value`` over the rows that match ``condition``, defaulting to 0."""
    return f"coalesce(sum(IF({condition}, {value}, NULL)), 0)"


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its original name."""
    return aliased_columns(**{column: f"sum({column})" for column in columns})


def rows_checksum(*columns: str) -> str:
    """Build an order-independent checksum aggregate, which is null for empty input."""
    values = ", ".join(f"{column}, {column} IS NULL" for column in columns)
    return (
        f"left(sha2(string(sum(CAST(xxhash64({values}) AS DECIMAL(28, 0)))), 256), 16)"
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Apply last, after all exact sums and comparisons."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        column_exprs(**{name: f"double({name})" for name in decimal_cols})
    )
