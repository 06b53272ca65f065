"""Read named Parquet tables and validate inputs against their declared schemas."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    ShortType,
)

from tillroll.schemas import TABLES

# Source types accepted for each declared type. Databases store flags as bits and monetary amounts
# as decimals.
_COMPATIBLE_TYPES = {
    IntegerType: (BooleanType, ByteType, ShortType),
    LongType: (IntegralType,),
    DoubleType: (NumericType,),
}


class SchemaError(ValueError):
    """A declared column is missing from an input or has an incompatible type."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, verify: bool = False
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema.

    A type mismatch always fails the scan, but a missing column reads as nulls. ``verify`` runs a
    small job to validate the stored schema and fail fast on both; scheduled jobs enable it.
    """
    if verify:
        return conform_table(spark.read.parquet(table_path(folder, name)), name)
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def conform_table(df: DataFrame, name: str, as_text: Collection[str] = ()) -> DataFrame:
    """Conform ``df`` to the schema of table ``name``, or raise ``SchemaError`` with all mismatches.

    Columns in ``as_text`` may have any source type and are cast to strings.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in TABLES[name]:
        actual = actual_types.get(field.name)
        expected = field.dataType
        if actual is None:
            errors.append(f"{field.name} is missing")
        elif field.name not in as_text and not _is_compatible_type(actual, expected):
            errors.append(
                f"{field.name} is {actual.simpleString()}, not {expected.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")
    return cast_table(df, name, as_text)


def cast_table(df: DataFrame, name: str, as_text: Collection[str] = ()) -> DataFrame:
    """Select the declared columns of table ``name``, cast to their declared types or to strings."""
    target_types = {
        field.name: "STRING" if field.name in as_text else field.dataType.simpleString()
        for field in TABLES[name]
    }
    return df.selectExpr(
        *(f"CAST({c} AS {sql_type}) AS {c}" for c, sql_type in target_types.items())
    )


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, DecimalType) and isinstance(expected, IntegralType):
        return actual.scale == 0
    return actual == expected or isinstance(
        actual, _COMPATIBLE_TYPES.get(type(expected), ())
    )
