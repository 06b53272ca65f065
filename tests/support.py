"""Helpers for building small tables and comparing results."""

import csv
import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.schemas import TABLES


def make_arrow_table(name: str, rows: Iterable[Sequence[object]]) -> pa.Table:
    """Build an Arrow table with the schema of input table ``name``. Any value may be a string."""
    schema = to_arrow_schema(TABLES[name])
    string_rows = [
        [None if value is None else str(value) for value in row] for row in rows
    ]
    columns = [
        pa.array([row[n] for row in string_rows], pa.string())
        for n in range(len(schema))
    ]
    return pa.table(columns, names=schema.names).cast(schema)


def frame(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small JVM-backed DataFrame that can be read without starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def parse_rows(text: str) -> list[list[str | None]]:
    """Parse indented, headerless CSV, treating empty fields as null."""
    lines = (line.strip() for line in text.strip().splitlines())
    return [[field or None for field in row] for row in csv.reader(lines)]


def write_tables(data_dir: Path, **tables: str | Iterable[Sequence[object]]) -> str:
    """Write all input tables as Parquet and return the directory. Unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        rows = tables.get(name, ())
        table = make_arrow_table(
            name, parse_rows(rows) if isinstance(rows, str) else rows
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def tuples(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, within floating-point tolerance."""
    actual = sorted(
        tuples(actual) if isinstance(actual, DataFrame) else actual, key=_row_sort_key
    )
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_csv(actual: DataFrame, expected: str) -> None:
    """Assert that ``actual`` matches indented CSV on the columns named in its header."""
    header, *rows = parse_rows(expected)
    actual_table = actual.select(*header).toArrow()
    string_cols = [pa.array(column, pa.string()) for column in zip(*rows, strict=True)]
    expected_cols = [
        column.cast(field.type)
        for column, field in zip(string_cols, actual_table.schema, strict=True)
    ]
    assert_rows_equal(
        tuples(actual_table), tuples(pa.table(expected_cols, names=header))
    )


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, column types and rows match the DuckDB result of ``sql``."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names, actual.column_names
    assert _get_column_types(actual) == _get_column_types(expected), actual.schema
    assert_rows_equal(tuples(actual), tuples(expected))


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once ``df`` is collected, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Run ``df`` and count the rows that it shuffles. Adaptive execution must be off."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [node.children().apply(n) for n in range(node.children().size())]
        if (records_written := node.metrics().get("shuffleRecordsWritten")).isDefined():
            total += records_written.get().value()
    return total


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that captures the plans of checkpoints, collects and writes in the block.

    A result's own plan omits everything upstream of its last checkpoint or materialized table.
    """
    plans = []

    def patch_action(owner: type, name: str) -> AbstractContextManager:
        original = getattr(owner, name)

        def wrapper(target: object, *args: object, **kwargs: object) -> object:
            plans.append(
                physical_plan(target if isinstance(target, DataFrame) else target._df)
            )
            return original(target, *args, **kwargs)

        return mock.patch.object(owner, name, wrapper)

    df_class = type(spark.range(0))
    actions = {
        df_class: ("checkpoint", "collect", "toArrow"),
        DataFrameWriter: ("parquet", "save"),
    }
    with ExitStack() as patches:
        for owner, names in actions.items():
            for name in names:
                patches.enter_context(patch_action(owner, name))
        yield plans


def read_csv_rows(directory: str | Path) -> list[list[str]]:
    """Return the header, then the data rows, of a directory's Spark CSV part files in order."""
    files = []
    for path in sorted(Path(directory).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            files.append(list(csv.reader(file)))
    return [files[0][0], *(row for rows in files for row in rows[1:])]


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Map every file under a directory to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping(
    owner: object, name: str, on_call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a job failure before or after the given call of ``owner.name``."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def inject_failure(*args: object, **kwargs: object) -> object:
        if next(call_counter) != on_call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedJobFailure("stopped on purpose")

    with mock.patch.object(owner, name, inject_failure):
        with pytest.raises(
            (SimulatedJobFailure, StreamingQueryException), match="stopped on purpose"
        ):
            yield


def _get_column_types(table: pa.Table) -> list[str]:
    return [
        f"[{t.value_type}]" if pa.types.is_list(t) else str(t)
        for t in table.schema.types
    ]


def _is_number(value: object) -> bool:
    return isinstance(value, (int, float, Decimal))


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, (float, Decimal)) and _is_number(wanted):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=5e-7)
    return found == wanted


def _row_sort_key(row: Sequence) -> tuple:
    non_numeric = ["" if _is_number(value) else repr(value) for value in row]
    # The arbitrary offset stops floating-point noise from splitting values at a rounding boundary.
    numeric = [
        value if isinstance(value, int) else round(float(value) + 0.0000123457, 4)
        for value in filter(_is_number, row)
    ]
    return non_numeric, numeric
