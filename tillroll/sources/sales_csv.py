"""Strict and permissive readers for sales CSV files.

:func:`read_sales_csv` is for clean files that share one header, such as a snapshot. It makes a
single pass and fails on the first malformed record.

:func:`read_text_lines` with :func:`parse_sales_lines` is for raw store uploads: each file has its
own column order, and every line gets a validation status instead of failing the load.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tillroll.files import Folder
from tillroll.functions.columns import (
    column_exprs,
    literal,
    sql_literals,
    aliased_columns,
)
from tillroll.operators.sales import conform_sales
from tillroll.scale.joins import broadcast_or_salted_join
from tillroll.scale.scratch import staged
from tillroll.schemas import SALES_COLUMNS, SALES_LABELS

OK = "ok"

# Marks a folder as a snapshot, whose quoting is reliable enough for multiline parsing.
SNAPSHOT_MARKER = "_snapshot.json"

_GLOB_CHARACTER = re.compile(r"[*?\[\]{}\\]")

# One CSV field, either quoted with inner quotes doubled or unquoted. Possessive quantifiers
# prevent a stack overflow on long values.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

# The regex pattern and SQL type of each non-string field.
_WHOLE_NUMBER = r"-?[0-9]+"
_NUMBER = r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_TYPED_FIELDS = {
    "business_date": (r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "DATE"),
    "hour": (_WHOLE_NUMBER, "INT"),
    "check_id": (_WHOLE_NUMBER, "BIGINT"),
    "quantity": (_NUMBER, "DOUBLE"),
    "sales": (_NUMBER, "DOUBLE"),
}


class UnfinishedSnapshotError(Exception):
    """The run that writes a snapshot has not finished, so lines may be missing from it."""


@dataclass(frozen=True)
class Dialect:
    """Formats accepted in sales files besides ISO dates, decimal points and integer check ids.

    ``date_formats`` are Spark datetime patterns such as ``dd.MM.yyyy``; the first match is used.
    """

    date_formats: Sequence[str] = ()
    decimal_mark: str = "."
    text_check_ids: bool = False

    def parse(self, column: str) -> str:
        """Build SQL that parses a field, yielding null if it is malformed or cannot be cast."""
        pattern, sql_type = _TYPED_FIELDS[column]
        if column == "check_id" and self.text_check_ids:
            return column
        text_expr = column
        if sql_type == "DOUBLE" and self.decimal_mark != ".":
            text_expr = f"replace({column}, {literal(self.decimal_mark)}, '.')"
        parse_exprs = [
            rf"IF({text_expr} RLIKE r'\A{pattern}\z', try_cast({text_expr} AS {sql_type}), NULL)"
        ]
        if sql_type == "DATE":
            date_exprs = (
                f"try_to_date({column}, {literal(fmt)})" for fmt in self.date_formats
            )
            parse_exprs += [
                f"IF(year({expr}) BETWEEN 1 AND 9999, {expr}, NULL)"
                for expr in date_exprs
            ]
        return f"coalesce({', '.join(parse_exprs)})"


STANDARD_DIALECT = Dialect()


def read_strict_csv(
    spark: SparkSession,
    path: str | list[str],
    multiline: bool = False,
    header: bool = True,
) -> DataFrame:
    """Read CSV files as string columns, failing on mismatched headers or malformed records."""
    reader = spark.read.options(escape='"', enforceSchema=False, mode="FAILFAST")
    return reader.csv(path, header=header, multiLine=multiline)


def read_sales_csv(
    spark: SparkSession,
    path: str,
    date_format: str | None = None,
    check_id_type: str = "BIGINT",
    multiline: bool = False,
) -> DataFrame:
    """Read sales lines from uniform CSV files, mapping columns by name. Missing input is an error.

    ``multiline`` allows line breaks inside quoted fields, but limits parallelism to one task per
    file. Snapshot folders are always read in multiline mode.
    """
    folder = Folder(spark, path)
    multiline = (folder.exists() and _is_snapshot(folder)) or multiline
    return conform_sales(
        read_strict_csv(spark, path, multiline), date_format, check_id_type
    )


def read_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read a folder, glob pattern or list of literal paths as ``(file_name, line_no, raw_line)``.

    Missing input is an error. In a snapshot folder, a "line" is a complete record, even if a quoted
    field contains line breaks.

    Large files are read in parallel blocks, and their text is neither persisted nor shuffled. A
    first pass counts the lines per block; the result rereads the blocks and assigns line numbers.
    """
    pattern = path if isinstance(path, str) else _escape_glob_paths(path)
    lines = spark.read.text(pattern, recursiveFileLookup=True)
    folder_by_file = {
        file: file.rpartition("/")[0] for file in map(unquote, lines.inputFiles())
    }
    if not folder_by_file:
        raise FileNotFoundError(f"no files under {path}")
    snapshot_folders = {
        folder
        for folder in set(folder_by_file.values())
        if _is_snapshot(Folder(spark, folder))
    }
    line_dfs = [_select_lines_with_position(lines, "value")]
    if snapshot_folders:
        snapshot_files = _escape_glob_paths(
            [
                file
                for file, folder in folder_by_file.items()
                if folder in snapshot_folders
            ]
        )
        records = read_strict_csv(spark, snapshot_files, multiline=True, header=False)
        line_dfs = [
            _select_lines_with_position(records, _quoted_record_expr(records.columns))
        ]
        if other_files := [
            file
            for file, folder in folder_by_file.items()
            if folder not in snapshot_folders
        ]:
            line_dfs.append(
                _select_lines_with_position(
                    spark.read.text(_escape_glob_paths(other_files)), "value"
                )
            )
    return _numbered(_pin_file_partitions(reduce(DataFrame.union, line_dfs)))


@contextmanager
def writing_snapshot(spark: SparkSession, path: str) -> Iterator[None]:
    """Write a pending marker next to the folder on entry, and the snapshot marker on success."""
    folder = Folder(spark, path)
    if not folder.has(_pending_marker_path(path)):
        folder.publish_json(_pending_marker_path(path), {})
    yield
    folder.publish_json(SNAPSHOT_MARKER, {})


def parse_sales_lines(
    lines: DataFrame, dialect: Dialect = STANDARD_DIALECT
) -> DataFrame:
    """Parse every non-empty line after a file's header into a ``status`` and the sales columns.

    The status is the first that applies:

    - ``bad_header``: the file has no header, or one that lacks or repeats a sales column;
    - ``bad_shape``: the quoting is malformed, or the field count differs from the header's;
    - ``bad_value``: a non-empty field is not a valid date or number;
    - ``ok``: only these lines have values. Empty fields are null, and nothing is trimmed.
    """
    validated = _with_parse_status(_extract_sales_fields(lines), dialect)
    return validated.selectExpr(
        "file_name", "line_no", "raw_line", "status", *_valid_value_exprs()
    )


def reparse_sales_lines(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Parse like :func:`parse_sales_lines`, but retry ``bad_value`` lines with ``dialect``.

    ``status`` comes from the standard dialect and all values come from ``dialect``. ``outcome`` is
    null for a line that was ok, and otherwise ``repeated_header``, ``recovered`` or ``rejected``.
    """
    first_pass = _with_parse_status(
        _extract_sales_fields(lines), STANDARD_DIALECT
    ).withColumnRenamed("status", "verdict")
    outcome_expr = f"""CASE WHEN verdict = '{OK}' THEN NULL
                       WHEN raw_line = header_line THEN 'repeated_header'
                       WHEN status = '{OK}' THEN 'recovered' ELSE 'rejected' END AS outcome"""
    return _with_parse_status(first_pass, dialect).selectExpr(
        "file_name",
        "line_no",
        "raw_line",
        "verdict AS status",
        outcome_expr,
        *_valid_value_exprs(),
    )


def csv_fields_expr(line: str) -> str:
    """Build SQL for a record's unquoted fields (null where empty), or null on malformed quoting."""
    return f"transform({_split_fields_expr(line)}, field -> {_unquote_expr('field')})"


def _extract_sales_fields(lines: DataFrame) -> DataFrame:
    """Join data lines to their file's layout and extract each sales column as a string."""
    records = lines.filter("line_no > 1 AND raw_line != ''")
    layouts = staged(_infer_file_layouts(lines))
    return (
        broadcast_or_salted_join(records, layouts, ["file_name"], "left")
        .withColumns(column_exprs(fields=_split_fields_expr("raw_line")))
        .withColumns(column_exprs(**{c: f"get(fields, {c}_at)" for c in SALES_COLUMNS}))
        .withColumns(column_exprs(**{c: _unquote_expr(c) for c in SALES_COLUMNS}))
    )


def _with_parse_status(records: DataFrame, dialect: Dialect) -> DataFrame:
    has_bad_value = " OR ".join(
        f"({c} IS NOT NULL AND typed_{c} IS NULL)" for c in _TYPED_FIELDS
    )
    has_overflow = (
        "greatest(abs(typed_quantity), abs(typed_sales)) = double('Infinity')"
    )
    status_expr = f"""CASE WHEN field_count IS NULL THEN 'bad_header'
                      WHEN fields IS NULL OR size(fields) != field_count THEN 'bad_shape'
                      WHEN {has_bad_value} OR {has_overflow} THEN 'bad_value'
                      ELSE '{OK}' END"""
    typed = records.withColumns(
        column_exprs(**{f"typed_{c}": dialect.parse(c) for c in _TYPED_FIELDS})
    )
    return typed.withColumns(column_exprs(status=status_expr))


def _valid_value_exprs() -> list[str]:
    values = {c: f"typed_{c}" if c in _TYPED_FIELDS else c for c in SALES_COLUMNS}
    return [f"IF(status = '{OK}', {value}, NULL) AS {c}" for c, value in values.items()]


def _escape_glob_paths(files: list[str]) -> list[str]:
    return [_GLOB_CHARACTER.sub(r"\\\g<0>", file) for file in files]


def _pending_marker_path(path: str) -> str:
    """Return the relative path of the hidden pending marker next to a snapshot folder.

    ``=`` is replaced because Spark would not skip a file name that contains it.
    """
    name = path.rstrip("/").rpartition("/")[2]
    return f"../_snapshot-in-{name.replace('=', '-')}"


def _is_snapshot(folder: Folder) -> bool:
    if folder.has(SNAPSHOT_MARKER):
        return True
    if folder.has(_pending_marker_path(folder.path)):
        raise UnfinishedSnapshotError(
            f"{folder.path} is not whole; rerun the job that writes it"
        )
    return False


def _pin_file_partitions(df: DataFrame) -> DataFrame:
    """Pin the file splits so that rows land in the same partitions on every read.

    Spark otherwise replans splits per query, using settings and core counts that may have changed.
    Nothing is persisted: a lost task rereads its blocks. Text is cast to binary to keep it intact.
    """
    spark = df.sparkSession
    jdf = df.withColumns(column_exprs(raw_line="binary(raw_line)"))._jdf
    pinned = DataFrame(
        spark._jsparkSession.createDataFrame(jdf.javaRDD(), jdf.schema()), spark
    )
    return pinned.withColumns(column_exprs(raw_line="string(raw_line)"))


def _numbered(lines: DataFrame) -> DataFrame:
    """Number each line by its position in its block plus the line count of earlier file blocks."""
    offsets = staged(
        lines.groupBy("file_name", "block")
        .agg(*aliased_columns(line_count="count(*)", last_serial="max(serial)"))
        .selectExpr(
            "file_name",
            "block",
            "sum(line_count) OVER (PARTITION BY file_name ORDER BY block) - last_serial AS shift",
        )
    )
    with_offsets = broadcast_or_salted_join(lines, offsets, ["file_name", "block"])
    return with_offsets.selectExpr("file_name", "serial + shift AS line_no", "raw_line")


def _select_lines_with_position(df: DataFrame, line_expr: str) -> DataFrame:
    return df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS serial",
        f"{line_expr} AS raw_line",
    )


def _quoted_record_expr(columns: list[str]) -> str:
    quoted = (
        f"""'"' || replace(coalesce({name}, ''), '"', '""') || '"' """
        for name in columns
    )
    return f"concat_ws(',', {', '.join(quoted)})"


def _infer_file_layouts(lines: DataFrame) -> DataFrame:
    """Return each file's header, sales column positions and field count (null for a bad header)."""
    header_names = {c: sql_literals([c, label]) for c, label in SALES_LABELS.items()}
    position_exprs = {
        c: f"filter(sequence(0, size(headings) - 1), i -> headings[i] IN ({header_names[c]}))"
        for c in SALES_COLUMNS
    }
    is_valid_header = " AND ".join(f"size({c}) = 1" for c in SALES_COLUMNS)
    return (
        lines.filter("line_no = 1")
        .withColumns(column_exprs(headings=csv_fields_expr("raw_line")))
        .select(
            "file_name",
            "raw_line",
            *aliased_columns(field_count="size(headings)", **position_exprs),
        )
        .selectExpr(
            "file_name",
            "raw_line AS header_line",
            f"IF({is_valid_header}, field_count, NULL) AS field_count",
            *(f"get({c}, 0) AS {c}_at" for c in SALES_COLUMNS),
        )
    )


def _split_fields_expr(line: str) -> str:
    """Build SQL that splits a record into still-quoted fields, or null on malformed quoting."""
    return rf"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
                     WHEN {line} RLIKE r'\A{_FIELD}(?:,{_FIELD})*+\z'
                     THEN regexp_extract_all({line} || ',', r'({_FIELD}),', 1) END"""


def _unquote_expr(field: str) -> str:
    return f"""CASE WHEN {field} IN ('', '""') THEN NULL
                    WHEN NOT startswith({field}, '"') THEN {field}
                    ELSE replace(substring({field}, 2, length({field}) - 2), '""', '"') END"""
