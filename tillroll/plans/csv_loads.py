"""Load sales CSV files into a typed table and quarantine the lines that fail to parse.

A single pass over the text writes both partitions: ``dataset=sales``, further partitioned by
business month, and ``dataset=quarantine``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.files import Journal
from tillroll.functions.columns import column_exprs, aliased_columns
from tillroll.functions.dates import month_start
from tillroll.scale.joins import broadcast_or_salted_join
from tillroll.scale.scratch import checkpointed
from tillroll.schemas import SALES_COLUMNS
from tillroll.sinks.batch_table import BatchTable
from tillroll.sources.sales_csv import (
    OK,
    STANDARD_DIALECT,
    Dialect,
    parse_sales_lines,
    read_text_lines,
)

# Path to the valid lines of batch 0, relative to the load root.
FIRST_BATCH_SALES_PATH = "lines/batch=0/dataset=sales"

_LINES_SCHEMA = """file_name STRING, line_no BIGINT, raw_line STRING, status STRING, store STRING,
    business_date DATE, hour INT, check_id {check_id_type}, order_type STRING, product STRING,
    quantity DOUBLE, sales DOUBLE, dataset STRING, business_month STRING"""
_LEDGER_SCHEMA = """file_name STRING, ok_lines BIGINT, rejected_lines BIGINT, first_date DATE,
    last_date DATE, sales DOUBLE"""


@dataclass(frozen=True)
class LoadedLines:
    """Views over a stored table of parsed lines."""

    stored: DataFrame

    def sales(self) -> DataFrame:
        """Return the typed sales rows with their source file and line number."""
        accepted = self.stored.filter("dataset = 'sales'")
        return accepted.select(*SALES_COLUMNS, "file_name", "line_no", "business_month")

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their raw text and rejection reason."""
        rejected = self.stored.filter("dataset = 'quarantine'")
        return rejected.select("file_name", "line_no", "raw_line", "status")

    def rejected_counts(self) -> dict[str, int]:
        """Count the rejected lines by status."""
        return dict(sorted(self.quarantine().groupBy("status").count().collect()))

    def verdicts(self) -> DataFrame:
        """Return every line with its parse status and, if valid, its parsed values."""
        return self.stored.select("file_name", "line_no", "status", *SALES_COLUMNS)


def _line_table(spark: SparkSession, root: str, dialect: Dialect) -> BatchTable:
    schema = _LINES_SCHEMA.format(
        check_id_type="STRING" if dialect.text_check_ids else "BIGINT"
    )
    partition_columns = ("dataset", "business_month")
    return BatchTable(
        spark, f"{root}/lines", StructType.fromDDL(schema), partition_columns
    )


def read_loaded_lines(
    spark: SparkSession,
    root: str,
    dialect: Dialect = STANDARD_DIALECT,
    before: int | None = None,
) -> LoadedLines:
    """Read the output of :func:`load_sales_lines`: all batches, or those preceding ``before``."""
    return LoadedLines(_line_table(spark, root, dialect).read(before))


def load_sales_lines(
    raw_lines: DataFrame,
    root: str,
    batch_id: int = 0,
    dialect: Dialect = STANDARD_DIALECT,
) -> LoadedLines:
    """Parse ``(file_name, line_no, raw_line)`` and write the result as a batch under ``root``."""
    parsed_lines = parse_sales_lines(raw_lines, dialect).withColumns(
        column_exprs(
            raw_line=f"IF(status = '{OK}', NULL, raw_line)",
            dataset=f"IF(status = '{OK}', 'sales', 'quarantine')",
            business_month=month_start("business_date"),
        )
    )
    return LoadedLines(
        _line_table(raw_lines.sparkSession, root, dialect).write(parsed_lines, batch_id)
    )


class SalesArchive:
    """A sales table with exactly-once file ingestion and a ledger of per-file statistics.

    A load is committed by its marker, which is written last. An uncommitted load is invisible to
    readers, and the next load reuses its batch ID and directories.
    """

    def __init__(
        self, spark: SparkSession, root: str, dialect: Dialect = STANDARD_DIALECT
    ) -> None:
        self._spark = spark
        self._root = root
        self._dialect = dialect
        self._ledger = BatchTable(
            spark, f"{root}/ledger", StructType.fromDDL(_LEDGER_SCHEMA)
        )
        self._markers = Journal(spark, f"{root}/finished")

    def lines(self) -> LoadedLines:
        """Return the valid and quarantined lines of all committed loads."""
        return read_loaded_lines(
            self._spark, self._root, self._dialect, before=self._next_load()
        )

    def ledger(self) -> DataFrame:
        """Return one row per loaded file, including files with no data lines."""
        return self._ledger.read(before=self._next_load()).drop("batch")

    def add_files(self, path: str, files_per_load: int = 10_000) -> None:
        """Load the files under ``path`` that are not in the ledger, without opening the others.

        Files are loaded in batches of ``files_per_load``, so a failure loses at most one batch.
        """
        listing = self._spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        files = listing.selectExpr("path", "_metadata.file_path AS file_name")
        new_files, last_path = checkpointed(self._unseen(files)).orderBy("path"), ""
        while paths := [
            row.path
            for row in new_files.filter(new_files.path > last_path).take(files_per_load)
        ]:
            self.add_text(read_text_lines(self._spark, paths))
            last_path = paths[-1]

    def add_text(self, raw_lines: DataFrame) -> None:
        """Load ``raw_lines``, skipping files that are already in the ledger."""
        batch_id = self._next_load()
        raw_lines = self._unseen(raw_lines)
        files = checkpointed(raw_lines.select("file_name").distinct())
        if files.isEmpty():
            return
        parsed_lines = load_sales_lines(
            raw_lines, self._root, batch_id, self._dialect
        ).verdicts()
        ledger_entries = (
            parsed_lines.unionByName(files, allowMissingColumns=True)
            .groupBy("file_name")
            .agg(
                *aliased_columns(
                    ok_lines=f"count_if(status = '{OK}')",
                    rejected_lines=f"count_if(status != '{OK}')",
                    first_date="min(business_date)",
                    last_date="max(business_date)",
                    sales="coalesce(sum(sales), 0D)",
                )
            )
        )
        self._ledger.write(ledger_entries, batch_id)
        self._markers.write(batch_id, {"load": batch_id})

    def _unseen(self, df: DataFrame) -> DataFrame:
        return broadcast_or_salted_join(
            df, self.ledger().select("file_name"), ["file_name"], "anti"
        )

    def _next_load(self) -> int:
        return self._markers.last_number() + 1
