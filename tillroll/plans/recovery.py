"""Recover sales lines quarantined only because of store-specific date and number formats."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillroll.functions.columns import column_exprs
from tillroll.functions.dates import month_start
from tillroll.plans.csv_loads import LoadedLines
from tillroll.schemas import SALES_COLUMNS
from tillroll.sinks.batch_table import BatchTable
from tillroll.sources.sales_csv import OK, Dialect, reparse_sales_lines


class RecoveredLines(LoadedLines):
    """Loaded lines whose sales table also includes the recovered lines."""

    def outcomes(self) -> DataFrame:
        """Return lines rejected by standard parsing, with the outcome and any recovered values."""
        rejected = self.stored.filter(f"status != '{OK}'")
        return rejected.select(
            "file_name", "line_no", "status", "outcome", *SALES_COLUMNS
        )


def recover_sales(
    raw_lines: DataFrame,
    root: str,
    date_formats: Sequence[str] = ("dd.MM.yyyy",),
    decimal_mark: str = ",",
) -> RecoveredLines:
    """Write the valid and recoverable ``raw_lines`` to one sales table in a single pass.

    Check IDs are preserved verbatim as strings on every line, so a partially quarantined check is
    not split in two. Unrecoverable lines stay in quarantine with their raw text. The job is
    idempotent: a rerun overwrites ``<root>/recovered_lines``.
    """
    is_accepted = f"status = '{OK}' OR outcome = 'recovered'"
    dialect = Dialect(date_formats, decimal_mark, text_check_ids=True)
    lines = reparse_sales_lines(raw_lines, dialect).withColumns(
        column_exprs(
            raw_line=f"IF({is_accepted}, NULL, raw_line)",
            dataset=f"IF({is_accepted}, 'sales', 'quarantine')",
            business_month=month_start("business_date"),
        )
    )
    partition_cols = ("dataset", "business_month")
    table = BatchTable(
        raw_lines.sparkSession, f"{root}/recovered_lines", lines.schema, partition_cols
    )
    return RecoveredLines(table.write(lines, batch=0))
