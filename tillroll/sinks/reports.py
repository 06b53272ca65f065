"""Writers and readers for reports under ``<root>/<name>/year=<year>/month=<month>``.

Each writer overwrites only its own period partition. Dynamic partition overwrite would leave stale
files in place whenever a rerun produces no rows. Readers check the period's ``status``.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.files import Folder
from tillroll.functions.names import (
    encode_folder_label,
    is_truncated,
    decode_folder_label,
)
from tillroll.period import Period
from tillroll.scale.joins import is_small
from tillroll.scale.scratch import checkpointed
from tillroll.schemas import SALES_LABELS
from tillroll.sinks.layouts import (
    HOURLY_VISITORS,
    REPORTS,
    UNMATCHED_PRODUCTS,
    ReportLayout,
    label_report,
    order_report,
)
from tillroll.sinks.status import StatusLog
from tillroll.sources.sales_csv import writing_snapshot
from tillroll.vocabulary import DAY_GROUPS, TOTAL

SALES_SNAPSHOT = ReportLayout("sales_snapshot", SALES_LABELS, row_order=())

# Quoted names may contain newlines, so snapshot files are not splittable: one task reads each file.
SNAPSHOT_LINES_PER_FILE = 250_000

# Folder under the root for each period's sales CSV lines that failed to parse.
CSV_LOAD = "csv_load"

# Sidecar folder for the hourly files: a JSON Lines lookup of order types truncated in folder names.
LONG_NAMES_FOLDER = "_long_names"

# Archive under the root for reports of periods that were later blocked. Spark's readers skip it.
WITHDRAWN_FOLDER = "_withdrawn"

# Spark's CSV defaults would trim padded names and escape quotes with a backslash.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
FORMATS = {"parquet": {}, "csv": _CSV_OPTIONS}


class UnmatchedProductsError(Exception):
    """Raised when sold products are missing from the product lookup, which blocks publishing."""

    def __init__(self, names: DataFrame, count: int, path: str) -> None:
        super().__init__(
            f"{count} sold product names are not in the product lookup; see {path}"
        )
        self.names = names
        self.count = count
        self.path = path


def period_folder(root: str, name: str, period: Period) -> str:
    return f"{root}/{name}/{period.subfolder}"


def write_period(
    df: DataFrame,
    root: str,
    name: str,
    period: Period,
    fmt: str = "parquet",
    **options: str | int,
) -> str:
    """Overwrite one period partition of the table ``name`` with ``df`` and return its path."""
    path = period_folder(root, name, period)
    df.write.mode("overwrite").format(fmt).options(**FORMATS[fmt], **options).save(path)
    return path


def write_report(
    report: DataFrame,
    layout: ReportLayout,
    root: str,
    period: Period,
    fmt: str = "parquet",
) -> str:
    """Apply the layout, write the report as ``parquet`` or ``csv``, and return its path."""
    formatted = label_report(order_report(report, layout), layout)
    if layout.name not in REPORTS:
        return write_period(formatted, root, layout.name, period, fmt)
    with StatusLog(report.sparkSession, root, period).rewriting(layout.name):
        return write_period(formatted, root, layout.name, period, fmt)


def withdraw_reports(
    spark: SparkSession, root: str, period: Period, record: int
) -> None:
    """Move a period's reports from their tables to ``WITHDRAWN_FOLDER`` for auditing.

    ``record`` is the number of the status record written at the start of the withdrawing run.
    """
    for name in REPORTS:
        if (folder := Folder(spark, period_folder(root, name, period))).exists():
            folder.move_to(
                f"{period_folder(root, WITHDRAWN_FOLDER, period)}/{record}/{name}"
            )


def read_report(
    spark: SparkSession,
    layout: ReportLayout,
    root: str,
    period: Period,
    fmt: str = "parquet",
) -> DataFrame:
    """Read a published report with its internal column names. CSV columns are read as strings.

    Raises ``NotPublishedError`` if the period is blocked or is being overwritten.
    """
    if layout.name in REPORTS:
        StatusLog(spark, root, period).require(layout.name)
    reader = spark.read.format(fmt).options(**FORMATS[fmt], multiLine=True)
    return reader.load(period_folder(root, layout.name, period)).toDF(*layout.labels)


def write_sales_snapshot(sales: DataFrame, root: str, period: Period) -> str:
    """Write a period's unconsolidated sales lines as CSV files that the file-mode job can ingest.

    The folder is marked as a snapshot, so the job allows multiline quoted names and rejects the
    folder if this write does not complete.

    Uncompressed CSV is about ten times the size of the stored data, so the files are gzipped unless
    ``sales`` is known to be small. All snapshot readers support both forms. Records per file are
    capped, so more data produces more files rather than larger ones.
    """
    labelled = label_report(sales, SALES_SNAPSHOT)
    options = {
        "compression": "none" if is_small(sales) else "gzip",
        "maxRecordsPerFile": SNAPSHOT_LINES_PER_FILE,
    }
    with writing_snapshot(
        sales.sparkSession, period_folder(root, SALES_SNAPSHOT.name, period)
    ):
        return write_period(
            labelled, root, SALES_SNAPSHOT.name, period, "csv", **options
        )


def write_quarantine(rejected: DataFrame, root: str, period: Period) -> str:
    """Overwrite a period's quarantine with the rejected lines, clearing it if there are none."""
    path = f"{period_folder(root, CSV_LOAD, period)}/dataset=quarantine"
    rejected.write.mode("overwrite").parquet(path)
    return path


def write_hourly_visitors(hourly_df: DataFrame, root: str, period: Period) -> str:
    """Write one CSV, sorted by hour, per ``day_group=<group>/order_type=<type>`` partition.

    Every day group gets a Total file, which is header-only if it had no sales. Order types are
    escaped with ``encode_folder_label``, and those too long for a path are listed under
    ``LONG_NAMES_FOLDER``.
    """
    path = period_folder(root, HOURLY_VISITORS.name, period)
    with StatusLog(hourly_df.sparkSession, root, period).rewriting(
        HOURLY_VISITORS.name
    ):
        _write_hourly_files(hourly_df, path)
    return path


def _write_hourly_files(hourly_df: DataFrame, path: str) -> None:
    partition_columns = ("day_group", "order_type")
    output_df = hourly_df.selectExpr(
        "day_group",
        f"{encode_folder_label('order_type')} AS order_type",
        *(f"{column} AS {label}" for column, label in HOURLY_VISITORS.labels.items()),
    )
    (
        output_df.repartition(*partition_columns)
        .sortWithinPartitions(*partition_columns, HOURLY_VISITORS.labels["hour"])
        .write.mode("overwrite")
        .options(**_CSV_OPTIONS, partitionOverwriteMode="static")
        .partitionBy(*partition_columns)
        .csv(path)
    )
    written_partitions = Folder(hourly_df.sparkSession, path).names()
    for partition in (f"day_group={group}" for group in DAY_GROUPS):
        if partition not in written_partitions:
            empty_df = label_report(hourly_df, HOURLY_VISITORS).filter("false")
            empty_df.write.options(**_CSV_OPTIONS).csv(
                f"{path}/{partition}/order_type={TOTAL}"
            )
    names = hourly_df.selectExpr(
        f"{encode_folder_label('order_type')} AS label", "order_type AS name"
    )
    long_names = names.filter(is_truncated("label"))
    if not long_names.isEmpty():
        long_names.distinct().write.json(f"{path}/{LONG_NAMES_FOLDER}/order_types")


def read_hourly_visitors(spark: SparkSession, root: str, period: Period) -> DataFrame:
    """Read a period's hourly files into one DataFrame. Raises unless the report is published."""
    StatusLog(spark, root, period).require(HOURLY_VISITORS.name)
    reader = spark.read.schema(
        "Hour INT, Visitor DOUBLE, day_group STRING, order_type STRING"
    )
    path = period_folder(root, HOURLY_VISITORS.name, period)
    df = reader.csv(path, header=True).withColumnRenamed("order_type", "label")
    name_expr = decode_folder_label("label")
    if Folder(spark, path).has(LONG_NAMES_FOLDER):
        long_names = spark.read.json(
            f"{path}/{LONG_NAMES_FOLDER}/order_types", "label STRING, name STRING"
        )
        df = df.join(long_names, "label", "left")
        name_expr = f"coalesce(name, {name_expr})"
    return df.selectExpr(
        "day_group", f"{name_expr} AS order_type", "Hour AS hour", "Visitor AS visitors"
    )


def require_mapped_products(unmatched: DataFrame, root: str, period: Period) -> None:
    """Enforce the data quality gate: write the unmatched product names and raise if there are any.

    The list is written even when empty, to overwrite stale output from an earlier blocked run.
    """
    names = checkpointed(unmatched)
    path = write_report(names, UNMATCHED_PRODUCTS, root, period, "csv")
    if count := names.count():
        raise UnmatchedProductsError(names, count, path)
