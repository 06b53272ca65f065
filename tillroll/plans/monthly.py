"""The monthly job: classify a month of sales, fail on unmapped products, publish five reports."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from tillroll.files import Folder
from tillroll.functions.columns import (
    cast_decimals_to_double,
    aliased_columns,
    rows_checksum,
)
from tillroll.operators.checks import rollup_checks
from tillroll.operators.enrich import unmatched_products
from tillroll.operators.extract import extract_sales
from tillroll.operators.mix import mix_totals, product_mix, store_mix
from tillroll.operators.stores import store_summary
from tillroll.operators.visitors import hourly_visitors, visitor_summary
from tillroll.period import Period
from tillroll.plans.csv_loads import (
    FIRST_BATCH_SALES_PATH,
    LoadedLines,
    load_sales_lines,
    read_loaded_lines,
)
from tillroll.scale.parallel import run_concurrently
from tillroll.scale.scratch import checkpointed, staged
from tillroll.schemas import SALES_COLUMNS
from tillroll.sinks import layouts
from tillroll.sinks.reports import (
    UnmatchedProductsError,
    require_mapped_products,
    withdraw_reports,
    write_hourly_visitors,
    write_quarantine,
    write_report,
    write_sales_snapshot,
)
from tillroll.sinks.status import (
    BLOCKED,
    PUBLISHED,
    REPLACING,
    NotPublishedError,
    Status,
    StatusLog,
    new_run_path,
)
from tillroll.sources.lookups import Lookups, compute_lookup_version
from tillroll.sources.pos import PosSource, read_pos_tables
from tillroll.sources.sales_csv import STANDARD_DIALECT, Dialect, read_text_lines

# Composite key that uniquely identifies a figure across all reports.
FIGURE_KEY = ("report", "key_1", "key_2", "key_3", "measure")
FIGURE_SCHEMA = ", ".join([*(f"{key} STRING" for key in FIGURE_KEY), "value DOUBLE"])

_LINE_TOTALS = {
    "line_count": "count(*)",
    "sales": "coalesce(double(sum(sales)), 0D)",
    "lines_digest": rows_checksum(*SALES_COLUMNS),
}

_REPORT_KEYS = {
    "product_mix": ("product",),
    "store_mix": ("product", "order_type", "store"),
    "store_summary": ("store",),
    "visitor_summary": ("party_size",),
    "hourly_visitors": ("day_group", "order_type", "hour"),
}


@dataclass(frozen=True)
class Publisher:
    """Computes each report once, writes it for one period and returns its rows."""

    root: str
    period: Period
    fmt: str = "parquet"
    corrected: bool = False

    def product_mix(self, totals: DataFrame) -> DataFrame:
        return self._publish(product_mix(totals), layouts.PRODUCT_MIX)

    def store_mix(self, totals: DataFrame) -> DataFrame:
        """Write the report in wide format and return it in long format."""
        mix = store_mix(totals)
        layout = layouts.build_store_mix_layout(mix.stores)
        write_report(mix.wide(), layout, self.root, self.period, self.fmt)
        return mix.long()

    def store_summary(self, checks: DataFrame) -> DataFrame:
        return self._publish(
            store_summary(checks, self.corrected), layouts.STORE_SUMMARY
        )

    def visitor_summary(self, checks: DataFrame) -> DataFrame:
        return self._publish(
            visitor_summary(checks, self.corrected), layouts.VISITOR_SUMMARY
        )

    def hourly_visitors(self, checks: DataFrame) -> DataFrame:
        hourly = checkpointed(hourly_visitors(checks))
        write_hourly_visitors(hourly, self.root, self.period)
        return hourly

    def _publish(self, report: DataFrame, layout: layouts.ReportLayout) -> DataFrame:
        report = checkpointed(cast_decimals_to_double(report))
        write_report(report, layout, self.root, self.period, self.fmt)
        return report


class MonthlyReports(NamedTuple):
    """The five published reports. Reading them again does not rescan the sales lines."""

    product_mix: DataFrame
    store_mix: DataFrame
    store_summary: DataFrame
    visitor_summary: DataFrame
    hourly_visitors: DataFrame

    def row_counts(self) -> DataFrame:
        """Return ``(report, row_count)`` for each report."""
        counts = (
            report.agg(*aliased_columns(report=f"'{name}'", row_count="count(*)"))
            for name, report in self._asdict().items()
        )
        return reduce(DataFrame.union, counts)

    def figures(self) -> DataFrame:
        """Unpivot all reports to ``(report, key_1, key_2, key_3, measure, value)``.

        A common schema makes it easy to compare runs and to load a run into other systems.
        """
        return reduce(
            DataFrame.union, (_unpivot_report(*item) for item in self._asdict().items())
        )


def _unpivot_report(name: str, report: DataFrame) -> DataFrame:
    keys = _REPORT_KEYS[name]
    key_exprs = [f"string({key})" for key in keys] + ["''"] * (3 - len(keys))
    measures = [
        f"'{field.name}', double({field.name})"
        for field in report.schema
        if isinstance(field.dataType, NumericType) and field.name not in keys
    ]
    return report.selectExpr(
        f"'{name}_report' AS report",
        *(f"{expr} AS key_{index}" for index, expr in enumerate(key_exprs, 1)),
        f"stack({len(measures)}, {', '.join(measures)}) AS (measure, value)",
    )


def blocked_figures(unmatched: DataFrame) -> DataFrame:
    """Convert the product names that blocked a run to the :meth:`MonthlyReports.figures` schema."""
    return unmatched.select(
        *aliased_columns(
            report="'unmatched_products'",
            key_1="product",
            key_2="''",
            key_3="''",
            measure="''",
            value="double(NULL)",
        )
    )


def draft_figures(sales: DataFrame, lookups: Lookups) -> DataFrame:
    """Compute the report figures and any unmatched product names without publishing."""
    totals = checkpointed(mix_totals(sales, lookups))
    checks = staged(rollup_checks(sales, lookups))
    reports = MonthlyReports(
        product_mix(totals),
        store_mix(totals).long(),
        store_summary(checks),
        visitor_summary(checks),
        hourly_visitors(checks),
    )
    return reports.figures().union(blocked_figures(unmatched_products(totals)))


def run_monthly_reports(
    sales: DataFrame, lookups: Lookups, publisher: Publisher
) -> MonthlyReports:
    """Publish all five reports for ``sales`` as a unit, or raise ``UnmatchedProductsError``.

    The period is marked published only once all its files are written. If it is blocked, its
    earlier reports are withdrawn. ``sales`` is not stored, so reprocessing requires a new run.
    """
    initial_status = Status(REPLACING, publisher.fmt, publisher.corrected)
    return _replace_period(sales, lookups, publisher, initial_status)


def snapshot_and_report(
    extract: DataFrame, lookups: Lookups, publisher: Publisher
) -> MonthlyReports:
    """Store a period's extract, then replace its snapshot and reports or mark it blocked.

    The extract is written to a new directory, so existing output is untouched until the new lines
    are stored. After that, any job can resume the period from them.
    """
    root, period = publisher.root, publisher.period
    lines = extract.select(*SALES_COLUMNS)
    lines_path = new_run_path(period, "lines")
    lines.write.parquet(f"{root}/{lines_path}")
    initial_status = replace(
        _build_replacing_status(publisher, lines_path, lines), snapshot_due=True
    )
    return report_stored_lines(lookups, root, period, initial_status)


def report_stored_lines(
    lookups: Lookups, root: str, period: Period, status: Status
) -> MonthlyReports:
    """Run the monthly reports using the stored lines and settings recorded in ``status``."""
    reader = lookups.product_map.sparkSession.read.schema(status.lines_schema)
    sales = reader.parquet(f"{root}/{status.lines_folder}").select(*SALES_COLUMNS)
    publisher = Publisher(root, period, status.fmt, status.corrected)
    return _replace_period(sales, lookups, publisher, status.reopened())


def read_figures(spark: SparkSession, root: str, period: Period) -> DataFrame:
    """Read the ``figures`` of a published period, or the ``blocked_figures`` of a blocked one."""
    status = StatusLog(spark, root, period).outcome()
    return spark.read.schema(FIGURE_SCHEMA).parquet(f"{root}/{status.figures_folder}")


def read_period_load(
    spark: SparkSession, root: str, period: Period, dialect: Dialect = STANDARD_DIALECT
) -> LoadedLines:
    """Read the accepted and rejected lines for a period published or blocked in file mode."""
    if not (load_path := StatusLog(spark, root, period).outcome().load_folder):
        raise NotPublishedError(f"{period} has no stored load of sales files")
    return read_loaded_lines(spark, f"{root}/{load_path}", dialect)


def _build_replacing_status(
    publisher: Publisher, lines_path: str, lines: DataFrame
) -> Status:
    metadata = {
        "lines_folder": lines_path,
        "lines_schema": lines.schema.toNullable().toDDL(),
    }
    return Status(REPLACING, publisher.fmt, publisher.corrected, **metadata)


def _replace_period(
    sales: DataFrame, lookups: Lookups, publisher: Publisher, initial_status: Status
) -> MonthlyReports:
    """Log ``initial_status``, write all of the period's files, then log the final status."""
    spark = sales.sparkSession
    root = publisher.root
    period = publisher.period
    status_log = StatusLog(spark, root, period)
    record = status_log.record(initial_status)
    figures_path = new_run_path(period, "figures")

    def publish() -> tuple[MonthlyReports | UnmatchedProductsError, dict]:
        try:
            reports = _write_reports(sales, lookups, publisher)
        except UnmatchedProductsError as error:
            withdraw_reports(spark, root, period, record)
            blocked_figures(error.names).write.parquet(f"{root}/{figures_path}")
            return error, {"state": BLOCKED, "unmatched_count": error.count}
        final_tasks = (
            lambda: reports.figures().write.parquet(f"{root}/{figures_path}"),
            lambda: dict(reports.row_counts().collect()),
        )
        _, row_counts = run_concurrently(spark, final_tasks)
        return reports, {
            "state": PUBLISHED,
            "unmatched_count": 0,
            "reports": row_counts,
        }

    def snapshot_and_profile_inputs() -> dict:
        metadata = {"edition": compute_lookup_version(lookups), "snapshot_due": False}
        if initial_status.snapshot_due:
            write_sales_snapshot(sales, root, period)
        if initial_status.lines_folder and initial_status.line_count is None:
            metadata |= sales.agg(*aliased_columns(**_LINE_TOTALS)).first().asDict()
            if initial_status.load_folder:
                loaded_lines = read_loaded_lines(
                    spark, f"{root}/{initial_status.load_folder}"
                )
                write_quarantine(loaded_lines.quarantine(), root, period)
        return metadata

    (result, status_fields), input_metadata = run_concurrently(
        spark, [publish, snapshot_and_profile_inputs]
    )
    status_log.record(
        replace(
            initial_status,
            figures_folder=figures_path,
            **status_fields,
            **input_metadata,
        )
    )
    if isinstance(result, UnmatchedProductsError):
        raise result
    return result


def _write_reports(
    sales: DataFrame, lookups: Lookups, publisher: Publisher
) -> MonthlyReports:
    """Validate that all products are mapped, then write the five reports.

    The lines are scanned twice: once into small totals for validation and both mix reports, and
    once into checks for the other three reports. Only the second scan needs a large shuffle.
    """
    spark = sales.sparkSession
    totals = checkpointed(mix_totals(sales, lookups))
    require_mapped_products(
        unmatched_products(totals), publisher.root, publisher.period
    )

    def write_check_reports() -> list[DataFrame]:
        checks = staged(rollup_checks(sales, lookups))
        writers = (
            publisher.store_summary,
            publisher.visitor_summary,
            publisher.hourly_visitors,
        )
        return run_concurrently(spark, [partial(writer, checks) for writer in writers])

    mix_tasks = [
        partial(writer, totals)
        for writer in (publisher.product_mix, publisher.store_mix)
    ]
    *mix_reports, check_reports = run_concurrently(
        spark, [*mix_tasks, write_check_reports]
    )
    return MonthlyReports(*mix_reports, *check_reports)


def run_from_databases(
    spark: SparkSession,
    year: int,
    month: int,
    sources: Sequence[PosSource],
    lookups: Lookups,
    root: str,
    fmt: str = "parquet",
    corrected: bool = False,
) -> MonthlyReports:
    """Run the job in database mode. The month is extracted once and stored as a snapshot."""
    period = Period(year, month)
    extract = extract_sales(read_pos_tables(spark, *sources, focus=period.days), period)
    return snapshot_and_report(
        extract, lookups, Publisher(root, period, fmt, corrected)
    )


def run_from_files(
    spark: SparkSession,
    year: int,
    month: int,
    files: str | DataFrame,
    lookups: Lookups,
    root: str,
    fmt: str = "parquet",
    corrected: bool = False,
    dialect: Dialect = STANDARD_DIALECT,
) -> MonthlyReports:
    """Run the job in file mode. ``files`` is a path to sales CSV files or a table of their lines.

    The period only determines the output paths: lines are not filtered by date. Lines that fail to
    parse with ``dialect`` are quarantined under ``<root>/csv_load``.

    Like an extract, the load is written to a new directory. If a file cannot be read, the period is
    unchanged. Once all files are loaded, any job can resume the period without them.
    """
    period = Period(year, month)
    raw_lines = read_text_lines(spark, files) if isinstance(files, str) else files
    load_path = new_run_path(period, "load")
    sales = load_sales_lines(raw_lines, f"{root}/{load_path}", dialect=dialect).sales()
    lines_path = f"{load_path}/{FIRST_BATCH_SALES_PATH}"
    Folder(spark, f"{root}/{lines_path}").create()
    publisher = Publisher(root, period, fmt, corrected)
    initial_status = _build_replacing_status(
        publisher, lines_path, sales.select(*SALES_COLUMNS)
    )
    return report_stored_lines(
        lookups, root, period, replace(initial_status, load_folder=load_path)
    )
