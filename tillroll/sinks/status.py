"""Per-period publication status, which determines which output files are current.

A period spans several folders, and no file system can replace them atomically. A run therefore
records ``replacing`` before it writes, and ``published`` or ``blocked`` when it finishes. Readers
trust only the reports listed in the latest record, so an interrupted run never exposes a mix of
old and new data. Earlier records are retained as the period's history.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.files import Folder, Journal
from tillroll.period import Period

PERIOD_STATUS = "period_status"
# Folder under the root for the immutable tables that status records reference.
RUNS_FOLDER = "_runs"

REPLACING = "replacing"
PUBLISHED = "published"
BLOCKED = "blocked"
# Some reports were rewritten individually, so the others are no longer consistent with them.
PARTIAL = "partial"

_STATUS_SCHEMA = pa.schema(
    {
        "month_start": pa.date32(),
        "status": pa.string(),
        "line_count": pa.int64(),
        "sales": pa.float64(),
        "unmatched_count": pa.int64(),
        "product_rows": pa.int64(),
        "store_rows": pa.int64(),
        "hourly_rows": pa.int64(),
        "edition": pa.string(),
    }
)


class NotPublishedError(Exception):
    """The requested output is not current: its period is blocked or has an unfinished run."""


@dataclass(frozen=True)
class Status:
    """A status record for one period.

    ``reports`` maps the current reports to their row counts. ``lines_folder``, relative to the
    root, holds their input sales lines, so the period can be resumed or rerun without its sources.
    For file loads it is nested in ``load_folder``, next to the rejected lines. ``lines_digest`` is
    the checksum of the lines and ``edition`` is the lookup version.
    """

    state: str
    fmt: str = "parquet"
    corrected: bool = False
    reports: Mapping[str, int | None] = field(default_factory=dict)
    lines_folder: str | None = None
    lines_schema: str | None = None
    load_folder: str | None = None
    figures_folder: str | None = None
    snapshot_due: bool = False
    edition: str | None = None
    lines_digest: str | None = None
    line_count: int | None = None
    sales: float | None = None
    unmatched_count: int | None = None

    @property
    def is_whole(self) -> bool:
        """Whether a full-period run has finished, as either published or blocked."""
        return self.state in (PUBLISHED, BLOCKED)

    def reopened(self) -> "Status":
        """Return the initial status for a rerun over the same sales lines."""
        cleared_fields = dict.fromkeys(["figures_folder", "edition", "unmatched_count"])
        return replace(self, state=REPLACING, reports={}, **cleared_fields)


class StatusLog:
    """Append-only log of one period's status records under an output folder."""

    def __init__(self, spark: SparkSession, root: str, period: Period) -> None:
        self._period = period
        self._journal = Journal(spark, f"{root}/{PERIOD_STATUS}/{period.subfolder}")

    def current(self) -> Status | None:
        """Return the latest status, or None if no full-period run has ever started."""
        sequence_number = self._journal.last_number()
        return (
            Status(**self._journal.read(sequence_number)) if sequence_number else None
        )

    def record(self, status: Status) -> int:
        """Append ``status`` as the current record and return its sequence number."""
        sequence_number = self._journal.last_number() + 1
        self._journal.write(sequence_number, asdict(status))
        return sequence_number

    def outcome(self) -> Status:
        """Return the current status if published or blocked, else raise ``NotPublishedError``."""
        if not ((status := self.current()) and status.is_whole):
            raise NotPublishedError(
                f"no run over the whole of {self._period} has finished"
            )
        return status

    def require(self, report: str) -> None:
        """Raise ``NotPublishedError`` if the period has a status that does not list the report."""
        if (status := self.current()) and report not in status.reports:
            raise NotPublishedError(
                f"{self._period} is {status.state} and has no current {report}"
            )

    @contextmanager
    def rewriting(self, report: str) -> Iterator[None]:
        """Keep the status consistent while one report is written outside a full-period run."""
        status = self.current()
        if status is None or status.state == REPLACING:
            yield
            return
        retained = [
            name
            for name in status.reports
            if name != report and status.state == PARTIAL
        ]
        self.record(Status(PARTIAL, reports=dict.fromkeys(retained)))
        yield
        self.record(Status(PARTIAL, reports=dict.fromkeys([*retained, report])))


def new_run_path(period: Period, prefix: str) -> str:
    """Return a unique root-relative path for a table that a status record will reference."""
    return f"{RUNS_FOLDER}/{period.subfolder}/{prefix}-{uuid.uuid4().hex}"


def superseded_folders(spark: SparkSession, root: str) -> list[str]:
    """List stale sales line and metrics folders without deleting them. Call only between runs."""
    return [
        f"{root}/{folder}"
        for period, status in read_statuses(spark, root).items()
        for name in Folder(spark, f"{root}/{RUNS_FOLDER}/{period.subfolder}").names()
        if (folder := f"{RUNS_FOLDER}/{period.subfolder}/{name}")
        not in (status.lines_folder, status.load_folder, status.figures_folder)
    ]


def read_statuses(spark: SparkSession, root: str) -> dict[Period, Status]:
    """Return the current status of every period that has one, in chronological order."""
    folder = f"{root}/{PERIOD_STATUS}"
    periods = [
        Period(*(int(name.partition("=")[2]) for name in (year, month)))
        for year in Folder(spark, folder).names()
        for month in Folder(spark, f"{folder}/{year}").names()
    ]
    statuses = {
        period: StatusLog(spark, root, period).current() for period in sorted(periods)
    }
    return {period: status for period, status in statuses.items() if status}


def read_status_table(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per period with its status, totals, report row counts and lookup version."""
    rows = [
        asdict(status)
        | {
            "month_start": period.first_day,
            "status": status.state,
            "product_rows": status.reports.get("product_mix"),
            "store_rows": status.reports.get("store_summary"),
            "hourly_rows": status.reports.get("hourly_visitors"),
        }
        for period, status in read_statuses(spark, root).items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _STATUS_SCHEMA))
