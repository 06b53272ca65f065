"""Monthly reports, loads and analyses of a restaurant chain's till data."""

import argparse
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from tillroll.catalog import discover_queries
from tillroll.period import Days, Period
from tillroll.plans.backfill import backfill_reports
from tillroll.plans.csv_loads import SalesArchive
from tillroll.plans.landing import land_sources
from tillroll.plans.lookup_loads import import_sheets
from tillroll.plans.monthly import read_period_load, run_from_databases, run_from_files
from tillroll.plans.republishing import refresh_periods, roll_out_lookups
from tillroll.plans.restatement import restate_reports
from tillroll.session import build_session
from tillroll.sinks.reports import FORMATS, UnmatchedProductsError
from tillroll.sinks.status import PUBLISHED, read_status_table
from tillroll.sources.lookups import Lookups, read_lookup_tables
from tillroll.sources.pos import (
    POS_TABLE_NAMES,
    CatalogSource,
    JdbcSource,
    LandedSource,
    ParquetSource,
    PosSource,
    read_pos_tables,
)
from tillroll.sources.sales_csv import Dialect

# The exit status when a month is not published, mostly because of unmapped products.
EXIT_BLOCKED = 3

_MAX_DISPLAY_ROWS = 100


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if "sources" in options and bool(options.sources) == bool(
        getattr(options, "csv", None)
    ):
        parser.error(
            "name the input: sources of order tables or, for monthly, --csv instead"
        )
    try:
        return options.run(options) or 0
    except UnmatchedProductsError as blocked:
        print(blocked, file=sys.stderr)
        return EXIT_BLOCKED


def _monthly(options: argparse.Namespace) -> None:
    """Publish one month's five reports from order tables or sales CSV files."""
    spark = build_session()
    period = Period(options.year, options.month)
    when = (spark, period.year, period.month)
    how = (_load_lookups(options), options.output, options.format, options.corrected)
    if not options.csv:
        run_from_databases(*when, _configure_sources(options), *how).row_counts().show()
        return
    run_from_files(*when, options.csv, *how, _dialect(options)).row_counts().show()
    loaded = read_period_load(spark, options.output, period)
    for status, count in loaded.rejected_counts().items():
        print(
            f"{count} lines rejected as {status} are not in these reports",
            file=sys.stderr,
        )


def _backfill(options: argparse.Namespace) -> int:
    """Publish every month of the order tables, resuming where an earlier run stopped."""
    pos = read_pos_tables(build_session(), *_configure_sources(options))
    ledger = backfill_reports(
        pos,
        _load_lookups(options),
        options.output,
        options.format,
        options.retry_blocked,
    )
    return _show_periods(ledger)


def _refresh(options: argparse.Namespace) -> int:
    """Republish every month that no longer agrees with the order tables and lookups."""
    pos = read_pos_tables(build_session(), *_configure_sources(options))
    return _show_periods(
        refresh_periods(pos, _load_lookups(options), options.output, options.format)
    )


def _rollout(options: argparse.Namespace) -> int:
    """Apply an edition of the lookups to every stored month, without reading the order tables."""
    return _show_periods(
        roll_out_lookups(build_session(), _load_lookups(options), options.output)
    )


def _status(options: argparse.Namespace) -> int:
    """Show which months are published, and with which edition of the lookups."""
    return _show_periods(read_status_table(build_session(), options.output))


def _show_periods(statuses: DataFrame) -> int:
    statuses.orderBy("month_start").show(_MAX_DISPLAY_ROWS)
    return 0 if statuses.filter(f"status != '{PUBLISHED}'").isEmpty() else EXIT_BLOCKED


def _restate(options: argparse.Namespace) -> int:
    """Republish every month that the given header corrections touch."""
    spark = build_session()
    changes = spark.read.parquet(options.changes)
    figures = restate_reports(
        spark,
        _configure_sources(options),
        changes,
        _load_lookups(options),
        options.output,
        options.format,
    )
    totals = figures.filter("report = 'snapshot'").select(
        "month_start", "measure", "value"
    )
    totals.orderBy("month_start", "measure").show(_MAX_DISPLAY_ROWS)
    return (
        0 if figures.filter("report = 'unmatched_products'").isEmpty() else EXIT_BLOCKED
    )


def _sheets(options: argparse.Namespace) -> None:
    """Import the lookup sheets, saved as CSV, as a new edition of the lookups."""
    rows = import_sheets(build_session(), options.csv, options.output)
    rows.groupBy("lookup", "status").count().orderBy("lookup", "status").show()


def _land(options: argparse.Namespace) -> None:
    """Copy order tables into a landing area laid out by database and day."""
    days = Days(*options.days) if options.days else None
    land_sources(build_session(), _configure_sources(options), options.output, days)


def _archive(options: argparse.Namespace) -> None:
    """Add the sales CSV files that have not been loaded yet to a sales table."""
    archive = SalesArchive(build_session(), options.output, _dialect(options))
    archive.add_files(options.csv)
    archive.ledger().orderBy("file_name").show(_MAX_DISPLAY_ROWS, truncate=False)


def _query(options: argparse.Namespace) -> None:
    """Run a ready-made query on a data folder."""
    result = discover_queries()[options.name](build_session(), options.data)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(_MAX_DISPLAY_ROWS)


def _list(options: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _load_lookups(options: argparse.Namespace) -> Lookups:
    return read_lookup_tables(
        build_session(), options.lookups, options.lookup_format, verify=True
    )


def _configure_sources(options: argparse.Namespace) -> list[PosSource]:
    settings = {
        "tables": dict(options.jdbc_table),
        "connections": options.jdbc_connections,
        "text_keys": options.jdbc_text_keys,
    }
    return [
        replace(s, **settings) if isinstance(s, JdbcSource) else s
        for s in options.sources
    ]


def _dialect(options: argparse.Namespace) -> Dialect:
    return Dialect(options.date_format, options.decimal_mark, options.text_check_ids)


def _stored_table(text: str) -> tuple[str, str]:
    name, _, stored_name = text.partition("=")
    if name not in POS_TABLE_NAMES or not stored_name:
        raise argparse.ArgumentTypeError(
            f"expected {'|'.join(POS_TABLE_NAMES)}=STORED_NAME"
        )
    return name, stored_name


def _jdbc_source(text: str) -> JdbcSource:
    name, _, url = text.partition("=")
    if not url.startswith("jdbc:"):
        raise argparse.ArgumentTypeError("expected NAME=jdbc:...")
    return JdbcSource(name, url)


def _build_parser() -> argparse.ArgumentParser:
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument("--output", required=True, metavar="FOLDER")

    sources = argparse.ArgumentParser(add_help=False)
    kinds = sources.add_argument_group(
        "sources of order tables", "each may be given many times"
    )
    for flag, kind, value in (
        ("--tables", ParquetSource, "FOLDER"),
        ("--landed", LandedSource, "FOLDER"),
        ("--catalog", CatalogSource, "DATABASE"),
        ("--jdbc", _jdbc_source, "NAME=URL"),
    ):
        kinds.add_argument(
            flag, dest="sources", action="append", type=kind, metavar=value
        )
    jdbc = sources.add_argument_group("databases", "these apply to every --jdbc source")
    jdbc.add_argument(
        "--jdbc-table",
        action="append",
        default=[],
        type=_stored_table,
        metavar="TABLE=STORED_NAME",
    )
    jdbc.add_argument(
        "--jdbc-connections", type=int, default=JdbcSource.connections, metavar="N"
    )
    jdbc.add_argument(
        "--jdbc-text-keys", action="store_true", help="order keys are not numbers"
    )

    dialect = argparse.ArgumentParser(add_help=False)
    files = dialect.add_argument_group(
        "sales files", "what to accept besides the standard form"
    )
    files.add_argument(
        "--date-format", action="append", default=[], metavar="dd.MM.yyyy"
    )
    files.add_argument("--decimal-mark", default=".", metavar="MARK")
    files.add_argument("--text-check-ids", action="store_true")

    lookups = argparse.ArgumentParser(add_help=False)
    lookups.add_argument("--lookups", required=True, metavar="LOCATION")
    lookups.add_argument(
        "--lookup-format", choices=[*FORMATS, "catalog"], default="parquet"
    )
    reporting = argparse.ArgumentParser(add_help=False, parents=[lookups])
    reporting.add_argument(
        "--format", choices=FORMATS, default="parquet", help="of the reports"
    )

    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, parents=parents
        )
        added.set_defaults(run=run)
        return added

    monthly = command(_monthly, sources, dialect, reporting, output)
    monthly.add_argument("--year", type=int, required=True)
    monthly.add_argument(
        "--month", type=int, required=True, choices=range(1, 13), metavar="1-12"
    )
    monthly.add_argument(
        "--csv", metavar="PATH", help="sales files, instead of order tables"
    )
    monthly.add_argument(
        "--corrected", action="store_true", help="without the published quirks"
    )
    backfill = command(_backfill, sources, reporting, output)
    backfill.add_argument("--retry-blocked", action="store_true")
    command(_refresh, sources, reporting, output)
    command(_rollout, lookups, output)
    command(_status, output)
    restate = command(_restate, sources, reporting, output)
    restate.add_argument(
        "--changes", required=True, metavar="PATH", help="corrections, as Parquet"
    )
    command(_sheets, output).add_argument("--csv", required=True, metavar="FOLDER")
    land = command(_land, sources, output)
    land.add_argument(
        "--days", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    )
    command(_archive, dialect, output).add_argument(
        "--csv", required=True, metavar="PATH"
    )
    query = command(_query)
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument("--data", required=True, metavar="FOLDER")
    query.add_argument(
        "--save", metavar="NEW_FOLDER", help="write Parquet instead of showing rows"
    )
    command(_list)
    return parser
