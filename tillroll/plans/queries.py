"""Job entry points that run against a data directory.

Jobs that write output do so under ``output`` (by default, a new directory in the cluster's shared
storage) and return a DataFrame describing the result.
"""

from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import cast_decimals_to_double
from tillroll.inputs import Inputs
from tillroll.operators.checks import flatten_baskets, nest_baskets
from tillroll.operators.enrich import enrich_products, unmatched_products
from tillroll.operators.extract import extract_sales
from tillroll.operators.sales import filter_business_month, sum_sales
from tillroll.period import DEFAULT_PERIOD, Period
from tillroll.plans import monthly
from tillroll.plans.backfill import backfill_reports
from tillroll.plans.corrections import (
    HeaderStore,
    apply_header_changes,
    correction_impact,
    publish_store_summary,
    restate_store_summary,
)
from tillroll.plans.csv_loads import SalesArchive, load_sales_lines
from tillroll.plans.feeds import publish_all_sales
from tillroll.plans.landing import daily_row_counts, land_sources
from tillroll.plans.lookup_loads import (
    compare_lookup_versions,
    import_sheets,
    publish_lookups,
)
from tillroll.plans.order_totals import OrderTotals
from tillroll.plans.recovery import recover_sales
from tillroll.plans.republishing import (
    read_current_figures,
    refresh_periods,
    roll_out_lookups,
)
from tillroll.plans.restatement import restate_reports
from tillroll.scale.parallel import run_concurrently
from tillroll.scale.scratch import checkpointed, resolve_output_folder, staged
from tillroll.sinks import reports
from tillroll.sources.lookups import (
    Lookups,
    append_lookups,
    parse_lookup_sheets,
    read_lookup_tables,
)
from tillroll.sources.pos import ParquetSource, read_pos_tables


def monthly_reports_from_db(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Run the monthly job on the order tables; return metrics, or unmatched products if blocked."""
    sources = [ParquetSource(data_dir)]
    lookups = read_lookup_tables(spark, data_dir, verify=True)
    root = resolve_output_folder(spark, output)
    with suppress(reports.UnmatchedProductsError):
        monthly.run_from_databases(
            spark, period.year, period.month, sources, lookups, root
        )
    return monthly.read_figures(spark, root, period)


def monthly_reports_from_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Run the monthly job on the sales CSVs; return metrics, or unmatched products if blocked."""
    raw_lines = Inputs(spark, data_dir).table("sales_csv")
    lookups = read_lookup_tables(spark, data_dir, verify=True)
    root = resolve_output_folder(spark, output)
    with suppress(reports.UnmatchedProductsError):
        monthly.run_from_files(
            spark, period.year, period.month, raw_lines, lookups, root
        )
    return monthly.read_figures(spark, root, period)


def run_monthly_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Publish a month's five reports as CSV for spreadsheets and return their row counts."""
    inputs = Inputs(spark, data_dir)
    sales = staged(extract_sales(inputs.pos, period))
    publisher = monthly.Publisher(resolve_output_folder(spark, output), period, "csv")
    try:
        return monthly.run_monthly_reports(
            sales, inputs.lookups, publisher
        ).row_counts()
    except reports.UnmatchedProductsError as error:
        return error.names.selectExpr(
            "'unmatched_products' AS report", "count(*) AS row_count"
        )


def backfill_monthly_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill reports for every month in the order tables, except those with unmapped products."""
    inputs = Inputs(spark, data_dir)
    return backfill_reports(
        inputs.pos, inputs.lookups, resolve_output_folder(spark, output)
    )


def extract_sales_month(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Extract one business month of net sales lines from the order tables to a CSV snapshot."""
    sales = staged(extract_sales(Inputs(spark, data_dir).pos, period))
    reports.write_sales_snapshot(sales, resolve_output_folder(spark, output), period)
    return sales


def unmatched_products_gate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Run the quality gate and return the unmatched products that would block the monthly job."""
    inputs = Inputs(spark, data_dir)
    return _run_quality_gate(
        inputs.sales, inputs.lookups, resolve_output_folder(spark, output), period
    )


def require_mapped_products(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: Period = DEFAULT_PERIOD.next,
) -> DataFrame:
    """Run the quality gate on the open month's orders so lookups can be fixed before it closes."""
    inputs = Inputs(spark, data_dir)
    sales = extract_sales(inputs.pos, period)
    return _run_quality_gate(
        sales, inputs.lookups, resolve_output_folder(spark, output), period
    )


def _run_quality_gate(
    sales: DataFrame, lookups: Lookups, root: str, period: Period
) -> DataFrame:
    unmatched = unmatched_products(
        enrich_products(sum_sales(sales, "product"), lookups)
    )
    try:
        reports.require_mapped_products(unmatched, root, period)
    except reports.UnmatchedProductsError as error:
        return error.names
    return unmatched.filter("false")


def product_mix_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Publish each product's quantity and sales by ownership and channel."""
    publisher = monthly.Publisher(resolve_output_folder(spark, output), period)
    return publisher.product_mix(Inputs(spark, data_dir).mix_totals)


def store_mix_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Publish the product-by-store pivot table and return it in long format."""
    publisher = monthly.Publisher(resolve_output_folder(spark, output), period)
    return publisher.store_mix(checkpointed(Inputs(spark, data_dir).mix_totals))


def store_summary_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Publish the store summary report."""
    publisher = monthly.Publisher(resolve_output_folder(spark, output), period)
    return publisher.store_summary(Inputs(spark, data_dir).checks)


def visitor_summary_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Publish order metrics by party size."""
    publisher = monthly.Publisher(resolve_output_folder(spark, output), period)
    return publisher.visitor_summary(Inputs(spark, data_dir).checks)


def hourly_visitors_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Publish hourly visitor counts by day group and order type."""
    publisher = monthly.Publisher(resolve_output_folder(spark, output), period)
    return publisher.hourly_visitors(Inputs(spark, data_dir).checks)


def check_baskets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each check's basket as a map column, then read it back as one row per product."""
    nested = nest_baskets(cast_decimals_to_double(Inputs(spark, data_dir).baskets))
    path = f"{resolve_output_folder(spark, output)}/check_baskets"
    nested.write.mode("overwrite").parquet(path)
    return flatten_baskets(spark.read.schema(nested.schema).parquet(path))


def load_sales_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load sales CSVs into a typed table, quarantine invalid lines and return line statuses."""
    raw_lines = Inputs(spark, data_dir).table("sales_csv")
    return load_sales_lines(raw_lines, resolve_output_folder(spark, output)).verdicts()


def recover_quarantined_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recover quarantined lines with day-first dates, decimal commas or non-numeric check IDs."""
    raw_lines = Inputs(spark, data_dir).table("sales_csv")
    return recover_sales(raw_lines, resolve_output_folder(spark, output)).outcomes()


def incremental_csv_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the sales CSVs in two runs, adding the latest file last; return the load ledger."""
    raw_lines = Inputs(spark, data_dir).table("sales_csv")
    archive = SalesArchive(spark, resolve_output_folder(spark, output))
    (latest_file,) = raw_lines.agg(F.max("file_name")).first()
    archive.add_text(raw_lines.filter(F.col("file_name") != latest_file))
    archive.add_text(raw_lines)
    return archive.ledger()


def union_sales_sources(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Union one month of sales from the databases, the typed export and the CSV files."""
    inputs = Inputs(spark, data_dir)
    root = resolve_output_folder(spark, output)
    csv_load_dir = reports.period_folder(root, "csv_feed", period)
    csv_lines = load_sales_lines(inputs.table("sales_csv"), csv_load_dir)
    feeds = {
        "database": extract_sales(inputs.pos, period),
        "export": filter_business_month(inputs.sales, period),
        "csv": filter_business_month(csv_lines.sales(), period),
    }
    return publish_all_sales(feeds, root, period)


def pos_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the order table schemas and return daily row counts for reconciling a copy."""
    return daily_row_counts(read_pos_tables(spark, ParquetSource(data_dir)))


def land_pos_databases(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land the order tables by database and day, and return the landed daily row counts."""
    landed = land_sources(
        spark, [ParquetSource(data_dir)], resolve_output_folder(spark, output)
    )
    return daily_row_counts(read_pos_tables(spark, landed))


def load_lookup_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the active lookup rows and return each row's status: active, or why it is not."""
    lookups = read_lookup_tables(spark, data_dir, verify=True)
    return publish_lookups(lookups, resolve_output_folder(spark, output))


def import_lookup_sheets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import the lookup sheets as ordered lookup tables and return each line's status."""
    sheets = Inputs(spark, data_dir).table("lookup_sheets")
    return import_sheets(spark, sheets, resolve_output_folder(spark, output))


def lookup_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report metrics that would change if the sheets replaced the current lookups."""
    inputs = Inputs(spark, data_dir)
    proposed = Lookups(*map(staged, parse_lookup_sheets(inputs.table("lookup_sheets"))))
    return compare_lookup_versions(inputs.sales, inputs.lookups, proposed)


def upsert_order_headers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Seed the order header table, upsert the logged corrections and return the result."""
    inputs = Inputs(spark, data_dir)
    store = HeaderStore(spark, resolve_output_folder(spark, output))
    store.seed(inputs.table("order_headers"))
    store.apply(inputs.table("header_changes"))
    return store.headers()


def months_to_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly impact of the logged corrections, to decide which months to restate."""
    inputs = Inputs(spark, data_dir)
    return correction_impact(inputs.pos, inputs.table("header_changes"))


def restate_month(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Close a month and the previous one, then restate the later month from corrected headers."""
    inputs = Inputs(spark, data_dir)
    root = resolve_output_folder(spark, output)
    close_month = partial(publish_store_summary, inputs.pos, inputs.lookups)
    previous = monthly.Publisher(root, period.previous)
    current = monthly.Publisher(root, period)
    run_concurrently(
        spark, [partial(close_month, previous), partial(close_month, current)]
    )
    return restate_store_summary(
        inputs.pos, inputs.table("header_changes"), inputs.lookups, current
    )


def restate_all_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Close every month, restate those affected by logged corrections and return their metrics."""
    inputs = Inputs(spark, data_dir)
    root = resolve_output_folder(spark, output)
    changes = inputs.table("header_changes")
    return restate_reports(
        spark, [ParquetSource(data_dir)], changes, inputs.lookups, root
    )


def roll_out_lookup_edition(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Roll out a lookup change to every month and return the current metrics after each run.

    Run 1 publishes the months as originally closed. Run 2 applies the header corrections and the
    imported lookup sheets, which may block some months. Run 3 fills gaps in the sheets from the
    previous lookups and rolls out that version without rereading the order tables.
    """
    inputs = Inputs(spark, data_dir)
    root = resolve_output_folder(spark, output)
    imported = Lookups(*map(staged, parse_lookup_sheets(inputs.table("lookup_sheets"))))
    headers = apply_header_changes(
        inputs.pos.order_headers, inputs.table("header_changes")
    )
    runs = [
        partial(refresh_periods, inputs.pos, inputs.lookups, root),
        partial(
            refresh_periods, inputs.pos._replace(order_headers=headers), imported, root
        ),
        partial(
            roll_out_lookups, spark, append_lookups(imported, inputs.lookups), root
        ),
    ]
    results = []
    for run_no, run in enumerate(runs, 1):
        run()
        results.append(
            staged(
                read_current_figures(spark, root).selectExpr(f"{run_no} AS run_no", "*")
            )
        )
    return reduce(DataFrame.union, results)


def incremental_order_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the order totals table incrementally, loading one batch of lines per calendar month."""
    table = OrderTotals(spark, resolve_output_folder(spark, output))
    table.add_monthly_loads(Inputs(spark, data_dir).table("order_lines"))
    return table.totals()
