"""Test that periods are published or blocked as a unit and can be rebuilt from stored lines."""

import shutil
from pathlib import Path

import pytest

from tests import example
from tests.awkward import CSV_HEADER
from tests.support import (
    assert_rows_equal,
    assert_matches_csv,
    read_csv_rows,
    get_file_mtimes,
    frame,
    stopping,
)
from tillroll.cli import EXIT_BLOCKED, main
from tillroll.files import Folder
from tillroll.period import Period
from tillroll.plans import monthly
from tillroll.plans.backfill import backfill_reports, read_backfill_ledger
from tillroll.plans.corrections import publish_store_summary
from tillroll.plans.monthly import (
    Publisher,
    read_figures,
    run_from_databases,
    run_from_files,
)
from tillroll.plans.queries import union_sales_sources
from tillroll.plans.republishing import (
    read_current_figures,
    refresh_periods,
    roll_out_lookups,
)
from tillroll.plans.restatement import restate_reports
from tillroll.sinks import reports
from tillroll.sinks.layouts import PRODUCT_MIX, REPORTS, STORE_SUMMARY
from tillroll.sinks.reports import (
    WITHDRAWN_FOLDER,
    period_folder,
    read_hourly_visitors,
    read_report,
)
from tillroll.sinks.status import (
    NotPublishedError,
    read_status_table,
    superseded_folders,
)
from tillroll.sources.lookups import append_lookups, compute_lookup_version
from tillroll.sources.pos import ParquetSource
from tillroll.sources.sales_csv import (
    UnfinishedSnapshotError,
    read_sales_csv,
    read_text_lines,
)

MAY, JUNE = Period(2023, 5), Period(2023, 6)

ORDERS = {
    "order_headers": """
        5,a,2023-05-10 12:00:00,1,10,10,0
        6,a,2023-06-10 12:00:00,1,10,10,0
        7,a,2023-06-11 12:00:00,1,7,7,1
    """,
    "order_lines": [
        (5, "a", 1, "2023-05-10 12:00:00", "Cake", 1, 10, 0),
        (6, "a", 1, "2023-06-10 12:00:00", "Burger", 1, 10, 0),
        (7, "a", 1, "2023-06-11 12:00:00", "Mystery", 1, 4, 0),
        (7, "a", 1, "2023-06-11 12:00:00", "", 1, 3, 0),
    ],
    # Void June's only active order and restore a deleted order that has unmapped products.
    "header_changes": """
        1,6,a,2023-08-01 00:00:00,2023-06-10 12:00:00,1,10,10,1
        2,7,a,2023-08-01 00:00:00,2023-06-11 12:00:00,1,7,7,0
    """,
}


@pytest.fixture(scope="module")
def data(inputs):
    return inputs(**ORDERS)


@pytest.fixture(scope="module")
def closed(data, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("closed")
    backfill_reports(data.pos, data.lookups, str(output_dir))
    return output_dir


@pytest.fixture
def root(closed, tmp_path) -> str:
    """Return a per-test output directory with May and June published."""
    return str(shutil.copytree(closed, tmp_path / "reports"))


def total_sales(spark, root: str, period: Period):
    return read_report(spark, STORE_SUMMARY, root, period).select("total_sales")


def assert_no_report_is_current(spark, root: str, period: Period) -> None:
    for layout in (PRODUCT_MIX, STORE_SUMMARY):
        with pytest.raises(NotPublishedError):
            read_report(spark, layout, root, period)
    with pytest.raises(NotPublishedError):
        read_hourly_visitors(spark, root, period)


def test_correction_blocks_month_and_fixed_lookup_republishes_it(
    spark, inputs, data, root
):
    changes = data.table("header_changes")
    restate_reports(spark, [ParquetSource(data.folder)], changes, data.lookups, root)
    ledger = (
        "status,sales,unmatched_count,store_rows \n published,10,0,1 \n blocked,7,2,"
    )
    assert_matches_csv(read_backfill_ledger(spark, root), ledger)
    assert_no_report_is_current(spark, root, JUNE)
    assert_matches_csv(spark.read.parquet(f"{root}/store_summary"), "month \n 5")
    withdrawn_dirs = Path(period_folder(root, WITHDRAWN_FOLDER, JUNE)).glob("*/*")
    assert sorted(path.name for path in withdrawn_dirs) == sorted(REPORTS)

    additions = inputs(product_map=[(1, "Mystery", *"abcd"), (2, "", *"abcd")]).lookups
    fixed_lookups = append_lookups(data.lookups, additions)
    ledger = backfill_reports(data.pos, fixed_lookups, root, retry_blocked=True)
    assert_matches_csv(
        ledger, "status,sales,product_rows \n published,10,1 \n published,7,2"
    )
    assert_rows_equal(total_sales(spark, root, JUNE), [(7,)])


def test_lookup_rollout_reuses_snapshots_and_is_idempotent(spark, inputs, root):
    new_inputs = inputs(product_map="1,Burger,Visitor,Food,Main,Veal")
    command = ["rollout", "--lookups", new_inputs.folder, "--output", root]
    with stopping(Publisher, "store_summary"):
        main(command)
    assert_matches_csv(read_status_table(spark, root), "status \n blocked \n replacing")
    assert_matches_csv(
        read_current_figures(spark, root), "status,key_1 \n blocked,Cake"
    )
    assert_no_report_is_current(spark, root, JUNE)

    snapshot_mtimes = get_file_mtimes(f"{root}/sales_snapshot")
    assert main(command) == main(["status", "--output", root]) == EXIT_BLOCKED
    assert_matches_csv(read_report(spark, PRODUCT_MIX, root, JUNE), "detail \n Veal")
    assert get_file_mtimes(f"{root}/sales_snapshot") == snapshot_mtimes

    final_mtimes = get_file_mtimes(root)
    version = compute_lookup_version(new_inputs.lookups)
    statuses = roll_out_lookups(spark, new_inputs.lookups, root)
    assert_rows_equal(
        statuses.select("status", "edition"),
        [("blocked", version), ("published", version)],
    )
    assert get_file_mtimes(root) == final_mtimes


def test_uncommitted_snapshot_is_detected_and_recovered(spark, inputs, data, root):
    repriced = inputs(**ORDERS | {"order_headers": "6,a,2023-06-10 12:00:00,1,8,10,0"})
    with stopping(reports, "writing_snapshot"):
        run_from_databases(
            spark, 2023, 6, [ParquetSource(repriced.folder)], data.lookups, root
        )
    with stopping(Folder, "publish_json"):
        reports.write_sales_snapshot(data.sales, root, JUNE)
    snapshot_dir = period_folder(root, "sales_snapshot", JUNE)
    for reader in (read_sales_csv, read_text_lines):
        with pytest.raises(UnfinishedSnapshotError):
            reader(spark, snapshot_dir)
    with pytest.raises(NotPublishedError):
        read_figures(spark, root, JUNE)

    backfill_reports(data.pos, data.lookups, root)
    assert_matches_csv(read_sales_csv(spark, snapshot_dir), "product,sales \n Burger,8")
    assert_rows_equal(total_sales(spark, root, JUNE), [(8,)])


def test_failed_extract_preserves_published_month(spark, data, root):
    class FailingSource(ParquetSource):
        def table(self, spark, name):
            return (
                super()
                .table(spark, name)
                .filter("assert_true(source_db = 'lost') IS NULL")
            )

    mtimes_before = get_file_mtimes(root)
    with pytest.raises(Exception, match="is not true"):
        run_from_databases(
            spark, 2023, 6, [FailingSource(data.folder)], data.lookups, root
        )
    assert mtimes_before.items() <= get_file_mtimes(root).items()
    assert_rows_equal(total_sales(spark, root, JUNE), [(10,)])


def test_refresh_empties_month_with_no_remaining_lines_and_preserves_others(
    spark, data, root
):
    june_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(root).items()
        if "month=06" in path.parts
    }
    without_may = data.pos._replace(
        order_headers=data.pos.order_headers.filter("order_key != 5")
    )
    statuses = refresh_periods(without_may, data.lookups, root)
    assert_matches_csv(
        statuses, "status,line_count,store_rows \n published,0,0 \n published,1,1"
    )
    assert june_mtimes.items() <= (final_mtimes := get_file_mtimes(root)).items()
    superseded_dirs = [Path(path) for path in superseded_folders(spark, root)]
    assert [path.parent.name for path in superseded_dirs] == ["month=05"] * 2
    assert_matches_csv(spark.read.parquet(str(superseded_dirs[-1])), "product \n Cake")

    refresh_periods(without_may, data.lookups, root)
    assert get_file_mtimes(root) == final_mtimes


def test_republishing_single_report_invalidates_other_reports(spark, data, root):
    publish_store_summary(data.pos, data.lookups, Publisher(root, JUNE))
    assert_matches_csv(read_status_table(spark, root), "status \n published \n partial")
    assert_rows_equal(total_sales(spark, root, JUNE), [(10,)])
    with pytest.raises(NotPublishedError):
        read_report(spark, PRODUCT_MIX, root, JUNE)


def test_rollout_rebuilds_month_in_original_format_without_source_files(
    spark, inputs, tmp_path
):
    csv_path = tmp_path / "sales.csv"
    root = str(tmp_path / "reports")
    csv_path.write_text(
        f"{CSV_HEADER}\nAlpha,2023-06-02,12,1,Package,Mystery,1,10\nnot,a,sale"
    )
    with pytest.raises(reports.UnmatchedProductsError):
        run_from_files(spark, 2023, 6, str(csv_path), inputs().lookups, root, "csv")
    csv_path.write_text("")

    fixed_lookups = inputs(
        product_map=example.TABLES["product_map"] + "10,Mystery,a,b,c,d"
    ).lookups
    assert_matches_csv(
        roll_out_lookups(spark, fixed_lookups, root), "status,line_count \n published,1"
    )
    assert read_csv_rows(period_folder(root, "product_mix", JUNE))[1][:2] == [
        "Mystery",
        "a",
    ]


def make_sales_file(spark, sales: int, *malformed_lines: str):
    """Build a DataFrame of raw CSV lines with one valid sale and any synthetic malformed lines."""
    lines = [
        CSV_HEADER,
        f"Alpha,2023-06-02,12,1,Package,Burger,1,{sales}",
        *malformed_lines,
    ]
    rows = [("june.csv", line_no, line) for line_no, line in enumerate(lines, 1)]
    return frame(spark, rows, "file_name STRING, line_no BIGINT, raw_line STRING")


@pytest.fixture(scope="module")
def closed_from_files(spark, data, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("closed_from_files")
    run_from_files(
        spark,
        2023,
        6,
        make_sales_file(spark, 10, "old fault"),
        data.lookups,
        str(output_dir),
    )
    return output_dir


@pytest.fixture
def file_root(closed_from_files, tmp_path) -> str:
    """Return a per-test output directory with June published from a CSV file."""
    return str(shutil.copytree(closed_from_files, tmp_path / "reports"))


def test_failed_load_preserves_published_month_and_stored_lines(spark, data, file_root):
    mtimes_before = get_file_mtimes(file_root)
    failing_df = make_sales_file(spark, 8, "torn").repartition(2)
    failing_df = failing_df.filter(
        "line_no = 1 OR assert_true(raw_line != 'torn') IS NULL"
    )
    with pytest.raises(Exception, match="is not true"):
        run_from_files(spark, 2023, 6, failing_df, data.lookups, file_root)
    assert mtimes_before.items() <= get_file_mtimes(file_root).items()
    assert_rows_equal(total_sales(spark, file_root, JUNE), [(10,)])


def test_rollout_completes_interrupted_file_run_and_writes_quarantine(
    spark, data, file_root
):
    with stopping(monthly, "write_quarantine"):
        run_from_files(
            spark,
            2023,
            6,
            make_sales_file(spark, 8, "new fault"),
            data.lookups,
            file_root,
        )
    assert_no_report_is_current(spark, file_root, JUNE)
    with pytest.raises(NotPublishedError):
        monthly.read_period_load(spark, file_root, JUNE)

    assert_matches_csv(
        roll_out_lookups(spark, data.lookups, file_root), "status,sales \n published,8"
    )
    published = spark.read.parquet(period_folder(file_root, "csv_load", JUNE))
    for quarantine in (
        published,
        monthly.read_period_load(spark, file_root, JUNE).quarantine(),
    ):
        assert_matches_csv(
            quarantine, "line_no,raw_line,status \n 3,new fault,bad_shape"
        )
    (superseded_dir,) = (
        path for path in superseded_folders(spark, file_root) if "/load-" in path
    )
    assert_rows_equal(
        spark.read.parquet(f"{superseded_dir}/lines").select("sales"), [(10,), (None,)]
    )


def test_unrelated_load_into_same_directory_preserves_stored_lines(
    spark, inputs, data, file_root
):
    union_sales_sources(spark, data.folder, file_root)
    new_lookups = inputs(product_map="1,Burger,Visitor,Food,Main,Veal").lookups
    roll_out_lookups(spark, new_lookups, file_root)
    assert_rows_equal(total_sales(spark, file_root, JUNE), [(10,)])


def test_lookup_version_depends_on_content_not_row_order(inputs):
    alias_maps = ["1,a,b \n 2,c,", "2,c, \n 1,a,b", "1,a,b \n 2,,c", "3,a,b \n 2,c,"]
    first, *others = (
        compute_lookup_version(inputs(alias_map=rows).lookups) for rows in alias_maps
    )
    assert [version == first for version in others] == [True, False, False]
