"""Tests for applying header corrections to closed-month reports and streaming daily totals."""

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    assert_matches_csv,
    read_csv_rows,
    get_file_mtimes,
    parse_rows,
    stopping,
    tuples,
)
from tests.test_streaming import write_input_file
from tillroll.cli import EXIT_BLOCKED, main
from tillroll.period import Period
from tillroll.plans.backfill import backfill_reports
from tillroll.plans.monthly import Publisher
from tillroll.plans.queries import restate_all_reports
from tillroll.plans.restatement import restate_reports
from tillroll.sinks.layouts import STORE_SUMMARY
from tillroll.sinks.reports import period_folder, read_report
from tillroll.sources.pos import ParquetSource
from tillroll.streaming.corrections import corrected_sales_job
from tillroll.streaming.sources import read_file_stream

ORDERS = {
    "order_headers": """
        4,a,2023-04-10 12:00:00,1,10,10,0
        5,a,2023-05-10 12:00:00,1,10,10,0
        6,a,2023-06-10 12:00:00,1,10,10,0
    """,
    "order_lines": """
        4,a,1,2023-04-10 12:00:00,Burger,1,10,0
        5,a,1,2023-05-10 12:00:00,Burger,1,10,0
        6,a,1,2023-06-10 12:00:00,Burger,1,10,0
        7,a,1,2023-07-10 12:00:00,Mystery,1,10,0
    """,
    # May's order is voided, June's is repriced, and July's gets its first header.
    "header_changes": """
        1,5,a,2023-08-01 00:00:00,2023-05-10 12:00:00,1,10,10,1
        2,6,a,2023-08-01 00:00:00,2023-06-10 12:00:00,1,8,10,0
        3,7,a,2023-08-01 00:00:00,2023-07-10 12:00:00,1,10,10,0
    """,
}


def test_interrupted_restatement_resumes_and_skips_unaffected_months(
    spark, inputs, tmp_path
):
    data, root = inputs(**ORDERS), str(tmp_path)

    def get_april_mtimes() -> dict[Path, int]:
        return {
            path: mtime
            for path, mtime in get_file_mtimes(root).items()
            if "month=04" in path.parts
        }

    def read_published_sales(month: int):
        return read_report(spark, STORE_SUMMARY, root, Period(2023, month)).select(
            "total_sales"
        )

    backfill_reports(data.pos, data.lookups, root)
    mtimes_before = get_april_mtimes()
    command = [
        "restate",
        "--tables",
        data.folder,
        "--lookups",
        data.folder,
        "--output",
        root,
    ]
    command += ["--changes", f"{data.folder}/header_changes.parquet"]
    with stopping(Publisher, "store_summary"):
        main(command)
    assert main(command) == EXIT_BLOCKED

    assert mtimes_before and get_april_mtimes() == mtimes_before
    assert_rows_equal(read_published_sales(5), [])
    assert_rows_equal(read_published_sales(6), [(8,)])
    assert (
        read_csv_rows(period_folder(root, "sales_snapshot", Period(2023, 5)))[1:] == []
    )
    assert read_csv_rows(period_folder(root, "unmatched_products", Period(2023, 7)))[
        1:
    ] == [["Mystery"]]
    assert not Path(period_folder(root, "store_summary", Period(2023, 7))).exists()


def test_orders_with_string_keys_are_restated(spark, inputs, tmp_path):
    def prefix_order_keys(df):
        return df.withColumn("order_key", F.concat(F.lit("K-"), "order_key"))

    class StringKeySource(ParquetSource):
        def table(self, spark, name):
            df = super().table(spark, name)
            return df if name == "branches" else prefix_order_keys(df)

    data = inputs(**ORDERS | {"order_lines": "6,a,1,2023-06-10 12:00:00,Burger,1,10,0"})
    sources = [StringKeySource(data.folder)]
    changes = prefix_order_keys(data.table("header_changes"))
    metrics = restate_reports(spark, sources, changes, data.lookups, str(tmp_path))
    assert_matches_csv(
        metrics.filter("report = 'snapshot'"),
        "month_start,measure,value \n 2023-06-01,line_count,1 \n 2023-06-01,sales,8",
    )


def test_daily_sales_update_after_each_correction_batch(spark, inputs, tmp_path):
    data = inputs(
        **ORDERS | {"order_lines": "6,a,1,2023-06-10 12:00:00,Burger,1,5,0\n" * 2}
    )
    input_dir = tmp_path / "feed"
    input_dir.mkdir()
    changes = read_file_stream(spark, str(input_dir), "header_changes")

    def apply_changes(csv_rows: str):
        write_input_file(
            input_dir, make_arrow_table("header_changes", parse_rows(csv_rows))
        )
        return corrected_sales_job(changes, data.pos, str(tmp_path / "job")).catch_up()

    initial_totals = corrected_sales_job(
        changes, data.pos, str(tmp_path / "job")
    ).result()
    assert_rows_equal(
        initial_totals, [("Alpha", date(2023, 6, 10), "Alacarte", 2, 1, 2, 10)]
    )

    date_change = "2,6,a,2023-08-02 00:00:00,2023-07-11 12:00:00,5,8,10,0"
    stale_void = "9,6,a,2023-08-01 00:00:00,2023-06-10 12:00:00,1,10,10,1"
    expected = [("Alpha", date(2023, 7, 11), "Package", 2, 1, 2, 8)]
    assert_rows_equal(apply_changes(date_change), expected)
    assert_rows_equal(apply_changes(stale_void), expected)
    assert_rows_equal(
        apply_changes(
            f"{date_change} \n 3,6,a,2023-08-02 00:00:00,2023-07-11 12:00:00,5,8,10,1"
        ),
        [],
    )
