"""Test that restarts, reruns and out-of-order input give the same result as a single clean run."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests import example
from tests.awkward import CSV_HEADER
from tests.support import (
    assert_rows_equal,
    assert_matches_csv,
    get_file_mtimes,
    frame,
    stopping,
    tuples,
)
from tillroll.files import Folder, Journal
from tillroll.period import Period
from tillroll.plans.backfill import backfill_reports
from tillroll.plans.corrections import (
    HeaderStore,
    publish_store_summary,
    restate_store_summary,
)
from tillroll.plans.csv_loads import SalesArchive
from tillroll.plans.landing import land_sources
from tillroll.plans.monthly import Publisher
from tillroll.plans.order_totals import OrderTotals
from tillroll.sinks.layouts import STORE_SUMMARY
from tillroll.sinks.merge_table import MergeTable
from tillroll.sinks.reports import period_folder, read_report
from tillroll.sources.pos import ParquetSource, read_pos_tables


def test_merge_rewrites_only_affected_shards(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), "id INT", "id")
    table.merge(frame(spark, [(1,), (2,)], "id INT"), DataFrame.union)
    previous_snapshot = table.read()
    table.merge(frame(spark, [(2,)], "id INT"), DataFrame.union)
    assert_rows_equal(table.read(), [(1,), (2,), (2,)])
    assert_rows_equal(previous_snapshot, [(1,), (2,)])
    assert len(list(tmp_path.glob("data/0000000002-*/shard=*"))) == 1
    assert table.superseded_folders() == []
    table.merge(frame(spark, [(1,)], "id INT"), DataFrame.union)
    assert table.superseded_folders() == [str(*tmp_path.glob("data/0000000001-*"))]


def test_metadata_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_json("1.json", {"run": "first"})
    with pytest.raises(FileExistsError):
        folder.publish_json("1.json", {"run": "second"})
    assert (folder.names(), folder.read_json("1.json")) == (
        ["1.json"],
        {"run": "first"},
    )


def test_journal_finds_last_entry_at_each_length(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    for length in range(18):
        assert journal.last_number() == length
        journal.write(length + 1, {})


def test_header_upsert_handles_interruption_and_out_of_order_changes(
    spark, inputs, tmp_path
):
    data = inputs(
        order_headers="1,a,,1,10,10,0 \n 1,a,,1,11,10,0 \n 2,a,,1,20,20,0 \n ,a,,1,30,30,0",
        header_changes="""
            7,1,a,2023-06-02 00:00:00,,1,7,10,0
            5,1,a,2023-06-03 00:00:00,,1,,10,1
            6,1,b,2023-06-03 00:00:00,,1,6,10,0
        """,
    )
    header_store = HeaderStore(spark, str(tmp_path))
    changes = data.table("header_changes")
    header_store.seed(data.table("order_headers"))
    seeded_rows = tuples(header_store.headers())
    with stopping(Folder, "publish_json"):
        header_store.apply(changes)
    assert_rows_equal(header_store.headers(), seeded_rows)

    header_store.apply(changes)
    header_store.apply(changes.filter("change_id = 7"))
    header_store.seed(data.table("order_headers"))
    assert_matches_csv(
        header_store.headers(),
        "source_db,order_key,amount_due,change_id \n a,1,,5 \n b,1,6,6 \n a,2,20, \n a,,30,",
    )


def test_order_line_loads_are_idempotent(spark, inputs, tmp_path):
    lines = inputs(
        order_lines="1,a,1,2023-06-30 23:00:00,Tea,1,0.004,0 \n 1,a,1,2023-07-01,Tea,2,0.004,0"
    ).table("order_lines")
    table = OrderTotals(spark, str(tmp_path))
    table.add_load("2023-07", lines.filter("quantity = 2"))
    with stopping(Folder, "publish_json"):
        table.add_monthly_loads(lines)
    table.add_monthly_loads(lines)
    table.add_monthly_loads(lines)
    assert_matches_csv(
        table.totals(), "line_count,quantity,gross,load_count \n 2,3,0.01,2"
    )


def test_each_file_is_archived_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    archive = SalesArchive(spark, str(tmp_path / "archive"))
    sale = "A,2023-06-01,12,1,Package,Tea,1,10"

    (input_dir / "first [1].csv").write_text(f"{CSV_HEADER}\n{sale}\n{sale}\n")
    archive.add_files(str(input_dir))
    (input_dir / "second.csv").write_text(
        f"{CSV_HEADER}\n{sale.replace('06-01', '05-31')}\nbroken\n"
    )
    with stopping(Folder, "publish_json"):
        archive.add_files(str(input_dir))
    assert (archive.ledger().count(), archive.lines().sales().count()) == (1, 2)

    (input_dir / "third.csv").write_text(f"{CSV_HEADER}\n")
    archive.add_files(str(input_dir), files_per_load=1)
    final_mtimes = get_file_mtimes(tmp_path)
    archive.add_files(str(input_dir))
    assert get_file_mtimes(tmp_path) == final_mtimes
    assert_matches_csv(
        archive.ledger(), "ok_lines,rejected_lines,sales \n 2,0,20 \n 1,1,10 \n 0,0,0"
    )
    expected_months = "business_month \n 2023-06-01 \n 2023-06-01 \n 2023-05-01"
    assert_matches_csv(archive.lines().sales(), expected_months)
    assert_matches_csv(archive.lines().quarantine(), "line_no,raw_line \n 3,broken")


def test_backfill_skips_completed_periods_and_reprocesses_others(inputs, tmp_path):
    data = inputs(
        order_lines="2,a,1,2023-06-01 06:00:00,Burger,2,20,0 \n 4,a,1,2023-07-03,Novelty,1,10,0"
    )
    root = str(tmp_path)
    june = Period(2023, 6)
    july = Period(2023, 7)
    with stopping(Publisher, "store_summary"):
        backfill_reports(data.pos, data.lookups, root)
    blocked_mtimes = get_file_mtimes(period_folder(root, "sales_snapshot", july))

    assert_matches_csv(
        backfill_reports(data.pos, data.lookups, root),
        """
        month_start,status,line_count,sales,unmatched_count,product_rows,store_rows,hourly_rows
        2023-06-01,published,1,18,0,1,1,2
        2023-07-01,blocked,1,10,1,,,
        """,
    )
    assert (
        get_file_mtimes(period_folder(root, "sales_snapshot", july)) == blocked_mtimes
    )
    assert not Path(period_folder(root, "store_summary", july)).exists()
    published_mtimes = get_file_mtimes(period_folder(root, "store_summary", june))

    fixed_lookups = inputs(
        product_map=example.TABLES["product_map"] + "10,Novelty,,,,"
    ).lookups
    ledger = backfill_reports(data.pos, fixed_lookups, root, retry_blocked=True)
    assert_matches_csv(ledger, "status \n published \n published")
    assert (
        get_file_mtimes(period_folder(root, "store_summary", june))
        == published_mtimes
        != {}
    )


def test_backfill_restart_prunes_partitions_of_completed_months(
    spark, inputs, tmp_path
):
    timestamps = ["2023-05-10 12:00:00", "2023-06-01 03:00:00", "2023-06-10 12:00:00"]
    data = inputs(
        order_headers=[(n, "a", ts, 1, 1, 1, 0) for n, ts in enumerate(timestamps)],
        order_lines=[
            (n, "a", 1, ts, "Tea" if n else "Novelty", 1, 1, 0)
            for n, ts in enumerate(timestamps)
        ],
    )
    landed = land_sources(spark, [ParquetSource(data.folder)], str(tmp_path))
    root = str(tmp_path / "reports")
    backfill_reports(read_pos_tables(spark, landed), data.lookups, root)
    for table in ("order_lines", "order_headers"):
        # Corrupt the file so that the restart fails if it reads this partition.
        (parquet_file,) = tmp_path.glob(f"{table}/*/calendar_date=2023-06-10/*.parquet")
        parquet_file.write_bytes(b"unreadable")

    fixed_lookups = inputs(
        product_map=example.TABLES["product_map"] + "10,Novelty,,,,"
    ).lookups
    ledger = backfill_reports(
        read_pos_tables(spark, landed), fixed_lookups, root, retry_blocked=True
    )
    assert_matches_csv(ledger, "status,line_count \n published,2 \n published,1")


def test_restatement_leaves_other_months_unchanged(spark, inputs, tmp_path):
    data = inputs(
        branches="1,a,Alpha \n 99,a,Beta",
        header_changes="1,2,a,2023-07-05 00:00:00,2023-06-01 06:00:00,4,90,100,1",
    )
    may, june = (
        Publisher(str(tmp_path), Period(2023, month), "csv") for month in (5, 6)
    )
    publish_store_summary(data.pos, data.lookups, may)
    may_mtimes = get_file_mtimes(tmp_path)
    publish_store_summary(data.pos, data.lookups, june)

    comparison = restate_store_summary(
        data.pos, data.table("header_changes"), data.lookups, june
    )
    assert tuples(comparison) == [("Alpha", 22.5, 0, 3, 1, 2, 1)]
    assert may_mtimes.items() <= get_file_mtimes(tmp_path).items()
    restated = read_report(spark, STORE_SUMMARY, june.root, june.period, "csv")
    assert_matches_csv(restated, "store,total_checks \n Alpha,1")
