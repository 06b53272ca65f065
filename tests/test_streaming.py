"""Tests for streaming jobs: recovery from mid-batch failures and late-arriving order lines."""

import os
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    SimulatedJobFailure,
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    assert_matches_csv,
    parse_rows,
)
from tillroll.crosscheck import get_reference_sql
from tillroll.functions.columns import cast_decimals_to_double
from tillroll.inputs import Inputs
from tillroll.scale.parallel import run_concurrently
from tillroll.sinks.merge_table import IDS_PER_BLOCK
from tillroll.streaming import branches, corrections, jobs, orders, sales
from tillroll.streaming.jobs import StreamJob
from tillroll.streaming.sources import read_file_stream, replay_table


def write_input_file(folder: Path, table: pa.Table) -> None:
    """Write a Parquet file with a later modification time than the previous input files."""
    folder.mkdir(exist_ok=True)
    file_index = len(list(folder.iterdir()))
    pq.write_table(table, folder / f"{file_index}.parquet")
    os.utime(folder / f"{file_index}.parquet", (file_index + 1, file_index + 1))


def stop_after_second_batch_then_resume(job: StreamJob):
    """Fail after writing the second batch but before Spark commits it, then resume to replay it."""

    def write_then_fail(batch_df, batch_id):
        job.handle_batch(batch_df, batch_id)
        if batch_id == 1:
            raise SimulatedJobFailure("stopped on purpose")

    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        StreamJob(job.stream, job.root, write_then_fail, job.result).catch_up()
    return job.catch_up()


def test_jobs_are_idempotent_on_batch_replay(spark, awkward_dir, tmp_path):
    data, streams = Inputs(spark, awkward_dir), {}
    for name in ("order_lines", "order_headers", "header_changes", "sales_export"):
        table = pq.read_table(f"{awkward_dir}/{name}.parquet")
        write_input_file(tmp_path / name, table[: len(table) // 2])
        write_input_file(tmp_path / name, table[len(table) // 2 :])
        streams[name] = read_file_stream(
            spark, str(tmp_path / name), name, files_per_batch=1
        )
    lines = streams["order_lines"]
    changes = streams["header_changes"]
    export = streams["sales_export"]
    factories = {
        "sales_ingest": partial(orders.sales_ingest_job, lines, *data.pos[1:]),
        "line_header_match": partial(
            orders.line_header_match_job, lines, streams["order_headers"]
        ),
        "unmatched_product_alerts": partial(
            orders.unmatched_alerts_job, lines, data.lookups
        ),
        "header_changes": partial(orders.header_changes_job, changes),
        "corrected_sales": partial(corrections.corrected_sales_job, changes, data.pos),
        "hourly_visitors": partial(sales.hourly_visitors_job, export, data.lookups),
        "check_upsert": partial(sales.check_upsert_job, export, data.lookups),
        "branch_sales_pace": partial(branches.sales_pace_job, lines),
        "trading_sessions": partial(branches.trading_sessions_job, lines),
    }

    def check_job(name: str) -> None:
        result = stop_after_second_batch_then_resume(
            factories[name](str(tmp_path / "jobs" / name))
        )
        assert_matches_sql(
            cast_decimals_to_double(result),
            awkward_dir,
            get_reference_sql(f"stream_{name}"),
        )

    run_concurrently(spark, [partial(check_job, name) for name in factories])


def test_single_file_is_fully_replayed_in_multiple_batches(spark, inputs, tmp_path):
    batch_sizes = []
    stream = replay_table(spark, inputs().folder, "sales_export")
    StreamJob(
        stream, str(tmp_path), lambda df, _: batch_sizes.append(df.count()), list
    ).catch_up()
    assert sorted(batch_sizes) == [7, 8, 8]


def test_unmatched_product_alerts_only_in_first_seen_batch(spark, inputs, tmp_path):
    for names in (["New", "Burger"], ["New", "Newer"], ["Newer", "new"]):
        rows = [(1, "a", 1, None, name, 1, 1, 0) for name in names]
        write_input_file(tmp_path / "in", make_arrow_table("order_lines", rows))
    lines = read_file_stream(
        spark, str(tmp_path / "in"), "order_lines", files_per_batch=1
    )
    job = orders.unmatched_alerts_job(lines, inputs().lookups, str(tmp_path))
    counts = stop_after_second_batch_then_resume(job)
    assert_matches_csv(counts, "product,line_count \n New,2 \n Newer,2 \n new,1")
    alerts = spark.read.parquet(str(tmp_path / "alerts"))
    assert_matches_csv(alerts, "product,batch \n New,0 \n Newer,1 \n new,2")


def test_late_line_merges_two_sessions(spark, tmp_path):
    def process_lines_at(*times: str) -> None:
        rows = parse_rows(
            "\n".join(f"1,a,1,2023-06-01 {time},Tea,1,1,0" for time in times)
        )
        write_input_file(tmp_path / "in", make_arrow_table("order_lines", rows))
        query = job.start(every="0 seconds")
        query.processAllAvailable()
        query.stop()

    (tmp_path / "in").mkdir()
    lines = read_file_stream(spark, str(tmp_path / "in"), "order_lines")
    job = branches.trading_sessions_job(lines, str(tmp_path))
    process_lines_at("10:00:00", "11:00:00", "12:00:01")
    assert_matches_csv(job.result(), "line_count \n 2 \n 1")
    process_lines_at("11:30:00")
    assert_matches_csv(job.result(), "line_count,session_end \n 4,2023-06-01 12:00:01")


def test_batch_writes_are_incremental_regardless_of_table_size(spark, inputs, tmp_path):
    def check_job(table: str, make_row, make_job) -> None:
        for start in range(0, 50, 5):
            write_input_file(
                tmp_path / table,
                make_arrow_table(table, map(make_row, range(start, start + 5))),
            )
        root = tmp_path / "jobs" / table
        stream = read_file_stream(
            spark, str(tmp_path / table), table, files_per_batch=1
        )
        assert make_job(stream, root=str(root)).catch_up().count() == 50
        row_counts = [
            pq.read_table(folder).num_rows for folder in sorted(root.glob("*/data/*"))
        ]
        assert row_counts == [5] * 8 + [40] + [5] * 2

    noon = "2023-06-01 12:00:00"
    cases = {
        "sales_export": (
            lambda n: ("Alpha", "2023-06-01", 12, n, "Package", "Tea", 1, 1),
            partial(sales.check_upsert_job, lookups=inputs().lookups),
        ),
        "header_changes": (
            lambda n: (n, n, "a", noon, noon, 1, 1, 1, 0),
            orders.header_changes_job,
        ),
        "order_lines": (
            lambda n: (n, "a", n, noon, "Tea", 1, 1, 0),
            branches.trading_sessions_job,
        ),
    }
    run_concurrently(
        spark, [partial(check_job, table, *case) for table, case in cases.items()]
    )


def test_late_lines_skip_history_files_between_their_keys(spark, inputs, tmp_path):
    noon = "2023-06-01 12:00:00"
    keys = [n * IDS_PER_BLOCK for n in range(3)]
    streams = []
    for name in ("order_lines", "order_headers"):
        (tmp_path / name).mkdir()
        streams.append(
            read_file_stream(spark, str(tmp_path / name), name, files_per_batch=1)
        )
    for key in keys:
        header = make_arrow_table("order_headers", [(key, "a", noon, 1, 1, 1, 0)])
        write_input_file(tmp_path / "order_headers", header)
    job = orders.line_header_match_job(*streams, str(tmp_path / "job"))
    job.catch_up()

    # Corrupt the middle order's file so the next batch fails if it is not skipped.
    (file,) = tmp_path.glob("job/history/data/0000000002-*/*/*.parquet")
    file.write_bytes(b"unreadable")
    lines = [(key, "a", 1, noon, "Tea", 1, 1, 0) for key in keys[::2]]
    write_input_file(tmp_path / "order_lines", make_arrow_table("order_lines", lines))
    assert_rows_equal(job.catch_up().select("order_key"), zip(keys[::2]))


def test_order_key_range_filter_retains_all_batch_keys(spark, monkeypatch):
    ids = spark.range(100)
    stored = ids.selectExpr(
        "id", "'a' AS source_db", f"id * {jobs.KEY_GAP} AS order_key"
    )
    batch = stored.filter("id IN (1, 4, 90, 91)")
    assert_rows_equal(
        jobs.filter_by_order_key_ranges(stored, batch).select("id"), zip([1, 4, 90, 91])
    )
    monkeypatch.setattr(jobs, "MOST_KEY_GAPS", 1)
    assert_rows_equal(
        jobs.filter_by_order_key_ranges(stored, batch).select("id"),
        zip([1, 2, 3, 4, 90, 91]),
    )
