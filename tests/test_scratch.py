"""Tests for incremental cleanup of scratch storage and restoration of session settings."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    SimulatedJobFailure,
    make_arrow_table,
    assert_matches_csv,
    parse_rows,
    physical_plan,
)
from tests.test_streaming import write_input_file
from tillroll.scale.parallel import run_concurrently
from tillroll.scale.scratch import (
    ScratchSlot,
    checkpointed,
    scratch_scope,
    staged,
    stage_bucketed,
)
from tillroll.scale.settings import enable_setting, switched_on
from tillroll.streaming.corrections import corrected_sales_job
from tillroll.streaming.sources import read_file_stream


def test_scope_cleans_up_only_its_own_tables_even_on_error(spark, new_scratch):
    df = spark.range(3)
    existing_df = staged(df)
    with pytest.raises(SimulatedJobFailure), scratch_scope(), ThreadPoolExecutor(
        1
    ) as pool:
        unrelated_df = pool.submit(staged, df).result()
        outer_df = checkpointed(df)
        with scratch_scope():
            run_concurrently(spark, [lambda: staged(df), lambda: checkpointed(df)])
            assert len(new_scratch()) == 5
        assert outer_df.count() == len(new_scratch()) == 3
        raise SimulatedJobFailure
    assert len(new_scratch()) == 2 and existing_df.count() == unrelated_df.count() == 3


def test_slot_retains_only_latest_result(spark, new_scratch):
    with scratch_scope():
        slot, results = ScratchSlot(), [spark.range(3)]
        for _ in range(3):
            results.append(
                slot.replace(lambda: staged(results[-1]).selectExpr("id + 1 AS id"))
            )
            assert len(new_scratch()) == 1
        with pytest.raises(ZeroDivisionError):
            slot.replace(lambda: 1 / 0)
        assert_matches_csv(results[-1], "id \n 3 \n 4 \n 5")
    assert not new_scratch()


def test_bucketed_table_aggregates_without_shuffle_and_leaves_no_catalog_entry(spark):
    bucketed_df = stage_bucketed(spark.range(9).selectExpr("id % 3 AS key"), "key")
    counts = bucketed_df.groupBy("key").count()
    assert_matches_csv(counts, "key,count \n 0,3 \n 1,3 \n 2,3")
    assert "Exchange" not in physical_plan(counts)
    assert not spark.catalog.listTables(pattern="scratch_*")


def test_correction_batches_do_not_leak_scratch_data(
    spark, inputs, new_scratch, tmp_path
):
    data = inputs(
        order_headers="6,a,2023-06-10 12:00:00,1,10,10,0",
        order_lines="6,a,1,2023-06-10 12:00:00,Burger,1,10,0",
    )
    for n in range(10):
        change = f"{n},6,a,2023-08-01 00:00:00,2023-06-10 12:00:00,1,{n},10,0"
        write_input_file(
            tmp_path / "feed", make_arrow_table("header_changes", parse_rows(change))
        )
    changes = read_file_stream(
        spark, str(tmp_path / "feed"), "header_changes", files_per_batch=1
    )
    totals = corrected_sales_job(changes, data.pos, str(tmp_path / "job")).catch_up()
    assert (tmp_path / "job" / "progress" / "commits" / "9").exists()
    assert not new_scratch()
    assert_matches_csv(totals, "line_count,sales \n 1,9")


def test_setting_is_restored_when_last_overlapping_context_exits(spark):
    session = spark.newSession()
    conf_key = "spark.sql.cbo.enabled"
    first = switched_on(session, conf_key)
    second = switched_on(session, conf_key)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert session.conf.get(conf_key) == "true"
    assert session.conf.get(conf_key, None) is None

    with switched_on(session, conf_key):
        enable_setting(session, conf_key)
    assert session.conf.get(conf_key) == "true"
