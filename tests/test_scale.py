"""Check distributed primitives against brute-force results and verify the main physical plans."""

import random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import example
from tests.support import (
    assert_rows_equal,
    assert_matches_csv,
    frame,
    physical_plan,
    count_shuffled_rows,
    tuples,
)
from tillroll.analytics.guests import sample_checks_for_audit
from tillroll.functions.numbers import fraction_sort_key, unit_price_cents
from tillroll.operators.extract import extract_sales, join_order_lines
from tillroll.operators.mix import product_mix
from tillroll.period import Period
from tillroll.plans import corrections
from tillroll.scale import joins
from tillroll.scale.graphs import connected_components, find_root_nodes
from tillroll.scale.running import exact_percentiles, with_running_totals
from tillroll.scale.scratch import SHARED_FOLDER_SETTING, get_shared_folder, staged

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def groups() -> dict[str | None, list[int]]:
    rng = random.Random(1)
    sizes = {"hot": 400, None: 90, "pair": 2, "single": 1}
    return {key: [rng.randrange(-50, 50) for _ in range(n)] for key, n in sizes.items()}


def test_running_totals_accumulate_across_range_partitions(spark, settings, groups):
    rows = [
        (key, -n, value)
        for key, values in groups.items()
        for n, value in enumerate(values)
    ]
    df = frame(spark, rows, "key STRING, place INT, value INT")
    expected = [
        (key, -n, sum(values[: n + 1]), max(values[: n + 1]), sum(values))
        for key, values in groups.items()
        for n in range(len(values))
    ]
    with settings(NO_COALESCE_CONF):
        actual = with_running_totals(
            df, ["key"], [F.desc("place")], {"total": "value"}, {"top": "value"}
        )
        assert_rows_equal(
            actual.select("key", "place", "total", "top", "total_overall"), expected
        )


def test_exact_percentiles_match_numpy(spark, settings, groups):
    rows = [(key, float(value)) for key, values in groups.items() for value in values]
    df = frame(spark, rows, "key STRING, value DOUBLE")
    percentiles = (0, 25, 50, 95, 100)
    with settings(NO_COALESCE_CONF):
        assert_rows_equal(
            exact_percentiles(
                df, ["key"], "value", {f"p{p}": p for p in percentiles}, {"n": "1"}
            ),
            [
                (key, len(values), *np.percentile(values, percentiles))
                for key, values in groups.items()
            ],
        )


def test_find_root_nodes_resolves_deep_chains_and_detects_cycles(spark):
    chain = [(0, None), *((n, n - 1) for n in range(1, 33))]
    cyclic_edges = [(100, 101), (101, 102), (102, 100), (103, 100), (104, 104)]
    assert_rows_equal(
        find_root_nodes(frame(spark, chain + cyclic_edges, "node INT, next INT")),
        [(n, 0, n) for n, _ in chain] + [(n, None, None) for n, _ in cyclic_edges],
    )


def test_connected_components_are_labeled_by_min_node_id(spark):
    path_nodes = [3, 9, 1, 8, 4, 7, 2]
    edges = [
        *zip(path_nodes, path_nodes[1:], strict=False),
        (20, 20),
        (31, 30),
        (30, 31),
    ]
    assert_rows_equal(
        connected_components(frame(spark, edges, "a INT, b INT")),
        [*((node, 1) for node in path_nodes), (20, 20), (30, 30), (31, 30)],
    )


def test_fraction_sort_key_orders_beyond_double_precision(spark):
    n = 10**15
    lower = fraction_sort_key(f"{n - 1}", f"{n}")
    higher = fraction_sort_key(f"{n}", f"{n + 1}")
    equal_expr = f"{fraction_sort_key('1', '3')} = {fraction_sort_key('2', '6')}"
    assert tuples(
        spark.sql(f"SELECT {lower} < {higher} AS less, {equal_expr} AS same")
    ) == [(True, True)]


def test_unit_price_rounds_half_up_despite_floating_point_error(spark):
    cases = spark.range(1, 200_000).selectExpr(
        "id AS cents", "explode(sequence(1, 8)) AS units"
    )
    exact_expr = "(2 * cents + units) DIV (2 * units)"
    assert cases.filter(
        f"{unit_price_cents('(cents / 100)', 'units')} != {exact_expr}"
    ).isEmpty()


def test_extract_pushes_filters_down_to_scans(inputs, settings):
    with settings({"spark.sql.maxMetadataStringLength": "10000"}):
        plan = physical_plan(extract_sales(inputs().pos, Period(2023, 6)))
    assert "LessThanOrEqual(line_ts" in plan
    assert "EqualTo(line_deleted,0)" in plan
    assert "EqualTo(header_deleted,0)" in plan


def test_checks_and_mix_totals_use_one_shuffle_with_partial_aggregation(
    inputs, settings
):
    with settings(NO_AUTO_BROADCAST_CONF):
        for plan in map(physical_plan, (inputs().checks, inputs().mix_totals)):
            assert plan.count("Exchange hashpartitioning") == 1
            assert plan.count("BroadcastHashJoin") == 3
            assert "partial_sum" in plan


def test_unused_lookup_joins_are_eliminated(inputs):
    assert "Join" not in physical_plan(
        inputs().checks.select("check_id", "store", "sales")
    )


def test_oversized_lookups_use_shuffle_join_with_same_result(inputs, settings):
    with settings(NO_AUTO_BROADCAST_CONF | {joins.SMALL_BYTES_SETTING: "1"}):
        report = product_mix(inputs().mix_totals)
        assert "Broadcast" not in physical_plan(report)
        assert "Coalesce" not in physical_plan(report)
        assert_matches_csv(report, example.PRODUCT_MIX[0])


def test_skewed_order_with_identical_lines_is_spread_across_join_tasks(
    spark, inputs, settings
):
    ids = spark.range(0, 300_000, numPartitions=48)
    lines = ids.selectExpr(
        "'a' AS source_db", "IF(id % 3 = 0, 0, id) AS order_key", "1 branch_id"
    )
    headers = ids.selectExpr("'a' AS source_db", "id AS order_key")
    with settings(NO_AUTO_BROADCAST_CONF | NO_COALESCE_CONF):
        joined = join_order_lines(lines, headers, inputs().pos.branches)
        partition_sizes = [
            n for _, n in tuples(joined.groupBy(F.spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 300_000 / 5


@pytest.fixture
def five_rows_are_hot(monkeypatch):
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 5)


def test_salted_join_matches_hot_key_against_wider_type(
    spark, settings, five_rows_are_hot
):
    left_df = frame(spark, [(1,)] * 9, "key INT")
    right_df = frame(spark, [(1,)], "key BIGINT")
    with settings(NO_AUTO_BROADCAST_CONF):
        assert joins.salted_join(left_df, right_df, ["key"]).count() == 9


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, settings, five_rows_are_hot, how):
    keys = ["hot", "hot and unmatched", None] * 5 + ["rare", "rare and unmatched"]
    left_df = frame(spark, enumerate(keys), "id INT, key STRING")
    right_df = frame(
        spark, enumerate(["hot", "hot", "rare", None]), "match INT, key STRING"
    )
    with settings(NO_AUTO_BROADCAST_CONF):
        actual = joins.salted_join(left_df, right_df, ["key"], how)
        assert "_salt" in physical_plan(actual)
        assert_rows_equal(actual, tuples(left_df.join(right_df, "key", how)))


@pytest.mark.parametrize("bits", [1, 128, 2**25])
def test_prefilter_preserves_semi_join_rows(
    spark, settings, monkeypatch, five_rows_are_hot, bits
):
    monkeypatch.setattr(joins, "SIEVE_BITS", bits)
    left_df = frame(
        spark, enumerate([*range(1000), *[0, 1, None] * 5]), "id INT, key INT"
    )
    right_df = frame(
        spark, enumerate([*range(0, 2000, 2), 0, None]), "match INT, key INT"
    )
    with settings(NO_AUTO_BROADCAST_CONF):
        actual = joins.prefiltered_semi_join(left_df, right_df, ["key"])
        assert_rows_equal(actual, tuples(left_df.join(right_df, "key", "semi")))


def test_correction_impact_does_not_shuffle_unaffected_orders(
    inputs, settings, monkeypatch
):
    noon = "2023-06-10 12:00:00"
    shuffled_row_counts = []
    data = inputs(
        order_headers=[(n, "a", noon, 1, 10, 10, 0) for n in range(1000)],
        order_lines=[(n, "a", 1, noon, "Burger", 1, 10, 0) for n in range(1000)],
        header_changes=[(1, 7, "a", "2023-08-01 00:00:00", noon, 1, 8, 10, 0)],
    )

    def record_shuffle_and_stage(df):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return staged(df)

    monkeypatch.setattr(corrections, "staged", record_shuffle_and_stage)
    with settings(NO_AUTO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}):
        impact = corrections.correction_impact(data.pos, data.table("header_changes"))
        assert_matches_csv(
            impact, "month_start,sales_before,sales_after \n 2023-06-01,10,8"
        )
    assert 0 < sum(shuffled_row_counts) < 20


def test_audit_sample_applies_group_limit_before_shuffle(inputs):
    assert "row_number(), 20, Partial" in physical_plan(
        sample_checks_for_audit(inputs().checks)
    )


def test_intermediate_tables_are_staged_in_shared_folder(spark):
    (file,) = staged(spark.range(1).coalesce(1)).inputFiles()
    assert spark.conf.get(SHARED_FOLDER_SETTING) in file


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
