"""Streaming jobs that turn raw order rows into net sales lines, alerts and header change logs."""

from pyspark.sql import DataFrame

from tillroll.functions.columns import aliased_columns
from tillroll.functions.dates import month_start
from tillroll.operators.enrich import enrich_products
from tillroll.operators.extract import (
    drop_deleted,
    live_lines,
    net_sales_lines,
    with_net_sales,
)
from tillroll.scale.joins import salted_join
from tillroll.scale.scratch import checkpointed
from tillroll.schemas import ORDER_KEY, SALES_COLUMNS, TABLES
from tillroll.sinks.batch_table import BatchTable
from tillroll.sinks.merge_table import MergeTable, id_block_expr
from tillroll.sources.lookups import Lookups
from tillroll.sources.pos import PosTables
from tillroll.streaming.jobs import (
    STREAM,
    StreamJob,
    build_totals_upsert_job,
    filter_by_order_key_ranges,
)

# A line matches a header only within this time range, which allows for POS clocks running fast.
_ORDER_TIME_RANGE_CONDITION = (
    "line_ts BETWEEN order_ts - INTERVAL 1 HOUR AND order_ts + INTERVAL 24 HOURS"
)


def sales_ingest_job(
    lines: DataFrame, headers: DataFrame, branches: DataFrame, root: str
) -> StreamJob:
    """Join streaming lines to static headers and write net sales partitioned by business month."""

    def compute_net_sales(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
        sales = net_sales_lines(PosTables(lines_df, headers_df, branches))
        return sales.selectExpr(
            *SALES_COLUMNS, f"{month_start('business_date')} AS business_month"
        )

    schema = compute_net_sales(lines, headers).schema
    table = BatchTable(lines.sparkSession, f"{root}/sales", schema, ["business_month"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(
            compute_net_sales(batch_df, filter_by_order_key_ranges(headers, batch_df)),
            batch_id,
        )

    return StreamJob(
        lines, root, write_batch, lambda: table.read().select(*SALES_COLUMNS)
    )


def _join_new_lines_and_headers(new_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Join lines to headers and compute net sales for pairs where at least one side is new."""
    combined = new_df.selectExpr("*", "true AS is_new").union(
        history_df.selectExpr(*new_df.columns, "false")
    )
    lines, headers = (
        combined.filter(f"side = '{side}'").selectExpr(
            *TABLES[table].names, f"is_new AS new_{side}"
        )
        for side, table in (("line", "order_lines"), ("header", "order_headers"))
    )
    pairs = salted_join(lines, headers, ORDER_KEY)
    pairs = pairs.filter(f"(new_line OR new_header) AND {_ORDER_TIME_RANGE_CONDITION}")
    return with_net_sales(pairs).select(
        *ORDER_KEY, "branch_id", "order_ts", "line_ts", "item_text", "quantity", "sales"
    )


def line_header_match_job(lines: DataFrame, headers: DataFrame, root: str) -> StreamJob:
    """Join the line and header streams and compute net sales, regardless of arrival order.

    A pair is written in the batch where its second row arrives. Spark's native stream-stream join
    would keep unbounded state on the executors and send all of an order's rows to one task. Instead,
    history is partitioned by order key range, and each batch reads only the ranges it touches.
    """
    lines, headers = drop_deleted(lines, headers)
    lines = lines.filter("line_ts IS NOT NULL").selectExpr("*", "'line' AS side")
    headers = headers.filter("order_ts IS NOT NULL").selectExpr("*", "'header' AS side")
    events = lines.unionByName(headers, allowMissingColumns=True).filter(
        "order_key IS NOT NULL"
    )
    spark = lines.sparkSession
    shard_expr = id_block_expr("order_key")
    history_table = MergeTable(spark, f"{root}/history", events.schema, shard_expr)
    pairs_table = BatchTable(
        spark, f"{root}/pairs", _join_new_lines_and_headers(events, events).schema
    )

    def sort_by_order_key(df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions("order_key")

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        # History is committed last, so if it contains this batch, the pairs are already written.
        if history_table.holds(STREAM, batch_id):
            return
        new_df = checkpointed(batch_df)
        pairs_table.write(
            _join_new_lines_and_headers(
                new_df,
                filter_by_order_key_ranges(history_table.read(near=new_df), new_df),
            ),
            batch_id,
        )
        history_table.append(new_df, sort_by_order_key, STREAM, batch_id)

    return StreamJob(events, root, join_batch, lambda: pairs_table.read().drop("batch"))


def unmatched_alerts_job(lines: DataFrame, lookups: Lookups, root: str) -> StreamJob:
    """Count lines for each product name missing from the lookup, alerting once per name.

    Alerts are written to ``<root>/alerts``, in the partition of the first batch containing the name.
    """
    product_lines = live_lines(lines, "item_text").withColumnRenamed(
        "item_text", "product"
    )
    agg_exprs = aliased_columns(
        line_count="count(*)", first_line_ts="min(line_ts)", last_line_ts="max(line_ts)"
    )
    unmatched = enrich_products(product_lines, lookups).filter("NOT product_matched")
    totals = unmatched.groupBy("product").agg(*agg_exprs)
    totals_job = build_totals_upsert_job(
        totals, ["product"], "pmod(xxhash64(product), 4)", root
    )
    alerts_table = BatchTable(lines.sparkSession, f"{root}/alerts", totals.schema)

    def write_alerts_and_totals(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpointed(batch_df)
        alerts_table.write(
            batch_df.join(alerts_table.read(before=batch_id), "product", "left_anti"),
            batch_id,
        )
        totals_job.handle_batch(batch_df, batch_id)

    return StreamJob(totals, root, write_alerts_and_totals, totals_job.result)


def _summarize_order_changes(changes: DataFrame) -> DataFrame:
    latest_columns = ("change_id", "changed_ts", "amount_due", "header_deleted")
    agg_exprs = aliased_columns(
        last="max(struct(changed_ts, change_id, amount_due, header_deleted))",
        change_count="count(*)",
        void_count="count_if(header_deleted != 0)",
    )
    return (
        changes.groupBy(*ORDER_KEY)
        .agg(*agg_exprs)
        .select(
            *ORDER_KEY,
            *(f"last.{column}" for column in latest_columns),
            "change_count",
            "void_count",
        )
    )


def header_changes_job(changes: DataFrame, root: str) -> StreamJob:
    """Maintain each order's latest state and change counts, handling late and duplicate events.

    Each batch appends only its own changes. They are deduplicated across batches and aggregated
    by order on read.
    """
    changes = changes.select(
        *ORDER_KEY, "change_id", "changed_ts", "amount_due", "header_deleted"
    )
    change_log = MergeTable(
        changes.sparkSession, f"{root}/log", changes.schema, id_block_expr("order_key")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        change_log.append(batch_df, lambda df: df.distinct(), STREAM, batch_id)

    return StreamJob(
        changes,
        root,
        write_batch,
        lambda: _summarize_order_changes(change_log.read().distinct()),
    )
