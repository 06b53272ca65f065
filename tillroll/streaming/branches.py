"""Streaming jobs that monitor POS activity per branch."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import (
    all_not_null,
    column_exprs,
    aliased_columns,
    sum_if,
    sum_columns,
)
from tillroll.functions.dates import month_label
from tillroll.operators.extract import live_lines
from tillroll.schemas import BRANCH_KEY
from tillroll.sinks.merge_table import MergeTable
from tillroll.streaming.jobs import STREAM, StreamJob, build_totals_upsert_job

# Inactivity longer than this ends a trading session.
_SESSION_GAP = "INTERVAL 60 MINUTES"


def sales_pace_job(lines: DataFrame, root: str) -> StreamJob:
    """Maintain each branch's gross sales and voids in one-hour windows sliding every 15 minutes.

    A line updates only its 15-minute tumbling window; the sliding windows are aggregated on read.
    """
    is_live = "line_deleted <=> 0"
    metrics = {
        "live_lines": f"count_if({is_live})",
        "void_lines": f"count_if(NOT {is_live})",
        "gross": sum_if(is_live, "extended_price"),
    }
    quarter_hour_totals = (
        lines.filter(all_not_null("branch_id", "line_ts"))
        .groupBy(*BRANCH_KEY, F.window("line_ts", "15 minutes"))
        .agg(*aliased_columns(**metrics))
        .selectExpr(*BRANCH_KEY, "window.start AS quarter", *metrics)
    )
    job = build_totals_upsert_job(
        quarter_hour_totals, [*BRANCH_KEY, "quarter"], month_label("quarter"), root
    )

    def read_sliding_windows() -> DataFrame:
        return (
            job.result()
            .groupBy(*BRANCH_KEY, F.window("quarter", "60 minutes", "15 minutes"))
            .agg(
                *sum_columns("live_lines", "void_lines"),
                *aliased_columns(gross="round(sum(gross), 2)"),
            )
            .selectExpr(*BRANCH_KEY, "window.start AS period_start", *metrics)
        )

    return replace(job, result=read_sliding_windows)


def _aggregate_hourly_sessions(lines: DataFrame) -> DataFrame:
    """Pre-aggregate by branch and clock hour, as lines in the same hour always share a session."""
    session_aggs = aliased_columns(
        session_start="min(line_ts)",
        session_end="max(line_ts)",
        line_count="count(*)",
        gross="coalesce(sum(extended_price), 0D)",
    )
    return (
        live_lines(lines, "branch_id", "line_ts")
        .groupBy(
            *BRANCH_KEY, *aliased_columns(day="date(line_ts)", hour="hour(line_ts)")
        )
        .agg(*session_aggs)
        .drop("day", "hour")
    )


def _merge_sessions(spells: DataFrame) -> DataFrame:
    """Merge sessions that overlap or are within the session gap. The result can be merged again."""
    window_spec = f"PARTITION BY {', '.join(BRANCH_KEY)} ORDER BY session_start"
    preceding_window = f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    exceeds_gap = (
        f"session_start > max(session_end) OVER ({preceding_window}) + {_SESSION_GAP}"
    )
    return (
        spells.withColumns(column_exprs(after_gap=exceeds_gap))
        .withColumns(
            column_exprs(session_no=f"count_if(after_gap) OVER ({window_spec})")
        )
        .groupBy(*BRANCH_KEY, "session_no")
        .agg(
            *aliased_columns(
                session_start="min(session_start)", session_end="max(session_end)"
            ),
            *sum_columns("line_count", "gross"),
        )
        .drop("session_no")
    )


def trading_sessions_job(lines: DataFrame, root: str) -> StreamJob:
    """Maintain each branch's trading sessions. A late-arriving line can merge two sessions.

    Spark's session windows would shuffle all of a branch's lines to one task; this shuffles hourly
    aggregates instead. Each batch appends its own sessions, which are merged on read or compaction.
    """
    schema = _aggregate_hourly_sessions(lines).schema
    table = MergeTable(lines.sparkSession, f"{root}/sessions", schema, "source_db")

    def append_batch(new_lines: DataFrame, batch_id: int) -> None:
        table.append(
            _merge_sessions(_aggregate_hourly_sessions(new_lines)),
            _merge_sessions,
            STREAM,
            batch_id,
        )

    def read_sessions() -> DataFrame:
        return _merge_sessions(table.read()).withColumns(
            column_exprs(gross="round(gross, 2)")
        )

    return StreamJob(lines, root, append_batch, read_sessions)
