"""Copy POS order tables to a landing area so that reports need not query the source databases."""

from collections import Counter
from collections.abc import Sequence
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.files import Folder
from tillroll.functions.columns import column_exprs, aliased_columns
from tillroll.functions.dates import in_date_range
from tillroll.period import Days
from tillroll.scale.parallel import run_concurrently
from tillroll.scale.scratch import staged
from tillroll.sources.pos import (
    LANDING_TIMESTAMP_COLUMNS,
    LANDING_DATE,
    LandedSource,
    PosSource,
    PosTables,
    read_pos_tables,
)
from tillroll.sources.tables import conform_table


def land_sources(
    spark: SparkSession,
    sources: Sequence[PosSource],
    root: str,
    days: Days | None = None,
) -> LandedSource:
    """Copy every row of every source to ``<root>/<table>/source=<db>/calendar_date=<day>``.

    All schemas are validated before anything is written. Reloading a database overwrites its rows
    without affecting other databases. If ``days`` is set, only the lines and headers for those days
    are fetched and overwritten. The landing area supports only integer order keys.
    """
    databases = []
    for source in sources:
        tables = read_pos_tables(spark, source, focus=days)._asdict()
        tables = {name: conform_table(table, name) for name, table in tables.items()}
        databases += [(database, tables) for database in source.databases(spark)]
    if duplicates := [
        db for db, n in Counter(db for db, _ in databases).items() if n > 1
    ]:
        raise ValueError(f"more than one source holds {', '.join(duplicates)}")

    for name in PosTables._fields:
        Folder(spark, f"{root}/{name}").create()
    copy_tasks = [
        partial(_land_table, table, name, database, root, days)
        for database, tables in databases
        for name, table in tables.items()
    ]
    run_concurrently(spark, copy_tasks)
    return LandedSource(root)


def _land_table(
    table: DataFrame, name: str, database: str, root: str, days: Days | None
) -> None:
    source_df = table.filter(F.col("source_db") == database)
    path = f"{root}/{name}/source={quote(database, safe='') or '(blank)'}"
    if name not in LANDING_TIMESTAMP_COLUMNS:
        source_df.write.mode("overwrite").parquet(path)
        return
    dated_df = source_df.withColumns(
        column_exprs(**{LANDING_DATE: f"date({LANDING_TIMESTAMP_COLUMNS[name]})"})
    )
    if days is None:
        _write_by_day(dated_df, path, "static")
        return

    dated_df = staged(
        dated_df.filter(in_date_range(LANDING_TIMESTAMP_COLUMNS[name], days))
    )
    _write_by_day(dated_df, path, "dynamic")
    # Dynamic partition overwrite skips dates that no longer have rows, so clear them explicitly.
    written_days = {
        str(day) for (day,) in dated_df.select(LANDING_DATE).distinct().collect()
    }
    for partition_dir in Folder(table.sparkSession, path).names():
        day = partition_dir.partition("=")[2]
        if str(days.first) <= day <= str(days.last) and day not in written_days:
            source_df.filter("false").write.mode("overwrite").parquet(
                f"{path}/{partition_dir}"
            )


def _write_by_day(df: DataFrame, path: str, overwrite_mode: str) -> None:
    # Rebalance to avoid small files from late-arriving rows while still splitting skewed dates.
    writer = df.hint("rebalance", LANDING_DATE).write.mode("overwrite")
    writer.option("partitionOverwriteMode", overwrite_mode).partitionBy(
        LANDING_DATE
    ).parquet(path)


def daily_row_counts(pos: PosTables) -> DataFrame:
    """Return control totals: row and distinct order counts by database, table and calendar date."""

    def count_rows(name: str, table: DataFrame) -> DataFrame:
        keys = aliased_columns(
            table_name=f"'{name}'",
            calendar_date=f"date({LANDING_TIMESTAMP_COLUMNS.get(name, 'NULL')})",
        )
        order_count_expr = (
            "count(DISTINCT order_key)" if "order_key" in table.columns else "0L"
        )
        return table.groupBy("source_db", *keys).agg(
            *aliased_columns(row_count="count(*)", order_count=order_count_expr)
        )

    return reduce(
        DataFrame.union, (count_rows(*item) for item in pos._asdict().items())
    )
