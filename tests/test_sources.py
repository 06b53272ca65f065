import re
import textwrap
from dataclasses import replace
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import example
from tests.support import (
    assert_rows_equal,
    assert_matches_csv,
    get_file_mtimes,
    physical_plan,
    recorded_plans,
    tuples,
)
from tillroll import cli
from tillroll.operators.extract import extract_sales, filter_extract_window
from tillroll.period import Days, Period
from tillroll.plans.landing import land_sources
from tillroll.schemas import TABLES
from tillroll.sources.lookups import Lookups, read_lookup_tables
from tillroll.sources.pos import (
    LANDING_TIMESTAMP_COLUMNS,
    POS_COLUMN_NAMES,
    POS_TABLE_NAMES,
    CatalogSource,
    JdbcSource,
    ParquetSource,
    read_pos_tables,
)
from tillroll.sources.tables import SchemaError

JUNE = Period(2023, 6)
UNTRUNCATED_PLAN_CONF = {"spark.sql.maxMetadataStringLength": "10000"}

DATABASE_TYPES = {
    "bigint": "INT",
    "int": "SMALLINT",
    "double": "DECIMAL(18, 4)",
    "string": "VARCHAR(100)",
    "timestamp_ntz": "TIMESTAMP",
}


@pytest.fixture(scope="module")
def till_url(spark, inputs):
    """Load the example data into Spark's bundled in-memory Derby (embedded, not a server)."""
    url = "jdbc:derby:memory:till;create=true"
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    execute = connection.createStatement().execute
    for name, df in inputs().pos._asdict().items():
        df = df.drop("source_db")
        columns = (
            f"{POS_COLUMN_NAMES[name][c]} {DATABASE_TYPES[dtype]}"
            for c, dtype in df.dtypes
        )
        execute(f"CREATE TABLE {POS_TABLE_NAMES[name]} ({', '.join(columns)})")
        for row in tuples(df):
            execute(
                f"INSERT INTO {POS_TABLE_NAMES[name]} VALUES ({', '.join(map(sql_value, row))})"
            )
    connection.close()
    return url


@pytest.fixture(scope="module")
def year_of_orders(spark) -> JdbcSource:
    """Create one order per day of 2023, with decimal keys, in a separate database schema."""
    url = "jdbc:derby:memory:year;create=true"
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    execute = connection.createStatement().execute
    orders = list(
        enumerate(datetime(2023, 1, 1, 12) + timedelta(day) for day in range(365))
    )
    late_line = (0, datetime(2023, 6, 10, 12))
    table_rows = {
        "order_lines": [
            (key, 1, ts, "Tea", 1, 2, 0) for key, ts in [*orders, late_line]
        ],
        "order_headers": [(key, ts, 1, 2, 2, 0) for key, ts in orders],
        "branches": [(1, "Alpha")],
    }
    for name, rows in table_rows.items():
        sql_types = {
            f.name: DATABASE_TYPES[f.dataType.simpleString()] for f in TABLES[name]
        }
        sql_types["order_key"] = "DECIMAL(18, 0)"
        columns = ", ".join(
            f"{pos_col} {sql_types[c]}" for c, pos_col in POS_COLUMN_NAMES[name].items()
        )
        execute(f"CREATE TABLE chain.{name} ({columns})")
        values = ", ".join(f"({', '.join(map(sql_value, row))})" for row in rows)
        execute(f"INSERT INTO chain.{name} VALUES {values}")
    connection.close()
    return JdbcSource(
        "a", url, tables={name: f"chain.{name}" for name in table_rows}, connections=5
    )


def sql_value(value: object) -> str:
    if value is None:
        return "NULL"
    return str(value) if isinstance(value, (int, float)) else f"'{value}'"


def test_jdbc_source_reads_in_parallel_with_predicate_pushdown(
    spark, till_url, settings
):
    pos = read_pos_tables(spark, JdbcSource("a", till_url, connections=3))
    with settings(UNTRUNCATED_PLAN_CONF), recorded_plans(spark) as plans:
        assert_matches_csv(extract_sales(pos, JUNE), example.JUNE_EXTRACT)
    plan = "\n".join(plans)
    lines_scan, headers_scan = (
        re.search(f"JDBCRelation.{POS_TABLE_NAMES[n]}.*", plan)[0]
        for n in LANDING_TIMESTAMP_COLUMNS
    )
    assert "[numPartitions=3]" in lines_scan
    assert "*GreaterThanOrEqual(ORDERDATETIME,2023-06-01T00:00)" in lines_scan
    assert "*LessThanOrEqual(ORDERDATETIME,2023-07-02T00:00)" in lines_scan
    pushed_ranges = headers_scan.partition("*Or(")[2]
    assert "2023-06-01T06:00),LessThan(ORDERDATETIME,2023-07-01T06:00)" in pushed_ranges


def test_month_is_partitioned_across_all_connections_and_fetched_once(
    spark, year_of_orders
):
    pos = read_pos_tables(spark, year_of_orders, focus=JUNE.days)
    lines = filter_extract_window(pos.order_lines, JUNE)
    partition_sizes = sorted(tuples(lines.groupBy(F.spark_partition_id()).count()))
    assert [count for _, count in partition_sizes] == [7, 6, 6, 6, 7]

    with recorded_plans(spark) as plans:
        assert len(tuples(extract_sales(pos, JUNE))) == 30
    for table in year_of_orders.tables.values():
        assert sum(f"JDBCRelation({table})" in plan for plan in plans) == 1


def test_string_keys_use_time_partitions_and_union_with_numeric_keys(
    spark, inputs, year_of_orders
):
    string_key_source = replace(year_of_orders, source_db="b", text_keys=True)
    sources = [string_key_source, ParquetSource(inputs().folder)]
    extract = extract_sales(read_pos_tables(spark, *sources, focus=JUNE.days), JUNE)
    assert "[numPartitions=5]" in physical_plan(extract)
    assert_rows_equal(
        extract.select("check_id"), zip(map(str, [*range(151, 181), 2, 2, 3, 5, 7]))
    )


def test_cli_lands_date_range_from_custom_jdbc_tables(spark, year_of_orders, tmp_path):
    arguments = ["land", "--jdbc", f"a={year_of_orders.url}", "--jdbc-connections", "2"]
    arguments += [
        f"--jdbc-table={name}={table}" for name, table in year_of_orders.tables.items()
    ]
    arguments += ["--days", "2023-03-01", "2023-03-04", f"--output={tmp_path}"]
    with recorded_plans(spark) as plans:
        assert cli.main(arguments) == 0
    assert any("[numPartitions=2]" in plan for plan in plans)
    assert spark.read.parquet(str(tmp_path / "order_lines")).count() == 4


def test_landing_overwrites_only_partitions_in_date_range(spark, inputs, tmp_path):
    def land(item: str, day_numbers: list[int], date_range: Days | None = None):
        data = inputs(
            order_lines=[
                (1, "a", 1, f"2023-06-0{n}", item, 1, 1, 0) for n in day_numbers
            ]
        )
        return land_sources(
            spark, [ParquetSource(data.folder)], str(tmp_path), date_range
        )

    land("old", [1, 2, 3])
    landed = land("new", [1, 3, 4], Days(date(2023, 6, 2), date(2023, 6, 3)))
    lines = read_pos_tables(spark, landed).order_lines
    assert_matches_csv(
        lines, "calendar_date,item_text \n 2023-06-01,old \n 2023-06-03,new"
    )


def test_monthly_extract_prunes_landed_header_partitions(
    spark, inputs, tmp_path, settings
):
    out_of_range_headers = (
        "9,a,2023-03-01 12:00:00,1,1,1,0 \n 10,a,2023-07-02 00:00:00,1,1,1,0"
    )
    data = inputs(order_headers=example.TABLES["order_headers"] + out_of_range_headers)
    landed = land_sources(spark, [ParquetSource(data.folder)], str(tmp_path))
    for day in ("2023-03-01", "2023-07-02"):
        # Corrupt the file so the extract fails if this partition is not pruned.
        (file,) = tmp_path.glob(f"order_headers/*/calendar_date={day}/*.parquet")
        file.write_bytes(b"unreadable")
    assert_matches_csv(
        extract_sales(read_pos_tables(spark, landed), JUNE), example.JUNE_EXTRACT
    )
    with settings(UNTRUNCATED_PLAN_CONF):
        plan = physical_plan(extract_sales(data.pos, JUNE))
    assert (
        "OrEqual(order_ts,2023-06-01T06:00),LessThan(order_ts,2023-07-01T06:00)" in plan
    )


def test_catalog_and_jdbc_sources_are_unioned(spark, inputs, till_url):
    spark.sql("CREATE DATABASE tills")
    for name, df in inputs().pos._asdict().items():
        df.write.saveAsTable(f"tills.{name}")
    pos = read_pos_tables(spark, CatalogSource("tills"), JdbcSource("b", till_url))
    assert_rows_equal(
        extract_sales(pos, JUNE), tuples(extract_sales(inputs().pos, JUNE)) * 2
    )


def test_jdbc_source_repr_omits_credentials():
    # The password is a dummy value.
    source = JdbcSource(
        "a", "jdbc:x://host;password=invented", {"password": "invented"}
    )
    assert "invented" not in repr(source)


def test_reads_lookup_tables_from_csv(spark, inputs, tmp_path):
    expected = inputs().lookups
    for name, lookup in expected._asdict().items():
        rows = textwrap.dedent(example.TABLES[name])
        (tmp_path / f"{name}.csv").write_text(",".join(lookup.columns) + rows)
    actual = read_lookup_tables(spark, str(tmp_path), "csv")
    for name in Lookups._fields:
        assert tuples(getattr(actual, name)) == tuples(getattr(expected, name))


def test_lookups_without_ordinals_are_ordered_by_line_number(spark, tmp_path):
    (tmp_path / "alias_map.csv").write_text('Pop,"Cola, cold",a note\n\nNA\n')
    (tmp_path / "product_map.csv").write_text("Any,heading\nTea,Hot Drink,Drink,,007\n")
    (tmp_path / "store_map.csv").write_text("ownership,store,region\nFR,Beta,South\n")
    actual = read_lookup_tables(spark, str(tmp_path), "csv")
    assert_rows_equal(
        actual.alias_map, [(1, "Pop", "Cola, cold"), (2, None, None), (3, "NA", None)]
    )
    assert_rows_equal(
        actual.product_map, [(2, "Tea", "Hot Drink", "Drink", None, "007")]
    )
    assert_rows_equal(actual.store_map, [(2, "Beta", "South", "FR")])


def test_invalid_schema_fails_landing_before_any_write(spark, inputs, tmp_path):
    folder = inputs().folder
    pq.write_table(
        pa.table({"branch_id": ["1"], "source_db": ["a"]}), f"{folder}/branches.parquet"
    )
    expected_error = "branch_id is string, not bigint; branch_name is missing"
    with pytest.raises(SchemaError, match=expected_error):
        land_sources(spark, [ParquetSource(folder)], str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_duplicate_source_db_raises(spark, inputs, tmp_path):
    with pytest.raises(ValueError, match="more than one source holds a"):
        land_sources(spark, [ParquetSource(inputs().folder)] * 2, str(tmp_path))


def test_relanding_overwrites_one_database_and_extract_prunes_partitions(
    spark, inputs, till_url, tmp_path
):
    land_sources(
        spark,
        [ParquetSource(inputs().folder), JdbcSource("b", till_url)],
        str(tmp_path),
    )
    other_db_mtimes = get_file_mtimes(tmp_path / "order_lines" / "source=b")
    updated = inputs(order_lines="2,a,1,2023-08-01 12:00:00,Burger,1,10,0")
    pos = read_pos_tables(
        spark, land_sources(spark, [ParquetSource(updated.folder)], str(tmp_path))
    )

    relanded = pos.order_lines.filter("source_db = 'a'")
    assert tuples(relanded.select("calendar_date")) == [(date(2023, 8, 1),)]
    assert get_file_mtimes(tmp_path / "order_lines" / "source=b") == other_db_mtimes
    assert_matches_csv(extract_sales(pos, JUNE), example.JUNE_EXTRACT)
    assert "PartitionFilters: [(isnull(calendar_date" in physical_plan(
        extract_sales(pos, JUNE)
    )
