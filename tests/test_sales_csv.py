"""Tests for reading sales CSV files. The malformed lines are synthetic test data."""

import gzip
from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

from tests.awkward import CSV_HEADER
from tests.support import assert_rows_equal, frame, tuples
from tillroll.operators.sales import conform_sales
from tillroll.period import Period
from tillroll.scale.joins import SMALL_BYTES_SETTING
from tillroll.schemas import SALES_COLUMNS
from tillroll.sinks.reports import write_sales_snapshot
from tillroll.sources.sales_csv import (
    parse_sales_lines,
    read_sales_csv,
    read_text_lines,
)

BURGER = ("A", date(2023, 6, 1), 12, 1, "Package", "Burger", 1.0, 10.0)

EXPECTED_PARSE_STATUSES = {
    "A,2024-02-29,-1,-9223372036854775808,T,P,-0.5,1e-3": "ok",
    '"A","2023-06-01","12","1","T","P,""x""","1","10"': "ok",
    ",,,,,,,": "ok",
    'A,2023-06-01,12,1,T,"' + 'long "" name, ' * 20_000 + '",1,10': "ok",
    "A,2023-06-01,12,1,T,P,1": "bad_shape",
    "A,2023-06-01,12,1,T,P,1,10,": "bad_shape",
    'A,2023-06-01,12,1,T,"P,1,10': "bad_shape",
    'A,2023-06-01,12,1,T,P"Q,1,10': "bad_shape",
    'A,2023-06-01,12,1,T, "P",1,10': "bad_shape",
    "A,2023-02-29,12,1,T,P,1,10": "bad_value",
    "A,2023-6-1,12,1,T,P,1,10": "bad_value",
    "A,2023-06-01 00:00,12,1,T,P,1,10": "bad_value",
    "A,2023-06-01, 12,1,T,P,1,10": "bad_value",
    "A,2023-06-01,+12,1,T,P,1,10": "bad_value",
    "A,2023-06-01,12.0,1,T,P,1,10": "bad_value",
    "A,2023-06-01,12,9223372036854775808,T,P,1,10": "bad_value",
    'A,2023-06-01,12,1,T,P,"1,5",10': "bad_value",
    "A,2023-06-01,12,1,T,P,1d,10": "bad_value",
    "A,2023-06-01,12,1,T,P,1,Infinity": "bad_value",
    "A,2023-06-01,12,1,T,P,1,10\n": "bad_value",
    CSV_HEADER: "bad_value",
}


def test_each_line_gets_first_matching_status(spark):
    lines = [
        ("f", n, line)
        for n, line in enumerate([CSV_HEADER, *EXPECTED_PARSE_STATUSES, ""], 1)
    ]
    raw_df = frame(spark, lines, "file_name STRING, line_no BIGINT, raw_line STRING")
    parsed = parse_sales_lines(raw_df).collect()
    assert {row.raw_line: row.status for row in parsed} == EXPECTED_PARSE_STATUSES
    assert 'P,"x"' in {row.product for row in parsed}
    assert {
        row[name] for row in parsed if row.status != "ok" for name in SALES_COLUMNS
    } == {None}


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    (tmp_path / "windows.csv").write_bytes(
        f"{CSV_HEADER}\r\nA,2023-06-01,12,1,Package,Burger,1,10\r\n".encode("utf-8-sig")
    )
    (tmp_path / "reordered.csv").write_text(
        "sales,quantity,product,order_type,check_id,hour,business_date,store,till\n"
        "10,1,Burger,Package,1,12,2023-06-01,A,T1\n"
    )
    parsed = parse_sales_lines(read_text_lines(spark, str(tmp_path)))
    assert tuples(parsed.select(*SALES_COLUMNS)) == [BURGER, BURGER]
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="header does not conform|length"
    ):
        read_sales_csv(spark, str(tmp_path)).collect()


def test_line_numbers_are_preserved_across_file_splits(spark, settings, tmp_path):
    for name in ("a", "b"):
        (tmp_path / name).write_text("".join(f"{name}{n}\n" for n in range(1, 1001)))
    with settings({"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = tuples(read_text_lines(spark, str(tmp_path)))
    assert len(set(lines)) == 2000
    assert all(
        text == f"{file_name[-1]}{line_no}" for file_name, line_no, text in lines
    )


def test_line_numbering_stages_only_offsets_and_tolerates_split_changes(
    spark, settings, tmp_path
):
    # The last line is deliberately invalid UTF-8.
    lines = [*(b"line %d" % n for n in range(1, 1000)), b"caf\xe9"]
    (tmp_path / "a").write_bytes(b"\n".join(lines))
    with settings({"spark.sql.files.maxPartitionBytes": "1000"}):
        numbered_df = read_text_lines(spark, str(tmp_path))
    offsets_df = spark.read.parquet(*numbered_df.inputFiles())
    assert (
        offsets_df.columns == ["file_name", "block", "shift"]
        and 5 < offsets_df.count() < 12
    )
    assert_rows_equal(
        numbered_df.selectExpr("line_no", "binary(raw_line)"), enumerate(lines, 1)
    )


@pytest.mark.parametrize("read", [read_sales_csv, read_text_lines])
def test_missing_input_raises(spark, tmp_path, read):
    for path in (tmp_path / "absent.csv", tmp_path):
        with pytest.raises((AnalysisException, FileNotFoundError)):
            read(spark, str(path))


def test_strict_reader_supports_custom_date_format_and_string_ids(spark, tmp_path):
    (tmp_path / "f.csv").write_text(
        f"{CSV_HEADER}\nA,01.06.2023,12,X-1,Package,Burger,NaN,10\n"
    )
    sales = read_sales_csv(spark, str(tmp_path), "dd.MM.yyyy", check_id_type="STRING")
    assert tuples(sales) == [
        ("A", date(2023, 6, 1), 12, "X-1", "Package", "Burger", None, 10)
    ]


def test_snapshot_round_trips_through_both_readers(spark, inputs, tmp_path):
    names = [
        " padded ",
        'Pizza 12"',
        "a,b",
        "back\\slash",
        'both \\"',
        "#hash",
        "Чай 😀",
        None,
    ]
    rows = [
        (name, "2023-06-01", 0, -1, name, name, 1e-9, "123456789.000001")
        for name in names
    ]
    sales = conform_sales(inputs(sales_export=rows).sales)
    path = write_sales_snapshot(sales, str(tmp_path), Period(2023, 6))
    assert_rows_equal(read_sales_csv(spark, path), tuples(sales))
    parsed = parse_sales_lines(read_text_lines(spark, path))
    assert_rows_equal(parsed.select(*SALES_COLUMNS), tuples(sales))


def test_large_snapshot_is_gzipped_with_identical_content(
    spark, inputs, settings, tmp_path
):
    names = ["Burger", 'two\nlines, "quoted"', " Чай ", None] * 250
    rows = [
        ("A", "2023-06-01", 12, n, "Package", name, 1, 10)
        for n, name in enumerate(names)
    ]
    sales = conform_sales(inputs(sales_export=rows).sales)
    (csv_file,) = Path(
        write_sales_snapshot(sales, str(tmp_path), Period(2023, 6))
    ).glob("*.csv")
    csv_bytes = csv_file.read_bytes()
    with settings({SMALL_BYTES_SETTING: "1000"}):
        path = write_sales_snapshot(sales, str(tmp_path), Period(2023, 6))
    (gzip_file,) = Path(path).glob("part-*")
    assert gzip_file.stat().st_size < len(csv_bytes) / 5
    assert gzip.decompress(gzip_file.read_bytes()) == csv_bytes
    assert_rows_equal(read_sales_csv(spark, path), tuples(sales))
    parsed = parse_sales_lines(read_text_lines(spark, path))
    assert_rows_equal(parsed.select(*SALES_COLUMNS), tuples(sales))


def test_single_partition_snapshot_is_read_in_parallel(spark, inputs, tmp_path):
    line = inputs(
        sales_export=[("A", "2023-06-01", 12, 1, "Package", "two\nlines", 1, 10)]
    ).sales
    ids = spark.range(0, 600_000, numPartitions=1).toDF("check_id")
    sales = conform_sales(ids.crossJoin(line.drop("check_id").hint("broadcast")))
    actual = read_sales_csv(
        spark, write_sales_snapshot(sales, str(tmp_path), Period(2023, 6))
    )
    by_task = actual.selectExpr(
        "spark_partition_id() AS task", "product", "1 AS lines", "check_id"
    )
    totals = by_task.groupBy("task", "product").sum("lines", "check_id")
    _, products, counts, id_sums = zip(*tuples(totals), strict=True)
    assert (set(products), sum(counts), sum(id_sums)) == (
        {"two\nlines"},
        600_000,
        179_999_700_000,
    )
    assert max(counts) < 400_000
