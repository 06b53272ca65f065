"""Test recovery of quarantined sales lines. All malformed lines here are synthetic."""

from tests.awkward import CSV_HEADER
from tests.support import assert_rows_equal, assert_matches_csv, frame
from tillroll.period import Period
from tillroll.plans.monthly import Publisher, run_monthly_reports
from tillroll.plans.recovery import recover_sales


def make_raw_lines_df(spark, **files: list[str]):
    rows = [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
    return frame(spark, rows, "file_name STRING, line_no BIGINT, raw_line STRING")


def test_recovery_handles_only_dotted_dates_decimal_commas_and_non_numeric_ids(
    spark, tmp_path
):
    raw_lines_df = make_raw_lines_df(
        spark,
        good=[
            CSV_HEADER,
            "Alpha,2023-06-01,12,7,Alacarte,Burger,1,10",
            'Alpha,02.06.2023,12,007,Alacarte,Burger,"1,500",2.5',
            "Alpha,2023-06-01,12,A 7,Alacarte,Burger,,10",
            CSV_HEADER,
            "Alpha,31.06.2023,12,7,Alacarte,Burger,1,10",
            "Alpha,2.6.2023,12,7,Alacarte,Burger,1,10",
            "Alpha,02.06.2023 ,12,7,Alacarte,Burger,1,10",
            'Alpha,02.06.2023,12,7,Alacarte,Burger,1,"1.500,25"',
            "Alpha,02.06.2023,12,7,Alacarte,Burger,1,5,10",
        ],
        unusable=["Store,Date", "Store,Date", "Alpha,02.06.2023"],
        broken=['Store,"Date', 'Store,"Date'],
    )
    assert_matches_csv(
        recover_sales(raw_lines_df, str(tmp_path)).outcomes(),
        """
        file_name,line_no,status,outcome,business_date,check_id,quantity,sales
        good,3,bad_value,recovered,2023-06-02,007,1.5,2.5
        good,4,bad_value,recovered,2023-06-01,A 7,,10
        good,5,bad_value,repeated_header,,,,
        good,6,bad_value,rejected,,,,
        good,7,bad_value,rejected,,,,
        good,8,bad_value,rejected,,,,
        good,9,bad_value,rejected,,,,
        good,10,bad_shape,rejected,,,,
        unusable,2,bad_header,repeated_header,,,,
        unusable,3,bad_header,rejected,,,,
        broken,2,bad_header,repeated_header,,,,
        """,
    )


def test_recovered_lines_merge_into_original_check_without_duplicates(
    spark, inputs, tmp_path
):
    rejected_line = "Alpha,01.06.2023,12,007,Alacarte,Burger,1,10"
    lines = [
        CSV_HEADER,
        "Alpha,2023-06-01,12,007,Alacarte,Burger,1,10",
        "Alpha,06/01/2023,12,007,Alacarte,Cola,1,2'5",
        rejected_line,
    ]
    for _ in range(2):
        result = recover_sales(
            make_raw_lines_df(spark, file=lines), str(tmp_path), ["MM/dd/yyyy"], "'"
        )
    sales = result.sales()
    publisher = Publisher(str(tmp_path), Period(2023, 6))
    assert_matches_csv(
        sales, "business_date,check_id,sales \n 2023-06-01,007,10 \n 2023-06-01,007,2.5"
    )
    assert_rows_equal(result.quarantine(), [("file", 4, rejected_line, "bad_value")])
    reports = run_monthly_reports(sales, inputs().lookups, publisher)
    assert_matches_csv(
        reports.store_summary, "store,total_checks,total_sales \n Alpha,1,12.5"
    )
