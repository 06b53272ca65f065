"""Tests for importing lookup spreadsheets and the impact of a new lookup version on reports."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter

from tests.support import (
    assert_rows_equal,
    assert_matches_csv,
    get_file_mtimes,
    stopping,
    tuples,
)
from tillroll.cli import main
from tillroll.plans.lookup_loads import (
    IMPORTED_LOOKUPS,
    compare_lookup_versions,
    import_sheets,
)
from tillroll.plans.queries import lookup_change_impact
from tillroll.schemas import TABLES
from tillroll.sources.lookups import read_lookup_tables


def test_imports_csv_sheets_as_lookups_in_line_order(spark, tmp_path):
    (tmp_path / "alias_map.csv").write_text('Pop,\n\npop,"Cola, 1""",note\nPOP,Tea\n')
    (tmp_path / "product_map.csv").write_text("detail,product\n007,NA\n")
    with pytest.raises(AnalysisException, match="store_map"):
        import_sheets(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()

    (tmp_path / "store_map.csv").write_text("Beta,South,FR\r\n Alpha,,OWN\r\n")
    assert (
        main(["sheets", "--csv", str(tmp_path), "--output", str(tmp_path / "out")]) == 0
    )
    lookups = read_lookup_tables(
        spark, str(tmp_path / "out" / IMPORTED_LOOKUPS), verify=True
    )
    aliases = [
        (1, "Pop", None),
        (2, None, None),
        (3, "pop", 'Cola, 1"'),
        (4, "POP", "Tea"),
    ]
    assert_rows_equal(lookups.alias_map, aliases)
    assert_rows_equal(lookups.product_map, [(2, "007", "NA", None, None, None)])
    assert_rows_equal(lookups.store_map, [(2, " Alpha", None, "OWN")])


def test_version_diff_reports_added_removed_and_changed_measures(inputs):
    old = inputs(sales_export="""
            Alpha,2023-06-01,12,1,Alacarte,Burger,1,10
            Alpha,2023-06-01,12,1,Alacarte,Fizz,1,2
        """)
    new = inputs(alias_map="1,Fizz,Cola", store_map="1,Alpha,North,FR")
    diff = compare_lookup_versions(old.sales, old.lookups, new.lookups)
    assert_matches_csv(
        diff.filter("measure LIKE '%_alacarte_sales' OR report = 'unmatched_products'"),
        """
        key_1,change,value_before,value_after
        Burger,changed,10,0
        Burger,changed,0,10
        Cola,added,,0
        Cola,added,,2
        Cola,added,,2
        Fizz,removed,,
        """,
    )
    assert compare_lookup_versions(old.sales, old.lookups, old.lookups).isEmpty()


def test_interrupted_import_can_be_retried_and_completed_import_is_immutable(
    spark, inputs, tmp_path
):
    def run_import(alias_target: str):
        data = inputs(lookup_sheets=[("alias_map", 1, f"Pop,{alias_target}")])
        return import_sheets(spark, data.table("lookup_sheets"), str(tmp_path))

    with stopping(DataFrameWriter, "parquet", on_call=2):
        run_import("Tea")
    assert_matches_csv(run_import("Cola"), "name,new_name,status \n Pop,Cola,active")
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(FileExistsError, match="finished edition"):
        run_import("Cake")
    assert get_file_mtimes(tmp_path) == mtimes_before
