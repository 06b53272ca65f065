"""Input tables for the built-in queries, read from a single data folder."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.checks import check_baskets, rollup_checks
from tillroll.operators.mix import mix_totals
from tillroll.sources.lookups import Lookups, read_lookup_tables
from tillroll.sources.pos import ParquetSource, PosTables, read_pos_tables
from tillroll.sources.tables import read_table


@dataclass(frozen=True)
class Inputs:
    """Lazy access to ``<folder>/<table>.parquet`` and to commonly used derived DataFrames."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def pos(self) -> PosTables:
        return read_pos_tables(self.spark, ParquetSource(self.folder, verify=False))

    @cached_property
    def lookups(self) -> Lookups:
        return read_lookup_tables(self.spark, self.folder)

    @cached_property
    def sales(self) -> DataFrame:
        return self.table("sales_export")

    @cached_property
    def checks(self) -> DataFrame:
        return rollup_checks(self.sales, self.lookups)

    @cached_property
    def baskets(self) -> DataFrame:
        return check_baskets(self.sales, self.lookups)

    @cached_property
    def mix_totals(self) -> DataFrame:
        return mix_totals(self.sales, self.lookups)
