"""Readers for raw POS order tables in databases, catalog tables, Parquet or the landing area."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tillroll.period import Days
from tillroll.schemas import TABLES
from tillroll.sources.tables import conform_table, read_table

# Table and column names in the source POS database.
POS_TABLE_NAMES = {
    "order_lines": "OrderTransactions",
    "order_headers": "OrderHeaders",
    "branches": "efr_Branchs",
}
POS_COLUMN_NAMES = {
    "order_lines": {
        "order_key": "OrderKey",
        "branch_id": "BranchID",
        "line_ts": "OrderDateTime",
        "item_text": "MenuItemText",
        "quantity": "Quantity",
        "extended_price": "ExtendedPrice",
        "line_deleted": "LineDeleted",
    },
    "order_headers": {
        "order_key": "OrderKey",
        "order_ts": "OrderDateTime",
        "order_type_code": "OrderType",
        "amount_due": "AmountDue",
        "sub_total": "SubTotal",
        "header_deleted": "LineDeleted",
    },
    "branches": {"branch_id": "BranchID", "branch_name": "BranchName"},
}

# The landing area partitions these tables by the calendar date of the given column.
LANDING_TIMESTAMP_COLUMNS = {"order_lines": "line_ts", "order_headers": "order_ts"}
LANDING_DATE = "calendar_date"


class PosTables(NamedTuple):
    """The order tables of any number of databases, distinguished by ``source_db``."""

    order_lines: DataFrame
    order_headers: DataFrame
    branches: DataFrame


class PosSource(Protocol):
    """A data source that provides the three order tables."""

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the named table with its declared schema."""

    def databases(self, spark: SparkSession) -> list[str]:
        """Return the ``source_db`` values that this source covers."""


@dataclass(frozen=True)
class ParquetSource:
    """A folder with ``order_lines.parquet``, ``order_headers.parquet`` and ``branches.parquet``."""

    folder: str
    verify: bool = True

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return read_table(spark, self.folder, name, self.verify)

    def databases(self, spark: SparkSession) -> list[str]:
        return _list_source_databases(spark, self)


@dataclass(frozen=True)
class CatalogSource:
    """A catalog database with the tables ``order_lines``, ``order_headers`` and ``branches``."""

    namespace: str

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return conform_table(spark.table(f"{self.namespace}.{name}"), name)

    def databases(self, spark: SparkSession) -> list[str]:
        return _list_source_databases(spark, self)


@dataclass(frozen=True)
class LandedSource:
    """A landing area. Lines keep their date column so that monthly reads can prune partitions."""

    root: str

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        partition_fields = (
            [StructField(LANDING_DATE, DateType())]
            if name in LANDING_TIMESTAMP_COLUMNS
            else []
        )
        schema = StructType([*TABLES[name], *partition_fields])
        return (
            spark.read.schema(schema)
            .parquet(f"{self.root}/{name}")
            .select(*schema.names)
        )

    def databases(self, spark: SparkSession) -> list[str]:
        return _list_source_databases(spark, self)


@dataclass(frozen=True)
class JdbcSource:
    """A POS database, read over JDBC in ``connections`` parallel order key ranges.

    ``options``, such as user and password, are passed through to Spark's JDBC reader. ``tables``
    can qualify or override the POS table names. Timestamp and flag filters are pushed down.

    Partition bounds come from the orders opened in the ``focus`` date range, or from all orders by
    default. The first and last ranges are open-ended, so ``focus`` never drops rows. ``text_keys``
    casts order keys of any type to strings and partitions by order timestamp instead of by key.
    """

    source_db: str
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    tables: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8
    text_keys: bool = False
    focus: Days | None = None

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        columns = POS_COLUMN_NAMES[name]
        predicates = self._ranges(spark) if "order_key" in columns else None
        raw = self._reader(spark).jdbc(
            self.url, self._stored_name(name), predicates=predicates
        )
        rename_map = {
            source_column.lower(): column for column, source_column in columns.items()
        }
        renamed = raw.toDF(
            *(rename_map.get(column.lower(), column) for column in raw.columns)
        )
        as_text = ["order_key"] if self.text_keys else []
        return conform_table(
            renamed.withColumn("source_db", F.lit(self.source_db)), name, as_text
        )

    def databases(self, spark: SparkSession) -> list[str]:
        return [self.source_db]

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        options = {"fetchsize": "10000", **self.options, "preferTimestampNTZ": "true"}
        return spark.read.format("jdbc").options(url=self.url, **options)

    def _stored_name(self, name: str) -> str:
        return self.tables.get(name, POS_TABLE_NAMES[name])

    def _ranges(self, spark: SparkSession) -> list[str] | None:
        """Build one partition predicate per connection; every row matches exactly one.

        Bounds come from the headers, as a line added to an old order would widen the lines' range.
        """
        key_column, ts_column = (
            POS_COLUMN_NAMES["order_headers"][name]
            for name in ("order_key", "order_ts")
        )
        column = ts_column if self.text_keys else key_column
        header_table = self._stored_name("order_headers")
        bounds_query = f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {header_table}"
        if self.focus:
            start, end = map(
                _jdbc_timestamp_literal,
                (self.focus.first, self.focus.last + timedelta(days=1)),
            )
            bounds_query += f" WHERE {ts_column} >= {start} AND {ts_column} < {end}"
        lower_bound, upper_bound = (
            self._reader(spark).option("query", bounds_query).load().first()
        )
        if (
            not isinstance(lower_bound, (int, Decimal, datetime))
            or self.connections < 2
        ):
            return None
        steps = range(1, self.connections)
        if isinstance(lower_bound, datetime):
            stride = (upper_bound - lower_bound) / self.connections
            boundaries = [
                _jdbc_timestamp_literal(lower_bound + n * stride) for n in steps
            ]
        else:
            boundaries = [
                int(
                    lower_bound
                    + (upper_bound + 1 - lower_bound) * n // self.connections
                )
                for n in steps
            ]
        inner_predicates = (
            f"{column} >= {low} AND {column} < {high}"
            for low, high in pairwise(boundaries)
        )
        return [
            f"{column} < {boundaries[0]} OR {column} IS NULL",
            *inner_predicates,
            f"{column} >= {boundaries[-1]}",
        ]


def read_pos_tables(
    spark: SparkSession, *sources: PosSource, focus: Days | None = None
) -> PosTables:
    """Union the order tables of all sources. Orders are only joined within one ``source_db``.

    ``focus`` is the date range that will be read, which JDBC sources partition across their
    connections. If any source has string order keys, all order keys are cast to strings.
    """
    if not sources:
        raise ValueError("at least one source of order tables is needed")
    if focus:
        sources = [
            replace(s, focus=focus) if isinstance(s, JdbcSource) else s for s in sources
        ]
    return PosTables(
        *(
            _union_tables([source.table(spark, name) for source in sources])
            for name in PosTables._fields
        )
    )


def _jdbc_timestamp_literal(moment: date) -> str:
    """Format a timestamp in JDBC escape syntax, which is portable across databases."""
    return f"{{ts '{moment:%Y-%m-%d %H:%M:%S}'}}"


def _union_tables(tables: list[DataFrame]) -> DataFrame:
    if len(tables) > 1 and any(
        ("order_key", "string") in table.dtypes for table in tables
    ):
        tables = [
            t.withColumn("order_key", F.col("order_key").cast("string")) for t in tables
        ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def _list_source_databases(spark: SparkSession, source: PosSource) -> list[str]:
    db_names = (table.select("source_db") for table in read_pos_tables(spark, source))
    return sorted(
        row.source_db for row in reduce(DataFrame.union, db_names).distinct().collect()
    )
