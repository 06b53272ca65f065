"""Consolidate the chain's sales feeds into a single table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillroll.functions.columns import cast_decimals_to_double, literal
from tillroll.operators.sales import conform_sales, union_sales
from tillroll.period import Period
from tillroll.sinks.reports import write_period


def publish_all_sales(
    feeds: Mapping[str, DataFrame], root: str, period: Period
) -> DataFrame:
    """Overwrite one period of ``all_sales`` with the given feeds and return the stored rows.

    Each line is tagged with its feed name as ``origin``. Duplicates are kept, even across feeds.
    """
    tagged_feeds = (
        cast_decimals_to_double(conform_sales(feed)).selectExpr(
            f"{literal(origin)} AS origin", "*"
        )
        for origin, feed in feeds.items()
    )
    lines = union_sales(*tagged_feeds)
    path = write_period(lines, root, "all_sales", period)
    return lines.sparkSession.read.schema(lines.schema).parquet(path)
