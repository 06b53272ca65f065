"""File stream sources that read tables with their declared schemas."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from tillroll.files import Folder
from tillroll.scale.scratch import new_scratch_path
from tillroll.schemas import TABLES
from tillroll.sources.tables import read_table, table_path

ROWS_PER_REPLAYED_FILE = 1_000_000


def read_file_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``path`` using the declared schema for ``table_name``."""
    reader = spark.readStream.schema(TABLES[table_name])
    # By default, Spark ignores files more than a week older than the newest one.
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    ).parquet(path)


def replay_table(
    spark: SparkSession, data_dir: str, table_name: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table in about ``num_batches`` micro-batches to rebuild a job's tables.

    A table with enough files is read in place. Otherwise it is first split into more, in row order.
    """
    df = read_table(spark, data_dir, table_name)
    path = table_path(data_dir, table_name)
    num_files = len(df.inputFiles())
    if num_files < max(num_batches, 2):
        path = new_scratch_path(spark)
        rows_per_file = min(ceil(df.count() / num_batches), ROWS_PER_REPLAYED_FILE)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        num_files = len(Folder(spark, path).names())
    return read_file_stream(
        spark, path, table_name, max(1, round(num_files / num_batches))
    )
