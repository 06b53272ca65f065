"""A Parquet table partitioned by batch ID."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.files import Folder


@dataclass(frozen=True)
class BatchTable:
    """A batch-partitioned table at ``path``. Writes are idempotent: a retry replaces its batch."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def write(self, df: DataFrame, batch: int) -> DataFrame:
        """Overwrite the given batch with ``df`` and read it back."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*self.partition_by).parquet(f"{self.path}/batch={batch}")
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/batch={batch}")

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or those with IDs below ``before``, including the ``batch`` column."""
        Folder(self.spark, self.path).create()
        schema = StructType([*self.schema, StructField("batch", LongType())])
        df = self.spark.read.schema(schema).parquet(self.path)
        return df if before is None else df.filter(f"batch < {before}")
