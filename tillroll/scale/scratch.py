"""Intermediate results stored in the cluster's shared folder, so they survive executor loss.

They are retained until Spark shuts down, unless created inside a :func:`scratch_scope`.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillroll.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Folders created in the innermost active scope; None if no scope is active.
_SCOPE: ContextVar[list[Folder] | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tillroll-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for intermediate data, in a new folder registered for cleanup."""
    folder = Folder(spark, new_shared_path(spark, "scratch"))
    folder.create()
    folder.remove_when_spark_ends()
    _register_for_cleanup([folder])
    return f"{folder.path}/rows"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the output folder for a predefined query: ``output`` if given, else a new path."""
    return output or new_shared_path(spark, "output")


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, truncating its lineage. Use for aggregates reused across steps."""
    get_shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if _SCOPE.get() is not None:
        checkpoint_file = (
            checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile()
        )
        _register_for_cleanup([Folder(df.sparkSession, checkpoint_file.get())])
    return checkpointed_df


def staged(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize ``df`` as a Parquet table and read it back.

    Unlike a checkpoint, the result has size statistics and supports column pruning. Use it for
    line-level data and for join inputs that may be small enough to broadcast.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Like :func:`staged`, but bucketed so that grouping or joining by ``key`` avoids a shuffle.

    The write does not shuffle either, so each input partition should contain few distinct keys.
    The table is registered in the catalog only for the duration of the write.
    """
    spark = df.sparkSession
    table_name = f"scratch_{uuid.uuid4().hex}"
    limit_settings = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    num_buckets = min(int(spark.conf.get(setting)) for setting in limit_settings)
    path = Folder(spark, new_scratch_path(spark)).uri
    df.write.bucketBy(num_buckets, key).saveAsTable(table_name, "parquet", path=path)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the staged tables and checkpoints created in the block on exit, even on error.

    They must not be read afterwards. Scopes can be nested. A scope propagates to actions passed
    to ``run_concurrently``, but not to other threads.
    """
    scratch_folders: list[Folder] = []
    try:
        with _collect_scratch_folders(scratch_folders):
            yield
    finally:
        _remove_folders(scratch_folders)


class ScratchSlot:
    """Retains only the latest result of a sequence of steps, to keep disk usage bounded."""

    def __init__(self) -> None:
        self._held: list[Folder] = []

    def replace(
        self,
        step: Callable[[], DataFrame],
        store: Callable[[DataFrame], DataFrame] = staged,
    ) -> DataFrame:
        """Materialize ``step()``, then delete its intermediate data and the previous result."""
        result_folders: list[Folder] = []
        try:
            with scratch_scope():
                df = step()
                with _collect_scratch_folders(result_folders):
                    materialized_df = store(df)
        finally:
            _register_for_cleanup(result_folders)
        _remove_folders(self._held)
        self._held = result_folders
        return materialized_df


@contextmanager
def _collect_scratch_folders(folders: list[Folder]) -> Iterator[None]:
    token = _SCOPE.set(folders)
    try:
        yield
    finally:
        _SCOPE.reset(token)


def _register_for_cleanup(folders: list[Folder]) -> None:
    if (scope := _SCOPE.get()) is not None:
        scope.extend(folders)


def _remove_folders(folders: list[Folder]) -> None:
    for folder in folders:
        folder.remove()
