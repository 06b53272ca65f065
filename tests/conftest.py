import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward, example
from tests.support import write_tables
from tillroll.inputs import Inputs
from tillroll.scale.scratch import get_shared_folder
from tillroll.session import build_session

# Test tables are too small to benefit from the optimising JIT compiler or large buffers.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC -Xmn512m"
)
FAST_SPARK_CONF = {
    "spark.buffer.pageSize": "1m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{FAST_JVM_OPTIONS} -Dderby.system.home={scratch_dir}",
            **FAST_SPARK_CONF,
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving to verify that results do not depend on it.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def inputs(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Inputs]:
    """Return a factory that builds ``Inputs`` from the example tables, with optional overrides."""

    def build_inputs(**overrides: object) -> Inputs:
        data_dir = tmp_path_factory.mktemp("data")
        return Inputs(spark, write_tables(data_dir, **(example.TABLES | overrides)))

    return build_inputs


@pytest.fixture
def new_scratch(spark: SparkSession) -> Callable[[], set[Path]]:
    """Return a function listing remaining scratch tables and checkpoints created by the test."""
    shared_dir = Path(get_shared_folder(spark))

    def list_scratch_paths() -> set[Path]:
        return {*shared_dir.glob("scratch-*"), *shared_dir.glob("*/rdd-*")}

    initial_paths = list_scratch_paths()
    return lambda: list_scratch_paths() - initial_paths


@pytest.fixture
def settings(spark: SparkSession) -> Callable[[dict[str, str]], AbstractContextManager]:
    """Temporarily override the Spark session config within a ``with`` block."""

    @contextmanager
    def override_conf(overrides: dict[str, str]) -> Iterator[None]:
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)

    return override_conf
