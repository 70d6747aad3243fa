"""Shared fixtures for the Spark session, test datasets and stores."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from cellmeter.sources.dataset import Dataset
from cellmeter.sources.parquet_store import ParquetStore
from cellmeter.sources.store import Store
from cellmeter.tables import Table
from tests import awkward
from tests.builders import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A Spark session with task retries, using a large UTC offset to expose time zone bugs."""
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        # Disable the C2 JIT compiler: its overhead outweighs the gain for thousands of tiny jobs.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        )
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """A dataset small enough for a model to overfit easily."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """A dataset with four weeks of typical traffic."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    """A dataset with enough subscribers and metric rows to evaluate estimates and models."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A small edge-case dataset with many nulls, ties, duplicates and boundary values."""
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A dataset in which every table is empty."""
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the typical and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def frame(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[[Table, list[dict]], DataFrame]:
    """A factory that builds DataFrames from rows. They are file-backed, like real job inputs."""

    def create_df(table: Table, rows: list[dict]) -> DataFrame:
        dataset_dir = write_dataset(
            tmp_path_factory.mktemp("rows"), **{table.name: rows}
        )
        return Dataset(spark, dataset_dir).read(table)

    return create_df


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> ParquetStore:
    """An empty Parquet store."""
    return ParquetStore(spark, str(tmp_path / "store"))


@pytest.fixture(params=["store", "database"])
def any_store(request: pytest.FixtureRequest) -> Store:
    """Parametrize a test over an empty store for each storage backend."""
    return request.getfixturevalue(request.param)
