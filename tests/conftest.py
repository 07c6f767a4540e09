"""Shared pytest fixtures: a local SparkSession and the test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tableproof.session import DEFAULT_SETTINGS
from tableproof.sources.namespace import Namespace
from tableproof.sources.values import create_local_dataframe
from tests.awkward_shop import write_edge_case_shop
from tests.support import LARGE_DATA_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a time zone with DST, to expose any time zone dependence."""
    settings = DEFAULT_SETTINGS | {
        "spark.driver.memory": "4g",
        # Test queries are too short to benefit from the optimising JIT compiler.
        "spark.driver.defaultJavaOptions": (
            "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the path to a realistic shop dataset, large enough to train on."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Generate the small edge-case shop dataset and return its path."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_shop(data_dir)
    return str(data_dir)


@pytest.fixture(params=["sample", "awkward"])
def folder(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case dataset paths."""
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a DataFrame factory taking a schema and rows; single-column rows may be bare values."""

    def create_df(schema: str, *rows: object) -> DataFrame:
        return create_local_dataframe(
            spark, [row if type(row) is tuple else (row,) for row in rows], schema
        )

    return create_df


@pytest.fixture
def namespace(spark: SparkSession) -> Namespace:
    """Create an empty namespace."""
    return Namespace.fresh(spark, "test")


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Configure the session so that small tables exercise the large-table code paths."""
    for key, value in LARGE_DATA_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in LARGE_DATA_CONF:
        spark.conf.unset(key)
