"""Shared fixtures. TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from tallyhouse.queries.index import QUERIES
from tallyhouse.session import create_local_session
from tallyhouse.sources.warehouse import Warehouse
from tests.builders import write_inputs, write_edge_case_inputs
from tests.comparison import collect_sorted_rows

# Each Hypothesis example runs a Spark job, so use few examples with many values each.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
    java_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    session = create_local_session(
        8,
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.default.parallelism": "3",
            "spark.driver.extraJavaOptions": java_options,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def large_dir(data_root: Path) -> str:
    """Return the path of a dataset large enough to evaluate estimates and models."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_inputs(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def answer(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., list[tuple]]:
    """Return a function that runs a registered query on the given `exec_stats` rows and other input tables."""

    def run_query(
        query_name: str, exec_stats: Iterable[dict] = (), **tables: Iterable
    ) -> list[tuple]:
        data_dir = write_inputs(
            tmp_path_factory.mktemp("inputs"), exec_stats=exec_stats, **tables
        )
        return collect_sorted_rows(QUERIES[query_name](spark, data_dir))

    return run_query


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Return an empty warehouse at `tmp_path / "warehouse"`."""
    return Warehouse(spark, str(tmp_path / "warehouse"))
