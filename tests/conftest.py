"""Shared fixtures for the Spark session and test datasets."""

import inspect
import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from pawledger.session import start_session
from pawledger.storage import Lakehouse
from tests.awkward import generate_edge_case_tables, write_data_folder
from tests.support import QueryResults

MAX_CONCURRENT_QUERIES = 3

# Test runs are too short to benefit from the JVM's optimizing JIT compiler.
_JVM_OPTIONS = """-XX:+IgnoreUnrecognizedVMOptions -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m
                  -XX:+UseParallelGC -XX:+UseTransparentHugePages""".split()


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Run tests that use ``results`` last, so their queries execute in the background during the other tests."""
    items.sort(
        key=lambda item: "results" in inspect.signature(item.function).parameters
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Start a session that rejects implicit cross joins and uses a non-UTC time zone, which must not affect results."""
    spark_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(spark_dir / "shared"),
        "spark.driver.extraJavaOptions": " ".join(_JVM_OPTIONS),
        "spark.driver.memory": "5g",
        "spark.log.level": "OFF",
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "4",
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
    }
    return start_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Map dataset names to directories: realistic data at two scale factors, edge-case rows, and empty tables."""
    realistic_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    edge_case_tables = generate_edge_case_tables(seed=1)
    return {
        "realistic": realistic_dir,
        "large": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"),
        "awkward": write_data_folder(
            tmp_path_factory.mktemp("awkward"), edge_case_tables, realistic_dir
        ),
        "empty": write_data_folder(
            tmp_path_factory.mktemp("empty"),
            dict.fromkeys(edge_case_tables, []),
            realistic_dir,
        ),
    }


@pytest.fixture
def data_dir(data: str, data_dirs: dict[str, str]) -> str:
    """Return the directory of the dataset named by the test's ``data`` parameter."""
    return data_dirs[data]


@pytest.fixture(scope="session", autouse=True)
def results(
    request: pytest.FixtureRequest, spark: SparkSession, data_dirs: dict[str, str]
) -> Iterator[QueryResults]:
    """Provide query results, prefetching them for selected tests parametrized by ``query`` and ``data``."""
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    query_results = QueryResults(spark, pool)
    for item in request.session.items:
        parameters = item.callspec.params if hasattr(item, "callspec") else {}
        if {"query", "data"} <= parameters.keys():
            query_results.start(parameters["query"], data_dirs[parameters["data"]])
    yield query_results
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def lakehouse(spark: SparkSession) -> Lakehouse:
    """Create an empty lakehouse."""
    return Lakehouse.fresh(spark)
