"""Helpers for configuring a Spark session and running jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Results never depend on these settings, so the library also works with an externally created session.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # All source feeds run the same generated code, so reuse the compiled classes across feeds and batches.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # The JVM does not JIT-compile methods above this size, and 52-column rows can generate them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Spark regenerates the plan description after every stage, and the verbose form lists every column of every node.
    "spark.sql.ui.explainMode": "simple",
    # Capturing the Python call site of each column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults applied for the duration of a load, unless the session already sets them.
LOAD_SETTINGS = {
    **{
        name: RECOMMENDED_SETTINGS[name]
        for name in (
            "spark.sql.codegen.hugeMethodLimit",
            "spark.sql.codegen.useIdInClassName",
            "spark.sql.parquet.outputTimestampType",
            "spark.sql.ui.explainMode",
        )
    },
    # Export rows are over ten times larger in memory than in Parquet, and each split should fit in a task's memory.
    "spark.sql.files.maxPartitionBytes": "16m",
}

MAX_PARALLEL_JOBS = 12


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("pawledger").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily set a config value unless the session already has one, restoring the original state on exit."""
    is_unset = spark.conf.get(name, None) is None
    if is_unset:
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(name)


@contextmanager
def load_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply each of the ``LOAD_SETTINGS`` with :func:`default_setting`."""
    with ExitStack() as stack:
        for name, value in LOAD_SETTINGS.items():
            stack.enter_context(default_setting(spark, name, value))
        yield


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks in one do not delay the next.

    All actions finish before the first failure is raised, so no write is left in flight.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
