"""SparkSession creation and concurrent execution of Spark actions."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a Python call site for every Column call makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single multi-table job generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Jobs add no JARs, and disabling isolation lets a restarted stream reuse its compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def start_session(
    local_cores: int | None = None, driver_memory: str = "4g"
) -> SparkSession:
    """Start a session on the cluster that launched this process, or locally if `local_cores` is set.

    `driver_memory` sets the heap size in local mode only; the launcher configures cluster resources.
    """
    spark_conf = dict(DEFAULT_SETTINGS)
    if local_cores is not None:
        spark_conf |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
            "spark.driver.memory": driver_memory,
            "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.ui.explainMode": "simple",
        }
    return (
        SparkSession.builder.appName("tableproof").config(map=spark_conf).getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action for each item concurrently and return the results in input order.

    A single action leaves the cluster idle during planning, straggler tasks and commit.
    Each action inherits the caller's job group and tags, so cancellation still works.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
