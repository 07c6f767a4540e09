"""Test helpers for comparing results and inspecting query plans."""

import json
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession

# Disable broadcast joins and partition coalescing so small tables execute like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

ORDERS_SCHEMA = """
    order_id bigint, customer_id bigint, order_date timestamp_ntz,
    shipped_date timestamp_ntz, status string, load_ts timestamp_ntz
"""


def load_into_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Load the folder's Parquet tables into an in-memory DuckDB database.

    They are loaded through Arrow because DuckDB trusts Parquet statistics, which omit NaN.
    """
    connection = duckdb.connect()
    for file in Path(folder).glob("*.parquet"):
        connection.register("loaded", pyarrow.parquet.read_table(file))
        connection.execute(f"CREATE TABLE {file.stem} AS FROM loaded")
    return connection


@cache
def shared_database(folder: str) -> duckdb.DuckDBPyConnection:
    """Return a cached `load_into_duckdb` connection per folder, shared by read-only tests."""
    return load_into_duckdb(folder)


def query(folder: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the folder's tables and return all rows."""
    return shared_database(folder).sql(sql).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted((tuple(row) for row in df.collect()), key=_sort_key)


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict keyed by one column or a tuple of columns. Keys must be unique."""
    rows = df.collect()
    rows_by_key = {
        tuple(row[key] for key in keys) if keys[1:] else row[keys[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_counts = Counter(map(tuple, actual))
    expected_counts = Counter(map(tuple, expected))
    extra = sorted((actual_counts - expected_counts).elements(), key=_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_sort_key)
    all_close = all(all(map(_is_close, a, b)) for a, b in zip(extra, missing))
    assert (
        len(extra) == len(missing) and all_close
    ), f"got {extra[:4]} instead of {missing[:4]}"


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Add a filter that fails any task that evaluates a row."""
    return df.repartition(1).filter(
        "assert_true(rand() < spark_partition_id()) IS NULL"
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[Counter]:
    """Count the records `read` and `shuffled` by tasks in the block, using a dedicated event log.

    `largest_task` is the maximum number of shuffle records read by a single task.
    """
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = Counter()
    conf = spark_context.getConf()
    for feature in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{feature}", "false")
    with TemporaryDirectory() as folder:
        log_uri = jvm.java.net.URI(Path(folder).as_uri())
        no_attempt_id = jvm.scala.Option.empty()
        listener_class = jvm.org.apache.spark.scheduler.EventLoggingListener
        listener = listener_class("log", no_attempt_id, log_uri, conf)
        listener.start()
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            spark_context.listenerBus().waitUntilEmpty()
            spark_context.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, Path(folder, "log").read_text().splitlines()):
            if task_metrics := event.get("Task Metrics"):
                metrics["read"] += task_metrics["Input Metrics"]["Records Read"]
                metrics["shuffled"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                shuffle_records_read = task_metrics["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                metrics["largest_task"] = max(
                    metrics["largest_task"], shuffle_records_read
                )


def count_nodes(plan: str, node_type: str) -> int:
    """Count the nodes of the given type in a query plan."""
    return len(re.findall(rf"(?<![A-Za-z]){node_type}\b", plan))


def compute_roc_auc(
    positive_scores: list[float], negative_scores: list[float]
) -> float:
    """Compute ROC AUC: the probability that a positive outscores a negative, counting ties as half."""
    negative_counts = Counter(negative_scores)
    u_statistic = sum(
        positive_count
        * sum(
            n * ((positive > negative) + (positive == negative) / 2)
            for negative, n in negative_counts.items()
        )
        for positive, positive_count in Counter(positive_scores).items()
    )
    return u_statistic / (len(positive_scores) * len(negative_scores))


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b


def _sort_key(row: tuple) -> tuple:
    def to_sortable(value: object) -> tuple:
        if value is None:
            return (0,)
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, float(f"{value:.8g}"))
        return (1, value)

    return tuple(map(to_sortable, row))
