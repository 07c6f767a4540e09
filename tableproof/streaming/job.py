"""Base classes for checkpointed streaming jobs, and tables with idempotent batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tableproof.functions.expressions import alias_columns
from tableproof.session import run_concurrently
from tableproof.sources.namespace import Namespace

# In a stream, current_timestamp() is the micro-batch timestamp, which is stable across retries.
# A key is therefore new if and only if its first-seen and last-seen timestamps are equal.
BATCH_TIME = "current_timestamp()"

_SMALL_STATE_PARTITIONS = 4

# Large state uses RocksDB with changelog checkpointing, unless the session overrides it.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming query that stores its tables and checkpoint in one namespace.

    On restart, Spark retries the unfinished micro-batch with the same rows and batch ID, so
    `store` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, namespace: Namespace, name: str) -> None:
        self.namespace = namespace
        self.name = name

    def query_settings(self) -> dict[str, str]:
        """Return config overrides for this query, which copies the session config at startup."""
        if self.output_mode == "complete":
            # Complete-mode jobs have small state, and every batch commits every state partition.
            return {"spark.sql.shuffle.partitions": str(_SMALL_STATE_PARTITIONS)}
        # Let AQE coalesce the partitions of a small cached batch, so it writes fewer files.
        return {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its output tables."""

    def start(
        self, *streams: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without a `trigger_interval`, it stops once caught up."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation",
                f"{self.namespace.location}/{self.name}.checkpoint",
            )
            .foreachBatch(self.store)
            .trigger(**trigger)
        )
        with _override_session_conf(self.namespace.spark, self.query_settings()):
            return writer.start()


class KeyedStateJob(StreamJob):
    """A job that retains state for every key indefinitely, so late rows are never dropped.

    In update mode, Spark emits only the keys that a batch updated. The cost of a batch therefore
    depends on its own size, not on the accumulated history.
    """

    output_mode = "update"

    def query_settings(self) -> dict[str, str]:
        conf = self.namespace.spark.conf
        return {
            key: conf.get(key, default)
            for key, default in _LARGE_STATE_SETTINGS.items()
        }


class BatchPartitionedTable:
    """A table partitioned by `batch_id`, so a retried batch overwrites its own partition."""

    def __init__(self, namespace: Namespace, table: str) -> None:
        self.namespace = namespace
        self.table = table

    def put(self, df: DataFrame, batch_id: int) -> None:
        """Write or overwrite the partition for one batch."""
        tagged_df = df.select("*", *alias_columns(batch_id=f"{batch_id}L"))
        self.namespace.replace_partitions(self.table, tagged_df, "batch_id")

    def exists(self) -> bool:
        """Return whether any batch has been written."""
        return self.namespace.has(self.table)

    def read(self, batch_filter: str = "true") -> DataFrame:
        """Read the stored rows, optionally filtered by a SQL predicate on `batch_id`."""
        return self.namespace.read(self.table).filter(batch_filter).drop("batch_id")


def write_batch_outputs(
    outputs: Mapping[BatchPartitionedTable, DataFrame], batch_id: int
) -> None:
    """Write one batch's outputs to their tables concurrently."""
    spark = next(iter(outputs)).namespace.spark
    run_concurrently(spark, lambda table: table.put(outputs[table], batch_id), outputs)


@contextmanager
def _override_session_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
