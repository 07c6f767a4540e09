"""Streaming deduplication."""

from pyspark.sql import DataFrame

from tableproof.functions.expressions import alias_columns, quoted
from tableproof.operators.frames import cached
from tableproof.sources.namespace import Namespace
from tableproof.streaming.job import (
    BATCH_TIME,
    BatchPartitionedTable,
    KeyedStateJob,
    write_batch_outputs,
)


class StreamDeduplicator(KeyedStateJob):
    """Appends first occurrences to `<name>_clean` and duplicates to `<name>_quarantine`.

    Rows are duplicates if all columns match, including nulls and NaNs. A micro-batch containing
    duplicates of a row quarantines that row with its cumulative `copies_dropped` count.

    Duplicates can arrive at any time, so the state keeps a count per distinct row indefinitely.
    """

    def __init__(self, namespace: Namespace, name: str) -> None:
        super().__init__(namespace, name)
        self.clean = BatchPartitionedTable(namespace, f"{name}_clean")
        self.quarantine = BatchPartitionedTable(namespace, f"{name}_quarantine")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.select("*", *alias_columns(_seen=BATCH_TIME))
            .groupBy(*map(quoted, stream_df.columns))
            .agg(
                *alias_columns(
                    copies_dropped="count(*) - 1", _is_new="min(_seen) = max(_seen)"
                )
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            outputs = {
                self.clean: batch_df.filter("_is_new").drop(
                    "copies_dropped", "_is_new"
                ),
                self.quarantine: batch_df.filter("copies_dropped > 0").drop("_is_new"),
            }
            write_batch_outputs(outputs, batch_id)

    def result(self) -> DataFrame:
        """Return the deduplicated rows with their `copies_dropped` counts."""
        clean_df = self.clean.read()
        row_struct = alias_columns(
            _row=f"struct({', '.join(map(quoted, clean_df.columns))})"
        )
        duplicate_counts_df = (
            self.quarantine.read()
            .groupBy(*row_struct)
            .agg(*alias_columns(_dropped="max(copies_dropped)"))
        )
        return (
            clean_df.select(*row_struct)
            .join(duplicate_counts_df, "_row", "left")
            .select("_row.*", *alias_columns(copies_dropped="coalesce(_dropped, 0)"))
        )
