"""Exact, incremental column profiling of a stream."""

from pyspark.sql import DataFrame

from tableproof.functions.expressions import alias_columns
from tableproof.functions.numbers import percentage
from tableproof.operators.frames import materialize_small_result, union_all
from tableproof.operators.profiling.stack import ColumnStack
from tableproof.sources.namespace import Namespace
from tableproof.streaming.job import BATCH_TIME, BatchPartitionedTable, KeyedStateJob


class RunningProfile(KeyedStateJob):
    """Maintains the table `name`, with one row of counts and min/max values per column.

    The state holds the frequency of each value. All metrics are derived from the frequencies
    updated by the current batch and the previous batch's summary.
    """

    def __init__(self, namespace: Namespace, name: str) -> None:
        super().__init__(namespace, name)
        self._summaries = BatchPartitionedTable(namespace, f"{name}_summaries")

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Count value frequencies, prepending a constant column whose frequency is the row count."""
        df = stream.selectExpr("0L AS _row", "*", f"{BATCH_TIME} AS _batch_time")
        self._stack = ColumnStack(
            {self.name: df}, carry=["_batch_time"], digest_long=True
        )
        return self._stack.frequencies(
            row_count="count(*)", is_new="int(min(_batch_time) = max(_batch_time))"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        summary_df = materialize_small_result(
            self._summarise(batch_df, batch_id)
        ).coalesce(1)
        self._summaries.put(summary_df, batch_id)
        self.namespace.replace(self.name, self._profile(summary_df))

    def result(self) -> DataFrame:
        return self.namespace.read(self.name)

    def _summarise(self, updated_counts: DataFrame, batch_id: int) -> DataFrame:
        stack = self._stack
        bounds = [(agg, slot) for slot in stack.bounded_slots for agg in ("min", "max")]
        updates_df = stack.padded(updated_counts).select(
            "column_id",
            *alias_columns(
                null_count=f"if({stack.is_null}, row_count, 0)",
                distinct_count=f"if({stack.is_null}, 0, is_new)",
                top_count="row_count",
                **{agg + slot: slot for agg, slot in bounds},
            ),
        )
        previous_summaries = (
            [self._summaries.read(f"batch_id = {batch_id - 1}")] if batch_id else []
        )
        return (
            union_all([updates_df, *previous_summaries])
            .groupBy("column_id")
            .agg(
                *alias_columns(
                    null_count="max(null_count)",
                    distinct_count="sum(distinct_count)",
                    top_count="max(top_count)",
                    **{agg + slot: f"{agg}({agg}{slot})" for agg, slot in bounds},
                )
            )
        )

    def _profile(self, summary_df: DataFrame) -> DataFrame:
        total_rows = summary_df.filter("column_id = 0").select("top_count").scalar()
        return (
            summary_df.filter("column_id > 0")
            .withColumn("total_rows", total_rows)
            .select(
                *alias_columns(
                    column_name=self._stack.attribute("column_name"),
                    total_rows="total_rows",
                    null_count="null_count",
                    null_percentage=percentage("null_count", "total_rows"),
                    distinct_count="distinct_count",
                    top_count="top_count",
                    min_value=self._stack.bound_text("min{slot}"),
                    max_value=self._stack.bound_text("max{slot}"),
                )
            )
        )
