"""Foreign key validation between two streams, within an event-time tolerance."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame

from tableproof.functions.expressions import alias_columns, quoted
from tableproof.functions.times import EPOCH, to_micros, micros_between
from tableproof.operators.frames import cached, union_all
from tableproof.operators.joins import lookup_join
from tableproof.sources.namespace import Namespace
from tableproof.streaming.job import (
    BATCH_TIME,
    BatchPartitionedTable,
    KeyedStateJob,
    write_batch_outputs,
)

# A parent covers one time bucket from its offset onward, and the next bucket up to that offset.
_ADJACENT_BUCKETS_EXPR = (
    "stack(2, _slot, _offset, NULL, _slot + 1, NULL, _offset) AS (_slot, _from, _until)"
)
_COVERAGE_AGGREGATES = {"_from": "min(_from)", "_until": "max(_until)"}


class UnmatchedChildTracker(KeyedStateJob):
    """Tracks child rows that have no matching parent yet.

    A parent and child match if they share a key and their event times are within `tolerance`,
    regardless of arrival order. Pass the child stream to `start` first, then the parent stream.

    Event time is split into buckets of twice the tolerance. Each parent's match interval then
    covers the end of one bucket and the start of the next, so the state needs only two coverage
    bounds per key and bucket. Each batch appends its uncovered children to `<name>_opened`, and
    the bounds of buckets where a parent arrived after a child to `<name>_matched`. Processing a
    batch never reads either table.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        key: str,
        child_time: str,
        parent_time: str,
        tolerance: timedelta,
    ) -> None:
        super().__init__(namespace, name)
        if tolerance <= timedelta(0):
            raise ValueError(f"tolerance must be positive, not {tolerance}")
        self._key = quoted(key)
        self._child_time = micros_between(EPOCH, quoted(child_time))
        self._reach_start = (
            f"{micros_between(EPOCH, quoted(parent_time))} - {to_micros(tolerance)}"
        )
        self._slot_length = 2 * to_micros(tolerance)
        self._opened = BatchPartitionedTable(namespace, f"{name}_opened")
        self._matched = BatchPartitionedTable(namespace, f"{name}_matched")

    def prepare(self, children: DataFrame, parents: DataFrame) -> DataFrame:
        """Union the child rows with the state of updated buckets that have seen both streams.

        A bucket with only parents or only children cannot produce a match yet. Its `_is_late` is
        null, and it stays in the state store without being emitted.
        """
        bucketed_children = children.select(
            *self._placed(self._child_time), *alias_columns(_child="struct(*)")
        )
        parent_intervals = parents.select(*self._placed(self._reach_start)).selectExpr(
            "_key", _ADJACENT_BUCKETS_EXPR
        )
        event_dfs = [
            bucketed_children.select(
                "_key", "_slot", *alias_columns(_child_seen=BATCH_TIME)
            ),
            parent_intervals.select("*", *alias_columns(_parent_seen=BATCH_TIME)),
        ]
        bucket_state = (
            union_all(event_dfs)
            .filter("_key IS NOT NULL AND _slot IS NOT NULL")
            .groupBy("_key", "_slot")
            .agg(
                *alias_columns(
                    **_COVERAGE_AGGREGATES,
                    _is_late="max(_parent_seen) > min(_child_seen)",
                )
            )
            .filter("_is_late IS NOT NULL")
        )
        return union_all([bucket_state, bucketed_children])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            children = batch_df.filter("_child IS NOT NULL").drop(
                *_COVERAGE_AGGREGATES, "_is_late"
            )
            coverage_cols = ["_key", "_slot", *_COVERAGE_AGGREGATES]
            outputs = {
                self._opened: _filter_unmatched_children(
                    children, batch_df.filter("_child IS NULL").select(coverage_cols)
                ),
                self._matched: batch_df.filter("_is_late").select(coverage_cols),
            }
            write_batch_outputs(outputs, batch_id)

    def result(self) -> DataFrame:
        coverage_df = (
            self._matched.read()
            .groupBy("_key", "_slot")
            .agg(*alias_columns(**_COVERAGE_AGGREGATES))
        )
        return _filter_unmatched_children(self._opened.read(), coverage_df).select(
            "_child.*"
        )

    def _placed(self, micros_expr: str) -> list[Column]:
        offset = f"pmod({micros_expr}, {self._slot_length}L)"
        bucket = f"({micros_expr} - {offset}) div {self._slot_length}L"
        return alias_columns(_key=self._key, _slot=bucket, _offset=offset)


def _filter_unmatched_children(
    children: DataFrame, coverage_df: DataFrame
) -> DataFrame:
    joined_df = lookup_join(children, coverage_df, ["_key", "_slot"])
    is_covered = "_offset >= _from OR _offset <= _until"
    return joined_df.filter(f"({is_covered}) IS NOT TRUE").drop(*_COVERAGE_AGGREGATES)
