"""Foreign key validation of a stream against a static parent table."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tableproof.functions.expressions import alias_columns, quoted
from tableproof.operators.frames import cached, materialize_small_result, union_all
from tableproof.operators.joins import distinct_keys, flag_matches
from tableproof.sources.namespace import Namespace
from tableproof.sources.scratch import materialize_bucketed
from tableproof.streaming.job import (
    BatchPartitionedTable,
    StreamJob,
    write_batch_outputs,
)

_COUNT_DISTINCT_PATTERN = re.compile(r"count\(DISTINCT (.+)\)")
# Maps each aggregate to the function that merges its partial results across batches.
_MERGE_FUNCTIONS = {
    "count": "sum",
    "count_if": "sum",
    "sum": "sum",
    "min": "min",
    "max": "max",
}


class OrphanFilter(StreamJob):
    """Appends rows with a parent to `<name>_accepted`, and orphans to `<name>_quarantine`.

    The result has one row per orphan key, including null, with the aggregates in `metrics`. Each
    must be `count`, `count_if`, `sum`, `min`, `max` or `count(DISTINCT ...)`. Every batch appends
    partial aggregates to `<name>_missing` without reading earlier batches. Distinct counts are
    not additive, so the partials retain the distinct values and the result counts them. The job
    is therefore stateless and does not track accepted rows.

    The parent table is assumed to be complete. Its keys are read and bucketed once, when the job
    is created, to avoid shuffling them in every batch.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        parents: DataFrame,
        key: str,
        metrics: Mapping[str, str],
    ) -> None:
        super().__init__(namespace, name)
        agg_functions = {
            metric: sql.partition("(")[0] for metric, sql in metrics.items()
        }
        if unsupported := set(agg_functions.values()) - _MERGE_FUNCTIONS.keys():
            raise ValueError(
                f"these aggregates cannot be added up over batches: {sorted(unsupported)}"
            )
        distinct_matches = {
            metric: _COUNT_DISTINCT_PATTERN.fullmatch(sql)
            for metric, sql in metrics.items()
        }
        distinct_cols = {
            metric: f"_{metric}_value" for metric in metrics if distinct_matches[metric]
        }
        self._counted_once = {
            column: distinct_matches[metric][1]
            for metric, column in distinct_cols.items()
        }
        self._additive = {
            metric: sql
            for metric, sql in metrics.items()
            if not distinct_matches[metric]
        }
        self._totals = {
            metric: f"{_MERGE_FUNCTIONS[agg_functions[metric]]}({quoted(metric)})"
            for metric in metrics
        }
        self._totals |= {
            metric: f"count(DISTINCT {quoted(column)})"
            for metric, column in distinct_cols.items()
        }
        self._key = key
        self._parent_keys = materialize_bucketed(
            distinct_keys(parents, key),
            key,
            namespace.identifier(f"{name}_parent_keys"),
        )
        self._missing = BatchPartitionedTable(namespace, f"{name}_missing")
        self.accepted = BatchPartitionedTable(namespace, f"{name}_accepted")
        self.quarantine = BatchPartitionedTable(namespace, f"{name}_quarantine")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_orphan = f"_unknown OR {quoted(self._key)} IS NULL"
        with cached(batch_df):
            flagged_df = flag_matches(
                batch_df, self._unknown_keys(batch_df), "_unknown"
            )
            outputs = {
                self.accepted: flagged_df.filter(f"NOT ({is_orphan})").drop("_unknown"),
                self.quarantine: flagged_df.filter(is_orphan).drop("_unknown"),
            }
            write_batch_outputs(outputs, batch_id)
        self._missing.put(
            self._shares(self.quarantine.read(f"batch_id = {batch_id}")), batch_id
        )

    def result(self) -> DataFrame:
        return (
            self._missing.read()
            .groupBy(quoted(self._key))
            .agg(*alias_columns(**self._totals))
        )

    def _unknown_keys(self, batch_df: DataFrame) -> DataFrame:
        orphan_keys = distinct_keys(batch_df, self._key).join(
            self._parent_keys, self._key, "left_anti"
        )
        # A result too large to materialize is read a second time; cache it to avoid rerunning the join.
        with cached(orphan_keys):
            return materialize_small_result(orphan_keys)

    def _shares(self, orphans_df: DataFrame) -> DataFrame:
        """Compute partial aggregates, one pass per distinct count; additive metrics share the first."""
        key = quoted(self._key)
        distinct_cols = alias_columns(**self._counted_once)
        partial_dfs = []
        if self._additive:
            partial_dfs.append(
                orphans_df.groupBy(key, *distinct_cols[:1]).agg(
                    *alias_columns(**self._additive)
                )
            )
            distinct_cols = distinct_cols[1:]
        for column in distinct_cols:
            pairs_df = orphans_df.select(key, column)
            partial_dfs.append(
                pairs_df.filter(f"{quoted(pairs_df.columns[1])} IS NOT NULL").distinct()
            )
        return union_all(partial_dfs)
