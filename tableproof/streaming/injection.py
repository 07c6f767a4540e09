"""Streaming defect injection for testing downstream monitors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tableproof.functions.expressions import first_match, alias_columns
from tableproof.operators.frames import cached
from tableproof.operators.injection.damage import apply_mutations
from tableproof.operators.injection.manifest import Defect, Run, build_manifest_rows
from tableproof.operators.injection.shares import measure_impacts
from tableproof.sources.namespace import Namespace
from tableproof.streaming.job import (
    BatchPartitionedTable,
    StreamJob,
    write_batch_outputs,
)


class StreamDefectInjector(StreamJob):
    """Appends each mutated micro-batch to `name` and its impact counts to `<name>_manifest`.

    A stream's keys cannot be ranked in advance, so each defect is paired with a row-level
    condition, such as `key_bucket_condition` or `hash_sample_condition`. Rows are labelled with
    the first matching `defect_type`.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        defect_conditions: Sequence[tuple[Defect, str]],
        run: Run,
    ) -> None:
        super().__init__(namespace, name)
        self._hits = defect_conditions
        self._run = run
        self.damaged = BatchPartitionedTable(namespace, name)
        self.manifest = BatchPartitionedTable(namespace, f"{name}_manifest")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        defect_type_expr = first_match(
            {defect.defect_type: condition for defect, condition in self._hits}
        )
        with cached(batch_df):
            labelled_df = batch_df.select(
                "*", *alias_columns(defect_type=defect_type_expr)
            )
            mutated_df = apply_mutations(
                labelled_df,
                [(defect.damage, condition) for defect, condition in self._hits],
            )
            impacts = measure_impacts(batch_df, self._hits)
            manifest_df = build_manifest_rows(batch_df.sparkSession, impacts, self._run)
            write_batch_outputs(
                {self.damaged: mutated_df, self.manifest: manifest_df}, batch_id
            )

    def result(self) -> DataFrame:
        return self.damaged.read()
