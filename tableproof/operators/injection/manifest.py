"""Defect definitions and the manifest that records each defect's impact."""

from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tableproof.functions.times import utc_now
from tableproof.operators.injection.damage import Mutation
from tableproof.sources.values import create_local_dataframe

MANIFEST_SCHEMA = """
    defect_id string, table_name string, column_name string, defect_type string,
    affected_row_count bigint, injection_run_id string, injected_at timestamp_ntz,
    requested_key_count bigint, selected_key_count bigint
"""


@dataclass(frozen=True)
class Defect:
    """A named mutation of one table. It affects all rows with a given `key` value or none."""

    defect_id: str
    defect_type: str
    table: str
    key: str
    damage: Mutation


@dataclass(frozen=True)
class Run:
    """An injection run. All of its manifest rows share the same run ID and timestamp."""

    run_id: str = "run_001"
    injected_at: datetime = field(default_factory=utc_now)

    @property
    def utc_time(self) -> datetime:
        """`injected_at` as a naive UTC datetime. A naive input is assumed to be UTC."""
        timestamp = self.injected_at
        return (
            timestamp.astimezone(UTC).replace(tzinfo=None)
            if timestamp.tzinfo
            else timestamp
        )


@dataclass(frozen=True)
class DefectImpact:
    """A defect's affected row and key counts. Rule-based selection has no requested key count."""

    defect: Defect
    row_count: int
    key_count: int
    requested_key_count: int | None = None


def build_manifest_rows(
    spark: SparkSession, impacts: Iterable[DefectImpact], run: Run
) -> DataFrame:
    """Build one manifest row per defect, in a single partition so an append writes one file.

    `affected_row_count` is the actual number of input rows with the selected keys, whether or
    not the mutation changes their values.
    """
    rows = [
        (
            impact.defect.defect_id,
            impact.defect.table,
            ",".join(impact.defect.damage.columns(impact.defect.key)),
            impact.defect.defect_type,
            impact.row_count,
            run.run_id,
            run.utc_time,
            impact.requested_key_count,
            impact.key_count,
        )
        for impact in impacts
    ]
    return create_local_dataframe(spark, rows, MANIFEST_SCHEMA).coalesce(1)
