"""Violation rates over multi-day sliding windows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, window

from tableproof.functions.expressions import any_of, alias_columns, quoted
from tableproof.sources.namespace import Namespace
from tableproof.streaming.job import StreamJob


class WindowedChecks(StreamJob):
    """Maintains the table `name`, with one row per midnight-aligned sliding window of `days` days.

    Each row has the `row_count`, a violation count per check, the number of `faulty_rows` that
    fail any check, and an `alert` flag set when their percentage exceeds `alert_percent`. The
    state holds one row per calendar day, so it stays small without eviction, and rows are counted
    once instead of once per window.
    """

    output_mode = "complete"

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        time: str,
        checks: Mapping[str, str],
        days: int = 7,
        alert_percent: int = 5,
    ) -> None:
        super().__init__(namespace, name)
        self._time = time
        self._days = days
        self._alert_percent = alert_percent
        self._counted = {
            "row_count": "true",
            **checks,
            "faulty_rows": any_of(checks.values()),
        }

    def prepare(self, stream: DataFrame) -> DataFrame:
        count_exprs = {
            name: f"count_if({condition})" for name, condition in self._counted.items()
        }
        return stream.groupBy(*alias_columns(day=f"date({quoted(self._time)})")).agg(
            *alias_columns(**count_exprs)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        sliding_window = window(
            col("day").cast("timestamp_ntz"), f"{self._days} days", "1 day"
        )
        sum_exprs = {name: f"sum({quoted(name)})" for name in self._counted}
        windows_df = (
            batch_df.groupBy(sliding_window)
            .agg(*alias_columns(**sum_exprs))
            .selectExpr(
                "window.start AS window_start",
                *map(quoted, sum_exprs),
                f"100 * faulty_rows > {self._alert_percent} * row_count AS alert",
            )
        )
        self.namespace.replace(self.name, windows_df)

    def result(self) -> DataFrame:
        return self.namespace.read(self.name)
