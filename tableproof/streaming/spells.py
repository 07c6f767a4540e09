"""Sessionization of events by source, including the inactivity gaps between sessions."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame

from tableproof.functions.expressions import alias_columns, quoted
from tableproof.functions.times import (
    EPOCH,
    to_micros,
    micros_between,
    periods_between,
    seconds_between,
)
from tableproof.sources.namespace import Namespace
from tableproof.streaming.job import StreamJob


class Sessionizer(StreamJob):
    """Maintains the table `name`, with one row per source and session.

    A gap longer than `max_gap` ends a session. Each session has a `spell_start`, a `spell_end`,
    a count per entry in `count_conditions`, and the `silent_seconds` since the previous session.

    The state holds one row per source and time bucket of length `max_gap`, since rows in one
    bucket always share a session. Unlike a session window, this pre-aggregates high-volume
    sources before the shuffle. A late row that bridges two sessions merges them in the next
    batch. Every batch rewrites all sessions, which suits low-cardinality sources such as
    channels, but not millions of devices.
    """

    output_mode = "complete"

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        source: str,
        time: str,
        max_gap: timedelta,
        count_conditions: Mapping[str, str],
    ) -> None:
        super().__init__(namespace, name)
        self._source = quoted(source)
        self._time = quoted(time)
        self._max_pause = max_gap
        self._counters = count_conditions

    def prepare(self, stream: DataFrame) -> DataFrame:
        count_exprs = {
            name: f"count_if({condition})" for name, condition in self._counters.items()
        }
        return (
            stream.filter(f"{self._time} IS NOT NULL")
            .groupBy(
                self._source,
                *alias_columns(
                    slot=periods_between(EPOCH, self._time, self._max_pause)
                ),
            )
            .agg(
                *alias_columns(
                    first_at=f"min({self._time})",
                    last_at=f"max({self._time})",
                    **count_exprs,
                )
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        over_clause = f"OVER (PARTITION BY {self._source} ORDER BY slot)"
        exceeds_gap = f"{micros_between('previous_at', 'first_at')} > {to_micros(self._max_pause)}"
        gap_seconds = (
            f"if({exceeds_gap}, {seconds_between('previous_at', 'first_at')}, NULL)"
        )
        sessions_df = (
            batch_df.select(
                "*", *alias_columns(previous_at=f"lag(last_at) {over_clause}")
            )
            .select(
                "*", *alias_columns(spell_no=f"count_if({exceeds_gap}) {over_clause}")
            )
            .groupBy(self._source, "spell_no")
            .agg(
                *alias_columns(
                    spell_start="min(first_at)",
                    spell_end="max(last_at)",
                    **{name: f"sum({quoted(name)})" for name in self._counters},
                    silent_seconds=f"max({gap_seconds})",
                )
            )
        )
        self.namespace.replace(self.name, sessions_df.drop("spell_no"))

    def result(self) -> DataFrame:
        return self.namespace.read(self.name)
