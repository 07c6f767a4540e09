"""Detect events that recur under a new id within a short interval, such as duplicate charges."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from tableproof.functions.expressions import alias_columns, quoted, named_struct
from tableproof.functions.times import EPOCH, add_micros, to_micros, periods_between
from tableproof.operators.joins import filter_duplicate_candidates


def find_duplicate_events(
    events: DataFrame,
    id_col: str,
    time_col: str,
    match_cols: Sequence[str],
    lookback: timedelta,
) -> DataFrame:
    """Return duplicate events with the `earlier_id` and `earlier_time` of their earliest match.

    An event is a duplicate if one with a different id and the same `match_cols` (null-safe)
    occurred at most `lookback` earlier. On timestamp ties, the lower id comes first. Identical
    rows are deduplicated, and rows with a null id or timestamp are ignored.

    To avoid a self-join, each event emits a probe row at the start of its lookback interval, and
    one pass in descending time order matches each probe to the next event. Time is split into
    buckets of length `lookback`, so a task sorts at most two buckets of a group at once.
    """
    if lookback <= timedelta(0):
        raise ValueError(f"the reach must be positive, not {lookback}")
    event_id = quoted(id_col)
    event_time = quoted(time_col)
    valid_events = events.filter(f"{event_id} IS NOT NULL AND {event_time} IS NOT NULL")
    bucketed_events = (
        filter_duplicate_candidates(valid_events, match_cols)
        .distinct()
        .select(
            "*",
            *alias_columns(
                _own=named_struct(time=event_time, id=event_id),
                _in=periods_between(EPOCH, event_time, lookback),
            ),
        )
    )
    lookback_start = add_micros(event_time, f"-{to_micros(lookback)}L")
    events_and_probes = bucketed_events.selectExpr(
        "*",
        f"stack(3, _in, {event_time}, _own, _in - 1, {event_time}, _own, _in - 1, {lookback_start}, NULL)"
        " AS (_slot, _at, _event)",
    )
    descending_window = (
        f"OVER (PARTITION BY {', '.join(map(quoted, match_cols))}, _slot "
        "ORDER BY _at DESC, _event DESC NULLS LAST "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    next_with_different_id = (
        f"last(if(_event.id <> _next.id, _next, NULL), true) {descending_window}"
    )
    duplicates = (
        events_and_probes.select(
            "*", *alias_columns(_next=f"last(_event, true) {descending_window}")
        )
        .select(
            "*",
            *alias_columns(
                _earlier=f"if(_next.id <> _own.id, _next, {next_with_different_id})"
            ),
        )
        .filter("_event IS NULL AND _earlier < _own")
    )
    earlier_cols = alias_columns(earlier_id="_earlier.id", earlier_time="_earlier.time")
    return duplicates.select(*map(quoted, events.columns), *earlier_cols)
