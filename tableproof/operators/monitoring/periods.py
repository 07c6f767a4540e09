"""Detect date ranges in which a check's violation rate is unusually high."""

from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from heapq import heappop, heappush
from typing import NamedTuple

from pyspark.sql import DataFrame

from tableproof.functions.expressions import alias_columns, quoted
from tableproof.operators.frames import collect_at_most
from tableproof.sources.values import create_local_dataframe

_CALENDAR_DAYS = date.max.toordinal() + 1
_PERIOD_SCHEMA = """
    check_name string, period_no int, first_day date, last_day date,
    row_count bigint, violation_count bigint, lift double
"""


class _Period(NamedTuple):
    """A candidate period. Field order defines selection priority."""

    negated_excess: int
    length: int
    start: int
    stop: int


def find_fault_periods(
    df: DataFrame,
    time_col: str,
    checks: Mapping[str, str],
    rate_factor: int = 2,
    min_excess: int = 3,
) -> DataFrame:
    """Return the non-overlapping periods with the most excess violations for each check.

    Excess is the number of violations beyond those expected at `rate_factor` times the check's
    overall rate. Periods are selected greedily by highest excess, as long as it is at least
    `min_excess`. Ties go to the shortest period, then the earliest. `lift` is the period's
    violation rate divided by the overall rate. Rows with a null timestamp count only toward
    the overall rate.

    A single scan aggregates the table to one row per day. Selection then runs on the driver
    using integer arithmetic.
    """
    violations_expr = (
        f"array({', '.join(f'count_if({condition})' for condition in checks.values())})"
    )
    daily_df = df.groupBy(*alias_columns(day=f"date({quoted(time_col)})")).agg(
        *alias_columns(rows="count(*)", violations=violations_expr)
    )
    daily_rows = collect_at_most(daily_df, _CALENDAR_DAYS, "days")
    dated_rows = sorted(
        (row for row in daily_rows if row["day"]), key=lambda row: row["day"]
    )
    days = [row["day"] for row in dated_rows]
    row_counts = [row["rows"] for row in dated_rows]
    total_rows = sum(row["rows"] for row in daily_rows)
    periods = []
    for index, check_name in enumerate(checks):
        violation_counts = [row["violations"][index] for row in dated_rows]
        total_violations = sum(row["violations"][index] for row in daily_rows)
        excess = [
            v * total_rows - rate_factor * total_violations * n
            for v, n in zip(violation_counts, row_counts)
        ]
        for period_no, period in enumerate(
            _select_disjoint_periods(days, excess, min_excess * total_rows), 1
        ):
            row_count = sum(row_counts[period])
            violation_count = sum(violation_counts[period])
            lift = violation_count * total_rows / (row_count * total_violations)
            date_bounds = days[period.start], days[period.stop - 1]
            periods.append(
                (check_name, period_no, *date_bounds, row_count, violation_count, lift)
            )
    return create_local_dataframe(df.sparkSession, periods, _PERIOD_SCHEMA)


def _select_disjoint_periods(
    days: Sequence[date], excess: Sequence[int], min_excess: int
) -> Iterator[slice]:
    """Greedily yield the best period, then search the remaining ranges on either side of it."""
    candidates: list[tuple[_Period, range]] = []

    def push_best_candidate(search_range: range) -> None:
        best = min(_best_period_per_end_day(days, excess, search_range), default=None)
        if best and -best.negated_excess >= max(min_excess, 1):
            heappush(candidates, (best, search_range))

    push_best_candidate(range(len(days)))
    while candidates:
        best, search_range = heappop(candidates)
        yield slice(best.start, best.stop)
        push_best_candidate(range(search_range.start, best.start))
        push_best_candidate(range(best.stop, search_range.stop))


def _best_period_per_end_day(
    days: Sequence[date], excess: Sequence[int], search_range: range
) -> Iterator[_Period]:
    start, total = search_range.start, 0
    for end in search_range:
        if total <= 0:
            start, total = end, 0
        total += excess[end]
        yield _Period(-total, (days[end] - days[start]).days, start, end + 1)
