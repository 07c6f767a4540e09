"""Tests for duplicate event and fault period detection, including brute-force comparisons."""

import random
from datetime import datetime, timedelta
from fractions import Fraction

import pytest

from tableproof.operators.checks.recurrence import find_duplicate_events
from tableproof.operators.monitoring.periods import find_fault_periods
from tableproof.plans.monitoring.orders import locate_fault_periods
from tests.support import assert_same_rows, collect_sorted_rows

START = datetime(2024, 3, 10)


def test_duplicate_event_matches_earliest_event_with_different_id_in_window(table):
    rng = random.Random(1)
    window = timedelta(seconds=300)
    events = [
        (
            rng.randrange(3),
            START
            + timedelta(
                seconds=100 * rng.randrange(150), microseconds=rng.randrange(2)
            ),
            rng.choice(["a", None]),
        )
        for _ in range(300)
    ]
    expected = []
    for event_id, event_time, kind in set(events):
        earlier_events = [
            (other_time, other_id)
            for other_id, other_time, other_kind in events
            if other_kind == kind and other_id != event_id
            if other_time >= event_time - window
            and (other_time, other_id) < (event_time, event_id)
        ]
        expected += (
            [(event_id, event_time, kind, *min(earlier_events)[::-1])]
            if earlier_events
            else []
        )
    invalid_events = [(None, START, "a"), (1, None, "a")]
    df = table("id int, at timestamp_ntz, kind string", *events, *invalid_events)
    assert_same_rows(
        find_duplicate_events(df, "id", "at", ["kind"], window).collect(), expected
    )


@pytest.mark.parametrize("seed", range(4))
def test_fault_periods_match_brute_force(table, seed):
    rng = random.Random(seed)
    daily_violations = {
        day: rng.choice([0] * 9 + [4, 8]) for day in sorted(rng.sample(range(90), 60))
    }
    base_rate, remaining_days, expected = (
        Fraction(sum(daily_violations.values()), 8 * len(daily_violations)),
        set(range(90)),
        [],
    )

    def score_period(start, end):
        counts = [
            count for day, count in daily_violations.items() if start <= day <= end
        ]
        return (
            2 * base_rate * 8 * len(counts) - sum(counts),
            end - start,
            start,
            end,
            8 * len(counts),
            sum(counts),
        )

    while True:
        candidates = [
            (a, b)
            for a in remaining_days
            for b in remaining_days
            if a <= b and remaining_days >= set(range(a, b))
        ]
        negated_excess, _, start, end, row_count, violations = min(
            score_period(*period) for period in candidates
        )
        if -negated_excess < 3:
            break
        date_bounds = (START.date() + timedelta(day) for day in (start, end))
        expected.append(
            (
                "bad",
                len(expected) + 1,
                *date_bounds,
                row_count,
                violations,
                float(violations / base_rate / row_count),
            )
        )
        remaining_days -= set(range(start, end + 1))
    rows = [
        (START + timedelta(day), n < count)
        for day, count in daily_violations.items()
        for n in range(8)
    ]
    checks = {"bad": "bad", "never": "false"}
    periods_df = find_fault_periods(
        table("at timestamp_ntz, bad boolean", *rows), "at", checks
    )
    assert len(expected) > 1
    assert_same_rows(periods_df.collect(), expected)


@pytest.mark.parametrize(("clean_rows", "periods"), [(28, 1), (27, 0)])
def test_fault_period_requires_at_least_three_excess_violations(
    table, clean_rows, periods
):
    rows = [(START, True)] * 4 + [(None, None)] * clean_rows
    df = table("at timestamp_ntz, bad boolean", *rows)
    expected_period = ("c", 1, START.date(), START.date(), 4, 4, 8.0)
    assert (
        collect_sorted_rows(find_fault_periods(df, "at", {"c": "bad"}))
        == [expected_period] * periods
    )
    assert find_fault_periods(df.limit(0), "at", {"c": "bad"}).isEmpty()


def test_sample_orders_have_fault_periods_with_lift_above_two(spark, sample_folder):
    periods = locate_fault_periods(spark, sample_folder).collect()
    assert periods and all(
        period.lift > 2 and period.violation_count > 3 for period in periods
    )
