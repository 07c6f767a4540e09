"""Tests for the scalar SQL expression helpers."""

from datetime import date, datetime
from decimal import Decimal
from math import inf, nan

import pytest

from tableproof.functions import expressions, numbers, text, times
from tableproof.functions.expressions import literal


@pytest.fixture
def evaluate(spark):
    def evaluate_exprs(*exprs):
        return list(spark.range(1).selectExpr(*exprs).first())

    return evaluate_exprs


def test_literals_round_trip(evaluate):
    values = [
        None,
        True,
        -(2**63),
        0.1,
        -inf,
        Decimal("-12.50"),
        date(2024, 2, 29),
        datetime(2024, 3, 10, 2, 30, 0, 1),
        b"\x00\xff",
        "it's \\u0041 ${env:HOME} \"\n\x00 \U0001f600 %_ \\%",
        ["a", None],
    ]
    assert evaluate(*map(literal, values)) == values


def test_literal_rejects_unsupported_types():
    with pytest.raises(TypeError):
        literal({"a": 1})


def test_predicate_helpers_treat_null_as_false(evaluate):
    cases = {"a": "NULL = 1", "b": "true", "c": "false", "d": "true"}
    assert evaluate(
        expressions.is_one_of("NULL", [1]),
        expressions.is_one_of("2", [1, None]),
        expressions.is_one_of("1", []),
        expressions.any_of(["NULL = 1", "false"]),
        expressions.first_match(cases),
        expressions.all_matches(cases),
        expressions.bitmask(list(cases.values())),
    ) == [False, False, False, False, "b", ["b", "d"], 0b1010]


def test_cents_rounds_half_away_from_zero(evaluate):
    expected = {
        0.125: 13,
        -0.125: -13,
        1.005: 100,
        19.99: 1999,
        1e7: None,
        nan: None,
        None: None,
    }
    actual = evaluate(*[numbers.cents(literal(amount), 1e7) for amount in expected])
    assert actual == list(expected.values())


def test_powers_of_two_are_exact_for_large_counts(evaluate):
    counts = [0, 1, 7, 8, 2**62 - 1]
    assert evaluate(*[numbers.power_of_two_floor(f"{n}L") for n in counts]) == [
        0,
        1,
        4,
        8,
        2**61,
    ]


def test_time_arithmetic_ignores_dst_transitions(evaluate):
    before_dst = literal(datetime(2024, 3, 10, 1))
    in_dst_gap = literal(datetime(2024, 3, 10, 2, 30, 0, 1))
    max_timestamp = literal(datetime.max)
    assert evaluate(
        times.seconds_between(before_dst, in_dst_gap),
        times.seconds_between(in_dst_gap, before_dst),
        times.month_of(in_dst_gap),
        times.add_micros(times.EPOCH, times.micros_between(times.EPOCH, max_timestamp)),
    ) == [5400, -5401, date(2024, 3, 1), datetime.max]


def test_text_functions_recognize_only_ascii_letters(evaluate):
    assert evaluate(
        text.shape("'Ab.cd12@x.test é'"),
        text.lower_ascii("'ÉK'"),
        text.is_placeholder("'  N/A '"),
        text.is_placeholder(literal("un\N{KELVIN SIGN}nown")),
        text.matches_whole(literal("12\n"), "[0-9]+"),
    ) == ["Aa.a9@a.a é", "Ék", True, False, False]


def test_email_errors_are_reported_in_priority_order(evaluate):
    # Synthetic email addresses.
    expected = {
        "A+b_c-d.e@x.test": None,
        "": "missing",
        " " * 255: "too_long",
        "a@@x.test\n": "bad_character",
        "a@@x.test": "at_count",
        "a..b@test": "bad_local",
        "a@x..test": "bad_domain",
    }
    actual = evaluate(*[text.email_error_reason(literal(email)) for email in expected])
    assert actual == list(expected.values())
