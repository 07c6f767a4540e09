"""Tests for data quality checks and comparisons, using inline test data."""

from datetime import date, datetime
from math import nan

import pytest
from pyspark.sql.functions import col

from tableproof.operators.checks.outliers import (
    compute_sigma_clipped_ranges,
    find_mad_outliers,
)
from tableproof.operators.checks.relations import (
    ForeignKey,
    count_orphans,
    find_key_gaps,
    orphan_rows,
)
from tableproof.operators.checks.rows import (
    compare_row_counts,
    count_violations,
    find_violating_keys,
)
from tableproof.operators.checks.rule_counts import evaluate_rules
from tableproof.operators.checks.rules import Rule
from tableproof.operators.checks.sampling import sample_violating_keys
from tableproof.operators.checks.screening import KeyMembershipFilter
from tableproof.operators.monitoring.changes import upsert
from tableproof.operators.monitoring.drift import compute_monthly_drift
from tests.support import collect_by_key, collect_sorted_rows

RELATION = ForeignKey("child", "parent_id", "parent", "id")


def test_row_count_check_passes_fails_or_is_null_without_expected_count(table):
    tables = dict.fromkeys("abc", table("x int", 1, 1))
    result_df = compare_row_counts(tables, {"a": 2, "b": 3})
    assert collect_sorted_rows(result_df) == [
        ("a", 2, 2, True),
        ("b", 2, 3, False),
        ("c", 2, None, None),
    ]


def test_accepts_sql_or_column_conditions_and_null_is_not_a_violation(table):
    checks = {"low": "x <= 0", "it's high": col("x") > 9}
    assert collect_sorted_rows(
        count_violations(table("x int", 0, 1, None), checks)
    ) == [
        ("it's high", 3, 0, 1, True),
        ("low", 3, 1, 1, False),
    ]


@pytest.mark.parametrize(
    ("ignore_nulls", "orphans"), [(False, [None, 3, 3]), (True, [3, 3])]
)
def test_null_keys_are_orphans_unless_ignored(table, ignore_nulls, orphans):
    tables = {
        "child": table("parent_id int", 1, 3, 3, None),
        "parent": table("id bigint", 1, 1, None),
    }
    assert [
        key
        for (key,) in collect_sorted_rows(orphan_rows(tables, RELATION, ignore_nulls))
    ] == orphans
    summary = count_orphans(tables, [RELATION], ignore_nulls).first()
    assert summary[3:] == (4, len(orphans), 1, 1, False)


def test_finds_large_key_gaps_at_bigint_limits(table):
    min_bigint, max_bigint = -(2**63), 2**63 - 1
    tables = {
        "parent": table("id bigint", min_bigint, min_bigint + 1, -1, max_bigint),
        "child": table("parent_id bigint", 5, 5, 6, -1),
    }
    assert collect_sorted_rows(find_key_gaps(tables, RELATION)) == [
        (min_bigint + 2, -2, max_bigint - 2, 0, 0),
        (0, max_bigint - 1, max_bigint, 3, 2),
    ]


def test_membership_filter_has_low_false_positive_rate(spark):
    def create_keys_df(count):
        return spark.range(count).selectExpr("concat('key', id) AS word")

    absent_keys = (
        KeyMembershipFilter.of(create_keys_df(20_000), "word")
        .absent_keys(create_keys_df(25_000), "word")
        .collect()
    )
    assert (
        all(int(row.word[3:]) >= 20_000 for row in absent_keys)
        and len(absent_keys) >= 4950
    )


def test_sampling_is_independent_of_row_order_and_duplicates(spark):
    def collect_sample(df):
        return collect_sorted_rows(
            sample_violating_keys(
                find_violating_keys(df, "id", {"odd": "id % 2 = 1"}), 5, seed=1
            )
        )

    df = spark.range(500)
    assert collect_sample(df) == collect_sample(
        df.union(df.filter("id < 100")).repartition(5)
    )


@pytest.mark.parametrize("size", [11, 60_001])
def test_finds_mad_outliers_in_small_and_large_groups(spark, size):
    inliers_df = spark.range(size).selectExpr("'a' AS g", "id AS x")
    edge_cases_df = spark.sql(
        "VALUES ('a', 9000000), ('a', NULL), ('few', 1), ('few', 900), (NULL, 5)"
    )
    expected = ("a", 9_000_000, size // 2, (size + 1) // 4, size + 1)
    assert collect_sorted_rows(
        find_mad_outliers(inliers_df.union(edge_cases_df), "g", "x")
    ) == [expected]


def test_sigma_clipping_keeps_boundary_values_and_handles_extreme_outliers(table):
    groups = {
        "on the bound": [0.1] * 9 + [7.3],
        "equal": [0.1] * 3,
        None: [1e-3, 2e-3, 3e-3] * 10 + [9e8, nan, None],
    }
    df = table(
        "g string, x double", *[(g, x) for g, values in groups.items() for x in values]
    )
    actual = collect_by_key(compute_sigma_clipped_ranges(df, "g", "x"), "g")
    assert actual["on the bound"].dropped_rows == 0
    assert (actual["equal"].mean_value, actual["equal"].stddev_value) == (0.1, 0.0)
    assert actual[None][1:6] == (1, 30, 1, 1e-3, 3e-3)
    assert actual[None].stddev_value == pytest.approx((2 / 3) ** 0.5 * 1e-3, rel=1e-9)


def test_invalid_rules_report_error_messages(table):
    rules = [
        Rule(1, "t", "x", "allowed"),
        Rule(2, "t", "y", "unique"),
        Rule(3, "t", "x", "unique"),
    ]
    assert collect_sorted_rows(evaluate_rules({"t": table("x int")}, rules)) == [
        (1, None, None, "invalid", "allowed does not apply to int"),
        (2, None, None, "invalid", "no column t.y"),
        (3, 0, 0, "pass", None),
    ]


def test_upsert_compares_values_with_null_safe_equality(table):
    target_df = table("k int, v string", (0, None), (1, None), (2, "kept"))
    source_df = table("k int, v string", (0, "new"), (1, None), (3, None))
    assert collect_sorted_rows(upsert(target_df, source_df, ["k"])) == [
        (0, "new", "updated"),
        (1, None, "unchanged"),
        (2, "kept", "unchanged"),
        (3, None, "inserted"),
    ]


def test_drift_ranges_from_zero_to_one_and_is_null_without_baseline_or_current_data(
    table,
):
    monthly_values = [(1, None, 1.0), (2, None, 1.0), (3, "new", 0.5), (4, None, nan)]
    rows = [(datetime(2025, month, 1), kind, x) for month, kind, x in monthly_values]
    df = table("at timestamp_ntz, kind string, x double", *rows)
    assert collect_sorted_rows(
        compute_monthly_drift(df, "at", datetime(2025, 2, 1), "kind", "x")
    ) == [
        (date(2025, 2, 1), 1, 0.0, 0.0),
        (date(2025, 3, 1), 1, 1.0, 1.0),
        (date(2025, 4, 1), 1, 0.0, None),
    ]
    no_baseline_df = compute_monthly_drift(df, "at", datetime(2020, 1, 1), "kind", "x")
    assert {row[2:] for row in no_baseline_df.collect()} == {(None, None)}
