"""Tests for operator boundary conditions, with hand-computed expected results."""

from datetime import date, datetime, timedelta
from math import nan

import pytest

from tableproof.operators.checks.reconciliation import (
    reconcile_order_totals,
    reconcile_rows,
)
from tableproof.operators.checks.relations import (
    ForeignKey,
    find_rows_before_parent,
    compute_fanout_histogram,
)
from tableproof.operators.checks.rows import find_violating_keys, find_violating_rows
from tableproof.operators.checks.schemas import check_declared_fields
from tableproof.operators.checks.uniqueness import find_duplicate_keys
from tableproof.operators.checks.values import find_disallowed_values
from tableproof.operators.discovery.backtest import backtest_rules, derive_strict_rules
from tableproof.operators.discovery.conditions import conditional_rules
from tableproof.operators.discovery.suggestions import propose_rules
from tableproof.operators.feeds import infer_field_types
from tableproof.operators.injection.damage import DuplicateRow, set_value
from tableproof.operators.injection.evaluation import (
    compute_profile_deltas,
    score_detectors,
    measure_side_effects,
)
from tableproof.operators.injection.keys import KeyWindow
from tableproof.operators.injection.manifest import Defect
from tableproof.operators.injection.shares import flag_every_nth_key
from tableproof.operators.injection.windows import Injection
from tableproof.operators.monitoring.changes import count_row_changes, diff_by_key
from tableproof.operators.monitoring.slices import find_high_lift_slices
from tableproof.operators.monitoring.volume import compute_daily_volume
from tableproof.operators.profiling.nulls import count_null_patterns
from tableproof.operators.profiling.numeric import equal_depth_histograms
from tableproof.operators.profiling.text import (
    measure_text_quality,
    find_top_text_patterns,
)
from tableproof.plans.monitoring.orders import monitor_daily_loads
from tests.support import collect_by_key, collect_sorted_rows

NOON = datetime(2025, 1, 1, 12)
MICROSECOND = timedelta(microseconds=1)
RELATION = ForeignKey("child", "k", "parent")


def collect_profile_metrics(profile_df):
    return collect_sorted_rows(profile_df.drop("table_name", "column_name"))


def test_fanout_buckets_start_at_powers_of_two(table):
    child_df = table("k int", 2, 3, 3, 4, 4, 4, 5, 5, 5, 6, 6, 6, 6, *[99] * 9, None)
    tables = {"child": child_df, "parent": table("k int", 1, 1, 2, 3, 4, 5, 6)}
    assert [
        row[2:]
        for row in collect_sorted_rows(compute_fanout_histogram(tables, [RELATION]))
    ] == [
        (0, 1, 0, 0, 1),
        (1, 1, 1, 1, 2),
        (2, 3, 8, 3, 4),
        (4, 1, 4, 4, 6),
    ]


def test_child_row_is_flagged_only_if_it_predates_earliest_parent_row(table):
    child_rows = [
        (1, 7, NOON),
        (2, 7, NOON - MICROSECOND),
        (3, 7, NOON - timedelta(seconds=90.5)),
    ]
    tables = {
        "child": table(
            "id int, k int, at timestamp_ntz", *child_rows, (4, 8, NOON), (5, 7, None)
        ),
        "parent": table(
            "k int, at timestamp_ntz", (7, NOON), (7, NOON + timedelta(1)), (8, None)
        ),
    }
    early_df = find_rows_before_parent(tables, RELATION, "id", "at", "at")
    assert collect_sorted_rows(early_df.select("child_key", "seconds_early")) == [
        (2, 0),
        (3, 90),
    ]


def test_order_reconciliation_has_one_cent_tolerance(table):
    items = [*((order_id, 3, 3.35) for order_id in range(1, 7)), (8, 1, nan)]
    payments = [(1, 10.04), (2, 10.03), (3, 10.06), (4, 10.07), (5, 10.05), (5, 10.05)]
    balances_df = reconcile_order_totals(
        table("order_id int, quantity int, unit_price double", *items),
        table("order_id int, amount double", *payments, (7, 1.0), (8, 1.0)),
    )
    expected_statuses = [
        None,
        "underpaid",
        None,
        "overpaid",
        None,
        "no_payment",
        "no_items",
        "incomplete",
    ]
    assert [row[-1] for row in collect_sorted_rows(balances_df)] == expected_statuses
    assert collect_sorted_rows(balances_df)[1] == (2, 1, 1, 0, 1005, 1003, "underpaid")


def test_source_row_counts_as_loaded_if_any_target_version_matches(table):
    source_df = table("k int, v int", (1, None), (1, 5), (1, 5), (2, 1), (None, 1))
    target_df = table("k int, v int", (1, None), (1, 6), (3, 1), (None, 1))
    assert collect_sorted_rows(reconcile_rows(source_df, target_df, "k", ["v"])) == [
        (None, 1, "not_loaded"),
        (1, None, "loaded"),
        *[(1, 5, "loaded_differently")] * 2,
        (2, 1, "not_loaded"),
    ]


def test_declared_fields_get_first_matching_status(table):
    fields_df = table(
        "field_id int, table_name string, column_name string, "
        "data_type string, is_required boolean",
        (1, "t", "a", "int", True),
        (2, "t", "a", "int", False),
        (3, "t", "a", "bigint", True),
        (4, "t", "B", "int", False),
        (5, "other", "a", "int", False),
    )
    checked_df = check_declared_fields(
        {"t": table("a int, b int", (None, 1))}, fields_df
    )
    expected_statuses = [
        "undeclared",
        "has_nulls",
        "ok",
        "wrong_type",
        "missing_column",
        "missing_table",
    ]
    assert [row[-1] for row in collect_sorted_rows(checked_df)] == expected_statuses


def test_suggestions_correct_only_surrounding_spaces_and_ascii_case(table):
    rows = [(1, "IS"), (3, " is "), (2, " is "), (2, " is "), (4, "ıs"), (5, None)]
    disallowed_df = find_disallowed_values(
        table("k int, v string", *rows), "v", ["IS"], "k"
    )
    assert collect_sorted_rows(disallowed_df) == [
        (" is ", 3, 2, 2, "IS"),
        ("ıs", 1, 1, 4, None),
    ]


def test_duplicate_keys_distinguish_exact_duplicates_from_conflicting_rows(table):
    rows = [(1, 1, "x"), *[(2, 1, None)] * 2, (3, 1, "x"), (3, 1, None), (3, 1, None)]
    duplicates_df = find_duplicate_keys(
        table("k int, a int, b string", *rows, *[(None, 0, "")] * 2), "k"
    )
    assert collect_sorted_rows(duplicates_df) == [(2, 2, 1, ""), (3, 3, 2, "b")]


def test_row_is_reported_once_per_violated_check(table):
    violations_df = find_violating_rows(
        table("n int", -1, 0, 1, None), {"low": "n <= 0", "negative": "n < 0"}
    )
    assert collect_sorted_rows(violations_df) == [
        ("low", -1),
        ("low", 0),
        ("negative", -1),
    ]


def test_differences_by_key_and_by_row(table):
    schema = "k int, a int, b int"
    before_df = table(schema, (1, 1, None), (2, 1, 1), (3, 1, 1), (4, 1, 1))
    after_df = table(
        schema, (1, 1, None), (2, 1, None), (3, 1, 1), (3, 1, 1), (5, 1, 1)
    )
    assert collect_sorted_rows(diff_by_key(before_df, after_df, "k")) == [
        (2, "changed", 1, "b"),
        (3, "duplicated", 2, None),
        (4, "removed", 0, None),
        (5, "added", 1, None),
    ]
    assert collect_sorted_rows(count_row_changes(before_df, after_df)) == [(5, 3, 2)]


@pytest.mark.parametrize(
    ("last_day", "alert"), [(1, "low"), (2, "ok"), (8, "ok"), (9, "high")]
)
def test_volume_alerts_start_on_day_29_and_require_more_than_twofold_change(
    table, last_day, alert
):
    counts = [4] * 26 + [8, 0, last_day]
    timestamps = [
        NOON + timedelta(day) for day, count in enumerate(counts) for _ in range(count)
    ]
    daily_volumes = collect_sorted_rows(
        compute_daily_volume(table("at timestamp_ntz", *timestamps, None), "at", {})
    )
    assert daily_volumes[27] == (date(2025, 1, 28), 0, None, None)
    assert daily_volumes[28:] == [(date(2025, 1, 29), last_day, 112, alert)]


def test_load_after_exactly_48_hours_is_not_late(spark, table, tmp_path):
    cutoff = NOON - timedelta(hours=48)
    rows = [(1, cutoff, NOON), (1, cutoff - MICROSECOND, NOON), (None, None, NOON)]
    orders_df = table(
        "customer_id int, order_date timestamp_ntz, load_ts timestamp_ntz", *rows
    )
    orders_df.write.parquet(str(tmp_path / "retail_orders.parquet"))
    (metrics,) = monitor_daily_loads(spark, str(tmp_path)).collect()
    assert (metrics.row_count, metrics.null_customer_rows, metrics.late_rows) == (
        3,
        1,
        1,
    )


@pytest.mark.parametrize(("other_clean_rows", "slices"), [(7, 1), (6, 0)])
def test_slice_requires_lift_of_at_least_two(table, other_clean_rows, slices):
    rows = (
        [(None, True), (None, False)] * 2
        + [("once", True)]
        + [("b", False)] * other_clean_rows
    )
    slices_df = find_high_lift_slices(
        table("d string, bad boolean", *rows), "bad", ["d"]
    )
    assert collect_sorted_rows(slices_df) == [("d", None, 4, 2, 2.0)] * slices


def test_rule_proposal_thresholds_are_inclusive(spark):
    df = spark.range(100).selectExpr(
        "if(id < 2, NULL, true) AS filled_98",
        "if(id < 3, NULL, true) AS filled_97",
        "id % 95 AS distinct_95",
        "id % 94 AS distinct_94",
        "CASE WHEN id < 5 THEN string(id) WHEN id < 7 THEN 'b' ELSE 'a' END AS common_95",
        "if(id < 6, string(id), 'a') AS common_94",
        "int(id) AS measure",
    )
    rules = collect_by_key(propose_rules({"t": df}), "column_name", "rule_type")
    assert rules["filled_98", "not_null"].violation_count == 2
    assert ("filled_97", "not_null") not in rules
    assert {
        key: tuple(row[3:]) for key, row in rules.items() if key[1] != "not_null"
    } == {
        ("distinct_95", "unique"): (None, None, None, 5),
        ("common_95", "allowed"): (None, None, "a,b", 5),
        ("measure", "between"): (0.0, 98.0, None, 1),
    }


def test_strict_rule_bounds_are_inclusive(table):
    baseline_df = table("k int, s string", (1, "a"), (2, "a"), (3, None), (4, "b"))
    rules_df = derive_strict_rules(baseline_df, max_allowed=2)
    assert collect_sorted_rows(rules_df) == [
        ("k", "at_least", "1", None),
        ("k", "at_most", "4", None),
        ("k", "not_null", None, None),
        ("k", "unique", None, None),
        ("s", "allowed", None, ["a", "b"]),
    ]
    assert derive_strict_rules(baseline_df.select("s"), max_allowed=1).isEmpty()
    current_df = table(
        "k int, s string", (1, "A"), (4, None), (4, "b"), (5, "c"), (None, "a")
    )
    assert collect_sorted_rows(
        backtest_rules(rules_df, baseline_df, current_df, "k")
    ) == [
        ("k", "at_least", 0, 0, 0.0),
        ("k", "at_most", 0, 1, 20.0),
        ("k", "not_null", 0, 1, 20.0),
        ("k", "unique", 2, 0, 40.0),
        ("s", "allowed", 1, 1, 40.0),
    ]


def test_conditional_rule_requires_twenty_rows_and_allows_three_percent_violations(
    table,
):
    counts = {"at_3": (97, 3), "at_4": (96, 4), "twenty": (20, 0), "nineteen": (19, 0)}
    rows = [
        (name, v)
        for name, (non_nulls, nulls) in counts.items()
        for v in [1] * non_nulls + [None] * nulls
    ]
    # Overall, 7 of 239 rows are null, which is just under three percent.
    assert collect_sorted_rows(
        conditional_rules(table("c string, v int", *rows), "c")
    ) == [
        ("at_3", "not_null", "v", None, 100, 3, True),
        ("twenty", "not_null", "v", None, 20, 0, True),
    ]


def test_type_inference_requires_ninety_percent_of_non_empty_fields(table):
    # Synthetic CSV lines.
    lines_df = table(
        "line string", *[" 1 ,2.5"] * 8, "-3,", "x,2025-01-01", ",", "too,many,fields"
    )
    assert collect_sorted_rows(infer_field_types(lines_df, "line", 2, by=[])) == [
        (1, 1, 9, 0, 0, 0, 1, "integer"),
        (2, 2, 0, 8, 1, 0, 0, "string"),
    ]


def test_histogram_does_not_split_frequent_value_across_buckets(table):
    df = table("v double", 1.0, 2.0, *[3.0] * 4, 4.0, 5.0, nan, None)
    histogram_df = equal_depth_histograms({"t": df}, buckets=4)
    assert collect_profile_metrics(histogram_df) == [
        (1, 1.0, 2.0, 2, 2),
        (2, 3.0, 3.0, 4, 1),
        (4, 4.0, 5.0, 2, 2),
    ]


def test_text_quality_counts_code_points_and_null_placeholders(table):
    quality_df = measure_text_quality(
        {"t": table("s string", "", " N/A", "a b", "🙂\t", "nones", None)}
    )
    assert collect_profile_metrics(quality_df) == [(5, 0, 5, 2.8, 1, 2, 1, 1)]


def test_text_patterns_are_ranked_by_row_count_then_pattern(table):
    patterns_df = find_top_text_patterns(
        {"t": table("s string", "Bo-7", "Al-12", "Al-12", "x", "42", None)}, top=2
    )
    assert collect_profile_metrics(patterns_df) == [
        (1, "Aa-9", 3, 0.6, 2, "Al-12"),
        (2, "9", 1, 0.2, 1, "42"),
    ]


def test_null_patterns_do_not_count_nan(table):
    patterns_df = count_null_patterns(
        table("a double, b int", (nan, 1), (None, 1), (None, 2), (None, None))
    )
    assert collect_sorted_rows(patterns_df) == [
        ("", 0, 1, 0.25),
        ("a", 1, 2, 0.5),
        ("a,b", 2, 1, 0.25),
    ]


def test_every_nth_key_is_flagged_by_rank_not_value(table):
    flagged_df = flag_every_nth_key(
        table("k int", 10, 11, 11, 50, 51, 900, None), "k", 3, 1, "hit"
    )
    assert [
        key for key, is_flagged in collect_sorted_rows(flagged_df) if is_flagged
    ] == [11, 11, 900] and flagged_df.count() == 7


@pytest.fixture
def injection(table):
    """Zero `v` for keys 1 and 2 (already 0 for key 2), duplicate key 3 and leave key 4 unchanged."""
    df = table("k int, v int", (1, 5), (1, None), (2, 0), (3, 7), (4, 0))
    targets = [
        (Defect("d1", "zero", "t", "k", set_value("v", 0)), KeyWindow(0, 2)),
        (Defect("d2", "copy", "t", "k", DuplicateRow()), KeyWindow(2, 1)),
    ]
    return Injection.plan({"t": df}, targets)


def test_ground_truth_distinguishes_targeted_rows_from_changed_rows(injection):
    assert collect_sorted_rows(injection.ground_truth()) == [
        ("copy", "t", 3, 1, 1),
        ("zero", "t", 1, 2, 2),
        ("zero", "t", 2, 1, 0),
    ]


def test_detectors_are_scored_at_key_level(injection, table):
    flagged_df = table(
        "check_name string, key_value int", *(("zero", k) for k in (0, 2, 3, 4, None))
    )
    assert collect_sorted_rows(score_detectors(injection, flagged_df)) == [
        ("copy", 0, 0, 1, None, 0.0),
        ("zero", 1, 3, 1, 0.25, 0.5),
    ]


def test_defect_can_mask_one_check_and_trigger_another(injection):
    def run_checks(df):
        return find_violating_keys(
            df, "k", {"null": "v IS NULL"}, repeated_key="repeat"
        )

    assert collect_sorted_rows(
        measure_side_effects(injection, "t", ["null", "repeat"], run_checks)
    ) == [
        ("copy", "null", 0, 0),
        ("copy", "repeat", 0, 2),
        ("zero", "null", 1, 0),
        ("zero", "repeat", 2, 2),
    ]


def test_profile_deltas_are_after_minus_before(injection):
    assert collect_sorted_rows(compute_profile_deltas(injection)) == [
        ("t", "k", 1, 0, 0, 0, False),
        ("t", "v", 1, -1, -1, 2, False),
    ]
