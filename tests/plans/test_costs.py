"""Scan and shuffle costs when no table is small enough to broadcast."""

import pytest

from tableproof.operators.checks.reconciliation import reconcile_rows
from tableproof.operators.checks.relations import ForeignKey, count_orphans
from tableproof.operators.checks.rule_counts import evaluate_rules
from tableproof.operators.checks.rules import Rule
from tableproof.operators.checks.screening import KeyMembershipFilter
from tableproof.operators.discovery.dependencies import functional_dependencies
from tableproof.operators.discovery.keys import find_candidate_keys
from tableproof.operators.injection.damage import set_value
from tableproof.operators.injection.evaluation import compute_rule_coverage
from tableproof.operators.injection.keys import KeyWindow
from tableproof.operators.injection.manifest import Defect
from tableproof.operators.injection.windows import Injection
from tableproof.operators.joins import lookup_join, filter_duplicate_candidates
from tableproof.sources.scratch import materialize
from tests.support import (
    count_nodes,
    get_executed_plan,
    collect_by_key,
    measured_work,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

ROWS = 20_000


@pytest.fixture(scope="module")
def stored(spark):
    return materialize(
        spark.range(ROWS).selectExpr("id AS a", "id div 2 AS b", "string(id % 7) c")
    )


def make_rules(*columns):
    rule_specs = [
        (column, kind)
        for column in columns
        for kind in ("not_null", "unique", "references")
    ]
    return [
        Rule(
            rule_id,
            "t",
            column,
            kind,
            other_table="t",
            other_column="c" if column == "c" else "a",
        )
        for rule_id, (column, kind) in enumerate(rule_specs)
    ]


def test_scan_count_is_independent_of_rule_count(stored):
    for rules in (make_rules("b"), make_rules(*"abcab")):
        assert (
            count_nodes(
                get_executed_plan(evaluate_rules({"t": stored}, rules)), "FileScan"
            )
            == 2
        )


def test_scan_count_is_independent_of_defect_count(stored):
    def count_scans(num_defects):
        targets = [
            (
                Defect(f"d{n}", f"d{n}", "t", "a", set_value("b", -n)),
                KeyWindow(100 * n, 10),
            )
            for n in range(num_defects)
        ]
        coverage_df = compute_rule_coverage(
            Injection.plan({"t": stored}, targets), make_rules("a", "b")
        )
        return count_nodes(get_executed_plan(coverage_df), "FileScan")

    assert count_scans(6) == count_scans(2) <= 3


def test_membership_filter_is_exact_with_outlier_key_and_shuffles_less_than_full_check(
    spark, stored
):
    parent_df = (
        stored.filter("a % 1000 > 0").select("a").union(spark.range(999_999_999, 10**9))
    )
    with measured_work(spark) as filter_metrics:
        missing_keys = collect_sorted_rows(
            KeyMembershipFilter.of(parent_df, "a").absent_keys(
                stored.selectExpr("b AS a"), "a"
            )
        )
    with measured_work(spark) as check_metrics:
        count_orphans(
            {"c": stored, "p": parent_df}, [ForeignKey("c", "b", "p", "a")]
        ).collect()
    assert missing_keys == [(key, 2) for key in range(0, ROWS // 2, 1000)]
    assert 10 * filter_metrics["shuffled"] < check_metrics["shuffled"]


def test_key_discovery_scans_table_at_most_three_times(spark, stored):
    with measured_work(spark) as metrics:
        keys = collect_sorted_rows(
            find_candidate_keys({"t": stored}).select("key_columns")
        )
    assert keys == [("a",), ("b,c",)] and metrics["read"] <= 3 * ROWS


def test_key_discovery_needs_no_extra_scan_for_row_count(spark, stored):
    with measured_work(spark) as metrics:
        find_candidate_keys({"t": stored})
    assert metrics["read"] == 2 * ROWS


def test_nearly_unique_column_set_needs_no_extra_scan(spark):
    num_rows = 600_000
    b_expr = "if(id % 100 = 1, 0, id % 2) AS b"
    df = spark.range(num_rows).selectExpr(
        "id div 2 AS a", b_expr, "id % 100 = 1 c", "id % 1000 = 1 d"
    )
    with measured_work(spark) as metrics:
        keys = collect_sorted_rows(
            find_candidate_keys({"t": df}).select("key_columns", "distinct_count")
        )
    assert keys == [("a,b,c", num_rows)]
    # Four scans: build sketches, choose anchors, count column sets with `a`, count those without.
    assert metrics["read"] == 4 * num_rows


def test_keys_with_a_nearly_unique_column_in_common_share_one_shuffle(spark, stored):
    modulo_exprs = [f"a % {modulus} AS m{modulus}" for modulus in (2, 3, 4, 6, 12)]
    df = stored.selectExpr("if(a % 100 = 1, a - 1, a) AS id", *modulo_exprs)
    with measured_work(spark) as metrics:
        keys = collect_sorted_rows(
            find_candidate_keys({"t": df}).select("key_columns", "distinct_count")
        )
    assert keys == [(f"id,m{modulus}", ROWS) for modulus in (12, 2, 3, 4, 6)]
    # Distinct rows and distinct ids are counted first; all five keys then share one more shuffle.
    assert metrics["shuffled"] < 3.2 * ROWS


def test_determinant_is_shuffled_once_for_all_dependents(spark):
    num_rows = 600_000
    df = spark.range(num_rows).selectExpr(
        "id div 2 AS a", "id % 2 b", "id % 3 c", "id % 6 d"
    )
    with measured_work(spark) as metrics:
        actual = collect_by_key(functional_dependencies(df), "determinant", "dependent")
    for dependent in "bcd":
        assert actual["a", dependent][2:] == (
            num_rows,
            num_rows // 2,
            num_rows // 2,
            num_rows // 2,
            False,
        )
    assert actual["c", "a"][2:] == (num_rows, 3, 3, num_rows - 3, False)
    assert actual["c", "d"][2:] == (num_rows, 3, 3, num_rows // 2, False)
    assert actual["d", "c"][2:] == (num_rows, 6, 0, 0, True)
    assert metrics["shuffled"] < 2 * num_rows


def test_duplicate_candidates_are_filtered_without_shuffling_full_rows(spark, stored):
    df = stored.selectExpr("a", "if(a < 2000, nullif(b, 0), a) AS key")
    with measured_work(spark) as metrics:
        candidates = sorted(
            row.a for row in filter_duplicate_candidates(df, ["key"]).collect()
        )
    assert (
        candidates[:2000] == list(range(2000)) and len(candidates) < 2000 + ROWS / 100
    )
    assert metrics["shuffled"] < 1.1 * ROWS


def test_reconciliation_shuffles_large_side_at_most_twice(spark, stored):
    with measured_work(spark) as metrics:
        reconcile_rows(stored.filter("a % 100 = 0"), stored, "a", ["b"]).collect()
    assert metrics["shuffled"] < 2.1 * ROWS


def test_lookup_join_does_not_recompute_upstream_join(spark, stored):
    left_df = stored.select("a")
    first_lookup_df = stored.select("a", "b")
    second_lookup_df = stored.select("a", "c")
    with measured_work(spark) as metrics:
        assert (
            len(
                lookup_join(
                    lookup_join(left_df, first_lookup_df, "a"),
                    second_lookup_df.toDF("b", "c"),
                    "b",
                ).collect()
            )
            == ROWS
        )
    assert metrics["shuffled"] < 4.1 * ROWS
