"""Tests for the physical plan properties that scalability depends on."""

import pytest

from tableproof.plans.catalogue import discover_plans
from tests.support import count_nodes, get_executed_plan

PLANS = discover_plans()


@pytest.mark.parametrize(
    "name",
    [
        "gen_dataset",
        "inject_suite",
        "inject_defects_by_rate",
        "learn_order_anomaly_scores",
    ],
)
def test_generation_injection_and_scoring_do_not_shuffle(spark, sample_folder, name):
    assert "Exchange" not in get_executed_plan(PLANS[name](spark, sample_folder))


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("profile_top_values", 4),
        ("profile_all_types", 1),
        ("profile_text_shapes", 4),
        ("compare_profiles", 2),
        ("check_predicates", 3),
        ("discover_conditional_rules", 1),
        ("sample_violations_for_review", 1),
        ("diff_against_baseline", 2),
    ],
)
def test_each_table_is_scanned_once(spark, sample_folder, name, tables):
    assert (
        count_nodes(get_executed_plan(PLANS[name](spark, sample_folder)), "FileScan")
        == tables
    )


@pytest.mark.parametrize(
    "name",
    ["profile_top_values", "profile_text_shapes", "sample_violations_for_review"],
)
def test_top_n_applies_partial_limit_before_shuffle(spark, sample_folder, name):
    plan = get_executed_plan(PLANS[name](spark, sample_folder))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_foreign_key_checks_read_only_keys_and_need_no_join(spark, sample_folder):
    plan = get_executed_plan(PLANS["check_foreign_keys"](spark, sample_folder))
    read_schemas = [
        line.partition("ReadSchema")[2]
        for line in plan.splitlines()
        if "FileScan" in line
    ]
    assert "Join" not in plan and all(
        schema.count(":bigint") == 1 for schema in read_schemas
    )
    assert not any("," in schema for schema in read_schemas)
