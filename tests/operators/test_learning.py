"""Tests for models fitted on edge-case training data."""

from datetime import date, datetime, timedelta

import pytest

from tableproof.operators.learning import covering
from tableproof.operators.learning.anomalies import AnomalyModel
from tableproof.operators.learning.classifier import SignalClassifier
from tableproof.operators.learning.covering import (
    greedy_set_cover,
    single_and_pair_conditions,
)
from tableproof.operators.learning.synthesis import OrderProfile
from tableproof.operators.learning.volume import VolumeModel
from tests.support import ORDERS_SCHEMA, collect_sorted_rows


@pytest.mark.parametrize(
    "examples", [[], [(True, True)], [(None, False), (True, None)]]
)
def test_classifier_scores_are_finite_when_a_class_is_missing(table, examples):
    model = SignalClassifier.fit(
        table("a boolean, bad boolean", *examples), ["a"], "bad"
    )
    scores = table("a boolean", True, False, None).selectExpr(model.score).collect()
    assert all(0 < score < 1 for (score,) in scores)


def test_set_cover_selects_condition_with_negated_signal(table):
    rows = (
        [(True, False, True)] * 5 + [(True, True, False)] * 9 + [(False, False, True)]
    )
    training_df = table("unpaid boolean, cancelled boolean, bad boolean", *rows)
    (choice,) = greedy_set_cover(
        training_df, "bad", single_and_pair_conditions(["unpaid", "cancelled"])
    )
    assert str(choice.condition) == "unpaid AND NOT cancelled"
    assert (choice.new_bad, choice.new_good, choice.remaining_bad) == (5, 0, 1)
    assert training_df.filter(choice.condition.test).count() == 5


def test_set_cover_limit_applies_to_observed_signal_patterns(spark, monkeypatch):
    signals = [f"s{i:02}" for i in range(63)]
    signal_exprs = [f"id = {i} AS {signal}" for i, signal in enumerate(signals)]
    training_df = spark.range(63).selectExpr(*signal_exprs, "id IN (5, 62) AS bad")
    candidates = covering.single_signal_conditions(signals)
    assert [
        str(choice.condition)
        for choice in greedy_set_cover(training_df, "bad", candidates)
    ] == ["s05", "s62"]
    monkeypatch.setattr(covering, "MAX_PATTERNS", 62)
    with pytest.raises(ValueError, match="more than 62 ways"):
        greedy_set_cover(training_df, "bad", candidates)


def test_anomaly_score_increases_for_numeric_outliers_but_not_new_ids(spark, table):
    model = AnomalyModel.fit(
        spark.range(100).selectExpr("id", "double(20 + id % 9) AS price")
    )
    df = table("id bigint, price double", (5, 21.0), (10**9, 22.5), (5, 2100.0))
    normal_score, new_id_score, outlier_score = (
        row.score for row in model.scored(df).collect()
    )
    assert normal_score == new_id_score < outlier_score


@pytest.mark.parametrize("common_values", [3, 20_000])
def test_rare_value_in_large_baseline_scores_lower_than_unseen_value(
    spark, table, common_values
):
    status_expr = f"if(id < 2, 'rare', string(id % {common_values})) AS status"
    model = AnomalyModel.fit(spark.range(100_000).selectExpr(status_expr))
    scores = dict(
        model.scored(table("status string", "2", "rare", "new", None)).collect()
    )
    assert scores["2"] < scores["rare"] < scores["new"] < scores[None]


def test_volume_model_is_robust_to_spikes_and_outages(table):
    def get_baseline_volume(day_offset):
        return (1000 + 2 * day_offset) * (3 if day_offset % 7 == 5 else 2)

    def build_volume_df(day_offsets):
        outliers = {40: 50_000, 90: 0, 205: 0}
        rows = [
            (date(2024, 1, 1) + timedelta(n), outliers.get(n, get_baseline_volume(n)))
            for n in day_offsets
        ]
        return table("day date, volume bigint", *rows)

    scored_rows = (
        VolumeModel.fit(build_volume_df(range(200)))
        .judge(build_volume_df(range(200, 214)))
        .collect()
    )
    expected = [get_baseline_volume(day_offset) for day_offset in range(200, 214)]
    assert [row.expected for row in scored_rows] == pytest.approx(expected, rel=0.01)
    assert [row.volume for row in scored_rows if row.alert] == [0]


@pytest.mark.parametrize("row_count", [0, 1, 25_000])
def test_generates_orders_from_single_unshipped_order(table, row_count):
    order = (9, 4, datetime(2024, 3, 10, 2, 30), None, "PLACED", datetime(2024, 3, 11))
    generated_df = OrderProfile.learn(table(ORDERS_SCHEMA, order)).generate(
        row_count, seed=1
    )
    assert collect_sorted_rows(generated_df) == [
        (order_id, *order[1:]) for order_id in range(1, row_count + 1)
    ]
