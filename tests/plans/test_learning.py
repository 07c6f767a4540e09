"""Evaluate the learning plans on held-out rows or against a brute-force implementation."""

from datetime import date, datetime, timedelta
from math import isfinite
from pathlib import Path
from statistics import mean, pstdev

import pyarrow
import pyarrow.parquet
import pytest
from pyspark.sql.functions import expr, lit

from tableproof import shop
from tableproof.operators.learning.anomalies import AnomalyModel
from tableproof.plans.catalogue import expected_sql
from tableproof.plans.inputs import read_baseline_and_current
from tableproof.plans.learning import expectations, verdicts
from tests.support import (
    assert_same_rows,
    compute_roc_auc,
    collect_by_key,
    query,
    collect_sorted_rows,
)


@pytest.fixture
def altered(tmp_path):
    """Return a factory that mirrors a data folder, transforming each row of one table."""

    def build(folder, table, transform):
        for file in Path(folder).glob("*.parquet"):
            if file.stem != table:
                (tmp_path / file.name).symlink_to(file)
        source_table = pyarrow.parquet.read_table(f"{folder}/{table}.parquet")
        transformed_table = pyarrow.Table.from_pylist(
            list(map(transform, source_table.to_pylist())), source_table.schema
        )
        pyarrow.parquet.write_table(transformed_table, tmp_path / f"{table}.parquet")
        return str(tmp_path)

    return build


def test_covering_checks_match_greedy_set_cover(spark, folder):
    def query_order_ids(sql):
        return {key for (key,) in query(folder, f"SELECT order_id FROM {sql}")}

    violations_sql = f"({expected_sql('order_faults')})"
    flagged_by_check = {
        "bad_status": query_order_ids(f"{violations_sql} WHERE bad_status"),
        "early_load": query_order_ids("retail_orders WHERE load_ts < order_date"),
        "early_shipping": query_order_ids(f"{violations_sql} WHERE early_shipping"),
        "no_customer": query_order_ids(f"{violations_sql} WHERE no_customer"),
        "null_customer": query_order_ids(f"{violations_sql} WHERE null_customer"),
        "null_order_date": query_order_ids("retail_orders WHERE order_date IS NULL"),
        "null_shipped_date": query_order_ids(
            "retail_orders WHERE shipped_date IS NULL"
        ),
        "repeated_key": query_order_ids("retail_orders GROUP BY 1 HAVING count(*) > 1"),
    }
    bad_ids = query_order_ids("order_reviews WHERE is_bad") & query_order_ids(
        "retail_orders"
    )
    good_ids = (
        query_order_ids("order_reviews WHERE NOT is_bad")
        & query_order_ids("retail_orders")
    ) - bad_ids

    def compute_gain(check):
        return len(flagged_by_check[check] & bad_ids) - len(
            flagged_by_check[check] & good_ids
        )

    expected = []
    while compute_gain(best_check := max(flagged_by_check, key=compute_gain)) > 0:
        flagged_ids = flagged_by_check[best_check]
        expected.append(
            (
                len(expected) + 1,
                best_check,
                len(flagged_ids & bad_ids),
                len(flagged_ids & good_ids),
                len(bad_ids - flagged_ids),
            )
        )
        bad_ids, good_ids = bad_ids - flagged_ids, good_ids - flagged_ids
    assert len(expected) > 1
    assert (
        collect_sorted_rows(verdicts.select_covering_checks(spark, folder)) == expected
    )


def test_classifier_scores_every_edge_case_order_with_its_latest_label(
    spark, awkward_folder
):
    scored = verdicts.learn_bad_order_classifier(spark, awkward_folder).collect()
    expected = query(
        awkward_folder,
        """SELECT order_id,
                  CASE WHEN max(reviewed_at) < '2025-07-01' THEN 'train'
                       WHEN max(reviewed_at) IS NOT NULL THEN 'test' ELSE 'unlabelled' END,
                  last(is_bad ORDER BY reviewed_at, review_id)
           FROM retail_orders LEFT JOIN (FROM order_reviews WHERE is_bad IS NOT NULL)
               USING (order_id)
           GROUP BY order_id""",
    )
    assert_same_rows([row[:3] for row in scored], expected)
    assert all(0 <= row.score <= 1 for row in scored)


def test_classifier_ranks_held_out_orders_without_label_leakage(
    spark, sample_folder, altered
):
    scored = collect_by_key(
        verdicts.learn_bad_order_classifier(spark, sample_folder), "order_id"
    )
    held_out = [row for row in scored.values() if row.split_name == "test"]
    bad_scores, good_scores = (
        [row.score for row in held_out if row.label is label] for label in (True, False)
    )
    assert compute_roc_auc(bad_scores, good_scores) >= 0.9

    def flip_held_out_label(review):
        is_held_out = (
            review["reviewed_at"] >= datetime(2025, 7, 1)
            and review["is_bad"] is not None
        )
        return review | {"is_bad": not review["is_bad"]} if is_held_out else review

    flipped_folder = altered(sample_folder, "order_reviews", flip_held_out_label)
    for row in verdicts.learn_bad_order_classifier(spark, flipped_folder).collect():
        assert row.score == scored[row.order_id].score


def test_readable_rules_have_high_precision_and_recall_on_held_out_orders(
    spark, sample_folder
):
    rules = verdicts.learn_readable_rules(spark, sample_folder).collect()
    [(bad_order_count,)] = query(
        sample_folder,
        """SELECT count(DISTINCT order_id) FROM order_reviews SEMI JOIN retail_orders
           USING (order_id) WHERE is_bad AND reviewed_at >= '2025-07-01'""",
    )
    true_positives = sum(rule.test_bad for rule in rules)
    false_positives = sum(rule.test_good for rule in rules)
    assert 3 <= len(rules) <= 15 and all(
        rule.rule_text.count(" AND ") <= 1 for rule in rules
    )
    assert (
        true_positives / (true_positives + false_positives) >= 0.8
        and true_positives / bad_order_count >= 0.8
    )


def test_anomaly_scoring_preserves_rows_and_scores_duplicates_equally(
    spark, awkward_folder
):
    scored = expectations.learn_order_anomaly_scores(spark, awkward_folder).collect()
    assert_same_rows(
        [row[:6] for row in scored], query(awkward_folder, "FROM retail_orders")
    )
    assert all(isfinite(row.score) for row in scored)
    assert len(set(scored)) == len({row[:6] for row in scored})


def test_invalid_orders_have_higher_anomaly_scores(spark, folder):
    scored = expectations.learn_order_anomaly_scores(spark, folder).collect()
    statuses = {
        status for (status,) in query(folder, "SELECT status FROM baseline_orders")
    }
    defect_predicates = [
        lambda row: row.customer_id is None or row.order_date is None,
        lambda row: row.status not in statuses,
        lambda row: row.shipped_date
        and row.order_date
        and row.shipped_date < row.order_date,
    ]
    valid_scores = [
        row.score
        for row in scored
        if not any(has_defect(row) for has_defect in defect_predicates)
    ]
    for has_defect in defect_predicates:
        assert (
            compute_roc_auc(
                [row.score for row in scored if has_defect(row)], valid_scores
            )
            >= 0.9
        )


def test_volume_forecast_outperforms_historical_mean_with_low_alert_rate(
    spark, sample_folder
):
    sql = "SELECT order_date::DATE, count(DISTINCT order_id) FROM retail_orders GROUP BY 1"
    volumes = dict(query(sample_folder, sql))
    history = [
        volumes.get(date(2024, 1, 1) + timedelta(offset), 0) for offset in range(639)
    ]
    forecasts = collect_by_key(
        expectations.learn_expected_volume(spark, sample_folder), "order_day"
    )
    assert sorted(forecasts) == [
        date(2025, 10, 1) + timedelta(offset) for offset in range(92)
    ]
    for day, row in forecasts.items():
        assert row.actual_orders == volumes.get(day, 0)
        assert 0 <= row.low_bound <= row.expected_orders <= row.high_bound
        assert row.alert is not (row.low_bound <= row.actual_orders <= row.high_bound)
    rows = forecasts.values()
    mean_abs_error = mean(abs(row.actual_orders - row.expected_orders) for row in rows)
    assert mean_abs_error <= 0.9 * mean(
        abs(row.actual_orders - mean(history)) for row in rows
    )
    assert mean(row.alert for row in rows) <= 0.2
    assert mean(row.high_bound - row.low_bound for row in rows) <= 6 * pstdev(history)


def test_volume_forecast_does_not_train_on_forecast_period(
    spark, awkward_folder, altered
):
    def shift_to_forecast_start(order):
        in_forecast_period = order["order_date"] and order["order_date"] >= datetime(
            2025, 10, 1
        )
        return (
            order | {"order_date": datetime(2025, 10, 1)}
            if in_forecast_period
            else order
        )

    def collect_predictions(folder):
        forecast_df = expectations.learn_expected_volume(spark, folder)
        return collect_sorted_rows(forecast_df.drop("actual_orders", "alert"))

    shifted_folder = altered(awkward_folder, "retail_orders", shift_to_forecast_start)
    assert collect_predictions(shifted_folder) == collect_predictions(awkward_folder)


def test_detects_defects_when_rare_status_in_large_baseline_becomes_common(
    spark, sample_folder
):
    larger_folder = str(Path(sample_folder).with_name("sf0.1"))
    baseline_df, current_df = read_baseline_and_current(spark, larger_folder)
    rare_status_df = (
        baseline_df.orderBy("order_id").limit(5).withColumn("status", lit("RETURNED"))
    )
    drifted_df = current_df.withColumn(
        "status", expr("if(order_id % 10 < 7, 'RETURNED', status)")
    )
    defect_predicates = [
        "customer_id IS NULL OR order_date IS NULL",
        f"{shop.BAD_STATUS} AND NOT status <=> 'RETURNED'",
        shop.EARLY_SHIPPING,
    ]
    scored_df = AnomalyModel.fit(baseline_df.union(rare_status_df)).scored(drifted_df)
    rows = scored_df.selectExpr("round(score)", *defect_predicates).collect()
    valid_scores = [score for score, *defect_flags in rows if not any(defect_flags)]
    for index in range(len(defect_predicates)):
        invalid_scores = [score for score, *defect_flags in rows if defect_flags[index]]
        assert compute_roc_auc(invalid_scores, valid_scores) >= 0.85
