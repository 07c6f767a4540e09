"""Supervised learning plans that use orders labelled good or bad by data stewards."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tableproof import shop
from tableproof.functions.expressions import first_match, literal, alias_columns
from tableproof.operators.checks.rows import count_violations_by_key
from tableproof.operators.learning.classifier import SignalClassifier
from tableproof.operators.learning.covering import (
    greedy_set_cover,
    single_and_pair_conditions,
    single_signal_conditions,
)
from tableproof.operators.monitoring.changes import latest_per_key
from tableproof.plans.inputs import NO_CUSTOMER, read_shop, with_customer_flag
from tableproof.plans.learning.signals import SIGNALS, build_order_signals
from tableproof.sources.folder import read_table
from tableproof.sources.scratch import materialize
from tableproof.sources.values import create_local_dataframe

# Reviews from this timestamp onward are held out for model evaluation.
_HOLDOUT_START = datetime(2025, 7, 1)

# Each term of a learned rule must cover this fraction of the bad orders, net of false positives.
_TERM_COST = 0.005

_CANDIDATE_CHECKS = {
    "null_customer": shop.NULL_CUSTOMER,
    "no_customer": NO_CUSTOMER,
    "bad_status": shop.BAD_STATUS,
    "early_shipping": shop.EARLY_SHIPPING,
    "early_load": shop.EARLY_LOAD,
    "null_order_date": "order_date IS NULL",
    "null_shipped_date": "shipped_date IS NULL",
}

_SELECTED_CHECK_SCHEMA = """
    round_no int, check_name string, new_bad bigint, new_good bigint, remaining_bad bigint
"""


def select_covering_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Greedily select checks that cover the orders ever labelled bad with few false positives."""
    orders = with_customer_flag(**read_shop(spark, sf_dir, "orders", "customers"))
    counts = count_violations_by_key(
        orders, "order_id", _CANDIDATE_CHECKS, "repeated_key"
    )
    checks = counts.drop("key_value").columns
    reviews = read_table(spark, sf_dir, "order_reviews")
    labels = reviews.groupBy(*alias_columns(key_value="order_id")).agg(
        *alias_columns(is_bad="bool_or(is_bad)")
    )
    examples = counts.join(labels, "key_value").select(
        "is_bad", *alias_columns(**{check: f"{check} > 0" for check in checks})
    )
    selected_checks = [
        (
            round_no,
            str(choice.condition),
            choice.new_bad,
            choice.new_good,
            choice.remaining_bad,
        )
        for round_no, choice in enumerate(
            greedy_set_cover(examples, "is_bad", single_signal_conditions(checks)), 1
        )
    ]
    return create_local_dataframe(spark, selected_checks, _SELECTED_CHECK_SCHEMA)


def learn_bad_order_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each order's probability of being labelled bad, to prioritize the review queue."""
    orders = materialize(_load_labelled_orders(spark, sf_dir))
    model = SignalClassifier.fit(
        orders.filter("split_name = 'train'"), SIGNALS, "label"
    )
    return orders.select(
        "order_id", "split_name", "label", *alias_columns(score=model.score)
    )


def learn_readable_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn a decision list of short rules that explains which orders are labelled bad.

    Each order is attributed to the first rule it matches. `train_bad` and `train_good` count
    matches in the training set; the `test_` columns report performance on later, held-out reviews.
    """
    orders = materialize(
        _load_labelled_orders(spark, sf_dir).filter("label IS NOT NULL")
    )
    train_df = orders.filter("split_name = 'train'")
    rules = greedy_set_cover(
        train_df, "label", single_and_pair_conditions(SIGNALS), _TERM_COST
    )
    rules_df = create_local_dataframe(
        spark,
        [
            (i, str(rule.condition), rule.new_bad, rule.new_good)
            for i, rule in enumerate(rules, 1)
        ],
        "rule_no int, rule_text string, train_bad bigint, train_good bigint",
    )
    predicates = ", ".join([*(rule.condition.test for rule in rules), "true"])
    test_counts = (
        orders.filter("split_name = 'test'")
        .groupBy(
            *alias_columns(rule_no=f"int(array_position(array({predicates}), true))")
        )
        .agg(
            *alias_columns(test_bad="count_if(label)", test_good="count_if(NOT label)")
        )
    )
    report = rules_df.join(test_counts, "rule_no", "left").fillna(0)
    return report.select(
        "*", *alias_columns(test_precision="try_divide(test_bad, test_bad + test_good)")
    )


def _load_labelled_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's signals, its latest review outcome as `label`, and its `split_name`."""
    labelled_reviews = read_table(spark, folder, "order_reviews").filter(
        "is_bad IS NOT NULL"
    )
    latest_reviews = latest_per_key(
        labelled_reviews, "order_id", ["reviewed_at", "review_id"]
    )
    split_name = first_match(
        {
            "unlabelled": "is_bad IS NULL",
            "train": f"reviewed_at < {literal(_HOLDOUT_START)}",
        },
        otherwise="test",
    )
    return (
        build_order_signals(**read_shop(spark, folder))
        .join(latest_reviews, "order_id", "left")
        .select(
            "order_id", *SIGNALS, *alias_columns(label="is_bad", split_name=split_name)
        )
    )
