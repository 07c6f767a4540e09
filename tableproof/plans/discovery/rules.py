"""Candidate data quality rules for a data steward to accept or reject."""

from pyspark.sql import DataFrame, SparkSession

from tableproof.operators.discovery.backtest import backtest_rules, derive_strict_rules
from tableproof.operators.discovery.conditions import conditional_rules
from tableproof.operators.discovery.suggestions import propose_rules
from tableproof.plans.inputs import read_baseline_and_current, read_retail
from tableproof.sources.folder import read_table
from tableproof.sources.namespace import Namespace


def suggest_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest rules that hold for nearly all rows of the four tables, with their violations."""
    return propose_rules(read_retail(spark, sf_dir))


def backtest_baseline_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive and store strict rules from the baseline, then backtest them on current orders."""
    baseline, current = read_baseline_and_current(spark, sf_dir)
    namespace = Namespace.fresh(spark, "backtest")
    namespace.replace("baseline_rules", derive_strict_rules(baseline))
    return backtest_rules(
        namespace.read("baseline_rules"), baseline, current, "order_id"
    )


def discover_conditional_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer rules conditional on order status, such as requiring a non-null ship date."""
    return conditional_rules(read_table(spark, sf_dir, "retail_orders"), "status")
