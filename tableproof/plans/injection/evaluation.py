"""Plans that evaluate how well checks and profiles detect the standard defects."""

from pyspark.sql import DataFrame, SparkSession

from tableproof import shop
from tableproof.operators.checks.rows import find_violating_keys
from tableproof.operators.checks.rules import read_rules
from tableproof.operators.frames import union_all
from tableproof.operators.injection.evaluation import (
    compute_profile_deltas,
    compute_rule_coverage,
    score_detectors,
    measure_side_effects,
)
from tableproof.operators.injection.windows import Injection
from tableproof.plans.inputs import (
    ALL_TABLES,
    NO_CUSTOMER,
    PREFIX,
    read_retail,
    read_shop,
    with_customer_flag,
)
from tableproof.sources.folder import read_table

_ORDER_CHECKS = {
    "no_customer": NO_CUSTOMER,
    "early_shipping": shop.EARLY_SHIPPING,
    "early_load": shop.EARLY_LOAD,
    "bad_status": shop.MISSPELT_STATUS,
    "unexpected_shipping": shop.UNEXPECTED_SHIPPING,
}

_ORDER_DETECTORS = {
    "null_customer_id": shop.NULL_CUSTOMER,
    "shipped_before_order": shop.EARLY_SHIPPING,
    "invalid_status": shop.MISSPELT_STATUS,
    "orphan_customer_id": f"customer_id IS NOT NULL AND {NO_CUSTOMER}",
    "future_order_date": shop.AFTER_CLOSING,
}


def defect_side_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which checks each order defect triggers or masks besides the one it targets."""
    tables = read_shop(spark, sf_dir, "orders", "customers")

    def run_checks(orders: DataFrame) -> DataFrame:
        flagged_orders = with_customer_flag(orders, tables["customers"])
        return find_violating_keys(
            flagged_orders, "order_id", _ORDER_CHECKS, "repeated_key"
        )

    injection = Injection.plan(tables, shop.build_order_defects(), strict=False)
    return measure_side_effects(
        injection, "orders", [*_ORDER_CHECKS, "repeated_key"], run_checks
    )


def score_checks_against_truth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute precision and recall of a simple detector for each standard defect."""
    tables = read_shop(spark, sf_dir, *shop.TARGET_TABLES)
    injection = Injection.plan(tables, shop.build_standard_defects(), strict=False)
    customers, orders, items = injection.damaged().values()
    orders = with_customer_flag(orders, customers)
    violations = [
        find_violating_keys(
            orders, "order_id", _ORDER_DETECTORS, repeated_key="duplicate_order_id"
        ),
        find_violating_keys(
            items, "order_id", {"negative_quantity": shop.QUANTITY_NOT_POSITIVE}
        ),
        find_violating_keys(
            customers, "customer_id", {"malformed_email": shop.EMAIL_WITHOUT_AT}
        ),
    ]
    return score_detectors(injection, union_all(violations))


def measure_rule_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which stored quality rules detect each standard defect and which fail as a result."""
    tables = read_retail(spark, sf_dir, *ALL_TABLES)
    injection = Injection.plan(
        tables, shop.build_standard_defects(table_prefix=PREFIX), strict=False
    )
    return compute_rule_coverage(
        injection, read_rules(read_table(spark, sf_dir, "quality_rules"))
    )


def profile_shift_after_injection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the change in each column's profile after injecting the standard defects."""
    tables = read_retail(spark, sf_dir, *shop.TARGET_TABLES)
    defects = shop.build_standard_defects(table_prefix=PREFIX)
    return compute_profile_deltas(Injection.plan(tables, defects, strict=False))
