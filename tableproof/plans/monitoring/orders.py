"""Plans that monitor orders and payments for changes, drift and data quality incidents."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tableproof import shop
from tableproof.functions.expressions import alias_columns
from tableproof.functions.times import month_of
from tableproof.operators.monitoring.changes import diff_by_key
from tableproof.operators.monitoring.drift import compute_monthly_drift
from tableproof.operators.monitoring.periods import find_fault_periods
from tableproof.operators.monitoring.slices import find_high_lift_slices
from tableproof.operators.monitoring.volume import compute_daily_volume
from tableproof.operators.profiling.comparison import compare_columns
from tableproof.plans.inputs import read_baseline_and_current, read_shop, with_country
from tableproof.sources.folder import read_table

_BASE_PERIOD_END = datetime(2025, 1, 1)

_LOAD_COUNTERS = {
    "null_customer_rows": shop.NULL_CUSTOMER,
    "late_rows": "load_ts - order_date > INTERVAL '48' HOUR",
}


def compare_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each order column with the baseline: nulls, added and removed values, and range."""
    return compare_columns(*read_baseline_and_current(spark, sf_dir))


def diff_against_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the orders that were added, removed, changed or duplicated since the baseline."""
    return diff_by_key(*read_baseline_and_current(spark, sf_dir), key="order_id")


def measure_distribution_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure monthly drift in payment methods and amounts against the pre-2025 distributions."""
    payments = read_table(spark, sf_dir, "retail_payments")
    drift = compute_monthly_drift(
        payments, "paid_at", _BASE_PERIOD_END, "method", "amount"
    )
    return drift.toDF("paid_month", "row_count", "method_distance", "amount_distance")


def monitor_daily_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report volume, completeness and freshness of each day's order loads, with alerts."""
    daily_metrics = compute_daily_volume(
        read_table(spark, sf_dir, "retail_orders"), "load_ts", _LOAD_COUNTERS
    )
    return daily_metrics.withColumnRenamed("day", "load_day")


def locate_fault_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the start and end dates of each type of order fault, to identify loads to reprocess."""
    checks = {
        "null_customer": shop.NULL_CUSTOMER,
        "bad_status": shop.BAD_STATUS,
        "early_shipping": shop.EARLY_SHIPPING,
    }
    return find_fault_periods(
        read_table(spark, sf_dir, "retail_orders"), "load_ts", checks
    )


def explain_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the months, statuses and countries with high rates of shipping before the order date."""
    orders = with_country(**read_shop(spark, sf_dir, "orders", "customers"))
    orders_with_month = orders.select(
        "*", *alias_columns(load_month=month_of("load_ts"))
    )
    return find_high_lift_slices(
        orders_with_month, shop.EARLY_SHIPPING, ["load_month", "status", "country"]
    )
