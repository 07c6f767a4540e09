"""Low-cost approximate profiles for initial exploration of very large tables."""

from pyspark.sql import DataFrame, SparkSession

from tableproof.functions.times import seconds_between
from tableproof.operators.profiling import sketches
from tableproof.plans.inputs import read_columns, read_retail
from tableproof.plans.profiling.details import MEASURES
from tableproof.sources.folder import read_table
from tableproof.sources.namespace import Namespace


def approx_profile_distinct(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute row, null and approximate distinct counts for every column in a single scan."""
    return sketches.estimate_distinct(read_retail(spark, sf_dir))


def approx_profile_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate percentiles of measures and delays, as thresholds for range and freshness rules."""
    delays = [
        f"{seconds_between('order_date', 'shipped_date')} AS shipping_delay",
        f"{seconds_between('order_date', 'load_ts')} AS load_delay",
    ]
    metrics = read_columns(spark, sf_dir, **MEASURES, retail_orders=delays)
    estimates = sketches.estimate_percentiles(metrics, (1, 5, 25, 50, 75, 95, 99))
    return estimates.drop("table_name").withColumnRenamed("column_name", "metric_name")


def approx_frequent_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find hot keys and placeholder emails, using an approximate 0.5% frequency threshold."""
    tables = read_columns(
        spark,
        sf_dir,
        retail_customers=["email"],
        retail_orders=["customer_id"],
        retail_order_items=["order_id", "product_id"],
    )
    return sketches.estimate_frequent_values(tables, share=0.005)


def approx_distinct_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write daily order and customer sketches, then merge them into distinct counts by period."""
    orders = read_table(spark, sf_dir, "retail_orders")
    daily_sketches = sketches.daily_sketches(
        orders, "load_ts", ["order_id", "customer_id"]
    )
    namespace = Namespace.fresh(spark, "sketches")
    namespace.replace("daily_sketches", daily_sketches)
    return sketches.roll_up_sketches(namespace.read("daily_sketches"))
