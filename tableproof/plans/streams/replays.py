"""Plans that replay the shop tables through streaming jobs, in three batches with one restart."""

from pyspark.sql import DataFrame, SparkSession

from tableproof.functions.expressions import first_match, alias_columns
from tableproof.plans.inputs import read_shop
from tableproof.sources.folder import read_table
from tableproof.sources.namespace import Namespace
from tableproof.streaming import monitors
from tableproof.streaming.replay import replay


def stream_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally maintain an exact profile of the payments stream."""
    job = monitors.payment_profile(Namespace.fresh(spark, "stream"))
    return replay(job, read_table(spark, sf_dir, "retail_payments"))


def stream_windowed_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monitor the order violation rate over one-week sliding windows and alert above 5%."""
    job = monitors.order_weeks(Namespace.fresh(spark, "stream"))
    return replay(job, read_table(spark, sf_dir, "retail_orders"))


def stream_drop_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the payments stream and count the redelivered records."""
    job = monitors.payment_copies(Namespace.fresh(spark, "stream"))
    return replay(job, read_table(spark, sf_dir, "retail_payments"))


def stream_orphan_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine incoming orders with no matching customer and list the missing customers."""
    tables = read_shop(spark, sf_dir, "orders", "customers")
    job = monitors.orphan_orders(Namespace.fresh(spark, "stream"), tables["customers"])
    return replay(job, tables["orders"])


def stream_unmatched_payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return payments with no matching order loaded within 72 hours, along with the reason."""
    tables = read_shop(spark, sf_dir, "payments", "orders")
    job = monitors.unmatched_payments(Namespace.fresh(spark, "stream"))
    reason = first_match(
        {"null_order": "order_id IS NULL", "null_time": "paid_at IS NULL"},
        otherwise="no_order_in_time",
    )
    unmatched = replay(job, tables["payments"], tables["orders"])
    report = unmatched.select(
        "payment_id", "order_id", "paid_at", *alias_columns(reason=reason)
    )
    job.namespace.replace(job.name, report)
    return job.namespace.read(job.name)


def stream_feed_outages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each channel's activity sessions and the gaps of over six hours between them."""
    job = monitors.feed_spells(Namespace.fresh(spark, "stream"))
    return replay(job, read_table(spark, sf_dir, "order_feed"))


def stream_inject_defects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inject the six standard order defects into 3% of incoming orders."""
    job = monitors.damaged_orders(Namespace.fresh(spark, "stream"))
    return replay(job, read_table(spark, sf_dir, "retail_orders"))
