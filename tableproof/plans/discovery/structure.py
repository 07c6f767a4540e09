"""Discovery of keys, dependencies, types and duplicates from data values alone."""

from pyspark.sql import DataFrame, SparkSession

from tableproof import shop
from tableproof.operators.discovery.dependencies import functional_dependencies
from tableproof.operators.discovery.duplicates import cluster_by_email
from tableproof.operators.discovery.inclusions import find_inclusion_dependencies
from tableproof.operators.discovery.keys import find_candidate_keys
from tableproof.operators.feeds import infer_field_types
from tableproof.operators.frames import by_table
from tableproof.plans.inputs import ALL_TABLES, read_retail
from tableproof.session import run_concurrently
from tableproof.sources.folder import read_table


def discover_candidate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the minimal column sets that uniquely identify nearly every row of each table."""
    return find_candidate_keys(read_retail(spark, sf_dir))


def discover_dependencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure approximate functional dependencies between column pairs within each table."""
    tables = read_retail(spark, sf_dir)
    dependencies = run_concurrently(spark, functional_dependencies, tables.values())
    return by_table(dict(zip(tables, dependencies)))


def discover_foreign_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer foreign keys from inclusion dependencies, tolerating orphans and duplicate keys."""
    return find_inclusion_dependencies(read_retail(spark, sf_dir, *ALL_TABLES))


def infer_feed_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each raw field's type per source to reveal sources that use a different format."""
    feed = read_table(spark, sf_dir, "order_feed")
    return infer_field_types(
        feed, "raw_line", len(shop.ORDER_SCHEMA), by=["source_name"]
    )


def cluster_duplicate_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster duplicate customer accounts by exact or fuzzy email match."""
    return cluster_by_email(
        read_table(spark, sf_dir, "retail_customers"), "customer_id", "email"
    )
