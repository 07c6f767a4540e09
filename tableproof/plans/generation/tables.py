"""Clean synthetic retail tables with the same row counts as the source tables."""

from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from tableproof.jobs.generation import generate_tables
from tableproof.operators.frames import by_table
from tableproof.operators.learning.synthesis import OrderProfile
from tableproof.plans.inputs import count_shop_rows
from tableproof.shop import DEFAULT_SEED
from tableproof.sources import generators
from tableproof.sources.folder import read_table
from tableproof.sources.namespace import Namespace


def gen_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate clean customers matching the source table's row count."""
    return generators.generate_customers(spark, count_shop_rows(spark, sf_dir))


def gen_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate clean orders matching the source table's row count."""
    return generators.generate_orders(spark, count_shop_rows(spark, sf_dir))


def gen_order_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate clean order items matching the source table's row count."""
    return generators.generate_order_items(spark, count_shop_rows(spark, sf_dir))


def gen_payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate clean payments matching the source table's row count."""
    return generators.generate_payments(spark, count_shop_rows(spark, sf_dir))


def gen_dataset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate all four clean tables without storing them."""
    return by_table(generators.generate_shop(spark, count_shop_rows(spark, sf_dir)))


def generate_clean_dataset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate and store the four clean tables, verify row counts, and return the stored rows."""
    namespace = Namespace.fresh(spark, "clean")
    return by_table(generate_tables(namespace, count_shop_rows(spark, sf_dir)))


def generate_from_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate orders that follow the baseline's distribution, at twice its row count.

    The learned profile is stored and orders are generated from it alone, so a test environment
    needs no access to the source data.
    """
    learned_profile = OrderProfile.learn(read_table(spark, sf_dir, "baseline_orders"))
    profile_tables = {
        f"order_profile_{field.name}": getattr(learned_profile, field.name)
        for field in fields(learned_profile)
    }
    namespace = Namespace.fresh(spark, "synthesis")
    namespace.write_all(profile_tables)
    stored_profile = OrderProfile(*namespace.read_all(profile_tables).values())
    return stored_profile.generate(2 * stored_profile.learned_rows(), DEFAULT_SEED)
