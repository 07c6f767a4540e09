"""Detailed profiles of nested fields, numeric distributions, text, null patterns and fan-out."""

from pyspark.sql import DataFrame, SparkSession

from tableproof.operators.checks.relations import compute_fanout_histogram
from tableproof.operators.frames import by_table
from tableproof.operators.profiling.nested import profile_nested
from tableproof.operators.profiling.nulls import count_null_patterns
from tableproof.operators.profiling.numeric import (
    equal_depth_histograms,
    numeric_statistics,
)
from tableproof.operators.profiling.text import (
    measure_text_quality,
    find_top_text_patterns,
)
from tableproof.plans.inputs import ALL_RELATIONS, ALL_TABLES, read_columns, read_retail
from tableproof.sources.folder import read_table

MEASURES = {
    "retail_order_items": ["quantity", "unit_price"],
    "retail_payments": ["amount"],
}


def profile_nested_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the nested values in the products' tags, attributes and dimensions."""
    profiles = profile_nested(read_table(spark, sf_dir, "retail_products"))
    return profiles.withColumnRenamed("filled_rows", "product_count")


def profile_numeric_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report moments, exact percentiles and suspicious values of quantities, prices and amounts."""
    return numeric_statistics(read_columns(spark, sf_dir, **MEASURES))


def profile_histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact equal-depth histograms of quantities, prices and amounts."""
    return equal_depth_histograms(read_columns(spark, sf_dir, **MEASURES))


def profile_text_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile lengths, padding, non-ASCII text and null placeholders in every string column."""
    return measure_text_quality(
        read_retail(spark, sf_dir, "customers", "orders", "payments", "products")
    )


def profile_text_shapes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the most common character patterns in emails, codes and raw lines, for format rules."""
    tables = read_columns(
        spark,
        sf_dir,
        retail_customers=["email", "country"],
        retail_orders=["status"],
        retail_payments=["method"],
        order_feed=["raw_line"],
    )
    return find_top_text_patterns(tables)


def profile_null_patterns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows for each combination of null columns in each table."""
    tables = read_retail(spark, sf_dir, *ALL_TABLES)
    return by_table({name: count_null_patterns(df) for name, df in tables.items()})


def profile_relationship_fanout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a histogram of child rows per parent for each foreign key, including zero counts."""
    return compute_fanout_histogram(
        read_retail(spark, sf_dir, *ALL_TABLES), ALL_RELATIONS
    )
