"""Plans that compute the standard column profile in full, per metric, or by segment."""

from pyspark.sql import DataFrame, SparkSession

from tableproof import shop
from tableproof.functions.expressions import literal, alias_columns
from tableproof.jobs.profiling import refresh_months, store_profiles
from tableproof.operators.profiling.columns import (
    column_statistics,
    explode_value_distribution,
    profile_tables,
)
from tableproof.operators.profiling.scan import column_bounds, count_nulls, count_rows
from tableproof.plans.inputs import (
    PREFIX,
    SECOND_LOAD_FROM,
    register_shop_tables,
    read_retail,
    read_shop,
    with_country,
)
from tableproof.sources.folder import read_table, read_tables
from tableproof.sources.namespace import Namespace

_COLUMN = ("table_name", "column_name")
_DISTRIBUTION_TEXT = (
    "array_join(transform(value_distribution, it -> it.value || '=' || it.count), '|')"
)
_UNRELATED_TABLES = (
    "customer",
    "orders",
    "lineitem",
    "nation",
    "events",
    "documents",
    "embeddings",
)


def profile_row_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows in each table, including duplicates."""
    return count_rows(read_retail(spark, sf_dir))


def profile_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each column's position, data type and non-null count."""
    return count_nulls(read_retail(spark, sf_dir)).selectExpr(
        *_COLUMN,
        "column_position",
        "data_type",
        "total_rows - null_count AS value_count",
    )


def profile_null_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the nulls in each column."""
    return count_nulls(read_retail(spark, sf_dir)).select(*_COLUMN, "null_count")


def profile_null_percentage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the percentage of null values in each column."""
    return count_nulls(read_retail(spark, sf_dir)).select(*_COLUMN, "null_percentage")


def profile_distinct_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact number of distinct non-null values in each column."""
    return column_statistics(read_retail(spark, sf_dir)).select(
        *_COLUMN, "distinct_count"
    )


def profile_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the minimum and maximum of each numeric or temporal column."""
    return column_bounds(read_retail(spark, sf_dir)).select(
        *_COLUMN, "min_value", "max_value"
    )


def profile_top_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each column's ten most frequent values, one row per value."""
    top_values = explode_value_distribution(profile_tables(read_retail(spark, sf_dir)))
    return top_values.select(*_COLUMN, "value_rank", "value_text", "value_count")


def profile_value_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each column's ten most frequent values as one string, such as `CARD=57|UPI=37`."""
    profiles = profile_tables(read_retail(spark, sf_dir))
    return profiles.select(*_COLUMN, *alias_columns(distribution=_DISTRIBUTION_TEXT))


def profile_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the full profile of the orders table, one row per column."""
    profiles = profile_tables(
        read_retail(spark, sf_dir, "orders"), profiled_at=shop.CLOSED_AT
    )
    return profiles.select("*", *alias_columns(distribution=_DISTRIBUTION_TEXT)).drop(
        "value_distribution"
    )


def profile_dataset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the profiles of the four tables and return them with one row per top value."""
    namespace = register_shop_tables(spark, sf_dir, "profiles", PREFIX)
    profiles = store_profiles(namespace, [PREFIX + table for table in shop.TABLES])
    return explode_value_distribution(profiles).drop("profiled_at")


def profile_all_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the products table, which has decimal, date, binary, array and struct columns."""
    return column_statistics(read_retail(spark, sf_dir, "products")).selectExpr(
        "column_name",
        "data_type",
        "total_rows",
        "null_count",
        "null_percentage",
        "distinct_count",
        "top_count",
        "top_rows AS top_ten_rows",
        "min_value",
        "max_value",
    )


def profile_namespace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write schema-driven profiles of seven unrelated tables and flag their candidate keys."""
    statistics = column_statistics(read_tables(spark, sf_dir, _UNRELATED_TABLES))
    namespace = Namespace.fresh(spark, "profiles")
    namespace.replace("column_statistics", statistics)
    return namespace.read("column_statistics").selectExpr(
        *_COLUMN,
        "column_position",
        "total_rows",
        "null_count",
        "distinct_count",
        "top_count",
        "top_rows AS top_ten_rows",
        "total_rows > 0 AND distinct_count = total_rows AS is_key",
    )


def profile_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile orders by customer country to find segments with lower data quality."""
    orders = with_country(**read_shop(spark, sf_dir, "orders", "customers"))
    return column_statistics({"orders": orders}, by=["country"]).select(
        "country",
        "column_name",
        "total_rows",
        "null_count",
        "null_percentage",
        "distinct_count",
        "top_count",
    )


def refresh_monthly_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile orders loaded before mid-2025 by month, then refresh months later loads affect."""
    orders = read_table(spark, sf_dir, "retail_orders")
    in_first_load = f"load_ts < {literal(SECOND_LOAD_FROM)}"
    first_load = orders.filter(in_first_load)
    second_load = orders.filter(f"NOT {in_first_load}")
    namespace = Namespace.fresh(spark, "monthly")
    refresh_months(namespace, first_load, arrived=first_load, time="order_date")
    refreshed = refresh_months(
        namespace, orders, arrived=second_load, time="order_date"
    )
    return refreshed.withColumnRenamed("month", "order_month")
