"""Helpers for reading the shop tables from a source folder, where they are prefixed `retail_`."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tableproof import shop
from tableproof.functions.expressions import alias_columns
from tableproof.operators.checks.relations import ForeignKey, flag_parent_exists
from tableproof.operators.joins import lookup_join
from tableproof.operators.profiling.scan import count_rows
from tableproof.session import run_concurrently
from tableproof.sources.folder import read_tables, table_path
from tableproof.sources.generators import RowCounts
from tableproof.sources.namespace import Namespace

PREFIX = "retail_"
ALL_TABLES = (*shop.TABLES, "products")

# Plans that simulate an incremental load split the orders at this timestamp.
SECOND_LOAD_FROM = datetime(2025, 7, 1)

# Predicate on the output of `with_customer_flag`: the customer ID is null or has no match.
NO_CUSTOMER = "NOT has_customer"


def read_retail(spark: SparkSession, folder: str, *tables: str) -> dict[str, DataFrame]:
    """Read the given shop tables (by default the main four), keyed by prefixed name."""
    return read_tables(
        spark, folder, [PREFIX + table for table in tables or shop.TABLES]
    )


def read_shop(spark: SparkSession, folder: str, *tables: str) -> dict[str, DataFrame]:
    """Read the given shop tables (by default the main four), keyed by unprefixed name."""
    retail_tables = read_retail(spark, folder, *tables)
    return {name.removeprefix(PREFIX): df for name, df in retail_tables.items()}


def read_columns(
    spark: SparkSession, folder: str, **columns: list[str]
) -> dict[str, DataFrame]:
    """Read each named table and select the given columns or SQL expressions."""
    tables = read_tables(spark, folder, list(columns))
    return {name: df.selectExpr(*columns[name]) for name, df in tables.items()}


def read_baseline_and_current(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Read the approved baseline snapshot and the current version of the orders table."""
    baseline, current = read_tables(
        spark, folder, ["baseline_orders", "retail_orders"]
    ).values()
    return baseline, current


def prefixed(relation: ForeignKey) -> ForeignKey:
    """Return the foreign key with `PREFIX` added to its child and parent table names."""
    return replace(
        relation, child=PREFIX + relation.child, parent=PREFIX + relation.parent
    )


ALL_RELATIONS = tuple(
    map(
        prefixed, [*shop.RELATIONS, ForeignKey("order_items", "product_id", "products")]
    )
)


def register_shop_tables(
    spark: SparkSession,
    folder: str,
    purpose: str,
    prefix: str = "",
    tables: Sequence[str] = shop.TABLES,
) -> Namespace:
    """Register shop tables in a new namespace with the given name prefix, without copying data."""
    namespace = Namespace.fresh(spark, purpose)

    def register_table(table: str) -> None:
        namespace.attach(prefix + table, table_path(folder, PREFIX + table))

    run_concurrently(spark, register_table, tables)
    return namespace


def count_shop_rows(spark: SparkSession, folder: str) -> RowCounts:
    """Return the row counts of the four main tables."""
    return RowCounts.from_mapping(dict(count_rows(read_shop(spark, folder)).collect()))


def with_customer_flag(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `has_customer` to orders, indicating whether the customer ID exists in `customers`."""
    tables = {"orders": orders, "customers": customers}
    return flag_parent_exists(tables, shop.ORDER_CUSTOMER, "has_customer")


def with_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's `country` to orders, using the minimum if a customer has several."""
    countries = customers.groupBy("customer_id").agg(
        *alias_columns(country="min(country)")
    )
    return lookup_join(orders, countries, "customer_id")
