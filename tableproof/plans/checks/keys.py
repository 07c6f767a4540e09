"""Key integrity and cross-table consistency checks."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tableproof import shop
from tableproof.functions.numbers import is_finite
from tableproof.operators.checks.reconciliation import reconcile_order_totals
from tableproof.operators.checks.recurrence import find_duplicate_events
from tableproof.operators.checks.relations import (
    count_orphans,
    find_rows_before_parent,
    find_key_gaps,
    orphan_rows,
)
from tableproof.operators.checks.screening import KeyMembershipFilter
from tableproof.operators.checks.uniqueness import find_duplicate_keys
from tableproof.operators.frames import by_table, prepend_literal_columns, union_all
from tableproof.plans.inputs import (
    ALL_RELATIONS,
    ALL_TABLES,
    PREFIX,
    read_retail,
    read_shop,
)
from tableproof.session import run_concurrently
from tableproof.sources.folder import read_table


def check_foreign_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return order rows whose customer id is null or has no matching customer."""
    return orphan_rows(
        read_shop(spark, sf_dir, "orders", "customers"), shop.ORDER_CUSTOMER
    )


def check_foreign_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count orphan rows for each of the four foreign key relationships."""
    return count_orphans(read_retail(spark, sf_dir, *ALL_TABLES), ALL_RELATIONS)


def approx_orphan_screen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run an approximate orphan check on items and payments. Reported orders are always missing."""
    tables = read_retail(spark, sf_dir, "orders", "order_items", "payments")
    order_filter = KeyMembershipFilter.of(tables.pop("retail_orders"), "order_id")
    return union_all(
        prepend_literal_columns(
            order_filter.absent_keys(df, "order_id"), child_table=name
        )
        for name, df in tables.items()
    )


def check_unique_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate primary keys, distinguishing exact duplicates from conflicting versions."""
    tables = read_shop(spark, sf_dir, "customers", "orders", "payments")
    results = run_concurrently(
        spark, lambda name: find_duplicate_keys(tables[name], shop.KEYS[name]), tables
    )
    return by_table({PREFIX + name: keys for name, keys in zip(tables, results)})


def check_double_charges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find payments duplicated under a new id within five minutes, each with its earliest match."""
    payments = read_table(spark, sf_dir, "retail_payments")
    charges = payments.filter(
        f"order_id IS NOT NULL AND amount > 0 AND {is_finite('amount')}"
    )
    duplicates = find_duplicate_events(
        charges,
        "payment_id",
        "paid_at",
        ["order_id", "amount", "method"],
        timedelta(minutes=5),
    )
    return duplicates.toDF(*payments.columns, "earlier_payment_id", "earlier_paid_at")


def check_key_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gaps in the customer and order id sequences and count child rows referencing each."""
    tables = read_shop(spark, sf_dir, "customers", "orders", "order_items")
    relations = (shop.ORDER_CUSTOMER, shop.ITEM_ORDER)
    results = run_concurrently(
        spark, lambda relation: find_key_gaps(tables, relation), relations
    )
    return by_table(
        {PREFIX + relation.parent: gaps for relation, gaps in zip(relations, results)}
    )


def check_cross_table_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find orders placed before customer signup and payments made before their order."""
    tables = read_shop(spark, sf_dir, "customers", "orders", "payments")
    checks = {
        "order_before_signup": (
            shop.ORDER_CUSTOMER,
            "order_id",
            "order_date",
            "created_at",
        ),
        "payment_before_order": (
            shop.PAYMENT_ORDER,
            "payment_id",
            "paid_at",
            "order_date",
        ),
    }
    return union_all(
        prepend_literal_columns(
            find_rows_before_parent(tables, *check_args), check_name=name
        )
        for name, check_args in checks.items()
    )


def reconcile_payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return orders whose item total does not match their payments, with the mismatch type."""
    tables = read_shop(spark, sf_dir, "order_items", "payments")
    return reconcile_order_totals(tables["order_items"], tables["payments"]).filter(
        "verdict IS NOT NULL"
    )
