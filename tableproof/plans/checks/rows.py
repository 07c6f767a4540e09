"""Single-table checks on row counts, row-level constraints and column values."""

from pyspark.sql import DataFrame, SparkSession

from tableproof import shop
from tableproof.functions.numbers import cents
from tableproof.operators.checks.outliers import (
    compute_sigma_clipped_ranges,
    find_mad_outliers,
)
from tableproof.operators.checks.rows import (
    compare_row_counts,
    count_violations,
    find_violating_keys,
    preview,
    find_violating_rows,
)
from tableproof.operators.checks.sampling import sample_violating_keys
from tableproof.operators.checks.values import (
    find_disallowed_values,
    find_malformed_emails,
)
from tableproof.operators.frames import by_table, prepend_literal_columns, union_all
from tableproof.operators.joins import distinct_keys
from tableproof.operators.profiling.scan import count_rows
from tableproof.plans.inputs import ALL_TABLES, PREFIX, read_shop
from tableproof.sources.folder import read_table, read_tables
from tableproof.sources.generators import COUNTRIES, PAYMENT_METHODS, STATUSES

# Amounts of this magnitude or more are a separate defect type, excluded from outlier detection.
_MONEY_LIMIT = 1e9

_PRIMARY_KEYS = {
    "customers": "customer_id",
    "orders": "order_id",
    "payments": "payment_id",
    "products": "product_id",
}

_PREDICATES = {
    "retail_order_items": {
        "quantity_not_positive": shop.QUANTITY_NOT_POSITIVE,
        "quantity_negative": "quantity < 0",
        "price_not_positive": "unit_price <= 0",
    },
    "retail_payments": {"amount_not_positive": "amount <= 0"},
    "retail_orders": {
        "customer_missing": shop.NULL_CUSTOMER,
        "shipped_before_order": shop.EARLY_SHIPPING,
    },
}

_TIME_RULES = {
    "shipped_before_order": shop.EARLY_SHIPPING,
    "loaded_before_order": shop.EARLY_LOAD,
    "order_before_range": shop.BEFORE_OPENING,
    "future_order_date": shop.AFTER_CLOSING,
    "shipped_date_missing": shop.MISSING_SHIPPING,
    "shipped_date_unexpected": shop.UNEXPECTED_SHIPPING,
}

_CATEGORIES = {
    "customers": ("country", COUNTRIES),
    "orders": ("status", STATUSES),
    "payments": ("method", PAYMENT_METHODS),
}

_SAMPLED_CHECKS = {
    "null_customer": shop.NULL_CUSTOMER,
    "bad_status": shop.BAD_STATUS,
    "early_shipping": shop.EARLY_SHIPPING,
}


def check_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare row counts with distinct key counts. Items have no primary key and are not checked."""
    tables = read_shop(spark, sf_dir, *ALL_TABLES)
    keys = {
        name: distinct_keys(tables[name], key) for name, key in _PRIMARY_KEYS.items()
    }
    return compare_row_counts(tables, expected=dict(count_rows(keys).collect()))


def preview_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first five rows of each table, sorted by all columns for determinism."""
    tables = read_shop(spark, sf_dir)
    return by_table(
        {name: preview(df, order_by=df.columns) for name, df in tables.items()}
    )


def check_predicate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return order items with an invalid quantity or price, one row per failed check."""
    items = read_table(spark, sf_dir, "retail_order_items")
    return find_violating_rows(items, _PREDICATES["retail_order_items"])


def check_predicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows with an invalid quantity, price, amount or ship date, or a null customer."""
    tables = read_tables(spark, sf_dir, list(_PREDICATES))
    counts = by_table(
        {name: count_violations(tables[name], _PREDICATES[name]) for name in tables}
    )
    return counts.select(
        "check_name",
        "table_name",
        "total_rows",
        "violation_count",
        "unknown_count",
        "passed",
    )


def check_time_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return orders whose dates are invalid or contradict their status, one row per violation."""
    violations = find_violating_rows(
        read_table(spark, sf_dir, "retail_orders"), _TIME_RULES
    )
    return violations.withColumnRenamed("check_name", "rule_name")


def check_allowed_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find countries, statuses and payment methods that are not among the allowed values."""
    tables = read_shop(spark, sf_dir, *_CATEGORIES)
    return union_all(
        prepend_literal_columns(
            find_disallowed_values(tables[table], column, allowed, shop.KEYS[table]),
            table_name=PREFIX + table,
            column_name=column,
        )
        for table, (column, allowed) in _CATEGORIES.items()
    )


def check_email_format(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return customer rows with a malformed email, each with a failure reason."""
    customers = read_table(spark, sf_dir, "retail_customers")
    return find_malformed_emails(customers.select("customer_id", "email"), "email")


def check_price_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find order item price outliers per product using median absolute deviation (MAD)."""
    prices = read_table(spark, sf_dir, "retail_order_items").selectExpr(
        "order_id", "product_id", f"{cents('unit_price', _MONEY_LIMIT)} AS price_cents"
    )
    return find_mad_outliers(prices, "product_id", "price_cents").withColumnsRenamed(
        {"median": "median_cents", "mad": "mad_cents", "group_rows": "product_rows"}
    )


def fit_clipped_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate an expected amount range per payment method by sigma-clipping the dirty data."""
    payments = read_table(spark, sf_dir, "retail_payments").filter(
        f"abs(amount) < {_MONEY_LIMIT}"
    )
    ranges = compute_sigma_clipped_ranges(payments, "method", "amount")
    return ranges.withColumnRenamed("clip_count", "round_count")


def sample_violations_for_review(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw an unbiased, reproducible sample of 50 violating orders per check for steward review."""
    orders = read_table(spark, sf_dir, "retail_orders")
    violating_keys = find_violating_keys(
        orders, "order_id", _SAMPLED_CHECKS, "repeated_key"
    )
    return sample_violating_keys(
        violating_keys, size=50, seed=shop.DEFAULT_SEED
    ).withColumnsRenamed(
        {"key_value": "order_id", "offending_keys": "offending_orders"}
    )
