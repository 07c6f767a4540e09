"""Synthetic data generators for a defect-free, four-table shop dataset of any size.

Every value is a deterministic function of the row number. Generation therefore needs no shuffle,
is independent of partitioning, and produces identical rows when a task is retried.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, fields
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tableproof.functions.expressions import is_one_of, literal, alias_columns

# Categorical values, assigned to generated rows round-robin in this order.
COUNTRIES = ("IN", "US", "GB", "DE", "AU", "SG")
STATUSES = ("PLACED", "SHIPPED", "DELIVERED", "CANCELLED")
SHIPPED_STATUSES = ("SHIPPED", "DELIVERED")
PAYMENT_METHODS = ("CARD", "UPI", "NET_BANKING", "WALLET")

# Date range and product cardinality of the generated data.
FIRST_DAY = "2024-01-01"
DATE_RANGE_DAYS = 730
PRODUCT_COUNT = 500

TIME_TYPES = ("timestamp_ntz", "timestamp")

_MIN_ROWS_PER_TASK = 50_000
_MAX_ROWS_PER_TASK = 20_000_000


@dataclass(frozen=True)
class RowCounts:
    """Number of rows to generate for each table."""

    customers: int = 10_000
    orders: int = 25_000
    order_items: int = 60_000
    payments: int = 25_000

    def __post_init__(self) -> None:
        for table, count in self.by_table().items():
            if type(count) is not int or count < 0:
                raise ValueError(
                    f"row count of {table} must be a whole number, not {count!r}"
                )

    @classmethod
    def from_mapping(cls, counts: Mapping[str, int]) -> Self:
        """Build row counts from a config mapping, rejecting missing or unknown tables."""
        tables = [field.name for field in fields(cls)]
        if missing := [table for table in tables if table not in counts]:
            raise ValueError(f"row counts are missing for: {', '.join(missing)}")
        if unknown := [str(table) for table in counts if table not in tables]:
            raise ValueError(f"row counts name unknown tables: {', '.join(unknown)}")
        return cls(**counts)

    def by_table(self) -> dict[str, int]:
        """Return the row counts keyed by table name."""
        return asdict(self)


def generate_customers(
    spark: SparkSession,
    row_counts: RowCounts = RowCounts(),
    time_type: str = "timestamp_ntz",
) -> DataFrame:
    """Generate customers with sequential IDs starting at 1 and unique email addresses."""
    return _generate_table(
        spark,
        row_counts.customers,
        customer_id="id",
        email="concat('customer', id, '@example.com')",
        country=_round_robin_expr(COUNTRIES),
        created_at=_timestamp_expr(time_type),
    )


def generate_orders(
    spark: SparkSession,
    row_counts: RowCounts = RowCounts(),
    time_type: str = "timestamp_ntz",
) -> DataFrame:
    """Generate orders assigned round-robin to customers; shipped orders ship within 7 days."""
    status_expr = _round_robin_expr(STATUSES)
    shipped_date_expr = _timestamp_expr(time_type, days_later="id % 7 + 1")
    return _generate_table(
        spark,
        row_counts.orders,
        order_id="id",
        customer_id=_parent_id_expr(
            row_counts.orders, row_counts.customers, "customers"
        ),
        order_date=_timestamp_expr(time_type),
        shipped_date=f"if({is_one_of(status_expr, SHIPPED_STATUSES)}, {shipped_date_expr}, NULL)",
        status=status_expr,
        load_ts=_timestamp_expr(time_type, hour=12),
    )


def generate_order_items(
    spark: SparkSession, row_counts: RowCounts = RowCounts()
) -> DataFrame:
    """Generate line items assigned round-robin to orders, priced from 10.00 to 108.99."""
    return _generate_table(
        spark,
        row_counts.order_items,
        order_id=_parent_id_expr(row_counts.order_items, row_counts.orders, "orders"),
        product_id=_parent_id_expr(row_counts.order_items, PRODUCT_COUNT, "products"),
        quantity="int(id % 5 + 1)",
        unit_price=_amount_expr(lowest_cents=1000, step_cents=13, spread_cents=9900),
    )


def generate_payments(
    spark: SparkSession,
    row_counts: RowCounts = RowCounts(),
    time_type: str = "timestamp_ntz",
) -> DataFrame:
    """Generate payments assigned round-robin to orders, with amounts from 50.00 to 149.49."""
    return _generate_table(
        spark,
        row_counts.payments,
        payment_id="id",
        order_id=_parent_id_expr(row_counts.payments, row_counts.orders, "orders"),
        amount=_amount_expr(lowest_cents=5000, step_cents=17, spread_cents=9950),
        method=_round_robin_expr(PAYMENT_METHODS),
        paid_at=_timestamp_expr(time_type, hour=14),
    )


def generate_shop(
    spark: SparkSession,
    row_counts: RowCounts = RowCounts(),
    time_type: str = "timestamp_ntz",
) -> dict[str, DataFrame]:
    """Generate all four tables. Referential integrity holds by construction, without a join.

    With `time_type="timestamp"`, wall-clock times are interpreted in the session time zone.
    """
    return {
        "customers": generate_customers(spark, row_counts, time_type),
        "orders": generate_orders(spark, row_counts, time_type),
        "order_items": generate_order_items(spark, row_counts),
        "payments": generate_payments(spark, row_counts, time_type),
    }


def _generate_table(
    spark: SparkSession, row_count: int, **column_exprs: str
) -> DataFrame:
    """Evaluate the column expressions for each `id` from 1 to `row_count`."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK
    )
    num_partitions = max(parallelism, row_count // _MAX_ROWS_PER_TASK, 1)
    return spark.range(1, row_count + 1, numPartitions=num_partitions).select(
        *alias_columns(**column_exprs)
    )


def _round_robin_expr(values: Sequence[str]) -> str:
    return f"{literal(values)}[int((id - 1) % {len(values)})]"


def _parent_id_expr(child_count: int, parent_count: int, parent_table: str) -> str:
    if child_count and not parent_count:
        raise ValueError(f"rows cannot refer to {parent_table} when there are none")
    return f"(id - 1) % {max(parent_count, 1)} + 1"


def _amount_expr(lowest_cents: int, step_cents: int, spread_cents: int) -> str:
    """Compute an amount in integer cents, dividing only once to get the nearest double."""
    return f"({lowest_cents} + id * {step_cents} % {spread_cents}) / 100D"


def _timestamp_expr(time_type: str, days_later: str = "0", hour: int = 0) -> str:
    if time_type not in TIME_TYPES:
        raise ValueError(f"time type must be one of {TIME_TYPES}, not {time_type!r}")
    offset = f"make_dt_interval(int(id % {DATE_RANGE_DAYS} + {days_later}), {hour})"
    return f"CAST(TIMESTAMP_NTZ '{FIRST_DAY}' + {offset} AS {time_type})"
