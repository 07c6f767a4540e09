"""Keys, data quality checks and standard defects for the four-table sample shop dataset."""

from datetime import datetime

from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from tableproof.functions.expressions import is_one_of, literal
from tableproof.operators.checks.relations import ForeignKey
from tableproof.operators.injection.damage import DuplicateRow, set_value, shift_time
from tableproof.operators.injection.keys import KeyWindow
from tableproof.operators.injection.manifest import Defect
from tableproof.operators.injection.windows import DefectWindow
from tableproof.sources.generators import SHIPPED_STATUSES, STATUSES

TABLES = ("customers", "orders", "order_items", "payments")

# Key column used to select and count each table's rows. order_items has no primary key.
KEYS = {
    "customers": "customer_id",
    "orders": "order_id",
    "order_items": "order_id",
    "payments": "payment_id",
}

ORDER_CUSTOMER = ForeignKey("orders", "customer_id", "customers")
ITEM_ORDER = ForeignKey("order_items", "order_id", "orders")
PAYMENT_ORDER = ForeignKey("payments", "order_id", "orders")
RELATIONS = (ORDER_CUSTOMER, ITEM_ORDER, PAYMENT_ORDER)

ORDER_SCHEMA = (
    StructType()
    .add("order_id", LongType(), nullable=False)
    .add("customer_id", LongType())
    .add("order_date", TimestampNTZType())
    .add("shipped_date", TimestampNTZType())
    .add("status", StringType())
    .add("load_ts", TimestampNTZType(), nullable=False)
)

# Valid order date range: OPENED_AT is inclusive and CLOSED_AT is exclusive.
OPENED_AT = datetime(2024, 1, 1)
CLOSED_AT = datetime(2026, 1, 1)

UNSHIPPED_STATUSES = tuple(
    status for status in STATUSES if status not in SHIPPED_STATUSES
)

# SQL predicates that match invalid orders.
NULL_CUSTOMER = "customer_id IS NULL"
BAD_STATUS = f"NOT {is_one_of('status', STATUSES)}"
MISSPELT_STATUS = f"status IS NOT NULL AND {BAD_STATUS}"
EARLY_SHIPPING = "shipped_date < order_date"
EARLY_LOAD = "load_ts < order_date"
BEFORE_OPENING = f"order_date < {literal(OPENED_AT)}"
AFTER_CLOSING = f"order_date >= {literal(CLOSED_AT)}"
MISSING_SHIPPING = f"{is_one_of('status', SHIPPED_STATUSES)} AND shipped_date IS NULL"
UNEXPECTED_SHIPPING = (
    f"{is_one_of('status', UNSHIPPED_STATUSES)} AND shipped_date IS NOT NULL"
)

# SQL predicates that match invalid order items or customers.
QUANTITY_NOT_POSITIVE = "quantity <= 0"
EMAIL_WITHOUT_AT = "NOT contains(email, '@')"

# Sentinel values written by defect injection.
UNKNOWN_KEY = 999_999_999
FAR_FUTURE = datetime(2099, 1, 1)

DEFAULT_SEED = 42
DISTINCT_SEEDS = 10
DEFECT_KEY_RANGE_SIZE = 100

# Standard defects in manifest order: (defect type, table, key range offset, mutation).
_STANDARD_DEFECTS = (
    ("null_customer_id", "orders", 0, set_value("customer_id", None)),
    ("negative_quantity", "order_items", 20, set_value("quantity", -1)),
    ("duplicate_order_id", "orders", 200, DuplicateRow()),
    (
        "shipped_before_order",
        "orders",
        400,
        shift_time("shipped_date", -1, source="order_date"),
    ),
    ("invalid_status", "orders", 600, set_value("status", "INVALID_STATUS")),
    ("orphan_customer_id", "orders", 800, set_value("customer_id", UNKNOWN_KEY)),
    ("malformed_email", "customers", 100, set_value("email", "invalid-email")),
    ("future_order_date", "orders", 1000, set_value("order_date", FAR_FUTURE)),
)

TARGET_TABLES = ("customers", "orders", "order_items")
STANDARD_DEFECT_TYPES = tuple(defect_type for defect_type, *_ in _STANDARD_DEFECTS)


def build_standard_defects(
    seed: int = DEFAULT_SEED, table_prefix: str = ""
) -> list[DefectWindow]:
    """Return the eight standard defects and their key ranges, which are disjoint within a table.

    `seed` offsets every range by up to nine keys. `table_prefix` is prepended to the table names.
    """
    return [
        (
            Defect(
                f"defect_{number:03d}",
                defect_type,
                table_prefix + table,
                KEYS[table],
                mutation,
            ),
            KeyWindow(start + seed % DISTINCT_SEEDS, DEFECT_KEY_RANGE_SIZE),
        )
        for number, (defect_type, table, start, mutation) in enumerate(
            _STANDARD_DEFECTS, 1
        )
    ]


def build_order_defects(seed: int = DEFAULT_SEED) -> list[DefectWindow]:
    """Return the six standard defects that target the orders table."""
    return [
        (defect, key_range)
        for defect, key_range in build_standard_defects(seed)
        if defect.table == "orders"
    ]
