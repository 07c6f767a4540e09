"""Plans that inject the eight standard defects, individually or together, without writing tables.

These plans use as many keys as are available; only a persisted run in strict mode requires 100.
"""

from pyspark.sql import DataFrame, SparkSession

from tableproof import shop
from tableproof.operators.frames import by_table
from tableproof.operators.injection.keys import SortedKeyIndex
from tableproof.operators.injection.manifest import Run
from tableproof.operators.injection.windows import Injection
from tableproof.plans.inputs import read_shop
from tableproof.sources.values import create_local_dataframe

_SWEEP_SCHEMA = """
    seed_offset int, defect_type string, selected_key_count bigint,
    first_key bigint, last_key bigint, affected_row_count bigint
"""


def select_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the order IDs targeted by each standard order defect."""
    windows = {
        defect.defect_type: window for defect, window in shop.build_order_defects()
    }
    key_limit = max(window.stop for window in windows.values())
    orders = read_shop(spark, sf_dir, "orders")["orders"]
    return SortedKeyIndex(orders, "order_id", key_limit).select(windows, strict=False)


def inject_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the orders table with `customer_id` set to null for 100 orders."""
    return _inject_single_defect(spark, sf_dir, "null_customer_id")


def inject_negative(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the order items table with `quantity` set to -1 on every line of 100 orders."""
    return _inject_single_defect(spark, sf_dir, "negative_quantity")


def inject_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the orders table with every row of 100 orders duplicated."""
    return _inject_single_defect(spark, sf_dir, "duplicate_order_id")


def inject_time_inversion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the orders table with 100 orders shipped one day before their order date."""
    return _inject_single_defect(spark, sf_dir, "shipped_before_order")


def inject_invalid_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the orders table with an invalid status for 100 orders."""
    return _inject_single_defect(spark, sf_dir, "invalid_status")


def inject_orphan_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the orders table with 100 orders referencing a nonexistent customer."""
    return _inject_single_defect(spark, sf_dir, "orphan_customer_id")


def inject_malformed_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the customers table with a malformed email address for 100 customers."""
    return _inject_single_defect(spark, sf_dir, "malformed_email")


def inject_future_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the orders table with a far-future order date for 100 orders."""
    return _inject_single_defect(spark, sf_dir, "future_order_date")


def inject_suite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inject all eight defects and return every row of the four tables; payments are unchanged."""
    injection = Injection.plan(
        read_shop(spark, sf_dir), shop.build_standard_defects(), strict=False
    )
    return by_table(injection.damaged())


def defect_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a run's eight manifest rows, summarizing the keys and rows each defect affects."""
    tables = read_shop(spark, sf_dir, *shop.TARGET_TABLES)
    injection = Injection.plan(tables, shop.build_standard_defects(), strict=False)
    return injection.manifest(Run(injected_at=shop.CLOSED_AT))


def sweep_injection_seeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run every distinct seed to help choose one that affects enough rows."""
    seeds = range(shop.DISTINCT_SEEDS)
    seed_by_target = {
        spec: seed for seed in seeds for spec in shop.build_standard_defects(seed)
    }
    tables = read_shop(spark, sf_dir, *shop.TARGET_TABLES)
    rows = [
        (
            seed_by_target[target.defect, target.window],
            target.defect.defect_type,
            target.span.key_count,
            target.span.first_key,
            target.span.last_key,
            target.span.row_count,
        )
        for target in Injection.plan(tables, list(seed_by_target), strict=False).targets
    ]
    return create_local_dataframe(spark, rows, _SWEEP_SCHEMA)


def _inject_single_defect(
    spark: SparkSession, folder: str, defect_type: str
) -> DataFrame:
    defect, window = shop.build_standard_defects()[
        shop.STANDARD_DEFECT_TYPES.index(defect_type)
    ]
    tables = read_shop(spark, folder, defect.table)
    return Injection.plan(tables, [(defect, window)], strict=False).damaged()[
        defect.table
    ]
