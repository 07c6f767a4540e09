"""Custom defect injection targeting arbitrary key ranges or a fraction of a table."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tableproof import shop
from tableproof.functions.expressions import alias_columns
from tableproof.jobs.injection import MANIFEST_TABLE, copy_name
from tableproof.operators.frames import by_table
from tableproof.operators.injection.damage import (
    DuplicateRow,
    apply_mutations,
    set_value,
    shift_time,
)
from tableproof.operators.injection.keys import SortedKeyIndex, KeyWindow
from tableproof.operators.injection.manifest import Defect, Run, build_manifest_rows
from tableproof.operators.injection.shares import (
    hash_sample_condition,
    flag_every_nth_key,
    measure_impacts,
)
from tableproof.operators.injection.windows import Injection, resolve_targets
from tableproof.plans.inputs import PREFIX, read_retail
from tableproof.session import run_concurrently
from tableproof.sources.folder import read_table
from tableproof.sources.namespace import Namespace

_SEED_OFFSET = shop.DEFAULT_SEED % shop.DISTINCT_SEEDS

_PAYMENT_MUTATIONS = {
    "orphan_order_id": set_value("order_id", shop.UNKNOWN_KEY),
    "null_order_id": set_value("order_id", None),
    "negative_amount": set_value("amount", -1),
    "future_paid_at": set_value("paid_at", shop.FAR_FUTURE),
    "early_paid_at": shift_time("paid_at", -1),
    "invalid_method": set_value("method", "INVALID_METHOD"),
    "duplicate_payment_id": DuplicateRow(),
}


def select_target_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select 100-key windows at each table's head, middle and tail; the last overruns the end."""
    tables = read_retail(spark, sf_dir)

    def select_key_windows(name: str) -> DataFrame:
        key_index = SortedKeyIndex(tables[name], shop.KEYS[name.removeprefix(PREFIX)])
        offsets = {
            "head": _SEED_OFFSET,
            "middle": key_index.size // 2,
            "tail": max(key_index.size - 40, 0),
        }
        return key_index.select(
            {label: KeyWindow(start, 100) for label, start in offsets.items()}
        )

    return by_table(
        dict(zip(tables, run_concurrently(spark, select_key_windows, tables)))
    )


def inject_custom_defects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inject seven defects into payments, using overlapping windows of 1% of the keys each.

    The corrupted copy and its manifest are stored. Each returned row also includes the number of
    updates applied to it (`hit_count`) and whether it is an injected duplicate (`is_copy`).
    """
    payments = read_table(spark, sf_dir, "retail_payments")
    key_index = SortedKeyIndex(payments, "payment_id")
    step = math.ceil(key_index.size / 200)
    defect_windows = [
        (
            Defect(
                f"custom_{index + 1:03d}",
                defect_type,
                "payments",
                "payment_id",
                mutation,
            ),
            KeyWindow(index * step, 2 * step),
        )
        for index, (defect_type, mutation) in enumerate(_PAYMENT_MUTATIONS.items())
    ]
    injection = Injection(
        {"payments": payments}, resolve_targets(key_index, defect_windows, strict=False)
    )
    namespace = Namespace.fresh(spark, "custom")
    namespace.replace(copy_name("payments"), injection.damaged()["payments"])
    namespace.append(MANIFEST_TABLE, injection.manifest(Run()))

    update_targets = [
        target for target in injection.targets if target.defect.damage != DuplicateRow()
    ]
    hit_count = " + ".join(f"int({target.hit})" for target in update_targets)
    annotated_df = payments.select("*", *alias_columns(hit_count=hit_count))
    corrupted_df = injection.damage("payments", annotated_df, copy_flag="is_copy")
    return corrupted_df.withColumn("hit_count", expr("if(is_copy, 0, hit_count)"))


def inject_duplicates_evenly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return order items plus flagged duplicates of all items in exactly every 100th order."""
    items = read_table(spark, sf_dir, "retail_order_items")
    flagged_df = flag_every_nth_key(
        items, "order_id", every=100, start=_SEED_OFFSET, flag="chosen"
    )
    return apply_mutations(
        flagged_df, [(DuplicateRow(), "chosen")], copy_flag="is_copy"
    ).drop("chosen")


def inject_defects_by_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return order items with quantity set to -1 for a reproducible 2% sample of orders.

    The affected key and row counts are stored in a manifest.
    """
    items = read_table(spark, sf_dir, "retail_order_items")
    mutation = set_value("quantity", -1)
    defect = Defect(
        "rate_001", "negative_quantity", "order_items", "order_id", mutation
    )
    sample_condition = hash_sample_condition("order_id", 0.02, shop.DEFAULT_SEED)
    manifest = build_manifest_rows(
        spark, measure_impacts(items, [(defect, sample_condition)]), Run()
    )
    Namespace.fresh(spark, "rate").append(MANIFEST_TABLE, manifest)
    flagged_df = items.select(
        "*", *alias_columns(original_quantity="quantity", injected=sample_condition)
    )
    return apply_mutations(flagged_df, [(mutation, "injected")])
