"""Reconcile order totals against payments, and source rows against a target table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tableproof.functions.expressions import (
    first_match,
    alias_columns,
    quoted,
    sum_where,
)
from tableproof.functions.numbers import cents
from tableproof.operators.joins import lookup_join
from tableproof.sources.scratch import materialize

# Monetary amounts of this magnitude or more are treated as invalid.
MONEY_LIMIT = 1e7


def reconcile_order_totals(
    items: DataFrame, payments: DataFrame, tolerance_cents: int = 1
) -> DataFrame:
    """Compare item and payment totals for each `order_id` in either input.

    `verdict` is null if the totals match. Sums use integer cents, so they do not depend on row
    order. Identical payment rows are deduplicated. Rows without a valid amount are excluded from
    the totals and mark their order `incomplete`. Both inputs share one aggregation, with no join.
    """
    billed = items.selectExpr(
        "order_id",
        "true AS is_item",
        f"quantity * {cents('unit_price', MONEY_LIMIT)} AS cents",
    )
    paid = payments.distinct().selectExpr(
        "order_id", "false AS is_item", f"{cents('amount', MONEY_LIMIT)} AS cents"
    )
    verdict = first_match(
        {
            "no_items": "item_rows = 0",
            "no_payment": "payment_rows = 0",
            "incomplete": "unusable_rows > 0",
            "underpaid": f"paid_cents < item_cents - {tolerance_cents}",
            "overpaid": f"paid_cents > item_cents + {tolerance_cents}",
        }
    )
    return (
        billed.union(paid)
        .filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            *alias_columns(
                item_rows="count_if(is_item)",
                payment_rows="count_if(NOT is_item)",
                unusable_rows="count_if(cents IS NULL)",
                item_cents=sum_where("cents", "is_item"),
                paid_cents=sum_where("cents", "NOT is_item"),
            )
        )
        .select("*", *alias_columns(verdict=verdict))
    )


def reconcile_rows(
    source: DataFrame, target: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Add an `outcome` to each source row: `loaded`, `loaded_differently` or `not_loaded`.

    A row is `loaded` if a target row has the same key and matches on `compare_cols` using
    null-safe equality. Keys need not be unique on either side. Both inputs are aggregated by row
    version and then by key, so only the few unmatched versions are joined.
    """
    version = alias_columns(
        _version=f"struct({', '.join(map(quoted, [key, *compare_cols]))})"
    )
    versioned_source = source.select("*", *version)
    target_versions = target.filter(f"{quoted(key)} IS NOT NULL").select(
        *version, *alias_columns(is_loaded="true")
    )
    versions = (
        target_versions.union(
            versioned_source.select("_version", *alias_columns(is_loaded="false"))
        )
        .groupBy("_version")
        .agg(*alias_columns(is_loaded="bool_or(is_loaded)"))
        .select("*", *alias_columns(key_value=f"_version.{quoted(key)}"))
    )
    keys = versions.groupBy("key_value").agg(
        *alias_columns(is_lost="NOT bool_or(is_loaded)")
    )
    unmatched_versions = (
        versions.filter("NOT is_loaded")
        .join(keys.filter("is_lost"), "key_value", "left")
        .select(
            "_version",
            *alias_columns(_is_lost="is_lost IS NOT NULL OR key_value IS NULL"),
        )
    )
    outcome = first_match(
        {"loaded": "_is_lost IS NULL", "not_loaded": "_is_lost"},
        otherwise="loaded_differently",
    )
    joined_df = lookup_join(
        versioned_source, materialize(unmatched_versions), "_version"
    )
    return joined_df.select(
        *map(quoted, source.columns), *alias_columns(outcome=outcome)
    )
