"""Discover foreign key candidates from inclusion dependencies between columns."""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import LongType

from tableproof.functions.expressions import alias_columns
from tableproof.operators.profiling.scan import select_columns_by_type
from tableproof.operators.profiling.stack import ColumnStack

_MASK_BITS = 64


def find_inclusion_dependencies(
    tables: Mapping[str, DataFrame], min_share: Fraction = Fraction(95, 100)
) -> DataFrame:
    """Compute containment for each cross-table pair of bigint columns with overlapping values.

    A pair is a foreign key candidate (`is_candidate`) if the parent contains at least `min_share`
    of the child's distinct values and its own uniqueness ratio is at least `min_share`.

    Values are shuffled once to find the set of columns each occurs in. They are then counted per
    column set, and only those few sets are exploded into column pairs.
    """

    def meets_min_share(count_column: str, total_column: str) -> str:
        return f"{min_share.denominator} * {count_column} >= {min_share.numerator} * {total_column}"

    stack = ColumnStack(select_columns_by_type(tables, LongType))
    cells_df = stack.cells.toDF("column_id", "value").filter("value IS NOT NULL")
    memberships_df = _count_value_memberships(cells_df, len(stack.columns))
    overlaps_df = (
        memberships_df.selectExpr(
            "value_count", "id AS child_id", "explode(members) AS parent_id"
        )
        .groupBy("child_id", "parent_id")
        .agg(*alias_columns(shared_values="sum(value_count)"))
    )
    column_stats_df = _describe_columns(stack, cells_df, memberships_df)
    for side in ("child", "parent"):
        prefixed_stats_df = column_stats_df.toDF(
            *[f"{side}_{name}" for name in column_stats_df.columns]
        )
        overlaps_df = overlaps_df.join(broadcast(prefixed_stats_df), f"{side}_id")
    is_contained = meets_min_share("shared_values", "child_values")
    is_unique = meets_min_share("parent_values", "parent_rows")
    return overlaps_df.filter("child_table <> parent_table").selectExpr(
        "child_table",
        "child_column",
        "parent_table",
        "parent_column",
        "child_values",
        "parent_values",
        "shared_values",
        "shared_values / child_values AS containment",
        "parent_values / parent_rows AS parent_uniqueness",
        f"{is_contained} AND {is_unique} AS is_candidate",
    )


def _count_value_memberships(cells_df: DataFrame, column_count: int) -> DataFrame:
    """Count distinct values by the exact set of columns they occur in.

    Returns one row per column set (`members`) and column `id` in that set.
    """
    mask_exprs = ", ".join(
        f"bit_or(if(column_id div {_MASK_BITS} = {word_index}, shiftleft(1L, column_id), 0L))"
        for word_index in range(math.ceil(column_count / _MASK_BITS))
    )
    is_member = f"id -> getbit(masks[id div {_MASK_BITS}], id % {_MASK_BITS}) = 1"
    return (
        cells_df.groupBy("value")
        .agg(*alias_columns(masks=f"array({mask_exprs})"))
        .groupBy("masks")
        .agg(*alias_columns(value_count="count(*)"))
        .selectExpr(
            "*", f"filter(sequence(0, {column_count - 1}), {is_member}) AS members"
        )
        .selectExpr("value_count", "members", "explode(members) AS id")
    )


def _describe_columns(
    stack: ColumnStack, cells_df: DataFrame, memberships_df: DataFrame
) -> DataFrame:
    """Return each column's `id`, `table`, `column`, and counts of non-null `rows` and distinct `values`."""
    non_null_counts_df = cells_df.groupBy("column_id").agg(
        *alias_columns(
            table=stack.attribute("table_name"),
            column=stack.attribute("column_name"),
            rows="count(*)",
        )
    )
    distinct_counts_df = memberships_df.groupBy("id").agg(
        *alias_columns(values="sum(value_count)")
    )
    return non_null_counts_df.withColumnRenamed("column_id", "id").join(
        distinct_counts_df, "id"
    )
