"""Compare column profiles between two versions of a table.

Both versions are counted in a single aggregation, with a weight column for each side, instead
of being profiled separately and joined on their values.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tableproof.functions.expressions import any_of, alias_columns, sum_where
from tableproof.functions.numbers import percentage
from tableproof.operators.frames import union_all
from tableproof.operators.profiling.stack import ColumnStack


def stack_versions(
    before_df: DataFrame, after_df: DataFrame, common_df: DataFrame | None = None
) -> DataFrame:
    """Union two versions of a table, adding `_before` and `_after` weights to each row.

    Rows shared by both versions can instead be passed in `common_df`, so they are read only once.
    """
    weighted_inputs = [
        (before_df, "1", "0"),
        (after_df, "0", "1"),
        (common_df, "1", "1"),
    ]
    return union_all(
        df.select("*", *alias_columns(_before=before_weight, _after=after_weight))
        for df, before_weight, after_weight in weighted_inputs
        if df is not None
    )


def compute_column_deltas(stacked_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return per-column profile deltas (after minus before) for each `stack_versions` output."""
    stack, frequencies_df = _iter_leaf_paths(stacked_tables)
    is_not_null = f"NOT {stack.is_null}"
    bound_change_conditions = [
        f"NOT ({agg_func}(if(before > 0, {slot}, NULL)) <=> {agg_func}(if(after > 0, {slot}, NULL)))"
        for slot in stack.bounded_slots
        for agg_func in ("min", "max")
    ]
    deltas_df = frequencies_df.groupBy("column_id").agg(
        *alias_columns(
            row_delta="sum(after - before)",
            null_delta=sum_where("after - before", stack.is_null),
            distinct_delta=sum_where("int(after > 0) - int(before > 0)", is_not_null),
            top_count_delta="max(after) - max(before)",
            bounds_changed=any_of(bound_change_conditions),
        )
    )
    return stack.described(deltas_df)


def compare_columns(baseline_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Compare null rates and distinct counts per column, and count new and missing values.

    `rows_out_of_bounds` counts current rows outside the baseline's min/max range. It is null
    when the baseline has no bounds.
    """
    stack, frequencies_df = _iter_leaf_paths(
        {"compared": stack_versions(baseline_df, current_df)}
    )
    bound_exprs = {
        f"{agg_func}{slot}": f"{agg_func}(if(before > 0, {slot}, NULL))"
        for slot in stack.bounded_slots
        for agg_func in ("min", "max")
    }
    is_not_null = f"NOT {stack.is_null}"
    summary_df = frequencies_df.groupBy("column_id").agg(
        *alias_columns(
            baseline_null_pct=percentage(
                sum_where("before", stack.is_null), "sum(before)"
            ),
            current_null_pct=percentage(
                sum_where("after", stack.is_null), "sum(after)"
            ),
            baseline_distinct=f"count_if({is_not_null} AND before > 0)",
            current_distinct=f"count_if({is_not_null} AND after > 0)",
            **bound_exprs,
        )
    )
    is_out_of_bounds = any_of(
        f"{slot} < min{slot} OR {slot} > max{slot}" for slot in stack.bounded_slots
    )
    has_bounds = f"{stack.attribute('is_bounded')} AND baseline_distinct > 0"
    comparison_df = (
        frequencies_df.join(broadcast(summary_df), "column_id")
        .groupBy(*[name for name in summary_df.columns if name not in bound_exprs])
        .agg(
            *alias_columns(
                new_values=f"count_if({is_not_null} AND before = 0)",
                lost_values=f"count_if({is_not_null} AND after = 0)",
                rows_with_new_values=sum_where(
                    "after", f"{is_not_null} AND before = 0"
                ),
                rows_out_of_bounds=f"if({has_bounds}, {sum_where('after', is_out_of_bounds)}, NULL)",
            )
        )
    )
    return stack.described(comparison_df).drop("table_name")


def _iter_leaf_paths(
    stacked_tables: Mapping[str, DataFrame],
) -> tuple[ColumnStack, DataFrame]:
    stack = ColumnStack(stacked_tables, carry=["_before", "_after"], digest_long=True)
    return stack, stack.padded(
        stack.frequencies(before="sum(_before)", after="sum(_after)")
    )
