"""Row numbers, running totals and exact percentiles without sorting a group in a single task.

Rows are range-partitioned by the sort key and materialized to keep the partition boundaries
stable. Each partition is processed independently, then combined with the aggregates of the
preceding partitions, taken from one summary row per partition.

Callers pre-aggregate to one row per value, so a hot value becomes a single weighted row.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tableproof.functions.expressions import literal, alias_columns, quoted
from tableproof.functions.numbers import ceil_div
from tableproof.sources.scratch import materialize

# Number of low bits `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def number_rows(df: DataFrame, order_col: str, output_col: str) -> DataFrame:
    """Add a zero-based row number in ascending order of `order_col`, which must be unique."""
    partitioned_df = _partition_by_range(
        df, [order_col], _row=f"monotonically_increasing_id() % {2**_ROW_BITS}"
    )
    partition_sizes = [
        size or 0 for size in _collect_range_aggregates(partitioned_df, "count(*)")
    ]
    offsets = literal(list(accumulate(partition_sizes, initial=0)))
    return partitioned_df.withColumn(
        output_col, expr(f"{offsets}[_range] + _row")
    ).drop("_range", "_row")


def add_previous_marked_value(
    df: DataFrame, order_col: str, condition: str, output_col: str
) -> DataFrame:
    """Add the nearest preceding value of `order_col` among the rows matching `condition`."""
    partitioned_df = _partition_by_range(df, [order_col])
    last_match = f"max(if({condition}, {quoted(order_col)}, NULL))"
    preceding_values: list[object] = [None]
    for value in _collect_range_aggregates(partitioned_df, last_match):
        preceding_values.append(preceding_values[-1] if value is None else value)
    window_expr = f"{last_match} OVER (PARTITION BY _range ORDER BY {quoted(order_col)} {_PRECEDING_ROWS_FRAME})"
    previous_value = expr(
        f"coalesce({window_expr}, {literal(preceding_values)}[_range])"
    )
    return partitioned_df.withColumn(output_col, previous_value).drop("_range")


def add_running_totals(
    df: DataFrame, group_cols: Sequence[str], order_col: str, weight_cols: Sequence[str]
) -> DataFrame:
    """For each weight column `w`, add `w_before` and `w_total`, grouped by `group_cols`.

    `w_before` is the sum over rows with a lower `order_col`, and `w_total` is the group total.
    Any number and size of groups is supported, and null is treated as a regular group key.
    """
    group_key = f"struct({', '.join(map(quoted, group_cols))})" if group_cols else "0"
    partitioned_df = _partition_by_range(df, [*group_cols, order_col], _group=group_key)
    prior_ranges_window = (
        f"OVER (PARTITION BY _group ORDER BY _range {_PRECEDING_ROWS_FRAME})"
    )
    prior_rows_window = f"OVER (PARTITION BY _group, _range ORDER BY {quoted(order_col)} {_PRECEDING_ROWS_FRAME})"
    sum_exprs = {}
    offset_exprs = {}
    running_totals = {}
    for weight_col in weight_cols:
        sum_expr = f"sum({quoted(weight_col)})"
        before_col = f"{weight_col}_before"
        sum_exprs[weight_col] = sum_expr
        offset_exprs[before_col] = f"coalesce({sum_expr} {prior_ranges_window}, 0)"
        offset_exprs[f"{weight_col}_total"] = f"{sum_expr} OVER (PARTITION BY _group)"
        running_totals[before_col] = expr(
            f"{quoted(before_col)} + coalesce({sum_expr} {prior_rows_window}, 0)"
        )
    offsets_df = (
        partitioned_df.groupBy("_group", "_range")
        .agg(*alias_columns(**sum_exprs))
        .select("_group", "_range", *alias_columns(**offset_exprs))
    )
    joined_df = partitioned_df.join(offsets_df, ["_group", "_range"])
    return joined_df.withColumns(running_totals).drop("_group", "_range")


def value_at_quantile(value_expr: str, weight_col: str, quantile: Fraction) -> str:
    """Build an aggregate expression for the value at one-based rank `ceil(quantile * n)`.

    Apply it to the output of `add_running_totals`.
    """
    rank = ceil_div(f"{quantile.numerator} * {weight_col}_total", quantile.denominator)
    return f"min(if({weight_col} > 0 AND {weight_col}_before + {weight_col} >= {rank}, {value_expr}, NULL))"


def exact_percentiles(
    frequencies_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return each group's `row_count` and one column per named quantile, without interpolation.

    `frequencies_df` must have a `row_count` for each group and value.
    """
    totals_df = add_running_totals(frequencies_df, group_cols, value_col, ["row_count"])
    quantile_exprs = {
        name: value_at_quantile(quoted(value_col), "row_count", quantile)
        for name, quantile in quantiles.items()
    }
    return totals_df.groupBy(*map(quoted, group_cols)).agg(
        *alias_columns(**quantile_exprs, row_count="sum(row_count)")
    )


def _partition_by_range(
    df: DataFrame, order_cols: Sequence[str], **extra_cols: str
) -> DataFrame:
    """Range-partition, sort and materialize `df`, adding `_range` (partition ID) and `extra_cols`."""
    sort_cols = [quoted(name) for name in order_cols]
    partitioned_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return materialize(
        partitioned_df.select(
            "*", *alias_columns(_range="spark_partition_id()", **extra_cols)
        )
    )


def _collect_range_aggregates(partitioned_df: DataFrame, agg_expr: str) -> list:
    """Collect one aggregate per range partition, in partition order.

    The result size is bounded by the number of shuffle partitions.
    """
    values_by_partition = dict(
        partitioned_df.groupBy("_range").agg(expr(agg_expr)).collect()
    )
    return [
        values_by_partition.get(index)
        for index in range(max(values_by_partition, default=-1) + 1)
    ]
