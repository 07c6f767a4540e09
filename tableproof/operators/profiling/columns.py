"""Exact column profiles: null counts, distinct counts, min/max and the most frequent values.

Value frequencies for all tables and columns are computed together in a single shuffle, with
task sizes that do not grow with the tables. All other metrics are derived from these counts.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tableproof.functions.expressions import literal, alias_columns, quoted, sum_where
from tableproof.functions.numbers import percentage
from tableproof.functions.times import utc_now
from tableproof.operators.profiling.stack import ColumnStack

NULL_LABEL = "<NULL>"
TOP_VALUES = 10

# Up to this limit, Spark applies the top-k filter within each task before shuffling by column.
MAX_TOP_VALUES = 1000

PROFILE_MEASURES = (
    "total_rows",
    "null_count",
    "null_percentage",
    "distinct_count",
    "min_value",
    "max_value",
)


def column_statistics(
    tables: Mapping[str, DataFrame], by: Sequence[str] = (), top: int = TOP_VALUES
) -> DataFrame:
    """Return one row of statistics per column, or per column and segment if `by` is given.

    In addition to `PROFILE_MEASURES`, the result has `top_count`, the count of the most frequent
    value, and `top_rows`, the combined count of the `top` most frequent values. Both treat null
    as a value.
    """
    stack = ColumnStack(tables, carry=by, digest_long=True)
    frequencies_df = stack.frequencies(by) if by else stack.padded(stack.frequencies())
    summary_df = _summarise(stack, frequencies_df, by, top).drop("lowest_top_count")
    return stack.described(summary_df, "column_position", "data_type")


def profile_tables(
    tables: Mapping[str, DataFrame],
    top: int = TOP_VALUES,
    profiled_at: datetime | None = None,
    null_label: str | None = NULL_LABEL,
) -> DataFrame:
    """Return each column's type, `PROFILE_MEASURES`, `value_distribution` and `profiled_at`.

    The distribution lists the `top` most frequent values with their counts. Ties are broken by
    ascending string value, nulls first, so the result does not depend on partitioning. Nulls
    are labelled after ranking, which keeps them separate from strings equal to `null_label`.
    """
    if not 1 <= top <= MAX_TOP_VALUES:
        raise ValueError(f"top must be between 1 and {MAX_TOP_VALUES}, not {top}")
    stack = ColumnStack(tables)
    frequencies_df = stack.padded(stack.frequencies())
    summary_df = broadcast(_summarise(stack, frequencies_df, (), top))
    candidates_df = (
        frequencies_df.join(summary_df, "column_id")
        .filter("row_count >= lowest_top_count")
        .selectExpr(
            "column_id", *PROFILE_MEASURES, "row_count", f"{stack.text} AS text"
        )
    )
    ranked_df = candidates_df.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY column_id ORDER BY row_count DESC, text NULLS FIRST)"
        " AS place",
    ).filter(f"place <= {top}")
    distribution_expr = f"""
        transform(
            sort_array(collect_list(struct(place, text, row_count)) FILTER (WHERE row_count > 0)),
            it -> struct(coalesce(it.text, {literal(null_label)}) AS value, it.row_count AS count)
        )"""
    profiles_df = ranked_df.groupBy("column_id", *PROFILE_MEASURES).agg(
        *alias_columns(
            value_distribution=distribution_expr,
            profiled_at=literal(profiled_at or utc_now()),
        )
    )
    return stack.described(profiles_df, "data_type")


def explode_value_distribution(profiles_df: DataFrame) -> DataFrame:
    """Explode `value_distribution` into `value_rank`, `value_text` and `value_count`.

    Each column of an empty table produces one row, with a rank and count of 0.
    """
    exploded_df = profiles_df.selectExpr(
        "*", "posexplode_outer(value_distribution) AS (_index, _entry)"
    )
    entry_cols = alias_columns(
        value_rank="coalesce(_index + 1, 0)",
        value_text="_entry.value",
        value_count="coalesce(_entry.count, 0)",
    )
    return exploded_df.select("*", *entry_cols).drop(
        "value_distribution", "_index", "_entry"
    )


def _summarise(
    stack: ColumnStack, frequencies_df: DataFrame, by: Sequence[str], top: int
) -> DataFrame:
    """Aggregate value frequencies to one row per column, without sorting the values.

    Values are grouped by frequency first. A column of n rows has fewer than sqrt(2n) distinct
    frequencies, so the window partition stays small for any data distribution.
    """
    group_cols = [*map(quoted, by), "column_id"]
    bound_exprs = {
        f"{agg_func}{slot}": f"{agg_func}({slot})"
        for slot in stack.bounded_slots
        for agg_func in ("min", "max")
    }
    by_frequency_df = frequencies_df.groupBy(*group_cols, "row_count").agg(
        *alias_columns(
            value_count="count(*)", nulls=f"count_if({stack.is_null})", **bound_exprs
        )
    )
    cumulative_count = f"sum(value_count) OVER (PARTITION BY {', '.join(group_cols)} ORDER BY row_count DESC)"
    top_value_count = (
        f"greatest(0, least(value_count, {top} + value_count - {cumulative_count}))"
    )
    null_count = "sum(nulls * row_count)"
    return (
        by_frequency_df.selectExpr("*", f"{top_value_count} AS in_top")
        .groupBy(*group_cols)
        .agg(
            *alias_columns(
                total_rows="sum(value_count * row_count)",
                null_count=null_count,
                null_percentage=percentage(null_count, "sum(value_count * row_count)"),
                distinct_count="sum(value_count - nulls)",
                min_value=stack.bound_text("min(min{slot})"),
                max_value=stack.bound_text("max(max{slot})"),
                top_count="max(row_count)",
                top_rows=sum_where("in_top * row_count"),
                lowest_top_count="min(if(in_top > 0, row_count, NULL))",
            )
        )
    )
