"""Exact statistics and histograms of numeric columns."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from tableproof.functions.expressions import alias_columns, sum_where
from tableproof.functions.numbers import is_finite
from tableproof.operators.ordering import add_running_totals, value_at_quantile
from tableproof.operators.profiling.scan import select_columns_by_type
from tableproof.operators.profiling.stack import ColumnStack


def numeric_statistics(
    tables: Mapping[str, DataFrame], percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Return the mean, sample standard deviation and percentiles of each numeric column.

    Zeros and negative values are also counted. Nulls, NaN and infinities are counted but
    excluded from the statistics. Percentile columns, such as `p25`, hold observed values without
    interpolation. The standard deviation is computed around the precomputed mean, so it stays
    numerically stable when values are large and close together.
    """
    stack = ColumnStack(select_columns_by_type(tables, NumericType))
    finite_condition = is_finite(stack.number)
    weighted_df = stack.padded(stack.frequencies()).select(
        "column_id",
        "row_count",
        *alias_columns(
            value=stack.number,
            used=f"if({finite_condition}, row_count, 0)",
            mass=f"if({finite_condition}, row_count * {stack.number}, 0)",
        ),
    )
    totals_df = add_running_totals(
        weighted_df, ["column_id"], "value", ["used", "mass"]
    )
    sum_of_squares = sum_where(
        "used * pow(value - mass_total / used_total, 2)", "used > 0"
    )
    percentile_exprs = {
        f"p{percentile:02d}": value_at_quantile(
            "value", "used", Fraction(percentile, 100)
        )
        for percentile in percentiles
    }
    summary_df = totals_df.groupBy("column_id").agg(
        *alias_columns(
            null_count=sum_where("row_count", "value IS NULL"),
            non_finite_count=sum_where("row_count", f"NOT {is_finite('value')}"),
            finite_count="sum(used)",
            zero_count=sum_where("used", "value = 0"),
            negative_count=sum_where("used", "value < 0"),
            mean_value="try_divide(sum(mass), sum(used))",
            stddev_value=f"if(sum(used) < 2, NULL, sqrt(try_divide({sum_of_squares}, sum(used) - 1)))",
            **percentile_exprs,
        )
    )
    return stack.described(summary_df)


def equal_depth_histograms(
    tables: Mapping[str, DataFrame], buckets: int = 20
) -> DataFrame:
    """Bin each numeric column's finite values into buckets with roughly equal row counts.

    A value's bucket is determined by the number of rows with a smaller value. Equal values
    always share a bucket, so a very frequent value can leave the following buckets empty.
    """
    stack = ColumnStack(select_columns_by_type(tables, NumericType))
    frequencies_df = (
        stack.frequencies()
        .selectExpr("column_id", f"{stack.number} AS value", "row_count")
        .filter(is_finite("value"))
    )
    histograms_df = (
        add_running_totals(frequencies_df, ["column_id"], "value", ["row_count"])
        .selectExpr(
            "*",
            f"int({buckets} * row_count_before div row_count_total) + 1 AS bucket_no",
        )
        .groupBy("column_id", "bucket_no")
        .agg(
            *alias_columns(
                low_value="min(value)",
                high_value="max(value)",
                row_count="sum(row_count)",
                distinct_count="count(*)",
            )
        )
    )
    return stack.described(histograms_df)
