"""Exact metrics for monthly distribution drift against a baseline period."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tableproof.functions.expressions import literal, alias_columns, quoted
from tableproof.functions.numbers import is_finite
from tableproof.functions.times import month_of
from tableproof.operators.ordering import add_running_totals


def compute_monthly_drift(
    df: DataFrame,
    time_col: str,
    baseline_end: datetime,
    category_col: str,
    measure_col: str,
) -> DataFrame:
    """Return the `row_count` and two drift metrics for each `month` from `baseline_end` onward.

    Rows before `baseline_end` form the baseline.

    `category_distance` is the total variation distance, treating null as a category.
    `measure_distance` is the Kolmogorov-Smirnov statistic of the finite values. Both range
    from 0 to 1, and are null if either side has no data to compare.
    """
    monthly_df = df.filter(f"{quoted(time_col)} IS NOT NULL").select(
        *alias_columns(
            month=f"if({quoted(time_col)} < {literal(baseline_end)}, NULL, {month_of(quoted(time_col))})",
            category=f"struct({quoted(category_col)})",
            value=quoted(measure_col),
        )
    )
    return _category_distances(monthly_df).join(
        _measure_distances(monthly_df), "month", "left"
    )


def _category_distances(monthly_df: DataFrame) -> DataFrame:
    """Compute each month's total variation distance from the baseline.

    Increases and decreases in category share have the same total, so summing the increases is
    enough. This only requires the categories present in that month.
    """
    counts_df = monthly_df.groupBy("month", "category").agg(
        *alias_columns(rows="count(*)")
    )
    baseline_df = counts_df.filter("month IS NULL").selectExpr(
        "category", "rows AS base_rows"
    )
    monthly_counts_df = counts_df.filter("month IS NOT NULL")
    monthly_totals_df = monthly_counts_df.groupBy("month").agg(
        *alias_columns(row_count="sum(rows)")
    )
    share_delta = "rows / row_count - coalesce(base_rows, 0) / base_total"
    return (
        monthly_counts_df.join(baseline_df, "category", "left")
        .join(broadcast(monthly_totals_df), "month")
        .withColumn("base_total", baseline_df.agg(F.sum("base_rows")).scalar())
        .groupBy("month", "row_count")
        .agg(*alias_columns(gained=f"sum(if({share_delta} < 0, 0, {share_delta}))"))
        .selectExpr(
            "month", "row_count", "if(gained > 1, 1D, gained) AS category_distance"
        )
    )


def _measure_distances(monthly_df: DataFrame) -> DataFrame:
    """Compute each month's Kolmogorov-Smirnov statistic against the baseline.

    The empirical CDFs are compared at, and just below, each value observed in the month.
    Between those values the month's CDF is constant and the baseline's is non-decreasing, so
    the maximum difference is always at one of these points. This avoids a cross join of months
    and baseline values.
    """
    counts_df = (
        monthly_df.filter(is_finite("value"))
        .groupBy("month", "value")
        .agg(*alias_columns(n="count(*)"))
    )
    baseline_counts_df = counts_df.groupBy("value").agg(
        *alias_columns(n="sum(if(month IS NULL, n, 0))")
    )
    combined_df = counts_df.filter("month IS NOT NULL").unionByName(
        baseline_counts_df, True
    )
    cdf_df = add_running_totals(combined_df, ["month"], "value", ["n"]).selectExpr(
        "month",
        "value",
        "try_divide(n_before, n_total) AS below",
        "try_divide(n_before + n, n_total) AS up_to",
    )
    baseline_cdf_df = (
        cdf_df.filter("month IS NULL")
        .drop("month")
        .toDF("value", "base_below", "base_up_to")
    )
    ks_statistic = "max(greatest(abs(below - base_below), abs(up_to - base_up_to)))"
    return (
        cdf_df.filter("month IS NOT NULL")
        .join(baseline_cdf_df, "value")
        .groupBy("month")
        .agg(*alias_columns(measure_distance=ks_statistic))
    )
