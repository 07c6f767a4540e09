"""Per-group outlier detection."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableproof.functions.expressions import literal, alias_columns, quoted
from tableproof.functions.numbers import is_finite
from tableproof.operators.frames import materialize_small_result
from tableproof.operators.joins import lookup_join
from tableproof.operators.ordering import exact_percentiles
from tableproof.sources.scratch import materialize

# Maximum number of distinct values per group to sort in a single task.
_MAX_WINDOW_ROWS = 50_000

# Prevents floating-point error from dropping a value that lies exactly on a clipping bound.
_BOUND_TOLERANCE = 1e-12

# Variance loses four digits of precision if the pivot is this many standard deviations from the mean.
_MAX_PIVOT_DISTANCE = 100


def find_mad_outliers(
    df: DataFrame, group: str, value: str, min_rows: int = 10, mad_threshold: int = 6
) -> DataFrame:
    """Return outlier rows with their group's `median`, `mad` and `group_rows`.

    An outlier differs from the median by more than `mad_threshold` times the median absolute
    deviation (MAD). It must also differ by more than half the median's magnitude, which avoids
    flagging small differences in near-constant groups. Both statistics are robust to outliers.
    Groups with fewer than `min_rows` rows are skipped.
    """
    df = df.filter(f"{quoted(group)} IS NOT NULL AND {quoted(value)} IS NOT NULL")
    frequencies = materialize(
        df.groupBy(quoted(group), *alias_columns(_value=quoted(value))).agg(
            *alias_columns(row_count="count(*)")
        )
    )
    max_cardinality = (
        frequencies.groupBy(quoted(group)).count().agg(F.max("count")).first()[0] or 0
    )
    add_median = (
        _median_by_window
        if max_cardinality <= _MAX_WINDOW_ROWS
        else _median_by_range_partitions
    )
    deviations = add_median(frequencies, group, "_value", "median").selectExpr(
        quoted(group), "median", "abs(_value - median) AS _distance", "row_count"
    )
    group_stats = materialize(
        add_median(deviations, group, "_distance", "mad")
        .groupBy(quoted(group), "median", "mad")
        .agg(*alias_columns(group_rows="sum(row_count)"))
        .filter(f"group_rows >= {min_rows}")
    )
    abs_deviation = f"abs({quoted(value)} - median)"
    return lookup_join(df, group_stats, group, "inner").filter(
        f"{abs_deviation} > {mad_threshold} * mad AND 2 * {abs_deviation} > abs(median)"
    )


def compute_sigma_clipped_ranges(
    df: DataFrame, group: str, value: str, sigma: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Compute each group's expected value range using iterative sigma clipping.

    Each iteration drops values more than `sigma` standard deviations from the mean. Clipping
    stops on convergence or after `max_iterations`; `clip_count` reports the iterations applied.
    Null keys form their own group, and non-finite values are ignored.

    The input is scanned once and aggregated into value counts. A group's retained values always
    form an interval, so the state between iterations is one row per group.
    """
    frequencies = materialize(
        df.filter(is_finite(quoted(value)))
        .groupBy(
            *alias_columns(
                _group=f"struct({quoted(group)})", value=f"double({quoted(value)})"
            )
        )
        .agg(*alias_columns(weight="count(*)"))
    )
    threshold = f"{literal(sigma * (1 + _BOUND_TOLERANCE))} * stddev_value"
    has_outliers = (
        f"greatest(high_value - mean_value, mean_value - low_value) > {threshold}"
    )
    should_clip = f"is_precise AND stddev_value > 0 AND clip_count < {max_iterations} AND {has_outliers}"
    ranges = _compute_moments(
        frequencies.selectExpr("*", "0D AS pivot", "0 AS clip_count", "true AS kept")
    )
    while not ranges.filter(f"NOT is_precise OR {should_clip}").isEmpty():
        is_clipped = f"{should_clip} AND abs(value - mean_value) > {threshold}"
        next_state = alias_columns(
            pivot="mean_value",
            clip_count=f"clip_count + int({should_clip})",
            kept=f"value BETWEEN low_value AND high_value AND NOT ({is_clipped})",
        )
        flagged_values = lookup_join(frequencies, ranges, "_group").select(
            *frequencies.columns, *next_state
        )
        ranges = _compute_moments(flagged_values)
    return ranges.select("_group.*", "*").drop("_group", "is_precise")


def _median_by_window(
    frequencies: DataFrame, group: str, value: str, name: str
) -> DataFrame:
    group_window = f"OVER (PARTITION BY {quoted(group)})"
    running_window = f"OVER (PARTITION BY {quoted(group)} ORDER BY {value})"
    flagged_values = frequencies.selectExpr(
        "*",
        f"2 * sum(row_count) {running_window} >= sum(row_count) {group_window} AS _in_upper_half",
    )
    return flagged_values.selectExpr(
        "*", f"min(if(_in_upper_half, {value}, NULL)) {group_window} AS {name}"
    )


def _median_by_range_partitions(
    frequencies: DataFrame, group: str, value: str, name: str
) -> DataFrame:
    medians = exact_percentiles(frequencies, [group], value, {name: Fraction(1, 2)})
    return lookup_join(frequencies, materialize(medians.drop("row_count")), group)


def _compute_moments(values: DataFrame) -> DataFrame:
    """Compute moments of the retained values in a single pass by shifting them by a pivot.

    This is numerically stable only if the pivot is near the mean. Otherwise `is_precise` is false,
    and the caller recomputes the group around the new mean before clipping any values.
    """

    def build_moment_expr(power: int) -> str:
        return f"sum(if(kept, weight * pow(value - pivot, {power}), 0)) / sum(if(kept, weight, 0))"

    aggregates = values.groupBy("_group", "clip_count", "pivot").agg(
        *alias_columns(
            kept_rows="sum(if(kept, weight, 0))",
            dropped_rows="sum(if(kept, 0, weight))",
            low_value="min(if(kept, value, NULL))",
            high_value="max(if(kept, value, NULL))",
            shift=build_moment_expr(1),
            variance=f"greatest({build_moment_expr(2)} - pow({build_moment_expr(1)}, 2), 0D)",
        )
    )
    all_equal = "low_value = high_value"
    moments = alias_columns(
        mean_value=f"if({all_equal}, low_value, pivot + shift)",
        stddev_value=f"if({all_equal}, 0D, sqrt(variance))",
        is_precise=f"{all_equal} OR pow(shift / {_MAX_PIVOT_DISTANCE}, 2) <= variance",
    )
    return materialize_small_result(
        aggregates.select("*", *moments).drop("pivot", "shift", "variance")
    )
