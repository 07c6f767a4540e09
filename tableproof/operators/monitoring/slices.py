"""Find the data slices in which a check's violations are concentrated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tableproof.functions.expressions import all_matches, alias_columns, quoted
from tableproof.functions.numbers import exact_product


def find_high_lift_slices(
    df: DataFrame,
    violation_condition: str,
    dimensions: Sequence[str],
    min_violations: int = 2,
    min_lift: int = 2,
) -> DataFrame:
    """Return the slices whose violation rate is at least `min_lift` times the overall rate.

    A slice is a combination of values for a subset of the dimensions, listed in
    `slice_columns`. Null is treated as a value. The cube is computed over counts pre-aggregated
    at the finest grain rather than over the raw rows.
    """
    dimension_cols = [quoted(name) for name in dimensions]
    counts_df = df.groupBy(*dimension_cols).agg(
        *alias_columns(_rows="count(*)", _bad=f"count_if({violation_condition})")
    )
    overall_totals = counts_df.selectExpr(
        "struct(sum(_rows) AS rows, sum(_bad) AS bad)"
    ).scalar()
    grouping_flags = {name: f"grouping({quoted(name)}) = 0" for name in dimensions}
    observed = exact_product("violation_count", "_overall.rows")
    threshold = exact_product(f"{min_lift} * row_count", "_overall.bad")
    return (
        counts_df.cube(*dimension_cols)
        .agg(
            *alias_columns(
                slice_columns=f"array_join({all_matches(grouping_flags)}, ',')",
                row_count="sum(_rows)",
                violation_count="sum(_bad)",
            )
        )
        .filter(f"slice_columns <> '' AND violation_count >= {max(min_violations, 1)}")
        .withColumn("_overall", overall_totals)
        .filter(f"{observed} >= {threshold}")
        .selectExpr(
            "slice_columns",
            *dimension_cols,
            "row_count",
            "violation_count",
            "violation_count / row_count / (_overall.bad / _overall.rows) AS lift",
        )
    )
