"""Mine conditional rules that hold for a given value of a category column."""

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tableproof.functions.expressions import (
    literal,
    alias_columns,
    explode_structs,
    quoted,
    named_struct,
)
from tableproof.operators.profiling.stack import TIME_TYPES


def conditional_rules(
    df: DataFrame,
    category: str,
    min_support_percent: int = 1,
    min_tested_rows: int = 20,
    max_violation_percent: int = 3,
) -> DataFrame:
    """Find the `is_null`, `not_null` and `not_after` rules that hold per frequent category value.

    A value is frequent if it covers at least `min_support_percent` of the rows. `holds_overall`
    marks rules that also hold for the whole table and so do not depend on the category. All
    candidates are counted in the same scan.
    """

    def meets_thresholds(tested_rows: str, violation_count: str) -> str:
        within_threshold = (
            f"100 * {violation_count} <= {max_violation_percent} * {tested_rows}"
        )
        return f"{tested_rows} >= {min_tested_rows} AND {within_threshold}"

    count_structs = [
        named_struct(
            rule=named_struct(
                rule_type=literal(rule_type),
                column_name=literal(column),
                other_column=f"string({literal(other_column)})",
            ),
            category_rows="count(*)",
            tested_rows=f"count({is_violation})",
            violation_count=f"count_if({is_violation})",
        )
        for rule_type, column, other_column, is_violation in _consequences(
            df.drop(category)
        )
    ]
    counts_df = df.groupBy(quoted(category)).agg(expr(explode_structs(count_structs)))
    rule_totals_df = counts_df.groupBy("rule").agg(
        *alias_columns(
            total_rows="sum(category_rows)",
            holds_overall=meets_thresholds("sum(tested_rows)", "sum(violation_count)"),
        )
    )
    has_min_support = f"100 * category_rows >= {min_support_percent} * total_rows"
    return (
        counts_df.join(broadcast(rule_totals_df), "rule")
        .filter(f"if({has_min_support}, {quoted(category)}, NULL) IS NOT NULL")
        .filter(meets_thresholds("tested_rows", "violation_count"))
        .select(
            quoted(category),
            "rule.*",
            "tested_rows",
            "violation_count",
            "holds_overall",
        )
    )


def _consequences(df: DataFrame) -> list[tuple[str, str, str | None, str]]:
    """List candidate rules as (rule type, column, other column, violation predicate).

    Rows for which the predicate is null do not count as tested.
    """
    time_columns = [
        field.name for field in df.schema if isinstance(field.dataType, TIME_TYPES)
    ]
    return [
        *(
            ("is_null", name, None, f"{quoted(name)} IS NOT NULL")
            for name in df.columns
        ),
        *(("not_null", name, None, f"{quoted(name)} IS NULL") for name in df.columns),
        *(
            ("not_after", a, b, f"{quoted(a)} > {quoted(b)}")
            for a, b in permutations(time_columns, 2)
        ),
    ]
