"""Derive strict rules from a clean baseline and backtest them on later data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType

from tableproof.functions.expressions import (
    is_one_of,
    literal,
    alias_columns,
    explode_structs,
    quoted,
    named_struct,
    sum_where,
)
from tableproof.functions.numbers import percentage
from tableproof.operators.frames import (
    collect_at_most,
    prepend_literal_columns,
    union_all,
)
from tableproof.operators.joins import distinct_keys, flag_matches
from tableproof.operators.profiling.columns import column_statistics, profile_tables
from tableproof.operators.profiling.scan import select_columns_by_type
from tableproof.sources.values import create_local_dataframe

_RULE_TYPES = ("not_null", "unique", "allowed", "at_least", "at_most")
_RESULT_SCHEMA = """
    column_name string, rule_type string,
    known_violations bigint, new_violations bigint, violation_pct double
"""


def derive_strict_rules(baseline_df: DataFrame, max_allowed: int = 10) -> DataFrame:
    """Derive rules that all baseline rows satisfy, with their string `bound` or `allowed_values`.

    A column gets `not_null` and `unique` where they hold, `at_least` and `at_most` if it has
    bounds, and `allowed` if it has at most `max_allowed` distinct strings.
    """

    def build_rule(
        rule_type: str, applies: str, bound: str = "NULL", values: str = "NULL"
    ) -> str:
        return named_struct(
            rule_type=literal(rule_type),
            bound=f"string({bound})",
            allowed_values=f"CAST({values} AS ARRAY<STRING>)",
            applies=applies,
        )

    candidates = [
        build_rule("not_null", "null_count = 0"),
        build_rule("unique", "distinct_count = total_rows - null_count"),
        build_rule("at_least", "min_value IS NOT NULL", bound="min_value"),
        build_rule("at_most", "max_value IS NOT NULL", bound="max_value"),
    ]
    tables = {"baseline": baseline_df}
    stats_df = column_statistics(tables)
    if string_tables := select_columns_by_type(tables, StringType):
        top_values_df = profile_tables(
            string_tables, top=max_allowed + 1, null_label=None
        ).selectExpr(
            "column_name",
            "sort_array(array_compact(value_distribution.value)) AS texts",
        )
        stats_df = stats_df.join(top_values_df, "column_name", "left")
        is_categorical = f"data_type = 'string' AND distinct_count <= {max_allowed}"
        candidates.append(build_rule("allowed", is_categorical, values="texts"))
    return (
        stats_df.filter("distinct_count > 0")
        .selectExpr("column_name", explode_structs(candidates))
        .filter("applies")
        .drop("applies")
    )


def backtest_rules(
    rules_df: DataFrame, baseline_df: DataFrame, current_df: DataFrame, key: str
) -> DataFrame:
    """Count each rule's violations in `current_df`, separately for baseline keys and new keys.

    Violations on baseline keys are regressions in previously valid rows. A rule violated only
    by new keys, such as a maximum date, is more likely to be stale.
    """
    flagged_df = flag_matches(current_df, distinct_keys(baseline_df, key), "_known")
    result_dfs = [create_local_dataframe(current_df.sparkSession, [], _RESULT_SCHEMA)]
    row_rule_structs = []
    for rule in collect_at_most(
        rules_df, len(_RULE_TYPES) * len(baseline_df.columns), "rules"
    ):
        column = rule["column_name"]
        rule_type = rule["rule_type"]
        if rule_type == "unique":
            counts_df = _count_unique_violations(flagged_df, column)
            result_dfs.append(
                prepend_literal_columns(
                    counts_df, column_name=column, rule_type=rule_type
                )
            )
        else:
            condition = _violation_condition(
                rule, baseline_df.schema[column].dataType.simpleString()
            )
            aggregates = _violation_aggregates(condition, known="int(_known)", rows="1")
            row_rule_structs.append(
                named_struct(
                    column_name=literal(column),
                    rule_type=literal(rule_type),
                    **aggregates,
                )
            )
    if row_rule_structs:
        result_dfs.append(flagged_df.select(expr(explode_structs(row_rule_structs))))
    return union_all(result_dfs)


def _violation_condition(rule: dict, data_type: str) -> str:
    value = quoted(rule["column_name"])
    bound = f"CAST({literal(rule['bound'])} AS {data_type})"
    return {
        "not_null": f"{value} IS NULL",
        "allowed": f"{value} IS NOT NULL AND NOT {is_one_of(value, rule['allowed_values'] or ())}",
        "at_least": f"{value} < {bound}",
        "at_most": f"{value} > {bound}",
    }[rule["rule_type"]]


def _count_unique_violations(rows: DataFrame, column: str) -> DataFrame:
    value_counts_df = rows.groupBy(*alias_columns(value=quoted(column))).agg(
        *alias_columns(rows="count(*)", known="count_if(_known)")
    )
    return value_counts_df.agg(
        *alias_columns(
            **_violation_aggregates("value IS NOT NULL AND rows > 1", "known", "rows")
        )
    )


def _violation_aggregates(condition: str, known: str, rows: str) -> dict[str, str]:
    return {
        "known_violations": sum_where(known, condition),
        "new_violations": sum_where(f"{rows} - {known}", condition),
        "violation_pct": percentage(sum_where(rows, condition), f"sum({rows})"),
    }
