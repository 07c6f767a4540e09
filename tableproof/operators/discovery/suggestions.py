"""Suggest data quality rules for imperfect data, based on constraints nearly all rows satisfy."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from tableproof.functions.expressions import alias_columns, sum_where
from tableproof.functions.numbers import ceil_div, is_finite
from tableproof.operators.frames import prepend_literal_columns, union_all
from tableproof.operators.ordering import add_running_totals
from tableproof.operators.profiling.scan import select_columns_by_type, count_nulls
from tableproof.operators.profiling.stack import ColumnStack
from tableproof.sources.values import create_local_dataframe

Tables = Mapping[str, DataFrame]

_SUGGESTION_SCHEMA = """
    table_name string, column_name string, rule_type string,
    low double, high double, allowed_values string, violation_count bigint
"""


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for proposing a rule for a column, all as percentages."""

    filled: int = 98
    distinct: int = 95
    common_value: int = 2
    common_together: int = 95
    tail: int = 1


def propose_rules(tables: Tables, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Return one row per column and proposed `rule_type`, with its current violation count.

    * `not_null`: nearly all values are non-null.
    * `unique`, for IDs (bigint) and strings: nearly all values are distinct.
    * `allowed`, for strings: a few common values cover nearly all rows.
    * `between`, for measures (int and double): the value range after trimming both tails.
    """
    spark = next(iter(tables.values())).sparkSession
    proposals = {"not_null": _propose_not_null_rules(tables, thresholds)}
    if discrete_tables := select_columns_by_type(tables, LongType, StringType):
        proposals |= _propose_unique_and_allowed_rules(discrete_tables, thresholds)
    if measure_tables := select_columns_by_type(tables, IntegerType, DoubleType):
        proposals["between"] = _propose_range_rules(measure_tables, thresholds)
    labeled_dfs = [
        prepend_literal_columns(df, rule_type=rule_type)
        for rule_type, df in proposals.items()
    ]
    return union_all(
        [create_local_dataframe(spark, [], _SUGGESTION_SCHEMA), *labeled_dfs]
    )


def _propose_not_null_rules(tables: Tables, thresholds: Thresholds) -> DataFrame:
    return (
        count_nulls(tables)
        .filter("null_count < total_rows")
        .filter(f"100 * (total_rows - null_count) >= {thresholds.filled} * total_rows")
        .selectExpr("table_name", "column_name", "null_count AS violation_count")
    )


def _propose_unique_and_allowed_rules(
    tables: Tables, thresholds: Thresholds
) -> dict[str, DataFrame]:
    stack = ColumnStack(tables)
    frequencies_df = stack.frequencies().filter(f"NOT {stack.is_null}")
    column_stats_df = frequencies_df.groupBy("column_id").agg(
        *alias_columns(n="sum(row_count)", different="count(*)")
    )
    unique_rules_df = column_stats_df.filter(
        f"100 * different >= {thresholds.distinct} * n"
    ).selectExpr("column_id", "n - different AS violation_count")
    is_common = f"100 * row_count >= {thresholds.common_value} * n"
    allowed_rules_df = (
        frequencies_df.join(broadcast(column_stats_df), "column_id")
        .filter(f"{stack.attribute('data_type')} = 'string' AND {is_common}")
        .groupBy("column_id", "n")
        .agg(
            *alias_columns(
                allowed_values=f"array_join(sort_array(collect_list({stack.text})), ',')",
                violation_count="n - sum(row_count)",
            )
        )
        .filter(f"100 * (n - violation_count) >= {thresholds.common_together} * n")
        .drop("n")
    )
    return {
        "unique": stack.described(unique_rules_df),
        "allowed": stack.described(allowed_rules_df),
    }


def _propose_range_rules(tables: Tables, thresholds: Thresholds) -> DataFrame:
    stack = ColumnStack(tables)
    frequencies_df = (
        stack.frequencies()
        .selectExpr("column_id", "row_count", f"{stack.number} AS value")
        .filter("value IS NOT NULL")
        .selectExpr("*", f"if({is_finite('value')}, row_count, 0) AS used")
    )
    lower_rank = ceil_div(f"{thresholds.tail} * used_total", 100)
    upper_rank = ceil_div(f"{100 - thresholds.tail} * used_total", 100)
    is_in_range = f"used > 0 AND used_before + used >= {lower_rank} AND used_before < {upper_rank}"
    ranges_df = (
        add_running_totals(frequencies_df, ["column_id"], "value", ["used"])
        .groupBy("column_id")
        .agg(
            *alias_columns(
                low=f"min(if({is_in_range}, value, NULL))",
                high=f"max(if({is_in_range}, value, NULL))",
                violation_count=sum_where("row_count", f"NOT ({is_in_range})"),
            )
        )
    )
    return stack.described(ranges_df.filter("low IS NOT NULL"))
