"""Column metrics computed in a single scan, without shuffling raw values."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType

from tableproof.functions.expressions import (
    literal,
    alias_columns,
    explode_structs,
    quoted,
    named_struct,
)
from tableproof.functions.numbers import percentage
from tableproof.operators.frames import by_table
from tableproof.operators.profiling.stack import BOUNDED_TYPES

Measures = Callable[[str, DataType], Mapping[str, str]]


def select_columns_by_type(
    tables: Mapping[str, DataFrame], *data_types: type
) -> dict[str, DataFrame]:
    """Select the columns of the given types from each table, omitting tables with no matches."""
    selected_tables = {}
    for name, df in tables.items():
        if matching_cols := [
            field.name for field in df.schema if isinstance(field.dataType, data_types)
        ]:
            selected_tables[name] = df.select(*map(quoted, matching_cols))
    return selected_tables


def measure_columns(
    tables: Mapping[str, DataFrame], build_measures: Measures, num_shards: int = 1
) -> DataFrame:
    """Return one row per column with its table, name, position, type and named aggregates.

    `build_measures` takes a column name and data type and returns the aggregate expressions.
    All columns of a table share one aggregation. If `num_shards` is greater than 1, the result
    holds partial aggregates for up to that many shards, which the caller must merge. An extra
    empty shard ensures that the columns of an empty table still appear.
    """

    def measure_table(df: DataFrame) -> DataFrame:
        positional_names = [f"_column_{index}" for index in range(len(df.columns))]
        column_structs = [
            named_struct(
                column_name=literal(field.name),
                column_position=literal(index + 1),
                data_type=literal(field.dataType.simpleString()),
                **build_measures(positional_names[index], field.dataType),
            )
            for index, field in enumerate(df.schema)
        ]
        renamed_df = df.toDF(*positional_names)
        if num_shards == 1:
            return renamed_df.selectExpr(explode_structs(column_structs))
        sharded_df = renamed_df.selectExpr(
            "*", f"spark_partition_id() % {num_shards} AS _shard"
        )
        partial_aggs_df = (
            sharded_df.groupBy("_shard")
            .agg(expr(explode_structs(column_structs)))
            .drop("_shard")
        )
        return partial_aggs_df.union(
            renamed_df.limit(0).selectExpr(explode_structs(column_structs))
        )

    return by_table({name: measure_table(df) for name, df in tables.items()})


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` of each table, including duplicates."""
    return by_table(
        {
            name: df.agg(*alias_columns(row_count="count(*)"))
            for name, df in tables.items()
        }
    )


def count_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's `total_rows`, `null_count` and `null_percentage`.

    NaN and empty strings do not count as null.
    """

    def build_measures(column: str, _: DataType) -> dict[str, str]:
        null_count = f"count(*) - count({column})"
        return {
            "total_rows": "count(*)",
            "null_count": null_count,
            "null_percentage": percentage(null_count, "count(*)"),
        }

    return measure_columns(tables, build_measures)


def column_bounds(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `min_value` and `max_value` of numeric, date and time columns.

    Values are compared in their native type, then cast to string.
    """

    def build_measures(column: str, data_type: DataType) -> dict[str, str]:
        value_expr = column if isinstance(data_type, BOUNDED_TYPES) else "int(NULL)"
        # Adding zero normalizes -0.0 to 0.0.
        if data_type.typeName() in ("float", "double"):
            value_expr = f"{column} + float(0)"
        return {
            "min_value": f"string(min({value_expr}))",
            "max_value": f"string(max({value_expr}))",
        }

    return measure_columns(tables, build_measures)
