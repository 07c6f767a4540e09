"""Approximate column profiles that use bounded-size sketches to avoid shuffling every value."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr
from pyspark.sql.types import AtomicType, DataType, NumericType

from tableproof.functions.expressions import (
    literal,
    alias_columns,
    explode_structs,
    quoted,
    named_struct,
)
from tableproof.functions.hashing import distinct_sketch
from tableproof.functions.numbers import is_finite
from tableproof.operators.profiling.scan import (
    Measures,
    select_columns_by_type,
    measure_columns,
)

# A very large scan can have a million tasks. Their sketches are first merged into this many
# shards, because merging them all in a single task would take as long as the scan.
_MERGE_SHARDS = 1000

# A KLL sketch of this size has a rank error below 0.04% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8000

# SQL expressions that derive the period label from `day` for each reporting grain.
_PERIOD_LABELS = {
    "day": "string(day)",
    "month": "substring_index(string(day), '-', 2)",
    "year": "substring_index(string(day), '-', 1)",
    "all": "'all'",
}


def estimate_distinct(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's `approx_distinct` count, with exact `total_rows` and `null_count`."""

    def build_measures(column: str, data_type: DataType) -> dict[str, str]:
        sketch = _build_hll_sketch(column, data_type)
        return {"rows": "count(*)", "filled": f"count({column})", "sketch": sketch}

    return _group_shards_by_column(tables, build_measures).agg(
        *alias_columns(
            total_rows="sum(rows)",
            null_count="sum(rows - filled)",
            approx_distinct=_merged_distinct_estimate("sketch", "filled"),
        )
    )


def daily_sketches(df: DataFrame, time_col: str, columns: Sequence[str]) -> DataFrame:
    """Return an HLL `sketch` and a non-null `value_count` for each `day` and `column_name`."""
    sketch_structs = [
        named_struct(
            column_name=literal(name),
            value_count=f"count({quoted(name)})",
            sketch=_build_hll_sketch(quoted(name), df.schema[name].dataType),
        )
        for name in columns
    ]
    grouped_by_day = df.groupBy(expr(f"date({quoted(time_col)})").alias("day"))
    return grouped_by_day.agg(expr(explode_structs(sketch_structs)))


def roll_up_sketches(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct counts per day, month, year and overall from `daily_sketches` output."""
    period_structs = [
        named_struct(grain=literal(grain), period_label=label)
        for grain, label in _PERIOD_LABELS.items()
    ]
    return (
        sketches_df.selectExpr("*", explode_structs(period_structs))
        .groupBy("column_name", "grain", "period_label")
        .agg(
            *alias_columns(
                value_count="sum(value_count)",
                approx_distinct=_merged_distinct_estimate("sketch", "value_count"),
            )
        )
    )


def estimate_percentiles(
    tables: Mapping[str, DataFrame], percentiles: Sequence[int]
) -> DataFrame:
    """Return `approx_value` and `value_count` per numeric column and `pct`, using finite values."""

    def build_measures(column: str, _: DataType) -> dict[str, str]:
        finite_value = f"if({is_finite(column)}, double({column}), NULL)"
        sketch = f"kll_sketch_agg_double({finite_value}, {_QUANTILE_SKETCH_SIZE})"
        return {"filled": f"count({finite_value})", "sketch": sketch}

    probabilities = literal([percentile / 100 for percentile in percentiles])
    quantiles = f"kll_sketch_get_quantile_double(sketch, {probabilities})"
    merged_sketch = f"kll_merge_agg_double(sketch, {_QUANTILE_SKETCH_SIZE})"
    return (
        _group_shards_by_column(
            select_columns_by_type(tables, NumericType), build_measures
        )
        .agg(*alias_columns(value_count="sum(filled)", sketch=merged_sketch))
        .selectExpr("*", f"posexplode({literal(percentiles)}) AS (index, pct)")
        .select(
            "table_name",
            "column_name",
            "pct",
            "value_count",
            *alias_columns(
                approx_value=f"if(value_count = 0, NULL, {quantiles}[index])"
            ),
        )
    )


def estimate_frequent_values(
    tables: Mapping[str, DataFrame], share: float = 0.005
) -> DataFrame:
    """Return the heavy hitters in each column, with approximate counts.

    The result includes every value that accounts for at least `share` of the column's non-null
    rows, and none below `share / 2`.

    A frequent-items sketch with m counters has a count error of at most 3.5 n / m. With
    m = 16 / share, the error is under a quarter of `share`, so a threshold of `0.75 * share`
    satisfies both guarantees.
    """
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(16 / share)

    def build_measures(column: str, _: DataType) -> dict[str, str]:
        sketch = f"approx_top_k_accumulate(string({column}), {max_items_tracked})"
        return {"filled": f"count({column})", "sketch": sketch}

    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    return (
        _group_shards_by_column(tables, build_measures)
        .agg(*alias_columns(value_count="sum(filled)", heaviest=top_k_expr))
        .selectExpr("*", "inline(heaviest) AS (value_text, approx_count)")
        .filter(
            f"value_text IS NOT NULL AND approx_count >= {literal(0.75 * share)} * value_count"
        )
        .select(
            "table_name", "column_name", "value_text", "value_count", "approx_count"
        )
    )


def _group_shards_by_column(
    tables: Mapping[str, DataFrame], build_measures: Measures
) -> GroupedData:
    return measure_columns(tables, build_measures, _MERGE_SHARDS).groupBy(
        "table_name", "column_name"
    )


def _build_hll_sketch(column: str, data_type: DataType) -> str:
    """Build an HLL sketch expression over the column's non-null values.

    Values are hashed first because the sketch supports few types and ignores empty strings.
    """
    hash_input = column if isinstance(data_type, AtomicType) else f"to_json({column})"
    return distinct_sketch(f"if({column} IS NULL, NULL, xxhash64({hash_input}))")


def _merged_distinct_estimate(sketch_col: str, count_col: str) -> str:
    return f"least(hll_sketch_estimate(hll_union_agg({sketch_col})), sum({count_col}))"
