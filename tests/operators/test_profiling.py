"""Tests for profiling tables with edge-case schemas and values."""

from hashlib import sha256
from math import nan

import pytest

from tableproof.operators.profiling import sketches
from tableproof.operators.profiling.columns import (
    column_statistics,
    explode_value_distribution,
    profile_tables,
)
from tableproof.operators.profiling.comparison import compare_columns
from tableproof.operators.profiling.nested import profile_nested
from tableproof.operators.profiling.numeric import numeric_statistics
from tableproof.operators.profiling.scan import column_bounds
from tests.support import collect_by_key, collect_sorted_rows


def profile(df, **options):
    return collect_by_key(profile_tables({"t": df}, **options), "column_name")


def test_empty_table_profile_has_one_row_per_column(table):
    exploded_df = explode_value_distribution(
        profile_tables({"t": table("a int, b string")})
    ).drop("profiled_at")
    assert collect_sorted_rows(exploded_df) == [
        ("t", "a", "int", 0, 0, 0.0, 0, None, None, 0, None, 0),
        ("t", "b", "string", 0, 0, 0.0, 0, None, None, 0, None, 0),
    ]


def test_profile_handles_nulls_null_placeholders_and_signed_zeros(table):
    rows = zip(
        [None] * 4, ["<NULL>", None, "", ""], [0.0, -0.0, nan, None], [2, 10, 10, 2]
    )
    profiles = profile(
        table("nothing date, text string, number double, whole int", *rows)
    )
    assert profiles["nothing"][3:10] == (4, 4, 100.0, 0, None, None, [("<NULL>", 4)])
    assert profiles["text"][4:10] == (
        1,
        25.0,
        2,
        None,
        None,
        [("", 2), ("<NULL>", 1), ("<NULL>", 1)],
    )
    assert profiles["number"][6:10] == (
        2,
        "0.0",
        "NaN",
        [("0.0", 2), ("<NULL>", 1), ("NaN", 1)],
    )
    assert profiles["whole"][7:10] == ("2", "10", [("10", 2), ("2", 2)])


@pytest.mark.parametrize("partitions", [1, 7])
def test_tie_breaking_does_not_depend_on_partitioning(spark, partitions):
    distribution = profile(spark.range(0, 12, numPartitions=partitions), top=4)[
        "id"
    ].value_distribution
    assert [entry.value for entry in distribution] == ["0", "1", "10", "11"]


def test_any_column_name_is_accepted(table):
    names = [
        "count",
        "value",
        "a.b",
        "`",
        "column_id",
        "row_count",
        "${x}",
        "same",
        "same",
    ]
    df = table("a int", 1).selectExpr(*["a"] * len(names)).toDF(*names)
    stats_df = column_statistics({"t": df}).select(
        "column_position", "column_name", "top_count"
    )
    assert collect_sorted_rows(stats_df) == [
        (position, name, 1) for position, name in enumerate(names, 1)
    ]


def test_values_are_compared_by_native_type(spark):
    df = spark.sql(
        """SELECT array('a, b') AS list, map('x', 1, 'y', 2) AS pairs, X'FF' AS bytes,
                  array(map('x', 0D, 'y', 2D)) AS nested, parse_json('{"a": 1}') AS document,
                  TIMESTAMP '2024-11-03 05:30:00Z' AS repeated_hour, NULL AS nothing,
                  'a' COLLATE UTF8_LCASE AS collated
           UNION ALL
           SELECT array('a', 'b'), map('y', 2, 'x', 1), X'FE', array(map('y', 2D, 'x', -0D)),
                  parse_json('{"a":1}'), TIMESTAMP '2024-11-03 06:30:00Z', NULL,
                  'A' COLLATE UTF8_LCASE"""
    )
    profiles = profile(df)
    assert [profiles[name].distinct_count for name in df.columns] == [
        2,
        1,
        2,
        1,
        1,
        2,
        0,
        2,
    ]
    assert profiles["bytes"].value_distribution == [("FE", 1), ("FF", 1)]


def test_long_values_do_not_collide_on_shared_prefix_or_own_digest(table):
    prefix = "word " * 10_000
    texts = [
        prefix + "a",
        prefix + "a",
        prefix + "b",
        sha256(f"{prefix}a".encode()).hexdigest(),
        None,
    ]
    df = table(
        "text string, bytes binary", *[(text, text and text.encode()) for text in texts]
    )
    stats_df = column_statistics({"t": df}).select(
        "null_count", "distinct_count", "top_count"
    )
    assert collect_sorted_rows(stats_df) == [(1, 3, 2)] * 2


def test_profiles_wide_table(spark):
    df = spark.range(200).selectExpr(*[f"id % {n} AS c{n}" for n in range(1, 121)])
    stats = column_statistics({"t": df}).collect()
    assert len(stats) == 120 and all(
        row.distinct_count == row.column_position for row in stats
    )


def test_column_bounds_normalize_negative_zero(table):
    bounds_df = column_bounds(
        {"t": table("a float, b string", (-0.0, "x"), (0.1, "y"))}
    )
    assert collect_sorted_rows(bounds_df.select("min_value", "max_value")) == [
        (None, None),
        ("0.0", "0.1"),
    ]


def test_profiles_nested_fields_at_any_depth(table):
    schema = "id int, grid array<array<int>>, by_name map<string, struct<size: int>>"
    df = table(
        schema, (1, [[1, None], None, [1]], [("a", (5,)), ("b", None)]), (2, None, None)
    )
    assert collect_sorted_rows(profile_nested(df)) == [
        ("by_name[].key", 2, 0, 2, 1, "a", 1),
        ("by_name[].value.size", 2, 1, 1, 1, "5", 1),
        ("grid[][]", 3, 1, 1, 1, "1", 2),
    ]


def test_numeric_statistics_handle_close_single_and_missing_values(table):
    rows = [(1e12 + 1, 5, nan), (1e12 + 2, None, None), (1e12 + 3, None, None)]
    stats_df = numeric_statistics(
        {"t": table("close double, single int, none double", *rows)}
    )
    assert collect_sorted_rows(
        stats_df.select("column_name", "mean_value", "stddev_value", "p50")
    ) == [
        ("close", 1e12 + 2, 1.0, 1e12 + 2),
        ("none", None, None, None),
        ("single", 5.0, None, 5.0),
    ]


def test_empty_baseline_sets_no_bounds(table):
    comparison_df = compare_columns(table("a int"), table("a int", 1, 1, None, 2))
    assert collect_sorted_rows(comparison_df) == [("a", 0.0, 25.0, 0, 2, 2, 0, 3, None)]


def test_sketches_handle_empty_columns_and_edge_case_values(table):
    edge_case_df = table(
        "a double, b string", (0.0, ""), (-0.0, ""), (nan, None), (nan, None)
    )
    estimates_df = sketches.estimate_distinct(
        {"odd": edge_case_df, "empty": table("c array<int>")}
    )
    assert collect_sorted_rows(estimates_df.drop("table_name")) == [
        ("a", 4, 0, 2),
        ("b", 4, 2, 1),
        ("c", 0, 0, 0),
    ]
    percentiles_df = sketches.estimate_percentiles({"t": table("a double", nan)}, [50])
    assert collect_sorted_rows(percentiles_df) == [("t", "a", 50, 0, None)]


def test_frequent_values_are_retained_when_sketch_is_full(spark):
    value_expr = (
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 401 = 1 THEN -2 ELSE id END AS v"
    )
    frequent_values = sketches.estimate_frequent_values(
        {"t": spark.range(400_000).selectExpr(value_expr)}
    ).collect()
    assert [row.value_text for row in frequent_values] == ["-1"]
    assert abs(frequent_values[0].approx_count - 2000) <= 1000
