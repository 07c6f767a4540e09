"""Tests that high-cardinality aggregations limit task size and return complete results."""

import pytest

from tableproof.operators import grouping
from tableproof.operators.profiling.columns import profile_tables
from tests.support import count_nodes, get_executed_plan, collect_by_key, measured_work

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def one_shuffle_partition(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.mark.usefixtures("one_shuffle_partition")
def test_profiling_splits_high_cardinality_columns_across_tasks(spark):
    df = spark.range(2_000_000).selectExpr(
        "if(id % 5 < 2, NULL, id) AS a", "id % 4 AS b"
    )
    with measured_work(spark) as metrics:
        profiles = collect_by_key(profile_tables({"t": df}, top=2), "column_name")
    assert (profiles["a"].distinct_count, profiles["b"].distinct_count) == (
        1_200_000,
        4,
    )
    assert profiles["a"].value_distribution == [("<NULL>", 800_000), ("1000002", 1)]
    assert metrics["largest_task"] < 800_000


@pytest.mark.parametrize(
    "value",
    [
        "CASE id % 8 WHEN 0 THEN 0D WHEN 2 THEN double('-0.0') WHEN 4 THEN double('NaN') END",
        "collate(if(id % 4 = 0, 'x', 'X'), 'UTF8_LCASE')",
        "map(id % 3, 1)",
    ],
)
def test_partitioned_aggregation_matches_group_by(spark, monkeypatch, value):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 2000)
    df = spark.range(40_000).selectExpr(
        "int(id % 2) AS kind",
        "if(id % 2 = 0 AND id < 3e4, id, NULL) AS `a.b`",
        f"{value} AS c",
    )
    actual_df = grouping.aggregate_in_partitions(
        df, "kind", df.columns, count="count(*)"
    )
    expected_df = df.groupBy("kind", "`a.b`", "c").count()
    assert count_nodes(get_executed_plan(actual_df), "Union") == 1
    assert sorted(map(str, actual_df.drop("c").collect())) == sorted(
        map(str, expected_df.drop("c").collect())
    )
