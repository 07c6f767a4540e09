"""Tests for joins, ordering and connected components under varying partitioning and skew."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from tableproof.operators.components import connected_components
from tableproof.operators.frames import (
    MAX_INLINE_ROWS,
    collect_at_most,
    materialize_small_result,
)
from tableproof.operators.joins import lookup_join
from tableproof.operators.ordering import (
    exact_percentiles,
    number_rows,
    add_previous_marked_value,
    add_running_totals,
)
from tests.support import get_executed_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the keys are 7 and another third are null."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN int(id % 5000) END AS key"
    return spark.range(0, 30_000, numPartitions=16).selectExpr(key_expr)


@pytest.fixture
def names(spark):
    return spark.range(4000).selectExpr("id AS key", "string(id) AS name")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(skewed, names, how):
    salted_df = lookup_join(skewed, names, "key", how)
    assert Counter(salted_df.collect()) == Counter(
        skewed.join(names, "key", how).collect()
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_and_null_keys_are_distributed_across_partitions(skewed, names):
    joined_rows = (
        lookup_join(skewed, names, "key")
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    for key in (7, None):
        assert len({row.task for row in joined_rows if row.key == key}) >= 4
    assert max(Counter(row.task for row in joined_rows).values()) < len(joined_rows) / 3


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_in_single_input_partition_is_redistributed(spark, names):
    clustered_df = spark.range(0, 30_000, numPartitions=3).selectExpr(
        "id", "if(id < 1e4, 7, id) key"
    )
    joined_rows = (
        lookup_join(clustered_df, names, "key")
        .selectExpr("*", "spark_partition_id() task")
        .collect()
    )
    rows_per_partition = Counter(row.task for row in joined_rows if row.name == "7")
    assert (
        rows_per_partition.total() == 10_000 and max(rows_per_partition.values()) < 5000
    )


def test_lookup_join_broadcasts_only_tables_known_to_be_small(spark, skewed, names):
    assert "BroadcastHashJoin" in get_executed_plan(lookup_join(skewed, names, "key"))
    large_df = spark.range(10**10).selectExpr("id AS key")
    plan = (
        lookup_join(skewed, large_df, "key")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Broadcast" not in plan


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_are_consecutive_across_range_partitions(table):
    words = [f"w{i}" for i in range(300)]
    numbered_df = number_rows(table("word string", *words), "word", "position")
    assert collect_sorted_rows(numbered_df) == [
        (word, index) for index, word in enumerate(sorted(words))
    ]
    assert number_rows(table("word string"), "word", "position").isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_previous_marked_value_is_forward_filled_across_partitions(spark):
    filled_df = add_previous_marked_value(
        spark.range(200), "id", "id IN (10, 11, 190)", "previous"
    )
    assert [row[1] for row in collect_sorted_rows(filled_df)] == [None] * 11 + [10] + [
        11
    ] * 179 + [190] * 9


@pytest.mark.usefixtures("as_if_large")
def test_running_totals_of_small_large_and_null_groups(table):
    rng = random.Random(1)
    group_sizes = {None: 150, "large": 400, **{f"small{i}": 3 for i in range(40)}}
    rows = [
        (group, value, rng.randrange(9))
        for group in group_sizes
        for value in range(group_sizes[group])
    ]
    totals = add_running_totals(
        table("g string, v int, w bigint", *rows), ["g"], "v", ["w"]
    ).collect()
    assert len(totals) == len(rows)
    for row in totals:
        weights = [weight for group, _, weight in rows if group == row.g]
        assert (row.w_before, row.w_total) == (sum(weights[: row.v]), sum(weights))


def test_exact_percentiles_are_not_interpolated(table):
    counts_df = table(
        "g int, v int, row_count bigint", (1, 10, 2), (1, 20, 1), (1, 30, 1), (2, 5, 9)
    )
    quantiles = {
        "median": Fraction(1, 2),
        "above": Fraction(51, 100),
        "last": Fraction(1),
    }
    percentiles_df = exact_percentiles(counts_df, ["g"], "v", quantiles)
    assert collect_sorted_rows(percentiles_df) == [(1, 10, 20, 30, 4), (2, 5, 5, 5, 9)]


@pytest.mark.parametrize("remainder_edges", [0, 1000])
def test_connected_components_of_chain_star_and_self_loop(table, remainder_edges):
    chain = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 260)),
        (900, 900),
    ]
    components_df = connected_components(
        table("a bigint, b bigint", *edges), remainder_edges
    )
    star = [*range(200, 260), 500]
    assert collect_sorted_rows(components_df) == [(n, 0, 100) for n in range(100)] + [
        (n, 200, 61) for n in star
    ]


def test_small_results_are_never_truncated(spark):
    assert materialize_small_result(spark.range(3)).isLocal()
    assert (
        materialize_small_result(spark.range(MAX_INLINE_ROWS + 5)).count()
        == MAX_INLINE_ROWS + 5
    )
    with pytest.raises(ValueError, match="at most 2 rules"):
        collect_at_most(spark.range(3), 2, "rules")
