"""Measure approximate functional dependencies between columns."""

from collections.abc import Sequence
from itertools import combinations, permutations
from typing import NamedTuple

from pyspark.sql import DataFrame

from tableproof.functions.expressions import (
    literal,
    alias_columns,
    explode_structs,
    quoted,
    named_struct,
    sum_where,
)
from tableproof.operators.discovery.repeats import DuplicateCounter
from tableproof.operators.frames import union_all

# Above this distinct ratio, most of a column's rows are in singleton groups.
_PREFILTER_THRESHOLD = 0.75


class _ColumnPair(NamedTuple):
    """Indices of a determinant column and a dependent column."""

    determinant: int
    dependent: int


def functional_dependencies(
    table: DataFrame, max_exception_percent: int = 1
) -> DataFrame:
    """Return dependency statistics for each ordered (`determinant`, `dependent`) column pair.

    Rows are grouped by non-null determinant. A group conflicts if it has multiple dependent
    values, counting null as a value. `exception_rows` is the fewest rows to remove to resolve all
    conflicts, and the dependency `holds` if they are within `max_exception_percent`.

    A value or value pair that occurs once needs no explicit count: group and majority sizes
    can be derived from the duplicates alone, which are usually few.
    """
    if len(table.columns) < 2:
        raise ValueError("a dependency needs two columns")
    pairs = [
        _ColumnPair(*indices) for indices in permutations(range(len(table.columns)), 2)
    ]
    determinants = [table.columns[pair.determinant] for pair in pairs]
    dependents = [table.columns[pair.dependent] for pair in pairs]
    non_null_counts = explode_structs(
        named_struct(pair_no=str(pair_id), filled=f"count({quoted(name)})")
        for pair_id, name in enumerate(determinants)
    )
    within_threshold = f"100 * exception_rows <= {max_exception_percent} * row_count"
    return (
        union_all(
            [_count_determinant_groups(table, pairs), table.selectExpr(non_null_counts)]
        )
        .groupBy("pair_no")
        .agg(
            *alias_columns(
                determinant=f"{literal(determinants)}[pair_no]",
                dependent=f"{literal(dependents)}[pair_no]",
                row_count="sum(filled)",
                group_count=f"sum(filled) - {sum_where('size - 1')}",
                conflicting_groups="count_if(majority < size)",
                exception_rows=sum_where("size - majority"),
            )
        )
        .select("*", *alias_columns(holds=f"row_count > 0 AND {within_threshold}"))
        .drop("pair_no")
    )


def _count_determinant_groups(
    table: DataFrame, pairs: Sequence[_ColumnPair]
) -> DataFrame:
    """Return the group `size` and `majority` per `pair_no` and duplicate determinant value.

    `majority` is the row count of the group's most frequent dependent value.
    """
    counter = DuplicateCounter(table)
    single_column_sets = list(combinations(counter.all_columns, 1))
    counter.narrow(counter.nearly_unique(single_column_sets, _PREFILTER_THRESHOLD))
    column_sets = [*single_column_sets, *combinations(counter.all_columns, 2)]
    # Pair a single column with itself to get group sizes. Use two-column counts in both directions.
    directions = [
        [indices, indices[::-1]] if indices[1:] else [indices * 2]
        for indices in column_sets
    ]
    group_keys = {
        f"c{index}": f"if(pair[0] = {index}, c{index}, NULL)"
        for index in counter.all_columns
    }
    # Row count of each dependent's most frequent value. For the determinant, it is the group size.
    majority_counts = ", ".join(
        f"max(if(dependent = {index}, row_count, 1))" for index in counter.all_columns
    )
    pair_ids = [
        [pair_id for pair_id, pair in enumerate(pairs) if pair.determinant == index]
        for index in counter.all_columns
    ]
    dependent_index = f"{literal([pair.dependent for pair in pairs])}[pair_no]"
    return (
        counter.repeats(column_sets)
        .selectExpr("*", f"explode({literal(directions)}[set_no]) AS pair")
        .select(
            "row_count",
            *alias_columns(determinant="pair[0]", dependent="pair[1]", **group_keys),
        )
        .filter(" OR ".join(f"{column} IS NOT NULL" for column in group_keys))
        .groupBy("determinant", *group_keys)
        .agg(*alias_columns(majorities=f"array({majority_counts})"))
        .selectExpr("*", f"explode({literal(pair_ids)}[determinant]) AS pair_no")
        .select(
            "pair_no",
            *alias_columns(
                size="majorities[determinant]",
                majority=f"majorities[{dependent_index}]",
            ),
        )
    )
