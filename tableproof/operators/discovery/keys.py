"""Discover candidate keys: minimal column sets that identify a table's rows."""

from collections.abc import Iterator, Mapping
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame

from tableproof.operators.discovery.counting import LOW_DUPLICATE_RATIO
from tableproof.operators.discovery.repeats import ColumnSet, DuplicateCounter
from tableproof.session import run_concurrently
from tableproof.sources.values import create_local_dataframe

_KEY_SCHEMA = """
    table_name string, key_columns string, column_count int,
    distinct_count bigint, distinct_rows bigint, is_exact boolean
"""

# Initially treat a column set as a key unless its estimate is about three standard errors too low.
_ESTIMATE_MARGIN = 0.97


def find_candidate_keys(
    tables: Mapping[str, DataFrame], min_share: Fraction = Fraction(995, 1000)
) -> DataFrame:
    """Find all minimal column sets whose cardinality reaches `min_share` of a table's distinct rows.

    Null counts as a value. Cardinality sketches of all sets estimate the boundary between keys and
    non-keys, and the sets on both sides of it are counted exactly. A wrong estimate therefore costs
    an extra pass but never misses a key. Sketches cannot distinguish a key from a set just below
    the threshold, so larger sets are counted eagerly when they can share a shuffle. Sets with
    nearly unique columns in common are counted only on the rows duplicated in those columns. The
    number of sets doubles with each column, so select only plausible key columns from wide tables.
    """
    spark = next(iter(tables.values())).sparkSession

    def find_table_keys(table_name: str) -> list[tuple]:
        columns = tables[table_name].columns
        counter = DuplicateCounter(tables[table_name])
        keys = _find_minimal_keys(counter, min_share)
        distinct_rows, *counts = counter.distinct_counts([counter.all_columns, *keys])
        return [
            (
                table_name,
                ",".join(columns[index] for index in key),
                len(key),
                count,
                distinct_rows,
                count == distinct_rows,
            )
            for key, count in zip(keys, counts)
        ]

    keys_per_table = run_concurrently(spark, find_table_keys, tables)
    return create_local_dataframe(
        spark, [key for keys in keys_per_table for key in keys], _KEY_SCHEMA
    )


def _find_minimal_keys(
    counter: DuplicateCounter, min_share: Fraction
) -> list[ColumnSet]:
    """Find minimal keys by verifying the boundary between keys and non-keys with exact counts.

    Supersets of keys are keys and subsets of non-keys are non-keys, so verifying the boundary
    classifies every column set.
    """
    all_columns = counter.all_columns
    column_sets = [
        columns
        for size in range(len(all_columns))
        for columns in combinations(all_columns, size + 1)
    ]
    estimates = dict(zip(column_sets, counter.estimates(column_sets)))
    if not counter.row_count:
        return []
    nearly_unique = [
        columns
        for columns in column_sets
        if estimates[columns] > (1 - LOW_DUPLICATE_RATIO) * counter.row_count
    ]
    key_threshold = float(min_share) * _ESTIMATE_MARGIN * estimates[all_columns]
    is_key: dict[ColumnSet, bool] = {}
    for column_set, estimate in estimates.items():
        is_key[column_set] = estimate >= key_threshold or any(
            map(is_key.get, _immediate_subsets(column_set))
        )
    while True:
        minimal_keys = [
            columns
            for columns in column_sets
            if is_key[columns] and not any(map(is_key.get, _immediate_subsets(columns)))
        ]
        non_keys = {columns for columns in column_sets if not is_key[columns]}
        boundary = [
            *minimal_keys,
            *non_keys.difference(*map(_immediate_subsets, non_keys)),
        ]
        counter.narrow(counter.worth_narrowing([all_columns, *boundary], estimates))
        likely_next = [columns for columns in nearly_unique if is_key[columns]]
        distinct_rows, *counts = counter.distinct_counts(
            [all_columns, *boundary], likely_next
        )
        verified_is_key = {
            columns: count >= min_share * distinct_rows
            for columns, count in zip(boundary, counts)
        }
        if verified_is_key.items() <= is_key.items():
            return minimal_keys
        for verified_set, meets_threshold in verified_is_key.items():
            is_implied = (
                set(verified_set).issubset
                if meets_threshold
                else set(verified_set).issuperset
            )
            is_key |= dict.fromkeys(filter(is_implied, column_sets), meets_threshold)


def _immediate_subsets(columns: ColumnSet) -> Iterator[ColumnSet]:
    return combinations(columns, len(columns) - 1)
