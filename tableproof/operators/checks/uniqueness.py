"""Detect duplicate keys."""

from pyspark.sql import DataFrame

from tableproof.functions.expressions import (
    all_matches,
    alias_columns,
    not_all_equal,
    quoted,
)
from tableproof.operators.joins import filter_duplicate_candidates


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the row count, version count and differing columns of each non-null duplicate key.

    One version means the rows are exact duplicates; more mean that they conflict in
    `differing_columns`. Duplicates are identified from the key column alone, so only their
    rows need a full comparison.
    """
    versions_df = (
        filter_duplicate_candidates(df.filter(f"{quoted(key)} IS NOT NULL"), [key])
        .groupBy(*map(quoted, df.columns))
        .agg(*alias_columns(_copies="count(*)"))
    )
    conflict_conditions = {name: not_all_equal(quoted(name)) for name in df.columns}
    key_stats_df = versions_df.groupBy(*alias_columns(key_value=quoted(key))).agg(
        *alias_columns(
            row_count="sum(_copies)",
            version_count="count(*)",
            differing_columns=f"array_join({all_matches(conflict_conditions)}, ',')",
        )
    )
    return key_stats_df.filter("row_count > 1")
