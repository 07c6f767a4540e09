"""Diff, deduplicate and upsert versions of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tableproof.functions.expressions import (
    all_matches,
    first_match,
    alias_columns,
    not_all_equal,
    quoted,
    sum_where,
)


def diff_by_key(baseline_df: DataFrame, current_df: DataFrame, key: str) -> DataFrame:
    """Return the keys that were added, removed, changed or duplicated since a baseline.

    `baseline_df` must have one row per key; `current_df` may contain duplicates. A column has
    changed if its values are not all equal across the key's rows on both sides, so a single
    aggregation detects changes without a join.
    """
    non_key_cols = [name for name in baseline_df.columns if name != key]
    diff_conditions = {
        name: not_all_equal(quoted(name)) for name in non_key_cols or [key]
    }
    change_type = first_match(
        {
            "added": "baseline_rows = 0",
            "removed": "current_rows = 0",
            "changed": "size(differing) > 0",
            "duplicated": "current_rows > 1",
        }
    )
    changed_columns = "if(change_type = 'changed', array_join(differing, ','), NULL)"
    return (
        baseline_df.selectExpr("*", "false AS _is_current")
        .unionByName(current_df.selectExpr("*", "true AS _is_current"))
        .groupBy(quoted(key))
        .agg(
            *alias_columns(
                baseline_rows="count_if(NOT _is_current)",
                current_rows="count_if(_is_current)",
                differing=all_matches(diff_conditions),
            )
        )
        .select("*", *alias_columns(change_type=change_type))
        .filter("change_type IS NOT NULL")
        .select(
            quoted(key),
            "change_type",
            "current_rows",
            *alias_columns(changed_columns=changed_columns),
        )
    )


def count_row_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the new `row_count` and added/removed counts, comparing full rows as multisets."""
    row_deltas_df = (
        before_df.selectExpr("*", "-1 AS _sign")
        .unionByName(after_df.selectExpr("*", "1 AS _sign"))
        .groupBy(*map(quoted, before_df.columns))
        .agg(*alias_columns(_surplus="sum(_sign)", _rows="count_if(_sign > 0)"))
    )
    return row_deltas_df.agg(
        *alias_columns(
            row_count=sum_where("_rows"),
            added_rows=sum_where("_surplus", "_surplus > 0"),
            removed_rows=sum_where("-_surplus", "_surplus < 0"),
        )
    )


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the highest `order_by` values.

    The remaining columns break ties, and nulls sort lowest. Using an aggregate instead of a
    window lets partial aggregation reduce a hot key to one row per task.
    """
    tiebreak_cols = [
        name for name in df.columns if name != key and name not in order_by
    ]
    sort_key = ", ".join(map(quoted, [*order_by, *tiebreak_cols]))
    latest_df = df.groupBy(quoted(key)).agg(
        *alias_columns(_latest=f"max(struct({sort_key}))")
    )
    return latest_df.select(quoted(key), "_latest.*").select(*map(quoted, df.columns))


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    update_condition: str = "old <> new",
) -> DataFrame:
    """Return the result of merging the source into the target, with each row's `merge_action`.

    Both inputs must have the same columns and unique, non-null keys. `update_condition` can
    reference the target and source rows as the structs `old` and `new`, whose fields are
    compared null-safely. Rows are never deleted.
    """
    join_keys = {f"_key_{index}": quoted(name) for index, name in enumerate(keys)}
    row_struct = f"struct({', '.join(map(quoted, target_df.columns))})"
    merge_action = first_match(
        {
            "inserted": "old IS NULL",
            "updated": f"new IS NOT NULL AND ({update_condition})",
        },
        otherwise="unchanged",
    )
    return (
        target_df.select(*alias_columns(**join_keys, old=row_struct))
        .join(
            source_df.select(*alias_columns(**join_keys, new=row_struct)),
            list(join_keys),
            "full",
        )
        .select("*", *alias_columns(merge_action=merge_action))
        .selectExpr(
            "if(merge_action = 'unchanged', old, new) AS merged", "merge_action"
        )
        .select("merged.*", "merge_action")
    )
