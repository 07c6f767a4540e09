"""Referential integrity checks between child and parent tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tableproof.functions.expressions import alias_columns, quoted, sum_where
from tableproof.functions.numbers import power_of_two_floor
from tableproof.functions.times import seconds_between
from tableproof.operators.frames import prepend_literal_columns, union_all
from tableproof.operators.joins import distinct_keys, flag_matches, lookup_join
from tableproof.operators.ordering import add_previous_marked_value

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key relationship. `parent_column` defaults to the child's column name."""

    child: str
    column: str
    parent: str
    parent_column: str | None = None

    @property
    def parent_key(self) -> str:
        """The referenced column in the parent table."""
        return self.parent_column or self.column


def count_key_references(tables: Tables, foreign_key: ForeignKey) -> DataFrame:
    """Return `child_rows` and `has_parent` for each `key_value` in either table.

    This aggregates the union of both tables instead of joining them, so each task reduces a hot
    or null key to a single row before the shuffle. A null key never has a parent.
    """
    children = tables[foreign_key.child].selectExpr(
        f"{quoted(foreign_key.column)} AS key_value", "false AS is_parent"
    )
    parents = tables[foreign_key.parent].selectExpr(
        f"{quoted(foreign_key.parent_key)} AS key_value", "true AS is_parent"
    )
    return (
        children.union(parents.filter("key_value IS NOT NULL"))
        .groupBy("key_value")
        .agg(
            *alias_columns(
                child_rows="count_if(NOT is_parent)", has_parent="bool_or(is_parent)"
            )
        )
    )


def count_orphans(
    tables: Tables, foreign_keys: Sequence[ForeignKey], ignore_nulls: bool = False
) -> DataFrame:
    """Count orphaned child rows per foreign key. Null keys are orphans unless `ignore_nulls`."""
    is_missing_key = "NOT has_parent AND key_value IS NOT NULL"
    orphan_count = sum_where(
        "child_rows", is_missing_key if ignore_nulls else "NOT has_parent"
    )
    counts = alias_columns(
        child_rows=sum_where("child_rows"),
        orphan_rows=orphan_count,
        null_key_rows=sum_where("child_rows", "key_value IS NULL"),
        missing_keys=f"count_if({is_missing_key})",
        passed=f"{orphan_count} = 0",
    )
    return union_all(
        prepend_literal_columns(
            count_key_references(tables, foreign_key).agg(*counts),
            child_table=foreign_key.child,
            column_name=foreign_key.column,
            parent_table=foreign_key.parent,
        )
        for foreign_key in foreign_keys
    )


def flag_parent_exists(
    tables: Tables, foreign_key: ForeignKey, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether each child row has a matching parent."""
    parent_keys = distinct_keys(
        tables[foreign_key.parent], foreign_key.parent_key, alias=foreign_key.column
    )
    return flag_matches(tables[foreign_key.child], parent_keys, flag_col)


def orphan_rows(
    tables: Tables, foreign_key: ForeignKey, ignore_nulls: bool = False
) -> DataFrame:
    """Return the child rows that have no matching parent, unchanged."""
    children = tables[foreign_key.child]
    if ignore_nulls:
        children = children.filter(f"{quoted(foreign_key.column)} IS NOT NULL")
    parent_keys = distinct_keys(
        tables[foreign_key.parent], foreign_key.parent_key, alias=foreign_key.column
    )
    return lookup_join(children, parent_keys, foreign_key.column, "left_anti")


def compute_fanout_histogram(
    tables: Tables, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Compute a histogram of child rows per parent key, with buckets starting at powers of two.

    Bucket 0 holds parents with no children. `heaviest_key` is the key with the highest fan-out in
    its bucket, with ties broken by the lowest key.
    """
    parents = union_all(
        prepend_literal_columns(
            count_key_references(tables, foreign_key).filter("has_parent"),
            child_table=foreign_key.child,
            column_name=foreign_key.column,
        )
        for foreign_key in foreign_keys
    )
    by_fanout = parents.groupBy("child_table", "column_name", "child_rows").agg(
        *alias_columns(keys="count(*)", lowest_key="min(key_value)")
    )
    return by_fanout.groupBy(
        "child_table",
        "column_name",
        *alias_columns(bucket_floor=power_of_two_floor("child_rows")),
    ).agg(
        *alias_columns(
            parent_keys="sum(keys)",
            child_rows="sum(keys * child_rows)",
            max_fanout="max(child_rows)",
            heaviest_key="max_by(lowest_key, child_rows)",
        )
    )


def find_key_gaps(tables: Tables, foreign_key: ForeignKey) -> DataFrame:
    """Find gaps in the parent's integer key sequence and count the child rows referencing each.

    A referenced gap indicates missing rows, while an unreferenced one may just be skipped ids.
    Parent and child keys are sorted together, and each key is assigned to a gap by the preceding
    parent key. This avoids a range join and makes the cost independent of gap length.
    """
    keys = count_key_references(tables, foreign_key).filter("key_value IS NOT NULL")
    return (
        add_previous_marked_value(keys, "key_value", "has_parent", "previous_parent")
        .filter("try_subtract(key_value, 1) > previous_parent OR NOT has_parent")
        .groupBy("previous_parent")
        .agg(
            *alias_columns(
                next_parent="max(if(has_parent, key_value, NULL))",
                referring_rows=sum_where("child_rows", "NOT has_parent"),
                referenced_keys="count_if(NOT has_parent)",
            )
        )
        .filter("previous_parent IS NOT NULL AND next_parent IS NOT NULL")
        .selectExpr(
            "previous_parent + 1 AS gap_start",
            "next_parent - 1 AS gap_end",
            "try_subtract(next_parent - 1, previous_parent) AS missing_count",
            "referring_rows",
            "referenced_keys",
        )
    )


def find_rows_before_parent(
    tables: Tables,
    foreign_key: ForeignKey,
    child_id_col: str,
    child_time_col: str,
    parent_time_col: str,
) -> DataFrame:
    """Return child rows that predate their earliest parent row, with the gap in `seconds_early`."""
    earliest_parents = (
        tables[foreign_key.parent]
        .groupBy(*alias_columns(parent_key=quoted(foreign_key.parent_key)))
        .agg(*alias_columns(parent_time=f"min({quoted(parent_time_col)})"))
    )
    children = tables[foreign_key.child].select(
        *alias_columns(
            child_key=quoted(child_id_col),
            parent_key=quoted(foreign_key.column),
            child_time=quoted(child_time_col),
        )
    )
    return (
        lookup_join(children, earliest_parents, "parent_key", "inner")
        .filter("child_time < parent_time")
        .select(
            "*",
            *alias_columns(seconds_early=seconds_between("child_time", "parent_time")),
        )
    )
