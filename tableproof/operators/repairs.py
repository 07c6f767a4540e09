"""Repairs for defects that have a single safe fix, with an audit log of every change."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tableproof.functions.expressions import (
    any_of,
    is_one_of,
    literal,
    alias_columns,
    explode_structs,
    quoted,
    named_struct,
)
from tableproof.functions.text import lower_ascii, upper_ascii
from tableproof.operators.joins import lookup_join
from tableproof.sources.scratch import materialize


def normalize_email(column: str) -> str:
    """Build SQL that trims an email and lowercases ASCII letters, returning null if empty."""
    return f"nullif({lower_ascii(f'trim({quoted(column)})')}, '')"


def normalize_category(column: str, allowed: Sequence[str]) -> str:
    """Build SQL that trims and uppercases a value only if the result is in `allowed`."""
    normalized = upper_ascii(f"trim({quoted(column)})")
    return f"if({is_one_of(normalized, allowed)}, {normalized}, {quoted(column)})"


@dataclass(frozen=True)
class Repair:
    """A table and the SQL expressions that repair a subset of its `columns`."""

    rows: DataFrame
    columns: Sequence[str]
    key: str
    fixes: Mapping[str, str]

    @classmethod
    def of(cls, df: DataFrame, key: str, fixes: Mapping[str, str]) -> Self:
        """Create a repair from row-level expressions. `key` identifies rows in the audit log."""
        return cls(df, df.columns, key, fixes)

    def filled_from(self, reference_df: DataFrame, columns: Sequence[str]) -> Self:
        """Return a repair that also fills nulls in `columns` from `reference_df`, joined by key.

        `reference_df` must have one row per key. Only rows with a null in `columns` are joined.
        """
        aliases = {
            name: f"_trusted_{len(self.fixes) + index}"
            for index, name in enumerate(columns)
        }
        has_null = any_of(f"{quoted(name)} IS NULL" for name in columns)
        lookup_df = reference_df.select(
            quoted(self.key),
            *alias_columns(**{alias: quoted(name) for name, alias in aliases.items()}),
        )
        joined_df = materialize(
            lookup_join(self.rows.filter(has_null), lookup_df, self.key)
        )
        combined_df = joined_df.unionByName(
            self.rows.filter(f"NOT {has_null}"), allowMissingColumns=True
        )
        fill_exprs = {
            name: f"coalesce({quoted(name)}, {alias})"
            for name, alias in aliases.items()
        }
        return type(self)(
            combined_df, self.columns, self.key, {**self.fixes, **fill_exprs}
        )

    def repaired(self) -> DataFrame:
        """Apply the fixes and deduplicate, adding `source_rows` and `repaired_rows` counts."""
        column_exprs = {
            name: self.fixes.get(name, quoted(name)) for name in self.columns
        }
        return (
            self.rows.select(
                *alias_columns(
                    **column_exprs, _changed=any_of(self._changes().values())
                )
            )
            .groupBy(*map(quoted, self.columns))
            .agg(
                *alias_columns(
                    source_rows="count(*)", repaired_rows="count_if(_changed)"
                )
            )
        )

    def log(self) -> DataFrame:
        """Return `key_value`, `column_name`, `old_value` and `new_value` for each changed cell."""
        change_conditions = self._changes()
        explode_expr = explode_structs(
            named_struct(
                column_name=literal(name),
                old_value=f"string({quoted(name)})",
                new_value=f"string({self.fixes[name]})",
                is_changed=is_changed,
            )
            for name, is_changed in change_conditions.items()
        )
        changed_df = self.rows.filter(any_of(change_conditions.values()))
        log_df = changed_df.select(
            *alias_columns(key_value=quoted(self.key)), expr(explode_expr)
        )
        return log_df.filter("is_changed").drop("is_changed")

    def _changes(self) -> dict[str, str]:
        return {
            name: f"NOT ({fix} <=> {quoted(name)})" for name, fix in self.fixes.items()
        }
