"""Row counts, previews and row-level checks.

A check is a named predicate that is true for an invalid row. A null result is not a violation.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tableproof.functions.expressions import (
    Expression,
    all_matches,
    literal,
    alias_columns,
    explode_structs,
    quoted,
    named_struct,
)
from tableproof.operators.frames import by_table

Checks = Mapping[str, Expression]


def compare_row_counts(
    tables: Mapping[str, DataFrame], expected: Mapping[str, int]
) -> DataFrame:
    """Compare each table's `row_count` to `expected_rows`; `passed` is null if no count is given."""

    def check_row_count(name: str, df: DataFrame) -> DataFrame:
        expected_count = f"bigint({literal(expected.get(name))})"
        return df.agg(
            *alias_columns(
                row_count="count(*)",
                expected_rows=expected_count,
                passed=f"count(*) = {expected_count}",
            )
        )

    return by_table({name: check_row_count(name, df) for name, df in tables.items()})


def preview(df: DataFrame, n_rows: int = 5, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first `n_rows` rows, sorted by `order_by` if given and otherwise in read order."""
    return (df.orderBy(*map(quoted, order_by)) if order_by else df).limit(n_rows)


def count_violations(df: DataFrame, checks: Checks) -> DataFrame:
    """Count violations per check in a single scan. `unknown_count` counts null check results."""
    flag_cols = _flag_column_names(checks)
    counts = [
        named_struct(
            check_name=literal(name),
            total_rows="count(*)",
            violation_count=f"count_if({flag})",
            unknown_count=f"count_if({flag} IS NULL)",
            passed=f"count_if({flag}) = 0",
        )
        for name, flag in flag_cols.items()
    ]
    return _add_violation_flags(df, checks).selectExpr(explode_structs(counts))


def find_violating_rows(df: DataFrame, checks: Checks) -> DataFrame:
    """Return each violating row once per failed check, with its `check_name`."""
    flag_cols = _flag_column_names(checks)
    return (
        _add_violation_flags(df, checks)
        .filter(" OR ".join(flag_cols.values()))
        .selectExpr(
            f"explode({all_matches(flag_cols)}) AS check_name", *map(quoted, df.columns)
        )
    )


def count_violations_by_key(
    df: DataFrame, key: str, checks: Checks, repeated_key: str | None = None
) -> DataFrame:
    """Count violating rows per `key_value`, with one column per check.

    If set, `repeated_key` names an extra uniqueness check that all rows of a duplicate key fail.
    """
    counts = {
        name: f"count_if({flag})" for name, flag in _flag_column_names(checks).items()
    }
    if repeated_key:
        counts[repeated_key] = "if(count(*) > 1, count(*), 0)"
    grouped = _add_violation_flags(df, checks).groupBy(
        *alias_columns(key_value=quoted(key))
    )
    return grouped.agg(*alias_columns(**counts))


def find_violating_keys(
    df: DataFrame, key: str, checks: Checks, repeated_key: str | None = None
) -> DataFrame:
    """Return one row per `check_name` and violating `key_value`, with its `flagged_rows` count."""
    if not repeated_key:
        flag_cols = _flag_column_names(checks).values()
        df = (
            _add_violation_flags(df, checks)
            .filter(" OR ".join(flag_cols))
            .drop(*flag_cols)
        )
    counts = count_violations_by_key(df, key, checks, repeated_key)
    return counts.unpivot("key_value", None, "check_name", "flagged_rows").filter(
        "flagged_rows > 0"
    )


def _flag_column_names(checks: Checks) -> dict[str, str]:
    if not checks:
        raise ValueError("at least one check is needed")
    return {name: f"_violates_{index}" for index, name in enumerate(checks)}


def _add_violation_flags(df: DataFrame, checks: Checks) -> DataFrame:
    flag_exprs = {
        flag: checks[name] for name, flag in _flag_column_names(checks).items()
    }
    return df.select("*", *alias_columns(**flag_exprs))
