"""Helpers for quoting identifiers, formatting literals and composing SQL expressions."""

import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr

Expression = str | Column


def quoted(name: str) -> str:
    """Quote an identifier so it can safely contain dots, spaces and keywords."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Format a Python value as a Spark SQL literal."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return f"double('{float(value)!r}')"
        case Decimal():
            return f"{value:f}BD"
        case datetime():
            sql_type = "TIMESTAMP_LTZ" if value.tzinfo else "TIMESTAMP_NTZ"
            return f"{sql_type} '{value.isoformat(sep=' ')}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case bytes():
            return f"X'{value.hex()}'"
        case str():
            # Escape the dollar sign because Spark substitutes ${...} variables before parsing.
            escaped = re.sub(r"['\\$\x00-\x1f]", lambda m: f"\\u{ord(m[0]):04x}", value)
            return f"'{escaped}'"
        case list() | tuple():
            return f"array({', '.join(map(literal, value))})"
    raise TypeError(f"{type(value).__name__} values have no SQL literal")


def alias_columns(**expressions: Expression) -> list[Column]:
    """Convert `name=expression` pairs to aliased columns for `select` or `agg`."""
    return [
        (
            expr(f"({value}) AS {quoted(name)}")
            if isinstance(value, str)
            else value.alias(name)
        )
        for name, value in expressions.items()
    ]


def is_one_of(value: str, options: Iterable[object]) -> str:
    """Test whether `value` is in `options`, returning false instead of null."""
    in_list = ", ".join(literal(option) for option in options if option is not None)
    return f"coalesce({value} IN ({in_list}), false)" if in_list else "false"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR, returning false instead of null."""
    predicate = " OR ".join(f"({condition})" for condition in conditions)
    return f"coalesce({predicate}, false)" if predicate else "false"


def first_match(cases: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a CASE expression that returns the name of the first true condition."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(name)}" for name, condition in cases.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def all_matches(cases: Mapping[str, str]) -> str:
    """Build an array of the names of all true conditions, in input order."""
    names = ", ".join(
        f"if({condition}, {literal(name)}, NULL)" for name, condition in cases.items()
    )
    matches = f"array_except(array({names}), array(string(NULL)))"
    # Most rows match nothing, so short-circuit to avoid building the array for them.
    return f"if({any_of(cases.values())}, {matches}, array())"


def bitmask(conditions: Sequence[str]) -> str:
    """Build a bigint bitmask with bit `i` set if condition `i` is true."""
    if len(conditions) > 63:
        raise ValueError(f"a bitmask holds 63 conditions, not {len(conditions)}")
    bits = " | ".join(
        f"if({condition}, {1 << bit}L, 0L)" for bit, condition in enumerate(conditions)
    )
    return f"({bits or '0L'})"


def sum_where(weight: str, condition: str = "true") -> str:
    """Build an aggregate that sums `weight` over matching rows, or returns 0 if none match."""
    return f"coalesce(sum(if({condition}, {weight}, 0)), 0)"


def not_all_equal(value: str) -> str:
    """Build an aggregate that tests for multiple distinct values, counting null as a value."""
    return any_of(
        [f"count({value}) NOT IN (0, count(*))", f"min({value}) <> max({value})"]
    )


def named_struct(**fields: str) -> str:
    """Build a struct with the given fields."""
    pairs = ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
    return f"named_struct({pairs})"


def explode_structs(structs: Iterable[str]) -> str:
    """Build a generator that emits one row per `named_struct`, with its fields as columns."""
    return f"inline(array({', '.join(structs)}))"
