"""Define stored column rules and validate them against table schemas."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, NumericType, StringType

from tableproof.functions.expressions import any_of, is_one_of, literal, quoted
from tableproof.operators.frames import collect_at_most
from tableproof.operators.profiling.stack import TIME_TYPES

MAX_RULES = 10_000

# Column data types supported by each rule type.
_SUPPORTED_TYPES_BY_RULE = {
    "not_null": DataType,
    "unique": DataType,
    "between": NumericType,
    "allowed": StringType,
    "references": DataType,
    "not_before": TIME_TYPES,
}


@dataclass(frozen=True)
class Rule:
    """A data quality rule for one column. Nulls violate only `not_null` rules."""

    rule_id: int
    table_name: str
    column_name: str
    rule_type: str
    low: float | None = None
    high: float | None = None
    allowed_values: Sequence[str | None] | None = None
    other_table: str | None = None
    other_column: str | None = None
    max_violation_pct: float | None = None

    def problem(self, tables: Mapping[str, DataFrame]) -> str | None:
        """Return the reason the rule is invalid for these tables, or None if it is valid."""
        dtype = _column_type(tables, self.table_name, self.column_name)
        if self.rule_type not in _SUPPORTED_TYPES_BY_RULE:
            return f"unknown rule type {self.rule_type}"
        if dtype is None:
            return f"no column {self.table_name}.{self.column_name}"
        if not isinstance(dtype, _SUPPORTED_TYPES_BY_RULE[self.rule_type]):
            return f"{self.rule_type} does not apply to {dtype.simpleString()}"
        if self.rule_type == "references":
            referenced_dtype = _column_type(tables, self.other_table, self.other_column)
            if (
                referenced_dtype is None
                or referenced_dtype.simpleString() != dtype.simpleString()
            ):
                return f"no {dtype.simpleString()} column {self.other_table}.{self.other_column}"
        if self.rule_type == "not_before":
            if not isinstance(
                _column_type(tables, self.table_name, self.other_column), TIME_TYPES
            ):
                return f"no timestamp column {self.table_name}.{self.other_column}"
        return None

    def row_check(self) -> str | None:
        """Return a SQL predicate matching violating rows, or None if the rule is not row-level."""
        value = quoted(self.column_name)
        match self.rule_type:
            case "not_null":
                return f"{value} IS NULL"
            case "between":
                out_of_range = [
                    f"{value} < {literal(self.low)}",
                    f"{value} > {literal(self.high)}",
                ]
                return any_of([f"isnan({value})", *out_of_range])
            case "allowed":
                return f"{value} IS NOT NULL AND NOT {is_one_of(value, self.allowed_values or ())}"
            case "not_before":
                return f"{value} < {quoted(self.other_column)}"
        return None


def read_rules(catalog_df: DataFrame) -> list[Rule]:
    """Collect a DataFrame with the fields of `Rule` into rules. NaN parameters count as unset."""
    rules_df = catalog_df.select(*[field.name for field in fields(Rule)])
    return [
        Rule(**{name: value for name, value in row.items() if not _is_nan(value)})
        for row in collect_at_most(rules_df, MAX_RULES, "rules")
    ]


def _column_type(
    tables: Mapping[str, DataFrame], table: str | None, column: str | None
) -> DataType | None:
    if table in tables and column in tables[table].columns:
        return tables[table].schema[column].dataType
    return None


def _is_nan(value: object) -> bool:
    return isinstance(value, float) and math.isnan(value)
