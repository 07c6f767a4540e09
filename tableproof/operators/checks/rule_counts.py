"""Count violations for many rules in a fixed number of scans.

Each table is scanned once for its row-level rules and once for the key columns of its
`unique` and `references` rules. All key columns share a single aggregation.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct

from tableproof.functions.expressions import (
    first_match,
    alias_columns,
    explode_structs,
    quoted,
    named_struct,
    sum_where,
)
from tableproof.operators.checks.rules import Rule
from tableproof.operators.components import union_find
from tableproof.operators.frames import union_all
from tableproof.sources.values import create_local_dataframe

Tables = Mapping[str, DataFrame]
TableColumn = tuple[str, str]

_COUNTS_SCHEMA = "rule_id bigint, total_rows bigint, violation_count bigint"


class KeyRules:
    """Evaluate the `unique` and `references` rules in a list of valid rules using value counts.

    Columns linked by references form a `domain`, within which equal values are grouped. Each
    aggregated row has a domain, a value in the slot for its data type, and one count per column.
    """

    def __init__(self, tables: Tables, rules: Sequence[Rule]) -> None:
        self.rules = [rule for rule in rules if rule.row_check() is None]
        domains: dict[TableColumn, list[TableColumn]] = {}
        for column, root in union_find(map(_get_rule_key_columns, self.rules)).items():
            domains.setdefault(root, []).append(column)
        self._places = {
            column: (domain, f"rows_{index}")
            for domain, columns in enumerate(domains.values())
            for index, column in enumerate(columns)
        }
        types = {
            (table, name): tables[table].schema.toNullable()[name].dataType
            for table, name in self._places
        }
        slots = {
            dtype: f"value_{index}"
            for index, dtype in enumerate(dict.fromkeys(types.values()))
        }
        self._slots = {column: slots[dtype] for column, dtype in types.items()}
        self._nulls = {slot: lit(None).cast(dtype) for dtype, slot in slots.items()}
        self.value_columns = ["domain", *self._nulls]
        self.count_columns = sorted(
            {count_column for _, count_column in self._places.values()}
        )

    def count_values(
        self, tables: Tables, group_by: Sequence[str] = (), weight: str = "1"
    ) -> DataFrame:
        """Sum `weight` for each key column, grouped by `group_by` and non-null key value."""
        unpivoted_df = union_all(
            df.select(
                *group_by,
                *alias_columns(weight=weight),
                inline(array(*map(self._cell, key_columns))),
            )
            for table, df in tables.items()
            if (
                key_columns := [column for column in self._places if column[0] == table]
            )
        )
        totals = {
            name: sum_where("weight", f"counter = {index}")
            for index, name in enumerate(self.count_columns)
        }
        return (
            unpivoted_df.filter("filled")
            .groupBy(*group_by, *self.value_columns)
            .agg(*alias_columns(**totals))
        )

    def violations(self, rule: Rule, count_expr: Callable[[str], str] = str) -> str:
        """Return SQL for a rule's violation count on one row of `count_values`.

        `count_expr` maps a count column name to the expression used to read it.
        """
        (domain, source), (_, target) = map(
            self._places.get, _get_rule_key_columns(rule)
        )
        condition = (
            f"{count_expr(source)} > 1"
            if rule.rule_type == "unique"
            else f"{count_expr(target)} = 0"
        )
        return f"if(domain = {domain} AND {condition}, {count_expr(source)}, 0)"

    def slot(self, table: str, column: str) -> str:
        """Return the `count_values` output column that holds the given column's values."""
        return self._slots[table, column]

    def _cell(self, column: TableColumn) -> Column:
        (domain, count_column), value = self._places[column], quoted(column[1])
        count_index = self.count_columns.index(count_column)
        metadata = alias_columns(
            domain=str(domain), counter=str(count_index), filled=f"{value} IS NOT NULL"
        )
        return struct(
            *metadata, *alias_columns(**self._nulls | {self._slots[column]: value})
        )


def evaluate_rules(tables: Tables, rules: Sequence[Rule]) -> DataFrame:
    """Return a `verdict` per rule: pass, fail, or invalid (with a `problem` and null counts)."""
    valid_rules = [rule for rule in rules if rule.problem(tables) is None]
    key_rules = KeyRules(tables, valid_rules)
    count_dfs = _count_row_level_violations(tables, valid_rules)
    if key_rules.rules:
        violation_exprs = {
            rule.rule_id: key_rules.violations(rule) for rule in key_rules.rules
        }
        count_dfs.append(
            key_rules.count_values(tables).agg(_explode_rule_counts(violation_exprs))
        )
    thresholds_df = get_rule_thresholds(tables, rules)
    return thresholds_df.join(
        _sum_counts(thresholds_df, count_dfs), "rule_id", "left"
    ).select(
        "rule_id",
        "total_rows",
        "violation_count",
        *alias_columns(verdict=verdict_expr("violation_count", "total_rows")),
        "problem",
    )


def compute_count_deltas(
    tables: Tables, changes: Tables, rules: Sequence[Rule]
) -> DataFrame:
    """Compute the change in each rule's `total_rows` and `violation_count` per `_scenario`.

    For every table, `changes` holds a scenario's inserted rows with a `_weight` of 1 and its
    deleted rows with -1. The tables' key columns are scanned once for all scenarios.
    """
    valid_rules = [rule for rule in rules if rule.problem(tables) is None]
    group_by = ["_scenario"]
    key_rules = KeyRules(tables, valid_rules)
    count_dfs = _count_row_level_violations(changes, valid_rules, group_by, "_weight")
    if key_rules.rules:
        deltas_df = key_rules.count_values(changes, group_by, "_weight")
        baseline_df = key_rules.count_values(tables)
        previous_df = baseline_df.toDF(
            *(f"earlier_{name}" for name in baseline_df.columns)
        )
        join_condition = " AND ".join(
            f"{name} <=> earlier_{name}" for name in key_rules.value_columns
        )
        before = "coalesce(earlier_{0}, 0)".format
        after = "(coalesce(earlier_{0}, 0) + {0})".format
        delta_exprs = {
            rule.rule_id: f"{key_rules.violations(rule, after)} - {key_rules.violations(rule, before)}"
            for rule in key_rules.rules
        }
        count_dfs.append(
            deltas_df.join(previous_df, F.expr(join_condition), "left")
            .groupBy(*group_by)
            .agg(_explode_rule_counts(delta_exprs))
        )
    return _sum_counts(next(iter(changes.values())), count_dfs, group_by)


def get_rule_thresholds(tables: Tables, rules: Sequence[Rule]) -> DataFrame:
    """Return each rule's maximum violation percentage (`allowance`) and its `problem`, if any."""
    return create_local_dataframe(
        next(iter(tables.values())).sparkSession,
        [
            (rule.rule_id, rule.max_violation_pct or 0.0, rule.problem(tables))
            for rule in rules
        ],
        "rule_id bigint, allowance double, problem string",
    )


def verdict_expr(violation_count: str, total_rows: str) -> str:
    """Return SQL for a rule's verdict. Requires the columns from `get_rule_thresholds`."""
    within_threshold = f"100 * ({violation_count}) <= allowance * ({total_rows})"
    return first_match(
        {"invalid": "problem IS NOT NULL", "pass": within_threshold}, otherwise="fail"
    )


def _get_rule_key_columns(rule: Rule) -> tuple[TableColumn, TableColumn]:
    source = (rule.table_name, rule.column_name)
    return source, (
        (rule.other_table, rule.other_column)
        if rule.rule_type == "references"
        else source
    )


def _count_row_level_violations(
    tables: Tables,
    rules: Sequence[Rule],
    group_by: Sequence[str] = (),
    weight: str = "1",
) -> list[DataFrame]:
    """Count total rows for every rule, and violations for row-level rules."""
    count_dfs = []
    for table, df in tables.items():
        if table_rules := [rule for rule in rules if rule.table_name == table]:
            violation_exprs = {
                rule.rule_id: f"if({rule.row_check() or 'false'}, {weight}, 0)"
                for rule in table_rules
            }
            count_dfs.append(
                df.groupBy(*group_by).agg(
                    _explode_rule_counts(violation_exprs, sum_where(weight))
                )
            )
    return count_dfs


def _explode_rule_counts(
    violation_exprs: Mapping[int, str], total_rows: str = "0L"
) -> Column:
    structs = (
        named_struct(
            rule_id=f"{rule_id}L",
            total_rows=total_rows,
            violation_count=sum_where(expr),
        )
        for rule_id, expr in violation_exprs.items()
    )
    return F.expr(explode_structs(structs))


def _sum_counts(
    template_df: DataFrame, count_dfs: list[DataFrame], group_by: Sequence[str] = ()
) -> DataFrame:
    """Sum the counts per group and rule.

    `template_df` supplies the types of the `group_by` columns in case `count_dfs` is empty.
    """
    empty_dfs = [
        template_df.select(*group_by).limit(0),
        create_local_dataframe(template_df.sparkSession, [], _COUNTS_SCHEMA),
    ]
    sums = alias_columns(
        total_rows="sum(total_rows)", violation_count="sum(violation_count)"
    )
    return union_all([*empty_dfs, *count_dfs]).groupBy(*group_by, "rule_id").agg(*sums)
