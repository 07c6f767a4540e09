"""Tag each row with the stored rules it violates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tableproof.functions.expressions import any_of, alias_columns, quoted
from tableproof.operators.checks.rule_counts import KeyRules, Tables
from tableproof.operators.checks.rules import Rule
from tableproof.operators.joins import lookup_join
from tableproof.sources.scratch import materialize


def tag_rows(tables: Tables, rules: Sequence[Rule]) -> dict[str, DataFrame]:
    """Add `broken_rules`, the violated rule IDs in ascending order, to every row of each table.

    Invalid rules are skipped. Values that violate a `unique` or `references` rule are computed
    for all tables at once. They are usually few enough to broadcast, so the rows are not shuffled.
    """
    valid_rules = [rule for rule in rules if rule.problem(tables) is None]
    key_rules = KeyRules(tables, valid_rules)
    if key_rules.rules:
        key_conditions = {
            rule.rule_id: f"{key_rules.violations(rule)} > 0"
            for rule in key_rules.rules
        }
        counts_df = key_rules.count_values(tables).filter(
            any_of(key_conditions.values())
        )
        violations_df = materialize(
            counts_df.select(
                *key_rules.value_columns,
                *alias_columns(ids=_matching_rule_ids(key_conditions)),
            )
        )

    def tag_table(table: str, df: DataFrame) -> DataFrame:
        table_rules = [rule for rule in valid_rules if rule.table_name == table]
        conditions = {rule.rule_id: rule.row_check() for rule in table_rules}
        tagged_df = df
        table_key_rules = [rule for rule in table_rules if rule.row_check() is None]
        for index, column in enumerate(
            dict.fromkeys(rule.column_name for rule in table_key_rules)
        ):
            rule_ids = [
                rule.rule_id for rule in table_key_rules if rule.column_name == column
            ]
            conditions |= {
                rule_id: f"array_contains(_ids_{index}, {rule_id}L)"
                for rule_id in rule_ids
            }
            lookup_columns = alias_columns(
                **{column: key_rules.slot(table, column), f"_ids_{index}": "ids"}
            )
            lookup_df = violations_df.select(*lookup_columns).filter(
                any_of(map(conditions.get, rule_ids))
            )
            tagged_df = lookup_join(tagged_df, lookup_df, column, keys_like=df)
        return tagged_df.select(
            *map(quoted, df.columns),
            *alias_columns(broken_rules=_matching_rule_ids(conditions)),
        )

    return {table: tag_table(table, df) for table, df in tables.items()}


def _matching_rule_ids(conditions: Mapping[int, str]) -> str:
    id_exprs = [
        f"if({conditions[rule_id]}, {rule_id}L, NULL)" for rule_id in sorted(conditions)
    ]
    return f"array_except(array({', '.join(['bigint(NULL)', *id_exprs])}), array(bigint(NULL)))"
