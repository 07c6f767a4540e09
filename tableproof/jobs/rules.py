"""Run a rule catalogue, record its results, and tag the rows that violate its rules."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tableproof.functions.times import utc_now
from tableproof.operators.checks.rule_counts import evaluate_rules, get_rule_thresholds
from tableproof.operators.checks.rule_tags import tag_rows
from tableproof.operators.checks.rules import read_rules
from tableproof.operators.frames import (
    prepend_literal_columns,
    materialize_small_result,
)
from tableproof.sources.namespace import Namespace

_log = logging.getLogger(__name__)

RESULTS_TABLE = "rule_results"
SKIPPED_TABLE = "skipped_rules"


def run_rule_catalogue(
    namespace: Namespace,
    tables: Mapping[str, DataFrame],
    catalogue_df: DataFrame,
    run_id: str,
) -> DataFrame:
    """Evaluate every rule, append the results to the results table, and return them."""
    results_df = materialize_small_result(
        evaluate_rules(tables, read_rules(catalogue_df))
    )
    history_df = prepend_literal_columns(
        results_df, run_id=run_id, evaluated_at=utc_now()
    )
    namespace.append(RESULTS_TABLE, history_df.coalesce(1))
    return results_df


def tagged_name(table: str) -> str:
    """Return the name of a table's tagged copy, which lists each row's rule violations."""
    return f"{table}_tagged"


def store_tagged_copies(
    namespace: Namespace, tables: Mapping[str, DataFrame], catalogue_df: DataFrame
) -> dict[str, DataFrame]:
    """Overwrite each table's tagged copy and return the copies read back from storage.

    Rules that cannot be applied to the tables are logged and written to the skipped rules table
    with their `problem`.
    """
    rules = read_rules(catalogue_df)
    skipped_df = (
        get_rule_thresholds(tables, rules)
        .filter("problem IS NOT NULL")
        .select("rule_id", "problem")
    )
    for rule_id, problem in skipped_df.collect():
        _log.info("skipped rule %s: %s", rule_id, problem)
    tagged_tables = {
        tagged_name(table): df for table, df in tag_rows(tables, rules).items()
    }
    namespace.write_all(tagged_tables | {SKIPPED_TABLE: skipped_df.coalesce(1)})
    return {table: namespace.read(tagged_name(table)) for table in tables}
