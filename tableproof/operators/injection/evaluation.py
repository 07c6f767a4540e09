"""Evaluate checks and profiles using injected defects as ground truth."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tableproof.functions.expressions import all_matches, literal, alias_columns
from tableproof.operators.checks.rule_counts import (
    compute_count_deltas,
    evaluate_rules,
    get_rule_thresholds,
    verdict_expr,
)
from tableproof.operators.checks.rules import Rule
from tableproof.operators.frames import (
    prepend_literal_columns,
    materialize_small_result,
    union_all,
)
from tableproof.operators.injection.windows import Injection
from tableproof.operators.profiling.comparison import (
    compute_column_deltas,
    stack_versions,
)
from tableproof.sources.values import create_local_dataframe


def score_detectors(injection: Injection, flagged_df: DataFrame) -> DataFrame:
    """Compute key-level precision and recall for each defect's detector.

    `flagged_df` has one row per `check_name` (the defect type the detector targets) and
    `key_value`. Defects that existed before injection count as false positives.
    """
    spans_by_defect = {
        target.defect.defect_type: target.span for target in injection.targets
    }
    is_injected_cases = " ".join(
        f"WHEN {literal(defect_type)} THEN {span.contains('key_value')}"
        for defect_type, span in spans_by_defect.items()
    )
    detection_counts_df = (
        flagged_df.filter("key_value IS NOT NULL")
        .groupBy(expr("check_name AS defect_type"))
        .agg(
            *alias_columns(
                flagged="count(*)",
                caught=f"count_if(CASE check_name {is_injected_cases} END)",
            )
        )
    )
    injected_counts = [
        (defect_type, span.key_count) for defect_type, span in spans_by_defect.items()
    ]
    return (
        create_local_dataframe(
            flagged_df.sparkSession, injected_counts, "defect_type string, hit bigint"
        )
        .join(detection_counts_df, "defect_type", "left")
        .fillna(0)
        .select(
            "defect_type",
            *alias_columns(
                true_positives="caught",
                false_positives="flagged - caught",
                false_negatives="hit - caught",
                precision_score="try_divide(caught, flagged)",
                recall_score="try_divide(caught, hit)",
            ),
        )
    )


def measure_side_effects(
    injection: Injection,
    table_name: str,
    check_names: list[str],
    run_checks: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Count the targeted rows flagged before and after injection, per defect and check.

    `run_checks` maps table rows to `check_name`, `key_value` and `flagged_rows`. It receives
    all rows for the targeted keys and no others, since no other row can change.
    """
    targeted_df = injection.hit_rows(table_name)
    stages = {"before": targeted_df, "after": injection.damage(table_name, targeted_df)}
    flagged_df = union_all(
        prepend_literal_columns(run_checks(df), stage=stage)
        for stage, df in stages.items()
    )
    span_conditions = {
        target.defect.defect_type: target.span.contains("key_value")
        for target in injection.targets_in(table_name)
    }
    defect_check_pairs_df = create_local_dataframe(
        targeted_df.sparkSession,
        [
            (defect_type, check_name)
            for defect_type in span_conditions
            for check_name in check_names
        ],
        "defect_type string, check_name string",
    )
    flagged_by_defect_df = flagged_df.selectExpr(
        "*", f"explode({all_matches(span_conditions)}) AS defect_type"
    )
    total_exprs = {
        f"flagged_{name}": f"sum(if(stage = '{name}', flagged_rows, 0))"
        for name in stages
    }
    return (
        union_all([flagged_by_defect_df, defect_check_pairs_df])
        .groupBy("defect_type", "check_name")
        .agg(*alias_columns(**total_exprs))
    )


def compute_rule_coverage(injection: Injection, rules: Sequence[Rule]) -> DataFrame:
    """Return the rules whose violation count increases when each defect is injected in isolation.

    An undetected defect yields one row with a null `rule_id`. The rules are evaluated once as a
    baseline; each defect's deltas are computed from just its targeted rows, before and after mutation.
    """
    tables = injection.tables
    baseline_df = evaluate_rules(tables, rules).selectExpr(
        "rule_id",
        "total_rows AS rows",
        "violation_count AS violations",
        "verdict AS verdict_before",
    )
    changes_by_table = {
        table_name: _build_change_scenarios(injection, table_name)
        for table_name in tables
    }
    detected_df = compute_count_deltas(tables, changes_by_table, rules).filter(
        "violation_count > 0"
    )
    baseline_with_thresholds_df = get_rule_thresholds(tables, rules).join(
        baseline_df, "rule_id"
    )
    verdicts_df = detected_df.join(baseline_with_thresholds_df, "rule_id").selectExpr(
        "_scenario AS defect_type",
        "rule_id",
        "violation_count AS added_violations",
        "verdict_before",
        f"{verdict_expr('violations + violation_count', 'rows + total_rows')} AS verdict_after",
    )
    defect_types = [(target.defect.defect_type,) for target in injection.targets]
    all_defects_df = create_local_dataframe(
        detected_df.sparkSession, defect_types, "defect_type string"
    )
    return all_defects_df.join(verdicts_df, "defect_type", "left")


def _build_change_scenarios(injection: Injection, table_name: str) -> DataFrame:
    """Build one scenario per defect that retracts its targeted rows and adds their mutated versions."""
    targets = injection.targets_in(table_name)
    targeted_df = injection.hit_rows(table_name)
    targeted_df = materialize_small_result(targeted_df) if targets else targeted_df
    change_dfs = [
        prepend_literal_columns(targeted_df.limit(0), _scenario="", _weight=0)
    ]
    for target in targets:
        original_df = targeted_df.filter(target.hit)
        scenario = target.defect.defect_type
        mutated_df = Injection(injection.tables, [target]).damage(
            table_name, original_df
        )
        change_dfs.append(
            prepend_literal_columns(original_df, _scenario=scenario, _weight=-1)
        )
        change_dfs.append(
            prepend_literal_columns(mutated_df, _scenario=scenario, _weight=1)
        )
    return union_all(change_dfs)


def compute_profile_deltas(injection: Injection) -> DataFrame:
    """Compute how injection changes each column's profile, showing which defects profiling detects."""
    versions_by_table = {}
    for table_name in injection.tables:
        targeted_df = injection.hit_rows(table_name)
        versions_by_table[table_name] = stack_versions(
            targeted_df,
            injection.damage(table_name, targeted_df),
            injection.spared_rows(table_name),
        )
    return compute_column_deltas(versions_by_table)
