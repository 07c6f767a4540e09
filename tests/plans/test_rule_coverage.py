"""Compare rule coverage with a reference that evaluates the full catalogue once per defect."""

from tableproof.plans.catalogue import expected_sql
from tableproof.plans.injection.evaluation import measure_rule_coverage
from tests.support import assert_same_rows, load_into_duckdb

# Maps each defect type to its target table and the name of the query that injects only that defect.
DAMAGED_TABLES = {
    "null_customer_id": ("retail_orders", "inject_null"),
    "negative_quantity": ("retail_order_items", "inject_negative"),
    "duplicate_order_id": ("retail_orders", "inject_duplicates"),
    "shipped_before_order": ("retail_orders", "inject_time_inversion"),
    "invalid_status": ("retail_orders", "inject_invalid_category"),
    "orphan_customer_id": ("retail_orders", "inject_orphan_key"),
    "malformed_email": ("retail_customers", "inject_malformed_text"),
    "future_order_date": ("retail_orders", "inject_future_time"),
}


def get_rule_verdicts(connection):
    rows = connection.sql(expected_sql("evaluate_rule_catalog")).fetchall()
    return {
        rule: (count, verdict)
        for rule, _, count, verdict in rows
        if verdict != "invalid"
    }


def test_reports_rules_with_increased_violations_per_defect(spark, folder):
    baseline = get_rule_verdicts(load_into_duckdb(folder))
    expected = []
    for defect_type, (table, query_name) in DAMAGED_TABLES.items():
        connection = load_into_duckdb(folder)
        connection.execute(
            f"CREATE OR REPLACE TABLE {table} AS {expected_sql(query_name)}"
        )
        detections = [
            (defect_type, rule, count - baseline[rule][0], baseline[rule][1], verdict)
            for rule, (count, verdict) in get_rule_verdicts(connection).items()
            if count > baseline[rule][0]
        ]
        expected += detections or [(defect_type, None, None, None, None)]
    assert_same_rows(measure_rule_coverage(spark, folder).collect(), expected)
