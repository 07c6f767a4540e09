"""Tests that approximate results stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

from tableproof.plans.catalogue import expected_sql
from tableproof.plans.checks.keys import approx_orphan_screen
from tableproof.plans.profiling import estimates
from tests.support import collect_by_key, query


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate == 0) == (
        exact == 0
    )


def test_distinct_counts(spark, folder):
    approx = collect_by_key(
        estimates.approx_profile_distinct(spark, folder), "table_name", "column_name"
    )
    exact = query(
        folder,
        f"""SELECT DISTINCT table_name, column_name, total_rows, null_count, distinct_count
            FROM ({expected_sql("profile_dataset")})""",
    )
    assert len(approx) == len(exact) == 19
    for table, column, row_count, null_count, distinct_count in exact:
        row = approx[table, column]
        assert (row.total_rows, row.null_count) == (row_count, null_count)
        assert (
            is_within_tolerance(row.approx_distinct, distinct_count)
            and row.approx_distinct <= row_count - null_count
        )


def test_distinct_counts_rolled_up_from_days(spark, folder):
    rollup_df = estimates.approx_distinct_rollup(spark, folder)
    approx = collect_by_key(rollup_df, "column_name", "grain", "period_label")
    exact = query(
        folder,
        """SELECT column_name, grain, label, count(id), count(DISTINCT id)
           FROM (SELECT order_id, customer_id, unnest(['day', 'month', 'year', 'all']) AS grain,
                        unnest([t[:10], t[:7], t[:4], 'all']) AS label
                 FROM (SELECT *, load_ts::VARCHAR AS t FROM retail_orders))
           UNPIVOT INCLUDE NULLS (id FOR column_name IN (order_id, customer_id))
           GROUP BY ALL""",
    )
    assert len(approx) == len(exact)
    for *group_key, value_count, distinct_count in exact:
        row = approx[tuple(group_key)]
        assert row.value_count == value_count and is_within_tolerance(
            row.approx_distinct, distinct_count
        )


def test_percentiles(spark, folder):
    def build_delay_sql(end_column):
        return f"floor((epoch_us({end_column}) - epoch_us(order_date)) / 1e6) AS x FROM retail_orders"

    metrics = {
        "quantity": "quantity AS x FROM retail_order_items",
        "unit_price": "unit_price AS x FROM retail_order_items",
        "amount": "amount AS x FROM retail_payments",
        "shipping_delay": build_delay_sql("shipped_date"),
        "load_delay": build_delay_sql("load_ts"),
    }
    percentiles = (1, 5, 25, 50, 75, 95, 99)
    approx = collect_by_key(
        estimates.approx_profile_quantiles(spark, folder), "metric_name", "pct"
    )
    assert len(approx) == len(metrics) * len(percentiles)
    for metric, source_sql in metrics.items():
        values = [
            x
            for (x,) in query(
                folder, f"SELECT {source_sql} WHERE isfinite(x) ORDER BY x"
            )
        ]
        approx_values = [
            approx[metric, percentile].approx_value for percentile in percentiles
        ]
        assert approx_values == sorted(approx_values) and approx[
            metric, 50
        ].value_count == len(values)
        for percentile, approx_value in zip(percentiles, approx_values):
            lower_rank = bisect_left(values, approx_value)
            upper_rank = bisect_right(values, approx_value)
            assert lower_rank < upper_rank
            assert lower_rank <= (percentile + 0.2) * len(values) / 100 + 1
            assert upper_rank >= (percentile - 0.2) * len(values) / 100 - 1


def test_frequent_values(spark, folder):
    reported = estimates.approx_frequent_values(spark, folder).collect()
    for table, column in [
        ("retail_customers", "email"),
        ("retail_orders", "customer_id"),
        ("retail_order_items", "order_id"),
        ("retail_order_items", "product_id"),
    ]:
        values = query(
            folder, f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL"
        )
        counts, n = Counter(str(value) for (value,) in values), len(values)
        rows_by_value = {
            row.value_text: row for row in reported if row[:2] == (table, column)
        }
        assert {
            value for value, count in counts.items() if count >= 0.005 * n
        } <= rows_by_value.keys()
        for value, row in rows_by_value.items():
            assert row.value_count == n and counts[value] >= 0.0025 * n
            assert abs(row.approx_count - counts[value]) <= 0.0025 * n


def test_orphan_screen_has_high_recall_and_no_false_positives(spark, folder):
    reported = approx_orphan_screen(spark, folder).collect()
    for child_table in ("retail_order_items", "retail_payments"):
        orphans = query(
            folder,
            f"""SELECT order_id, count(*) FROM {child_table} ANTI JOIN retail_orders USING (order_id)
                WHERE order_id IS NOT NULL GROUP BY ALL""",
        )
        detected = [row[1:] for row in reported if row.child_table == child_table]
        assert (
            detected
            and len(set(detected)) == len(detected)
            and set(detected) <= set(orphans)
        )
        assert len(orphans) - len(detected) <= 0.05 * len(orphans) + 2
