"""Tests for plans that sample or generate rows, asserting properties rather than exact output."""

from bisect import bisect_right
from collections import Counter
from math import sqrt

from tableproof.plans.catalogue import expected_sql
from tableproof.plans.checks.rows import sample_violations_for_review
from tableproof.plans.generation.tables import generate_from_profile
from tableproof.plans.injection.custom import inject_defects_by_rate
from tableproof.plans.storage.tables import validate_baseline
from tableproof.sources.folder import read_table
from tests.support import assert_same_rows, query, collect_sorted_rows


def test_previews_contain_source_rows_and_exact_row_count(spark, folder):
    preview_rows = validate_baseline(spark, folder).collect()
    source_rows = query(folder, expected_sql("scan_tables"))
    for table, row_count in Counter(row[0] for row in source_rows).items():
        table_preview = [
            row for row in preview_rows if row.table_name == f"retail_{table}"
        ]
        assert sorted(row[1:3] for row in table_preview) == [
            (row_count, row_number) for row_number in range(1, 6)
        ]
        source_counts = Counter(repr(row[1:]) for row in source_rows if row[0] == table)
        assert Counter(repr(row[3:]) for row in table_preview) <= source_counts


def test_rate_injection_samples_keys_uniformly_and_modifies_all_their_rows(
    spark, folder
):
    injected_df = inject_defects_by_rate(spark, folder)
    original_df = injected_df.select(
        "order_id", "product_id", "original_quantity", "unit_price"
    )
    assert_same_rows(original_df.collect(), query(folder, "FROM retail_order_items"))
    rows = injected_df.collect()
    injected_keys = {row.order_id for row in rows if row.injected}
    assert None not in injected_keys
    for row in rows:
        assert row.injected is (row.order_id in injected_keys)
        assert row.quantity == (-1 if row.injected else row.original_quantity)
    keys = sorted({row.order_id for row in rows} - {None})
    for key_range in (keys, keys[: len(keys) // 2], keys[len(keys) // 2 :]):
        expected_count = 0.02 * len(key_range)
        assert (
            abs(len(injected_keys.intersection(key_range)) - expected_count)
            <= 5 * sqrt(expected_count) + 1
        )


def test_sampled_orders_are_violations_and_span_the_key_range(spark, folder):
    sample = collect_sorted_rows(sample_violations_for_review(spark, folder))
    predicates = {
        name: f"bool_or({name})"
        for name in ("null_customer", "bad_status", "early_shipping")
    }
    for check, predicate in {**predicates, "repeated_key": "count(*) > 1"}.items():
        sql = f"SELECT order_id FROM ({expected_sql('order_faults')}) GROUP BY 1 HAVING {predicate}"
        violating_keys = sorted(key for (key,) in query(folder, sql))
        _, row_numbers, keys, totals = zip(*(row for row in sample if row[0] == check))
        assert row_numbers == tuple(range(1, min(50, len(violating_keys)) + 1))
        assert list(keys) == sorted(set(keys) & set(violating_keys))
        assert set(totals) == {len(violating_keys)}
        if len(violating_keys) >= 100:
            assert (
                9
                <= sum(key < violating_keys[len(violating_keys) // 2] for key in keys)
                <= 41
            )


def test_generated_orders_match_baseline_distribution(spark, folder):
    baseline_rows = read_table(spark, folder, "baseline_orders").collect()
    generated_rows = generate_from_profile(spark, folder).collect()
    tolerance = 0.02 + 3 / sqrt(len(baseline_rows))
    assert sorted(row.order_id for row in generated_rows) == list(
        range(1, 2 * len(baseline_rows) + 1)
    )

    for get_category in (
        lambda row: row.customer_id,
        lambda row: (row.status, row.shipped_date is None),
    ):
        expected, actual = Counter(map(get_category, baseline_rows)), Counter(
            map(get_category, generated_rows)
        )
        assert actual.keys() <= expected.keys()
        assert all(
            abs(actual[category] / 2 - n) <= tolerance * len(baseline_rows)
            for category, n in expected.items()
        )

    for get_values in (
        lambda rows: [row.order_date for row in rows],
        lambda rows: [
            row.shipped_date - row.order_date for row in rows if row.shipped_date
        ],
        lambda rows: [row.load_ts - row.order_date for row in rows],
    ):
        expected, actual = sorted(get_values(baseline_rows)), sorted(
            get_values(generated_rows)
        )
        assert expected[0] <= actual[0] and actual[-1] <= expected[-1]
        for value in expected + actual:
            cdf_values = [
                bisect_right(sample, value) / len(sample)
                for sample in (expected, actual)
            ]
            assert abs(cdf_values[0] - cdf_values[1]) <= tolerance

    baseline_records = {row[1:] for row in baseline_rows}
    assert sum(row[1:] in baseline_records for row in generated_rows) <= 0.01 * len(
        generated_rows
    )
    assert sorted(generate_from_profile(spark, folder).collect()) == sorted(
        generated_rows
    )
