"""Tests for key selection and row mutation in defect injection."""

from datetime import date, datetime, timedelta, timezone

import pytest

from tableproof import shop
from tableproof.operators.injection.damage import (
    DuplicateRow,
    apply_mutations,
    set_value,
    shift_time,
)
from tableproof.operators.injection.keys import SortedKeyIndex, KeyRange, KeyWindow
from tableproof.operators.injection.manifest import Defect, Run
from tableproof.operators.injection.shares import hash_sample_condition
from tableproof.operators.injection.windows import Injection
from tableproof.sources.generators import RowCounts, generate_shop
from tests.support import get_executed_plan, collect_sorted_rows


@pytest.mark.parametrize("depth", [None, 10])
def test_windows_are_truncated_at_last_key(table, depth):
    key_index = SortedKeyIndex(table("k int", 3, 1, 1, None, 7), "k", depth)
    windows = [KeyWindow(0, 2), KeyWindow(2, 2), KeyWindow(3, 2), KeyWindow(1, 0)]
    assert key_index.spans(windows) == [
        KeyRange(1, 3, 2, 3),
        KeyRange(7, 7, 1, 1),
        KeyRange(),
        KeyRange(),
    ]
    with pytest.raises(ValueError, match="3 keys, fewer than 4"):
        key_index.spans([KeyWindow(0, 4)])
    with pytest.raises(ValueError, match="3 keys, fewer than 4"):
        key_index.select({"all": KeyWindow(0, 4)})


@pytest.mark.parametrize("values", [[], [None, None]])
def test_empty_or_all_null_key_column_raises(table, values):
    with pytest.raises(ValueError, match="no keys"):
        SortedKeyIndex(table("k int", *values), "k", depth=1).spans([KeyWindow(0, 0)])


@pytest.mark.parametrize(("offset", "count"), [(-1, 1), (1, -1)])
def test_negative_windows_are_rejected(offset, count):
    with pytest.raises(ValueError, match="negative"):
        KeyWindow(offset, count)


@pytest.mark.usefixtures("as_if_large")
def test_lowest_keys_of_large_table_are_exact(spark):
    df = spark.range(200_000).selectExpr("id * 7919 % 100000 AS k")
    key_ranges = SortedKeyIndex(df, "k", depth=150).spans([KeyWindow(50, 100)])
    assert key_ranges == [KeyRange(50, 149, 100, 200)]


def test_injection_supports_string_and_timestamp_keys(table):
    timestamp_rows = [(datetime(2024, 3, 10, hour), 1) for hour in (1, 2, 3)]
    tables = {
        "words": table("k string, v int", ("it's", 1), ("a", 1), ("z", 1)),
        "times": table("k timestamp_ntz, v int", *timestamp_rows),
    }
    set_zero = set_value("v", 0)
    targets = [
        (Defect(name, "zero", name, "k", set_zero), KeyWindow(1, 1)) for name in tables
    ]
    for df in Injection.plan(tables, targets).damaged().values():
        assert [value for _, value in collect_sorted_rows(df)] == [1, 0, 1]


def test_mutation_conditions_and_duplicates_use_original_rows(table):
    df = table(
        "k int, day date", (1, date(2024, 3, 1)), (2, None), (None, date(2024, 3, 1))
    )
    mutations = [
        (set_value("k", 2), "k = 1"),
        (shift_time("day", -1), "k = 1"),
        (shift_time("day", -1), "k <= 2"),
        (DuplicateRow(), "k = 1"),
        (DuplicateRow(), "k = 1"),
    ]
    mutated_df = apply_mutations(df, mutations)
    assert mutated_df.dtypes == df.dtypes
    assert collect_sorted_rows(mutated_df) == [
        (None, date(2024, 3, 1)),
        (1, date(2024, 3, 1)),
        (1, date(2024, 3, 1)),
        (2, None),
        (2, date(2024, 2, 28)),
    ]


def test_manifest_records_actual_affected_row_counts_for_small_dataset(spark):
    clean_tables = generate_shop(spark, RowCounts(100, 250, 500, 250))
    injection = Injection.plan(clean_tables, shop.build_standard_defects())
    run = Run("r", datetime(2025, 1, 1, 2, tzinfo=timezone(timedelta(hours=2))))
    manifest = injection.manifest(run).collect()
    assert tuple(row.defect_type for row in manifest) == shop.STANDARD_DEFECT_TYPES
    assert [row.affected_row_count for row in manifest] == [100, 200, 48, 0, 0, 0, 0, 0]
    assert {row.injected_at for row in manifest} == {datetime(2025, 1, 1)}
    for name, mutated_df in injection.damaged().items():
        recorded_count = sum(
            row.affected_row_count for row in manifest if row.table_name == name
        )
        assert mutated_df.exceptAll(clean_tables[name]).count() == recorded_count
        assert mutated_df.dtypes == clean_tables[name].dtypes


def test_seeds_wrap_modulo_ten_including_negative_seeds():
    assert (
        shop.build_standard_defects(42)
        == shop.build_standard_defects(-8)
        != shop.build_standard_defects(43)
    )


def test_target_row_filter_is_pushed_down_to_scan(spark, namespace):
    namespace.replace("t", spark.range(50))
    target = (Defect("d", "copy", "t", "id", DuplicateRow()), KeyWindow(5, 3))
    plan = get_executed_plan(
        Injection.plan(namespace.read_all(["t"]), [target]).hit_rows("t")
    )
    assert "GreaterThanOrEqual(id,5), LessThanOrEqual(id,7)" in plan


def test_hash_sampling_depends_only_on_key_and_seed(spark):
    def sample_keys(df, seed):
        return {
            row.id
            for row in df.filter(hash_sample_condition("id", 0.1, seed)).collect()
        }

    small_df = spark.range(1000)
    large_df = spark.range(5000).repartition(3)
    assert (
        sample_keys(small_df, 1)
        == {key for key in sample_keys(large_df, 1) if key < 1000}
        != sample_keys(small_df, 2)
    )
