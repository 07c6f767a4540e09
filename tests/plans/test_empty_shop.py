"""Tests for running plans on empty shop tables."""

from pathlib import Path

import pyarrow.parquet
import pytest

from tableproof.plans.catalogue import discover_plans

PLANS = discover_plans()


@pytest.fixture(scope="module")
def empty_folder(awkward_folder, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for file in Path(awkward_folder).glob("*.parquet"):
        empty_table = pyarrow.parquet.read_schema(file).empty_table()
        pyarrow.parquet.write_table(empty_table, folder / file.name)
    return str(folder)


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("check_foreign_keys", 4),
        ("check_predicates", 6),
        ("check_price_outliers", 0),
        ("cluster_duplicate_customers", 0),
        ("defect_side_effects", 36),
        ("generate_from_profile", 0),
        ("learn_expected_volume", 92),
        ("monitor_daily_loads", 0),
        ("sweep_injection_seeds", 80),
    ],
)
def test_reports_have_expected_row_count_on_empty_input(
    spark, empty_folder, name, rows
):
    assert len(PLANS[name](spark, empty_folder).collect()) == rows


@pytest.mark.parametrize("name", ["inject_defect_suite", "select_target_keys"])
def test_plans_requiring_keys_raise_on_empty_input(spark, empty_folder, name):
    with pytest.raises(ValueError, match="no keys"):
        PLANS[name](spark, empty_folder)
