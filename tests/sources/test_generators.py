"""Tests for the synthetic shop data generators."""

from datetime import datetime

import pytest

from tableproof import shop
from tableproof.operators.checks.relations import count_orphans
from tableproof.operators.profiling.scan import count_nulls, count_rows
from tableproof.sources.generators import RowCounts, generate_order_items, generate_shop
from tests.support import collect_sorted_rows

SMALL_ROW_COUNTS = RowCounts(customers=100, orders=250, order_items=500, payments=250)


def test_generates_expected_first_rows(spark):
    tables = generate_shop(spark, RowCounts(2, 2, 2, 2))
    rows_by_table = {name: collect_sorted_rows(df) for name, df in tables.items()}
    day2 = datetime(2024, 1, 2)
    day3 = datetime(2024, 1, 3)
    assert rows_by_table == {
        "customers": [
            (1, "customer1@example.com", "IN", day2),
            (2, "customer2@example.com", "US", day3),
        ],
        "orders": [
            (1, 1, day2, None, "PLACED", day2.replace(hour=12)),
            (2, 2, day3, datetime(2024, 1, 6), "SHIPPED", day3.replace(hour=12)),
        ],
        "order_items": [(1, 1, 2, 10.13), (2, 2, 3, 10.26)],
        "payments": [
            (1, 1, 50.17, "CARD", day2.replace(hour=14)),
            (2, 2, 50.34, "UPI", day3.replace(hour=14)),
        ],
    }


def test_tables_have_requested_row_counts_and_no_defects(spark):
    tables = generate_shop(spark, SMALL_ROW_COUNTS)
    assert dict(count_rows(tables).collect()) == SMALL_ROW_COUNTS.by_table()
    assert all(
        relation.passed for relation in count_orphans(tables, shop.RELATIONS).collect()
    )
    assert tables["order_items"].filter(shop.QUANTITY_NOT_POSITIVE).isEmpty()
    columns_with_nulls_df = (
        count_nulls(tables).filter("null_count > 0").select("column_name")
    )
    assert collect_sorted_rows(columns_with_nulls_df) == [("shipped_date",)]


def test_prices_are_exact_to_two_decimals_across_partitions(spark):
    items_df = generate_order_items(spark, RowCounts(order_items=120_000))
    prices = items_df.toArrow()["unit_price"].to_pylist()
    assert prices == [float(f"{1000 + 13 * n % 9900}e-2") for n in range(1, 120_001)]


def test_timestamp_and_timestamp_ntz_have_same_wall_clock_time(spark):
    ntz_df = generate_shop(spark, SMALL_ROW_COUNTS)["orders"]
    ltz_df = generate_shop(spark, SMALL_ROW_COUNTS, time_type="timestamp")["orders"]
    assert dict(ltz_df.dtypes)["load_ts"] == "timestamp"
    string_casts = ["string(order_date)", "string(shipped_date)", "string(load_ts)"]
    assert collect_sorted_rows(ltz_df.selectExpr(*string_casts)) == collect_sorted_rows(
        ntz_df.selectExpr(*string_casts)
    )


def test_allows_empty_tables_but_rejects_child_rows_without_parents(spark):
    assert all(
        df.isEmpty() for df in generate_shop(spark, RowCounts(0, 0, 0, 0)).values()
    )
    with pytest.raises(ValueError, match="customers"):
        generate_shop(spark, RowCounts(customers=0))


@pytest.mark.parametrize("count", [-1, 1.5, "10", True, None])
def test_row_counts_must_be_non_negative_integers(count):
    with pytest.raises(ValueError, match="orders"):
        RowCounts(orders=count)
