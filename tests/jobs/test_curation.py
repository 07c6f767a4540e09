"""Tests for the data curation jobs."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from tableproof import shop
from tableproof.jobs.ingestion import ingest_feed
from tableproof.jobs.merging import merge_valid_rows
from tableproof.jobs.profiling import (
    MONTHLY_PROFILE_TABLE,
    refresh_months,
    filter_to_matching_months,
)
from tableproof.jobs.publishing import MonthlyPublisher
from tableproof.jobs.quarantine import split_tables
from tableproof.jobs.repairing import LOG_TABLE, store_repairs
from tableproof.jobs.rules import (
    RESULTS_TABLE,
    SKIPPED_TABLE,
    run_rule_catalogue,
    store_tagged_copies,
)
from tableproof.operators.checks.relations import ForeignKey
from tableproof.operators.repairs import Repair, normalize_category, normalize_email
from tableproof.sources.folder import read_table
from tableproof.sources.namespace import Namespace
from tests.support import (
    ORDERS_SCHEMA,
    inject_task_failure,
    get_executed_plan,
    collect_sorted_rows,
)

JANUARY, FEBRUARY, MARCH = (datetime(2025, month, 5) for month in (1, 2, 3))


def test_ingestion_is_idempotent(namespace, table):
    # Synthetic lines; the second is intentionally truncated.
    feed_df = table(
        "line_id int, line string", (1, " 7 ,,,,new,2025-01-05 00:00:00"), (2, "8,1")
    )
    for _ in range(2):
        ingest_feed(namespace, "orders", feed_df, "line", shop.ORDER_SCHEMA)
    assert namespace.read("orders").dtypes == table(ORDERS_SCHEMA).dtypes
    assert collect_sorted_rows(namespace.read("orders")) == [
        (7, None, None, None, "new", JANUARY)
    ]
    assert collect_sorted_rows(namespace.read("orders_quarantine")) == [
        (2, "8,1", "field_count")
    ]


def test_quarantine_cascades_through_every_foreign_key(namespace, table):
    tables = {
        "lines": table("sale int, item int", (1, 1), (2, 1), (1, 2), (1, None)),
        "sales": table("sale int, buyer int", (1, 1), (2, 2)),
        "buyers": table("buyer int, ok boolean", (1, True), (1, False), (2, False)),
        "items": table("id int", 1),
    }
    foreign_keys = [
        ForeignKey("lines", "sale", "sales"),
        ForeignKey("lines", "item", "items", "id"),
        ForeignKey("sales", "buyer", "buyers"),
    ]
    split_tables(namespace, tables, {"buyers": "NOT ok"}, foreign_keys)
    assert namespace.read("lines_accepted").dtypes == tables["lines"].dtypes
    assert collect_sorted_rows(namespace.read("lines_accepted")) == [(1, 1)]
    assert namespace.read("items_quarantine").isEmpty()
    assert collect_sorted_rows(namespace.read("lines_quarantine")) == [
        (1, None, "parent_missing"),
        (1, 2, "parent_missing"),
        (2, 1, "parent_rejected"),
    ]


def test_merge_is_idempotent_and_recovers_from_task_failure(namespace, table):
    def merge(df):
        return merge_valid_rows(namespace, "t", df, "k", ["version"], "v < 0")

    schema = "k int, version int, v int"
    namespace.replace("t", table(schema, (1, 5, 0), (2, 5, 0)))
    batch_df = table(schema, (1, 4, 1), (2, 6, 2), (2, 7, -1), (3, 1, None))
    with pytest.raises(PySparkException):
        merge(inject_task_failure(batch_df))
    assert collect_sorted_rows(namespace.read("t")) == [(1, 5, 0), (2, 5, 0)]
    assert [row[-1] for row in collect_sorted_rows(merge(batch_df))] == [
        "unchanged",
        "updated",
        "inserted",
    ]
    assert {row.merge_action for row in merge(batch_df).collect()} == {"unchanged"}
    assert collect_sorted_rows(namespace.read("t")) == [
        (1, 5, 0),
        (2, 6, 2),
        (3, 1, None),
    ]
    assert collect_sorted_rows(namespace.read("t_quarantine")) == [(2, 7, -1)]


def test_quarantine_accumulates_rows_without_duplicating_replayed_batches(
    namespace, table
):
    schema = "k int, version int, v int"
    namespace.replace("t", table(schema))
    first_df = table(schema, (1, 1, -1), (1, 1, -1))
    second_df = table(schema, (None, 2, -2))
    for batch_df in (first_df, second_df, first_df):
        merge_valid_rows(namespace, "t", batch_df, "k", ["version"], "v < 0")
    assert collect_sorted_rows(namespace.read("t_quarantine")) == [
        (None, 2, -2),
        (1, 1, -1),
        (1, 1, -1),
    ]


def test_merged_and_ingested_rows_are_written_once(namespace, table):
    namespace.replace("t", table("k int, version int", (1, 1)))
    merged_df = merge_valid_rows(
        namespace, "t", namespace.read("t"), "k", ["version"], "false"
    )
    assert set(merged_df.inputFiles()) == set(namespace.read("t").inputFiles())
    # Synthetic lines.
    feed_df = table(
        "line_id int, line string", (1, "7,,,,,2025-01-05 00:00:00"), (2, "")
    )
    ingested_df = ingest_feed(namespace, "orders", feed_df, "line", shop.ORDER_SCHEMA)
    stored_dfs = namespace.read_all(["orders", "orders_quarantine"]).values()
    assert set(ingested_df.inputFiles()) == {
        file for df in stored_dfs for file in df.inputFiles()
    }


def test_repairs_are_logged_and_idempotent(namespace, table):
    def repair(df):
        fixes = {
            "email": normalize_email("email"),
            "kind": normalize_category("kind", ["GOLD"]),
        }
        repair_plan = Repair.of(df, "k", fixes).filled_from(
            table("k int, n int", (1, 7)), ["n"]
        )
        return store_repairs(namespace, {"t": repair_plan})["t"]

    # Synthetic email addresses.
    rows = [
        (1, " É@X.test", " gold", None),
        (1, "É@x.test", "GOLD", 7),
        (2, " ", " tin", None),
    ]
    input_df = table("k int, email string, kind string, n int", *rows)
    assert collect_sorted_rows(repair(input_df)) == [
        (1, "É@x.test", "GOLD", 7, 2, 1),
        (2, None, " tin", None, 1, 1),
    ]
    assert collect_sorted_rows(namespace.read(LOG_TABLE)) == [
        ("t", 1, "email", " É@X.test", "É@x.test"),
        ("t", 1, "kind", " gold", "GOLD"),
        ("t", 1, "n", None, "7"),
        ("t", 2, "email", " ", None),
    ]
    assert namespace.read("t_repaired").dtypes == input_df.dtypes
    assert {row[-2:] for row in repair(namespace.read("t_repaired")).collect()} == {
        (1, 0)
    }
    assert namespace.read(LOG_TABLE).isEmpty()


def test_publisher_with_no_held_rows_reports_after_restart(spark, namespace, table):
    publisher = MonthlyPublisher(namespace, "t", "at")
    df = table("at timestamp_ntz", JANUARY)
    publisher.release(df, publisher.judge(df, "false", 0))
    reopened = Namespace.open(spark, f"{namespace.name}_again", namespace.location)
    report_df = MonthlyPublisher(reopened, "t", "at").report()
    assert collect_sorted_rows(report_df) == [(date(2025, 1, 1), 1, 0, True, 1, 0)]


def test_months_move_between_published_and_held_without_duplicates(namespace, table):
    publisher = MonthlyPublisher(namespace, "t", "at")

    def publish_batch(*rows):
        batch_df = table("at timestamp_ntz, bad boolean", *rows)
        publisher.release(
            batch_df, publisher.judge(batch_df, "bad", max_faulty_percent=50)
        )

    publish_batch((JANUARY, False), (FEBRUARY, True), (MARCH, False))
    for _ in range(2):
        publish_batch((JANUARY, True), (FEBRUARY, True), (FEBRUARY, False))
    assert collect_sorted_rows(publisher.report()) == [
        (date(2025, 1, 1), 1, 1, False, 0, 1),
        (date(2025, 2, 1), 2, 1, True, 2, 0),
        (date(2025, 3, 1), 1, 0, True, 1, 0),
    ]


def test_interrupted_release_leaves_no_new_or_failing_months_published(
    namespace, table
):
    publisher = MonthlyPublisher(namespace, "t", "at")
    first_df = table("at timestamp_ntz, bad boolean", (JANUARY, False), (MARCH, False))
    publisher.release(first_df, publisher.judge(first_df, "bad", 0))
    second_df = table(
        "at timestamp_ntz, bad boolean", (JANUARY, True), (FEBRUARY, False)
    )
    with pytest.raises(PySparkException):
        publisher.release(
            inject_task_failure(second_df), publisher.judge(second_df, "bad", 0)
        )
    assert collect_sorted_rows(
        namespace.read(publisher.published_table).select("at")
    ) == [(MARCH,)]


def test_refresh_profiles_only_affected_months_and_is_idempotent(namespace, table):
    def make_timestamps_df(*timestamps):
        return table("at timestamp_ntz", *timestamps)

    refresh_months(
        namespace,
        make_timestamps_df(JANUARY, None),
        make_timestamps_df(JANUARY, None),
        "at",
    )
    # January also gained a row, but the incremental batch contains no January rows.
    full_df = make_timestamps_df(JANUARY, JANUARY, None, None, MARCH)
    batch_df = make_timestamps_df(None, MARCH)
    for _ in range(2):
        profiles_df = refresh_months(namespace, full_df, batch_df, "at")
        assert collect_sorted_rows(
            profiles_df.select("month", "total_rows", "refresh_action")
        ) == [
            (None, 2, "replaced"),
            (date(2025, 1, 1), 1, "kept"),
            (date(2025, 3, 1), 1, "added"),
        ]


def test_refresh_skips_write_when_profiles_are_unchanged(namespace, table):
    df = table("at timestamp_ntz", JANUARY, None)
    files = refresh_months(namespace, df, df, "at").inputFiles()
    refresh_months(namespace, df, df, "at")
    assert namespace.read(MONTHLY_PROFILE_TABLE).inputFiles() == files


def test_month_filter_is_pushed_down_to_scan(namespace, table):
    boundaries = [
        datetime(2024, 11, 30, 23, 59),
        datetime(2024, 12, 1),
        datetime(2025, 2, 1),
    ]
    namespace.replace("t", table("at timestamp_ntz", *boundaries, JANUARY, MARCH, None))
    batch_df = table("at timestamp_ntz", datetime(2024, 12, 31), JANUARY, MARCH, None)
    filtered_df = filter_to_matching_months(namespace.read("t"), batch_df, "at")
    assert collect_sorted_rows(filtered_df) == [
        (None,),
        (boundaries[1],),
        (JANUARY,),
        (MARCH,),
    ]
    assert (
        "GreaterThanOrEqual(at,2024-12-01"
        in get_executed_plan(filtered_df).partition("PushedFilters")[2]
    )


def test_tagging_keeps_every_row_and_reports_skipped_rules(
    spark, namespace, table, awkward_folder
):
    rules_df = read_table(spark, awkward_folder, "quality_rules")
    for _ in range(2):
        tables = {"retail_orders": table("customer_id bigint", 1, None, None)}
        (tagged_df,) = store_tagged_copies(namespace, tables, rules_df).values()
    assert collect_sorted_rows(tagged_df) == [(None, [0, 1]), (None, [0, 1]), (1, [])]
    skipped = dict(namespace.read(SKIPPED_TABLE).collect())
    assert 0 not in skipped and any(
        reason.startswith("no column") for reason in skipped.values()
    )


def test_rule_results_are_stored_for_every_run(spark, namespace, table, awkward_folder):
    rules_df = read_table(spark, awkward_folder, "quality_rules")
    for run_id, customer_id in (("good day", 1), ("bad day", None)):
        tables = {"retail_orders": table("customer_id bigint", customer_id)}
        run_rule_catalogue(namespace, tables, rules_df, run_id)
    history_df = (
        namespace.read(RESULTS_TABLE).filter("rule_id = 0").select("run_id", "verdict")
    )
    assert collect_sorted_rows(history_df) == [
        ("bad day", "fail"),
        ("good day", "pass"),
    ]
