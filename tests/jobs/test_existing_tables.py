"""Tests for jobs and CLI commands on catalog tables created by other applications."""

from datetime import datetime

import pytest

from tableproof import cli, shop
from tableproof.jobs.drill import FaultInjectionPipeline
from tableproof.jobs.injection import MANIFEST_TABLE
from tableproof.jobs.profiling import MONTHLY_PROFILE_TABLE, PROFILE_TABLE
from tableproof.jobs.settings import Settings
from tableproof.sources.generators import RowCounts
from tests.support import ORDERS_SCHEMA, collect_sorted_rows

SMALL_ROW_COUNTS = RowCounts(100, 250, 500, 250)
JANUARY = datetime(2025, 1, 5)
MARCH = datetime(2025, 3, 5)


def make_order(order_id, timestamp=JANUARY, customer=1):
    return (order_id, customer, timestamp, None, "PLACED", timestamp)


@pytest.fixture
def save(namespace, table):
    """Return a helper that creates or appends to a managed table with plain `saveAsTable`."""

    def save_as_table(name, schema, *rows):
        table(schema, *rows).write.saveAsTable(
            namespace.identifier(name), mode="append"
        )

    return save_as_table


@pytest.fixture
def command(spark, namespace, monkeypatch):
    """Run a CLI command on the catalog-qualified namespace and return its exit code."""
    monkeypatch.setattr(cli, "start_session", lambda cores: spark)
    return lambda name, *args: cli.main(
        [name, f"spark_catalog.{namespace.name}", *args]
    )


def test_pipeline_overwrites_managed_tables_and_evolves_manifest_schema(
    spark, namespace, save
):
    for name in ("orders", "orders_defective", PROFILE_TABLE):
        save(name, "stale int", 1)
    save(MANIFEST_TABLE, "defect_id string, affected_row_count int", ("earlier", 5))
    report_df = FaultInjectionPipeline(
        spark, Settings(namespace.name, SMALL_ROW_COUNTS)
    ).run()
    row_counts = dict(report_df.drop("violation_count").collect())
    table_names = ("orders", "orders_defective", PROFILE_TABLE, MANIFEST_TABLE)
    assert [row_counts[name] for name in table_names] == [250, 298, 19, 9]
    assert collect_sorted_rows(namespace.read(MANIFEST_TABLE))[-1][:2] == ("earlier", 5)


def test_cli_respects_manifest_mode(namespace, save, command, tmp_path):
    config_path = tmp_path / "drill.yaml"
    config_path.write_text(Settings(namespace.name, SMALL_ROW_COUNTS).to_yaml())
    save(MANIFEST_TABLE, "injection_run_id string", "earlier")
    assert cli.main(["generate", str(config_path)]) == 0
    for mode, exit_code, row_count in [
        ("error", 1, 1),
        ("ignore", 0, 1),
        ("overwrite", 0, 8),
    ]:
        assert (
            cli.main(["inject", str(config_path), "--manifest-mode", mode]) == exit_code
        )
        assert namespace.read(MANIFEST_TABLE).count() == row_count


def test_load_and_profile_use_existing_tables(namespace, save, command, capsys):
    save("orders", ORDERS_SCHEMA, make_order(1), make_order(2))
    save(
        "delivery",
        ORDERS_SCHEMA,
        make_order(2, MARCH),
        make_order(3),
        make_order(4, customer=None),
    )
    assert (
        command("load", "absent", "orders", "rejects")
        == command("profile-tables", "gone")
        == 1
    )
    assert "absent" in capsys.readouterr().err
    assert not namespace.has("rejects") and not namespace.has(PROFILE_TABLE)
    for _ in range(2):
        assert command("load", "delivery", "orders", "rejects") == 0
        assert collect_sorted_rows(namespace.read("orders")) == [
            make_order(1),
            make_order(2, MARCH),
            make_order(3),
        ]
    assert command("profile-tables", "orders", "rejects") == 0
    row_counts_df = (
        namespace.read(PROFILE_TABLE).select("table_name", "total_rows").distinct()
    )
    assert collect_sorted_rows(row_counts_df) == [("orders", 3), ("rejects", 1)]
    assert namespace.read("delivery").count() == 3


def test_ingest_publish_and_refresh_are_idempotent(namespace, save, command):
    # Synthetic line.
    save(
        "feed", "raw_line string", "1,1,2025-01-05 00:00:00,,PLACED,2025-01-05 00:00:00"
    )
    save("customers", "customer_id bigint", 1)
    for _ in range(2):
        assert (
            command("ingest", "feed", "orders")
            == command("publish", "orders", "customers")
            == 0
        )
        assert command("refresh", "orders", "orders", "order_date") == 0
    published_df = namespace.read("orders_published").select(shop.ORDER_SCHEMA.names)
    assert (
        collect_sorted_rows(published_df) == [make_order(1)]
        and namespace.read(MONTHLY_PROFILE_TABLE).count() == 6
    )


def test_streaming_job_processes_only_appended_rows(namespace, save, command):
    save("customers", "customer_id bigint", 1)
    for order_id in (1, 2):
        save(
            "orders",
            ORDERS_SCHEMA,
            make_order(order_id),
            make_order(-order_id, customer=9),
        )
        assert command("stream", "orphan-orders", "orders", "customers") == 0
    accepted_df = namespace.read("arriving_orders_accepted").drop("batch_id")
    assert collect_sorted_rows(accepted_df) == [make_order(1), make_order(2)]
    assert command("stream", "orphan-orders", "orders") == 1
