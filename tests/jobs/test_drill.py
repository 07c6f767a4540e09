"""End-to-end tests for the fault injection pipeline, its settings and its CLI."""

import time
from dataclasses import replace
from pathlib import Path

import pytest

from tableproof import cli, shop
from tableproof.errors import MissingTableError, VerificationError
from tableproof.jobs.drill import FaultInjectionPipeline
from tableproof.jobs.generation import generate_tables
from tableproof.jobs.injection import MANIFEST_TABLE, InjectionJob, copy_name
from tableproof.jobs.inspection import inspect_tables
from tableproof.jobs.profiling import PROFILE_TABLE
from tableproof.jobs.settings import Settings
from tableproof.operators.checks.rows import count_violations
from tableproof.operators.injection.manifest import Run
from tableproof.sources.generators import RowCounts
from tableproof.sources.namespace import Namespace
from tests.support import collect_by_key, collect_sorted_rows

SMALL_ROW_COUNTS = RowCounts(100, 250, 500, 250)
EXAMPLE_CONFIG_PATH = Path(__file__).parents[2] / "examples" / "drill.yaml"


@pytest.fixture(scope="module")
def drill(spark):
    """Run the fault injection pipeline with the example settings and return it."""
    settings = Settings.from_yaml(EXAMPLE_CONFIG_PATH.read_text())
    pipeline = FaultInjectionPipeline(
        spark, replace(settings, namespace=Namespace.fresh(spark, "drill").name)
    )
    pipeline.run()
    return pipeline


@pytest.fixture
def small_shop(namespace):
    generate_tables(namespace, SMALL_ROW_COUNTS)
    return namespace


def job(namespace, run_id="run_001", seed=42):
    return InjectionJob(
        namespace, shop.TABLES, shop.build_standard_defects(seed), Run(run_id)
    )


def test_default_pipeline_writes_ten_tables(drill):
    assert collect_sorted_rows(drill.verify()) == [
        ("customers", 10_000, None),
        ("customers_defective", 10_000, None),
        ("dq_profiles", 19, None),
        ("injected_defects", 8, None),
        ("order_items", 60_000, 0),
        ("order_items_defective", 60_000, 300),
        ("orders", 25_000, 0),
        ("orders_defective", 25_100, 200),
        ("payments", 25_000, None),
        ("payments_defective", 25_000, None),
    ]


def test_defects_also_violate_untargeted_checks(drill):
    checks = {
        "shipping": shop.EARLY_SHIPPING,
        "load": shop.EARLY_LOAD,
        "status": shop.BAD_STATUS,
    }
    counts_df = count_violations(drill.namespace.read("orders_defective"), checks)
    actual_df = counts_df.select("check_name", "violation_count")
    assert collect_sorted_rows(actual_df) == [
        ("load", 100),
        ("shipping", 150),
        ("status", 100),
    ]


@pytest.mark.parametrize(
    ("table_name", "column", "nulls", "distinct", "low", "high", "top"),
    [
        ("customers", "email", 0, 9901, None, None, ("invalid-email", 100)),
        ("customers", "country", 0, 6, None, None, ("DE", 1667)),
        ("orders", "order_id", 0, 25_000, "1", "25000", ("203", 2)),
        ("orders", "customer_id", 100, 10_001, "1", "999999999", ("<NULL>", 100)),
        ("orders", "status", 0, 5, None, None, ("CANCELLED", 6250)),
        ("order_items", "quantity", 0, 6, "-1", "5", ("1", 11_940)),
        ("order_items", "unit_price", 0, 9900, "10.0", "108.99", ("10.13", 7)),
        ("payments", "amount", 0, 9950, "50.0", "149.49", ("100.0", 3)),
    ],
)
def test_profiles_reflect_injected_defects(
    drill, table_name, column, nulls, distinct, low, high, top
):
    profiles = collect_by_key(
        drill.namespace.read(PROFILE_TABLE), "table_name", "column_name"
    )
    profile = profiles[copy_name(table_name), column]
    assert (profile.null_count, profile.distinct_count) == (nulls, distinct)
    assert (profile.min_value, profile.max_value, profile.value_distribution[0]) == (
        low,
        high,
        top,
    )


def test_verification_error_lists_failures(spark, small_shop, table):
    pipeline = FaultInjectionPipeline(
        spark, Settings(small_shop.name, SMALL_ROW_COUNTS)
    )
    pipeline.inject()
    small_shop.replace(PROFILE_TABLE, table("a int"))
    small_shop.replace("order_items", small_shop.read("order_items_defective"))
    manifest_df = small_shop.read(MANIFEST_TABLE)
    small_shop.replace(MANIFEST_TABLE, manifest_df.filter("column_name <> 'email'"))
    with pytest.raises(
        VerificationError, match="order_items has 200 .* lacks malformed_email"
    ):
        pipeline.verify()


def test_regeneration_respects_write_mode(small_shop):
    assert generate_tables(small_shop, SMALL_ROW_COUNTS)["orders"].count() == 250
    assert (
        generate_tables(small_shop, SMALL_ROW_COUNTS, "append")["orders"].count() == 500
    )
    with pytest.raises(VerificationError, match="orders has 500 rows instead of 250"):
        generate_tables(small_shop, SMALL_ROW_COUNTS, "ignore")


def test_too_few_keys_fail_before_anything_is_written(namespace):
    generate_tables(namespace, replace(SMALL_ROW_COUNTS, customers=99))
    with pytest.raises(ValueError, match="customers.*99 keys"):
        job(namespace).execute()
    assert not any(map(namespace.has, [MANIFEST_TABLE, *map(copy_name, shop.TABLES)]))


def test_rerun_appends_to_manifest_but_resume_does_not(small_shop):
    job(small_shop).execute()
    job(small_shop).resume()
    assert small_shop.read(MANIFEST_TABLE).count() == 8
    job(small_shop).execute()
    assert small_shop.read(MANIFEST_TABLE).count() == 16
    assert small_shop.read("orders_defective").count() == 298


def test_resume_keeps_current_run_copies_and_replaces_stale_ones(small_shop):
    job(small_shop, "older", seed=0).execute()
    interrupted_job = job(small_shop, "newer")
    interrupted_job.store_copies(["customers"])
    written_files = small_shop.read("customers_defective").inputFiles()
    assert (
        not interrupted_job.is_recorded()
        and small_shop.read("orders_defective").count() == 300
    )
    job(small_shop, "newer").resume()
    assert small_shop.read("customers_defective").inputFiles() == written_files
    assert (
        interrupted_job.is_recorded()
        and small_shop.read("orders_defective").count() == 298
    )


@pytest.mark.parametrize(
    ("resumed_seed", "rows", "keeps_copies"), [(7, 293, True), (42, 298, False)]
)
def test_interrupted_rerun_with_same_id_resumes_to_consistent_state(
    spark, small_shop, resumed_seed, rows, keeps_copies
):
    job(small_shop, seed=42).execute()
    job(small_shop, seed=7).store_copies(["customers", "orders"])
    written_files = set(small_shop.read("orders_defective").inputFiles())
    reopened = Namespace.open(spark, f"{small_shop.name}_again", small_shop.location)
    for _ in range(2):
        job(reopened, seed=resumed_seed).resume()
    orders_df = reopened.read("orders_defective")
    manifest_df = reopened.read(MANIFEST_TABLE)
    negative_quantity_df = reopened.read("order_items_defective").filter("quantity < 0")
    assert (orders_df.count(), min(collect_sorted_rows(negative_quantity_df))[0]) == (
        rows,
        21 + resumed_seed % 10,
    )
    assert (set(orders_df.inputFiles()) == written_files) == keeps_copies
    duplicate_defects_df = manifest_df.filter(
        "defect_type = 'duplicate_order_id'"
    ).orderBy("injected_at")
    assert [row.affected_row_count for row in duplicate_defects_df.collect()] == [
        48,
        rows - 250,
    ]


def test_manifest_conflict_or_unknown_mode_fails_before_anything_is_written(small_shop):
    with pytest.raises(ValueError, match="merge"):
        job(small_shop).execute("merge")
    job(small_shop).write_manifest("error")
    with pytest.raises(FileExistsError):
        job(small_shop).execute("error")
    assert (
        not small_shop.has("orders_defective")
        and small_shop.read(MANIFEST_TABLE).count() == 8
    )


def test_previews_preserve_timestamps_regardless_of_process_timezone(spark, namespace):
    namespace.replace("t", spark.sql("SELECT timestamp_seconds(1700000000) AS at"))
    try:
        with pytest.MonkeyPatch.context() as patch:
            patch.setenv("TZ", "EST5")
            time.tzset()
            preview_df = inspect_tables(namespace, ["t"]).selectExpr("unix_seconds(at)")
            assert collect_sorted_rows(preview_df) == [(1_700_000_000,)]
    finally:
        time.tzset()


def test_inspection_of_short_empty_and_missing_tables(namespace, table):
    namespace.write_all({"short": table("a int", 7, 7), "empty": table("b string")})
    assert collect_sorted_rows(inspect_tables(namespace, ["short", "empty"])) == [
        ("empty", 0, 0, None, None),
        ("short", 2, 1, 7, None),
        ("short", 2, 2, 7, None),
    ]
    with pytest.raises(MissingTableError, match="absent"):
        inspect_tables(namespace, ["short", "absent"])


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        ("  orders: 250\n", "", "missing for: orders"),
        ("seed:", "sead:", "unknown settings: sead"),
        ("seed: 42", "seed: yes", "seed"),
        ("overwrite", "merge", "write_mode"),
        ("namespace: n\n", "", "namespace"),
        ("namespace: n", "namespace: [", "YAML"),
    ],
)
def test_invalid_settings_are_rejected(old, new, complaint):
    yaml_text = Settings("n", SMALL_ROW_COUNTS).to_yaml()
    assert Settings.from_yaml(yaml_text) == Settings("n", SMALL_ROW_COUNTS)
    with pytest.raises(ValueError, match=complaint):
        Settings.from_yaml(yaml_text.replace(old, new))


def test_cli_exit_codes_and_output(
    spark, namespace, sample_folder, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "start_session", lambda cores: spark)
    config_path = tmp_path / "drill.yaml"
    config_path.write_text(Settings(namespace.name, SMALL_ROW_COUNTS).to_yaml())
    assert cli.main(["inject", str(config_path)]) == 1
    assert "customers is missing" in capsys.readouterr().err
    assert (
        cli.main(["generate", str(config_path)])
        == cli.main(["inject", str(config_path)])
        == 0
    )
    assert "future_order_date" in capsys.readouterr().out

    output_path = str(tmp_path / "counts")
    assert (
        cli.main(["run", "profile_row_count", sample_folder, "--output", output_path])
        == 0
    )
    assert spark.read.parquet(output_path).count() == 4
    assert cli.main(["run", "no_such_plan", sample_folder]) == 1
    assert cli.main(["plans"]) == 0 and "check_foreign_keys" in capsys.readouterr().out
