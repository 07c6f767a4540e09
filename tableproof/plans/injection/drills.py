"""Fault injection plans that persist corrupted table copies, a manifest and profiles."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tableproof import shop
from tableproof.functions.expressions import alias_columns
from tableproof.jobs.drill import FaultInjectionPipeline
from tableproof.jobs.injection import (
    GROUND_TRUTH_TABLE,
    MANIFEST_TABLE,
    InjectionJob,
    copy_name,
)
from tableproof.jobs.profiling import store_profiles
from tableproof.jobs.settings import Settings
from tableproof.operators.frames import (
    by_table,
    prepend_literal_columns,
    materialize_small_result,
    union_all,
)
from tableproof.operators.injection.manifest import Run
from tableproof.operators.monitoring.changes import count_row_changes
from tableproof.operators.profiling.columns import PROFILE_MEASURES
from tableproof.operators.profiling.scan import count_rows
from tableproof.plans.inputs import PREFIX, register_shop_tables, count_shop_rows
from tableproof.sources import files
from tableproof.sources.folder import read_table
from tableproof.sources.namespace import WRITE_MODES
from tableproof.sources.scratch import generate_unique_path


def inject_defect_suite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write corrupted copies of the four tables, record the run, and return the copies' rows."""
    namespace = register_shop_tables(spark, sf_dir, "drill")
    job = InjectionJob(namespace, shop.TABLES, shop.build_standard_defects(), Run())
    job.execute()
    return by_table(job.stored_copies())


def append_defect_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append a run to an existing manifest, adding the two key count columns to its schema."""
    namespace = register_shop_tables(
        spark, sf_dir, "manifest", tables=shop.TARGET_TABLES
    )
    namespace.replace(MANIFEST_TABLE, read_table(spark, sf_dir, "defect_log"))
    defects = shop.build_standard_defects()
    run = Run(injected_at=shop.CLOSED_AT)
    InjectionJob(
        namespace, shop.TARGET_TABLES, defects, run, strict=False
    ).write_manifest()
    return namespace.read(MANIFEST_TABLE)


def write_manifest_by_mode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a run to a managed manifest table in each write mode and return each result."""
    namespace = register_shop_tables(spark, sf_dir, "modes", tables=shop.TARGET_TABLES)
    defects = shop.build_standard_defects(seed=7)
    run = Run("run_002", datetime(2026, 1, 2))
    job = InjectionJob(namespace, shop.TARGET_TABLES, defects, run, strict=False)
    existing_df = read_table(spark, sf_dir, "defect_log")
    manifests = []
    for mode in WRITE_MODES:
        existing_df.write.saveAsTable(
            namespace.identifier(MANIFEST_TABLE), mode="overwrite"
        )
        try:
            job.write_manifest(mode)
            refused = False
        except FileExistsError:
            refused = True
        manifest_df = materialize_small_result(
            namespace.read(MANIFEST_TABLE).select(existing_df.columns)
        )
        manifests.append(
            prepend_literal_columns(manifest_df, write_mode=mode, refused=refused)
        )
    return union_all(manifests)


def defect_ground_truth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the manifest and the ground truth: each affected key and its changed row count."""
    namespace = register_shop_tables(spark, sf_dir, "truth", PREFIX, shop.TARGET_TABLES)
    tables = [PREFIX + table for table in shop.TARGET_TABLES]
    defects = shop.build_standard_defects(table_prefix=PREFIX)
    job = InjectionJob(namespace, tables, defects, Run(), strict=False)
    job.append_ground_truth()
    job.write_manifest()
    return namespace.read(GROUND_TRUTH_TABLE).drop("injection_run_id")


def inject_and_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and profile corrupted copies of the four tables, returning one row per column."""
    namespace = register_shop_tables(spark, sf_dir, "drill")
    InjectionJob(
        namespace, shop.TABLES, shop.build_standard_defects(), Run(), strict=False
    ).execute()
    top_entry = "get(value_distribution, 0)"
    return store_profiles(namespace, map(copy_name, shop.TABLES)).select(
        "table_name",
        "column_name",
        *PROFILE_MEASURES,
        *alias_columns(
            top_value=f"{top_entry}.value", top_count=f"coalesce({top_entry}.count, 0)"
        ),
    )


def run_scenario_from_settings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full pipeline from a settings file, on synthetic tables sized like the shop's."""
    location = generate_unique_path(spark, "scenario")
    settings = Settings(
        location.rpartition("/")[2], count_shop_rows(spark, sf_dir), location
    )
    settings_file = f"{location}/settings.yaml"
    files.write_text(spark, settings_file, settings.to_yaml())
    return FaultInjectionPipeline(
        spark, Settings.from_yaml(files.read_text(spark, settings_file))
    ).run()


def resume_stopped_injection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate a restart: stop after two copies, resume, and diff the copies against the source."""
    namespace = register_shop_tables(spark, sf_dir, "restart")

    def create_job() -> InjectionJob:
        return InjectionJob(
            namespace, shop.TABLES, shop.build_standard_defects(), Run(), strict=False
        )

    create_job().store_copies(shop.TABLES[:2])
    create_job().resume()
    changes = {
        copy_name(table): count_row_changes(
            namespace.read(table), namespace.read(copy_name(table))
        )
        for table in shop.TABLES
    }
    return union_all(
        [by_table(changes), count_rows(namespace.read_all([MANIFEST_TABLE]))]
    )
