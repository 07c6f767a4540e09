"""Plans that read shop tables from a catalog and write tables, manifests and profiles to it."""

from pyspark.sql import DataFrame, SparkSession

from tableproof import shop
from tableproof.functions.expressions import alias_columns
from tableproof.jobs.injection import MANIFEST_TABLE, InjectionJob
from tableproof.jobs.inspection import inspect_tables
from tableproof.jobs.profiling import store_profiles
from tableproof.operators.frames import by_table
from tableproof.operators.injection.manifest import Run
from tableproof.operators.injection.windows import Injection
from tableproof.operators.profiling.scan import count_nulls
from tableproof.plans.inputs import PREFIX, register_shop_tables, read_shop
from tableproof.sources.namespace import Namespace


def scan_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the four tables by name from the catalog and return all their rows."""
    with register_shop_tables(spark, sf_dir, "scan").selected() as namespace:
        return by_table(namespace.read_all(shop.TABLES))


def validate_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verify the four tables are readable, returning a row count and five sample rows for each."""
    namespace = register_shop_tables(spark, sf_dir, "baseline", PREFIX)
    return inspect_tables(namespace, [PREFIX + table for table in shop.TABLES])


def sink_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy the four tables into a namespace and read back all their rows."""
    namespace = Namespace.fresh(spark, "copy")
    namespace.write_all(read_shop(spark, sf_dir))
    return by_table(namespace.read_all(shop.TABLES))


def sink_defective_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a corrupted copy of each table and profile the columns of the originals and copies."""
    namespace = register_shop_tables(spark, sf_dir, "copies")
    job = InjectionJob(
        namespace, shop.TABLES, shop.build_standard_defects(), Run(), strict=False
    )
    job.store_copies(shop.TABLES)
    tables = namespace.read_all(shop.TABLES) | job.stored_copies()
    return count_nulls(tables).drop("null_percentage")


def sink_manifest_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append two runs to a manifest. The second adds a `seed` column through schema evolution."""
    namespace = Namespace.fresh(spark, "manifest")
    tables = read_shop(spark, sf_dir)

    def build_manifest(run_id: str, seed: int) -> DataFrame:
        injection = Injection.plan(
            tables, shop.build_standard_defects(seed), strict=False
        )
        return injection.manifest(Run(run_id, shop.CLOSED_AT))

    namespace.append(MANIFEST_TABLE, build_manifest("run_001", seed=42))
    namespace.append(
        MANIFEST_TABLE,
        build_manifest("run_002", seed=7).select("*", *alias_columns(seed="7")),
    )
    return namespace.read(MANIFEST_TABLE)


def sink_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the four tables' profiles and return each with the size of its value distribution."""
    namespace = register_shop_tables(spark, sf_dir, "profiles", PREFIX)
    profiles = store_profiles(
        namespace, [PREFIX + table for table in shop.TABLES], shop.CLOSED_AT
    )
    report = profiles.select(
        "*", *alias_columns(listed_values="size(value_distribution)")
    )
    return report.drop("value_distribution")
