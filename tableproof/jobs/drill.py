"""End-to-end fault injection: generate clean shop data, inject defects, profile and verify."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tableproof import shop
from tableproof.errors import VerificationError
from tableproof.functions.expressions import is_one_of, literal
from tableproof.jobs.generation import generate_tables
from tableproof.jobs.injection import MANIFEST_TABLE, InjectionJob, copy_name
from tableproof.jobs.inspection import inspect_tables
from tableproof.jobs.profiling import PROFILE_TABLE, store_profiles
from tableproof.jobs.settings import Settings
from tableproof.operators.checks.relations import ForeignKey, count_orphans
from tableproof.operators.checks.rows import count_violations
from tableproof.operators.frames import by_table, materialize_small_result, union_all
from tableproof.operators.injection.manifest import Run
from tableproof.operators.profiling.scan import count_rows
from tableproof.sources.namespace import Namespace

_COPY_TABLE_NAMES = tuple(map(copy_name, shop.TABLES))


class FaultInjectionPipeline:
    """Pipeline stages for injecting defects into generated data and verifying the result.

    Stages share data through stored tables, so they can run separately. Each returns a small report.
    """

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.settings = settings
        self.namespace = Namespace.open(
            spark, settings.namespace, settings.location, settings.table_format
        )

    def generate(self) -> DataFrame:
        """Write the four clean tables and validate their row counts."""
        row_counts = self.settings.row_counts
        mode = self.settings.write_mode
        return count_rows(generate_tables(self.namespace, row_counts, mode))

    def inspect(self) -> DataFrame:
        """Report row counts and preview rows for the clean tables."""
        return inspect_tables(self.namespace, shop.TABLES)

    def inject(self) -> DataFrame:
        """Write defective copies of the clean tables and record the run in the manifest."""
        self._injection_job().execute(self.settings.manifest_mode)
        return self._manifest_of_run()

    def resume(self) -> DataFrame:
        """Resume an interrupted injection run, skipping completed steps."""
        self._injection_job().resume(self.settings.manifest_mode)
        return self._manifest_of_run()

    def profile(self) -> DataFrame:
        """Profile the defective copies and write the results."""
        return store_profiles(self.namespace, _COPY_TABLE_NAMES)

    def verify(self) -> DataFrame:
        """Report row and violation counts for all ten tables, raising if validation fails.

        Violations are orders without a matching customer and items without a positive quantity.
        The clean tables must have the expected row counts and no violations, and the run's
        manifest must include every standard defect type.
        """
        report_df = materialize_small_result(self._measure_tables())
        if errors := [
            *self._faults_in_clean_tables(report_df),
            *self._gaps_in_manifest(),
        ]:
            raise VerificationError("; ".join(errors))
        return report_df

    def run(self) -> DataFrame:
        """Run the generate, inject, profile and verify stages."""
        self.generate()
        self.inject()
        self.profile()
        return self.verify()

    def _injection_job(self) -> InjectionJob:
        defects = shop.build_standard_defects(self.settings.seed)
        return InjectionJob(
            self.namespace, shop.TABLES, defects, Run(self.settings.run_id)
        )

    def _manifest_of_run(self) -> DataFrame:
        manifest_df = self.namespace.read(MANIFEST_TABLE)
        return manifest_df.filter(f"injection_run_id = {literal(self.settings.run_id)}")

    def _faults_in_clean_tables(self, report_df: DataFrame) -> Iterator[str]:
        expected_counts = self.settings.row_counts.by_table()
        for table, row_count, violation_count in report_df.filter(
            is_one_of("table_name", expected_counts)
        ).collect():
            if violation_count:
                yield f"clean table {table} has {violation_count} violations"
            if (
                row_count != expected_counts[table]
                and self.settings.write_mode != "append"
            ):
                yield f"clean table {table} has {row_count} rows instead of {expected_counts[table]}"

    def _gaps_in_manifest(self) -> list[str]:
        defect_types = shop.STANDARD_DEFECT_TYPES
        count_exprs = [
            f"count_if(defect_type = {literal(defect_type)})"
            for defect_type in defect_types
        ]
        counts = self._manifest_of_run().selectExpr(*count_exprs).first()
        return [
            f"the manifest lacks {name}"
            for name, count in zip(defect_types, counts)
            if not count
        ]

    def _measure_tables(self) -> DataFrame:
        tables = self.namespace.read_all(
            [*shop.TABLES, *_COPY_TABLE_NAMES, MANIFEST_TABLE, PROFILE_TABLE]
        )
        defective_orders_fk = ForeignKey(
            copy_name("orders"), "customer_id", copy_name("customers")
        )
        order_counts_df = count_orphans(
            tables, [shop.ORDER_CUSTOMER, defective_orders_fk]
        ).selectExpr(
            "child_table AS table_name",
            "child_rows AS row_count",
            "orphan_rows AS violation_count",
        )
        quantity_violations = {
            name: count_violations(
                tables[name], {"quantity": shop.QUANTITY_NOT_POSITIVE}
            )
            for name in ("order_items", copy_name("order_items"))
        }
        item_counts_df = by_table(quantity_violations).selectExpr(
            "table_name", "total_rows AS row_count", "violation_count"
        )
        checked_tables = {"orders", defective_orders_fk.child, *quantity_violations}
        other_counts_df = count_rows(
            {name: df for name, df in tables.items() if name not in checked_tables}
        )
        return union_all([order_counts_df, item_counts_df, other_counts_df])
