"""Write defective copies of a namespace's tables and a manifest of the injected defects."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from tableproof.functions.expressions import literal
from tableproof.jobs.attempts import Attempt
from tableproof.operators.frames import prepend_literal_columns
from tableproof.operators.injection.manifest import Run
from tableproof.operators.injection.windows import DefectWindow, Injection
from tableproof.session import run_concurrently
from tableproof.sources.namespace import Namespace

MANIFEST_TABLE = "injected_defects"
GROUND_TRUTH_TABLE = "injected_keys"


def copy_name(table: str) -> str:
    """Return the name of a table's defective copy."""
    return f"{table}_defective"


class InjectionJob:
    """A single fault injection run over a set of tables. Source tables are never modified.

    Defect targets are resolved at construction, so a missing or undersized table fails before
    any writes. `execute` and `resume` write the manifest last, so any run they record has
    written all its copies. `manifest_mode` sets the write mode for an existing manifest:
    `append`, `overwrite`, `ignore` or `error`.
    """

    def __init__(
        self,
        namespace: Namespace,
        tables: Sequence[str],
        defect_windows: Sequence[DefectWindow],
        run: Run,
        strict: bool = True,
    ) -> None:
        self.namespace = namespace
        self.run = run
        self.injection = Injection.plan(
            namespace.read_all(tables), defect_windows, strict
        )
        self._plan = repr((list(self.injection.tables), self.injection.targets))
        self._attempt: Attempt | None = None

    def execute(self, manifest_mode: str = "append") -> None:
        """Overwrite every copy, including those without defects, and write the manifest.

        Fails before modifying any copy if the mode is unknown or disallows the manifest write.
        """
        self.namespace.check_mode(MANIFEST_TABLE, manifest_mode)
        self._begin_attempt()
        self.store_copies(self.injection.tables)
        self.write_manifest(manifest_mode)

    def resume(self, manifest_mode: str = "append") -> None:
        """Resume the namespace's latest attempt. This is a no-op if it already completed.

        If that attempt used a different run ID, seed or input, its copies cannot be reused and
        this run starts from scratch.
        """
        latest_attempt = Attempt.latest(self.namespace)
        if latest_attempt is None or (latest_attempt.run_id, latest_attempt.plan) != (
            self.run.run_id,
            self._plan,
        ):
            self.execute(manifest_mode)
            return
        self._attempt, self.run = latest_attempt, latest_attempt.run
        self.store_copies(
            table
            for table in self.injection.tables
            if self.namespace.label(copy_name(table)) != latest_attempt.attempt_id
        )
        if not self.is_recorded():
            self.write_manifest(manifest_mode)

    def store_copies(self, tables: Iterable[str]) -> None:
        """Overwrite the given tables' copies, labelling each with the attempt ID on completion."""
        attempt = self._attempt or self._begin_attempt()

        def write_copy(table: str) -> None:
            defective_df = self.injection.damage(table, self.injection.tables[table])
            self.namespace.replace(
                copy_name(table), defective_df, label=attempt.attempt_id
            )

        run_concurrently(self.namespace.spark, write_copy, tables)

    def write_manifest(self, mode: str = "append") -> None:
        """Write one manifest row per defect. A missing table is created regardless of mode."""
        self.namespace.write(MANIFEST_TABLE, self.injection.manifest(self.run), mode)

    def append_ground_truth(self) -> None:
        """Append the affected keys to the ground truth table. The manifest only counts them."""
        keys_df = prepend_literal_columns(
            self.injection.ground_truth(), injection_run_id=self.run.run_id
        )
        self.namespace.append(GROUND_TRUTH_TABLE, keys_df)

    def is_recorded(self) -> bool:
        """Return whether the current attempt's rows have been written to the manifest."""
        return (
            self._attempt is not None
            and self._rows_of_run() > self._attempt.earlier_rows
        )

    def stored_copies(self) -> dict[str, DataFrame]:
        """Read the defective copies, keyed by their table names."""
        return self.namespace.read_all(map(copy_name, self.injection.tables))

    def _begin_attempt(self) -> Attempt:
        injected_at = self.run.utc_time.isoformat()
        self._attempt = Attempt(
            self.run.run_id, injected_at, self._plan, self._rows_of_run()
        )
        self._attempt.store(self.namespace)
        return self._attempt

    def _rows_of_run(self) -> int:
        if not self.namespace.has(MANIFEST_TABLE):
            return 0
        manifest_df = self.namespace.read(MANIFEST_TABLE)
        run_metadata = {
            "injection_run_id": self.run.run_id,
            "injected_at": self.run.utc_time,
        }
        if not run_metadata.keys() <= set(manifest_df.columns):
            return 0
        run_filter = " AND ".join(
            f"{column} = {literal(value)}" for column, value in run_metadata.items()
        )
        return manifest_df.filter(run_filter).count()
