"""Inject defects into windows of a table's sorted keys.

A window of consecutive positions maps to a range of key values. Once the bounds are known,
mutations are applied with a per-row range predicate. The tables are never joined or shuffled,
and no key list is stored, regardless of window size.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, struct

from tableproof.functions.expressions import any_of, literal, alias_columns, quoted
from tableproof.operators.frames import union_all
from tableproof.operators.injection.damage import apply_mutations
from tableproof.operators.injection.keys import SortedKeyIndex, KeyRange, KeyWindow
from tableproof.operators.injection.manifest import (
    Defect,
    DefectImpact,
    Run,
    build_manifest_rows,
)
from tableproof.session import run_concurrently

DefectWindow = tuple[Defect, KeyWindow]


@dataclass(frozen=True)
class DefectTarget:
    """A defect with its requested window and resolved key range."""

    defect: Defect
    window: KeyWindow
    span: KeyRange

    @property
    def hit(self) -> str:
        """The SQL condition matching the rows this defect targets."""
        return self.span.contains(quoted(self.defect.key))


def resolve_targets(
    key_index: SortedKeyIndex,
    defect_windows: Sequence[DefectWindow],
    strict: bool = True,
) -> list[DefectTarget]:
    """Resolve the key ranges of defects that share a table and key column."""
    key_ranges = key_index.spans([window for _, window in defect_windows], strict)
    return [
        DefectTarget(defect, window, key_range)
        for (defect, window), key_range in zip(defect_windows, key_ranges)
    ]


@dataclass(frozen=True)
class Injection:
    """Unmodified source tables and their resolved defect targets.

    The mutated tables, the manifest and the ground truth all derive from the same fixed
    targets, so they stay consistent regardless of recomputation or evaluation order.
    """

    tables: Mapping[str, DataFrame]
    targets: Sequence[DefectTarget]

    @classmethod
    def plan(
        cls,
        tables: Mapping[str, DataFrame],
        defect_windows: Sequence[DefectWindow],
        strict: bool = True,
    ) -> Self:
        """Resolve every defect's key range, reading only the key columns, once each.

        If `strict`, raise ValueError when a table has fewer keys than a defect requests. A window
        that overruns only because of its offset is always truncated, as the manifest will show.
        """
        if (
            missing_tables := {defect.table for defect, _ in defect_windows}
            - tables.keys()
        ):
            raise ValueError(
                f"defects aim at tables that were not given: {sorted(missing_tables)}"
            )
        windows_by_column: dict[tuple[str, str], list[DefectWindow]] = {}
        for defect, window in defect_windows:
            windows_by_column.setdefault((defect.table, defect.key), []).append(
                (defect, window)
            )

        def resolve_column_targets(column: tuple[str, str]) -> list[DefectTarget]:
            table_name, key = column
            depth = max(1, *(window.stop for _, window in windows_by_column[column]))
            try:
                return resolve_targets(
                    SortedKeyIndex(tables[table_name], key, depth),
                    windows_by_column[column],
                    strict,
                )
            except ValueError as error:
                raise ValueError(f"cannot damage {table_name}: {error}") from error

        spark = next(iter(tables.values())).sparkSession
        resolved_targets = {
            (target.defect, target.window): target
            for targets in run_concurrently(
                spark, resolve_column_targets, windows_by_column
            )
            for target in targets
        }
        return cls(
            dict(tables),
            [resolved_targets[defect_window] for defect_window in defect_windows],
        )

    def targets_in(self, table_name: str) -> list[DefectTarget]:
        """Return a table's targets in the order they are applied."""
        return [target for target in self.targets if target.defect.table == table_name]

    def hit_rows(self, table_name: str) -> DataFrame:
        """Return the targeted rows before mutation. The scan skips files outside the key ranges."""
        conditions = [target.hit for target in self.targets_in(table_name)]
        return self.tables[table_name].filter(" OR ".join(conditions) or "false")

    def spared_rows(self, table_name: str) -> DataFrame:
        """Return the rows not targeted by any defect."""
        conditions = [target.hit for target in self.targets_in(table_name)]
        return self.tables[table_name].filter(f"NOT {any_of(conditions)}")

    def damage(
        self, table_name: str, df: DataFrame, copy_flag: str | None = None
    ) -> DataFrame:
        """Apply a table's defects to a subset of its rows, which may have extra columns."""
        mutations = [
            (target.defect.damage, target.hit) for target in self.targets_in(table_name)
        ]
        return apply_mutations(df, mutations, copy_flag)

    def damaged(self) -> dict[str, DataFrame]:
        """Return every table with its defects applied, preserving columns and types."""
        return {
            table_name: self.damage(table_name, df)
            for table_name, df in self.tables.items()
        }

    def manifest(self, run: Run) -> DataFrame:
        """Return one row per defect with its affected key and row counts."""
        impacts = [
            DefectImpact(
                target.defect,
                target.span.row_count,
                target.span.key_count,
                target.window.count,
            )
            for target in self.targets
        ]
        return build_manifest_rows(
            next(iter(self.tables.values())).sparkSession, impacts, run
        )

    def ground_truth(self) -> DataFrame:
        """Count targeted (`hit_rows`) and modified (`changed_rows`) rows per defect and key."""
        key_columns = dict.fromkeys(
            (target.defect.table, target.defect.key) for target in self.targets
        )
        return (
            union_all(
                self._hit_cells(table_name, key) for table_name, key in key_columns
            )
            .groupBy("defect_type", "table_name", "key_value")
            .agg(
                *alias_columns(hit_rows="count(*)", changed_rows="count_if(is_changed)")
            )
        )

    def _hit_cells(self, table_name: str, key: str) -> DataFrame:
        """Return one row per source row and matching defect, using one scan for all defects."""
        targeted_df = self.hit_rows(table_name)
        defect_fields = [
            alias_columns(
                defect_type=literal(target.defect.defect_type),
                is_hit=target.hit,
                is_changed=target.defect.damage.changes(targeted_df),
            )
            for target in self.targets_in(table_name)
            if target.defect.key == key
        ]
        exploded_defects = inline(array(*map(struct, defect_fields)))
        id_columns = alias_columns(
            table_name=literal(table_name), key_value=quoted(key)
        )
        return targeted_df.select(*id_columns, exploded_defects).filter("is_hit")
