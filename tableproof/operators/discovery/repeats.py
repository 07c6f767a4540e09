"""Find duplicate value combinations across many column sets of a table."""

from collections.abc import Collection, Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from tableproof.functions.expressions import literal, alias_columns
from tableproof.functions.hashing import distinct_sketch, row_hash
from tableproof.operators.discovery.counting import (
    AnchorColumns,
    count_duplicates_by_anchor,
    count_duplicates_per_set,
    find_anchors,
)
from tableproof.operators.frames import union_all
from tableproof.operators.joins import is_broadcastable, filter_duplicate_candidates
from tableproof.session import run_concurrently
from tableproof.sources.scratch import materialize

# Column indices in ascending order.
ColumnSet = tuple[int, ...]

_SETS_PER_SCAN = 30
_SKETCHES_PER_SCAN = 256

# Prefiltering scans the table twice: once to count hashes and once to select the rows.
_MIN_PASSES_TO_PREFILTER = 2
_MAX_SHARED_COLUMNS = 3

# Sharing shuffles across column sets is only worthwhile when rows * sets exceeds this threshold.
_FEW_COMBINATIONS = 2_000_000


class DuplicateCounter:
    """Count duplicate value combinations exactly, scanning only rows that could be duplicates.

    A row that is unique on a column set is also unique on every superset. Once `narrow` has
    prefiltered a nearly unique set to its few duplicate candidates, every superset is counted on
    those rows (the stripped partitions of Huhtala et al., "TANE", The Computer Journal, 1999).
    """

    def __init__(self, table: DataFrame) -> None:
        self.all_columns = tuple(range(len(table.columns)))
        self._table = table.toDF(*_column_names(self.all_columns))
        self._narrowed: dict[ColumnSet, DataFrame] = {}
        self._row_counts: dict[ColumnSet, int] = {}
        self._distinct_counts: dict[ColumnSet, int] = {}

    @property
    def row_count(self) -> int:
        """The total row count, including duplicates. Needs no scan once `estimates` has run."""
        return self._row_count_of(())

    def estimates(self, column_sets: Sequence[ColumnSet]) -> list[int]:
        """Return the approximate distinct count of each column set without shuffling rows.

        Each column is hashed once, and the hashes of a set's columns are combined.
        """
        hash_exprs = {
            name: row_hash([literal(name), name]) for name in self._table.columns
        }
        hashed_df = self._table.select(*alias_columns(**hash_exprs))
        approx_counts = []
        for batch in _split_into_batches(list(column_sets), _SKETCHES_PER_SCAN):
            sketches = (
                distinct_sketch(" ^ ".join(_column_names(columns))) for columns in batch
            )
            estimate_exprs = (f"hll_sketch_estimate({sketch})" for sketch in sketches)
            self._row_counts[()], *counts = hashed_df.selectExpr(
                "count(*)", *estimate_exprs
            ).first()
            approx_counts += counts
        return approx_counts

    def nearly_unique(
        self, column_sets: Sequence[ColumnSet], share: float
    ) -> list[ColumnSet]:
        """Return the sets whose estimated cardinality is at least `share` of the distinct rows."""
        *counts, distinct_rows = self.estimates([*column_sets, self.all_columns])
        return [
            columns
            for columns, count in zip(column_sets, counts)
            if count >= share * distinct_rows
        ]

    def worth_narrowing(
        self, column_sets: Sequence[ColumnSet], estimates: Mapping[ColumnSet, int]
    ) -> list[ColumnSet]:
        """Select the sets in `estimates` that are worth prefiltering before counting `column_sets`.

        Given n rows with d distinct combinations, at least 2d - n rows are unique and can be
        skipped for every superset. Sets are chosen greedily and returned most selective first.
        """
        uncounted_sets = set(column_sets) - self._distinct_counts.keys()
        pending_sets = [
            set(columns)
            for columns in uncounted_sets
            if not self._narrowed_part(columns)
        ]

        def estimate_rows_skipped(part: ColumnSet) -> int:
            min_unique_rows = 2 * min(estimates[part], self.row_count) - self.row_count
            return min_unique_rows * sum(
                columns.issuperset(part) for columns in pending_sets
            )

        candidate_sets = [
            part for part in estimates if len(part) <= _MAX_SHARED_COLUMNS
        ]
        selected_sets = []
        while (
            estimate_rows_skipped(
                best := max(candidate_sets, key=estimate_rows_skipped)
            )
            > _MIN_PASSES_TO_PREFILTER * self.row_count
        ):
            selected_sets.append(best)
            pending_sets = [
                columns for columns in pending_sets if not columns.issuperset(best)
            ]
        return sorted(selected_sets, key=estimates.get, reverse=True)

    def narrow(self, column_sets: Sequence[ColumnSet]) -> None:
        """Prefilter and materialize the duplicate candidates for each column set.

        Skipped for small tables, where the overhead outweighs the savings.
        """
        if is_broadcastable(self._table):
            return

        def materialize_candidates(columns: ColumnSet) -> DataFrame:
            return materialize(
                filter_duplicate_candidates(self._table, _column_names(columns))
            )

        new_sets = [
            columns for columns in column_sets if not self._narrowed_part(columns)
        ]
        self._narrowed |= zip(
            new_sets,
            run_concurrently(
                self._table.sparkSession, materialize_candidates, new_sets
            ),
        )

    def repeats(
        self, column_sets: Sequence[ColumnSet], along: Collection[int] = ()
    ) -> DataFrame:
        """Return each duplicated value combination with its `set_no` and `row_count`.

        Null counts as a value. Columns are named by position (`c0`, `c1`, ...) and are null outside
        the combination's set. See `count_duplicates_by_anchor` for `along`.
        """
        return union_all(
            self._count(part, batch, along) for part, batch in self._passes(column_sets)
        )

    def distinct_counts(
        self, column_sets: Sequence[ColumnSet], likely_next: Sequence[ColumnSet] = ()
    ) -> list[int]:
        """Return the exact distinct count of each column set, caching the results.

        Sets in `likely_next` are counted speculatively if they need no extra scan or shuffle.
        """
        if needed := sorted(set(column_sets) - self._distinct_counts.keys()):
            sets_to_count = [*needed, *self._counted_along(needed, likely_next)]
            duplicates_df = self.repeats(
                sets_to_count, along=range(len(needed), len(sets_to_count))
            )
            surplus_df = duplicates_df.groupBy("set_no").agg(
                *alias_columns(surplus="sum(row_count - 1)")
            )
            surplus_by_set = dict(surplus_df.collect())
            for set_no, columns in enumerate(sets_to_count):
                self._distinct_counts[columns] = self.row_count - surplus_by_set.get(
                    set_no, 0
                )
        return [self._distinct_counts[columns] for columns in column_sets]

    @cached_property
    def _anchors(self) -> AnchorColumns:
        return find_anchors(self._table)

    def _passes(
        self, column_sets: Sequence[ColumnSet]
    ) -> list[tuple[ColumnSet, dict[int, ColumnSet]]]:
        """Number the column sets and batch them by the prefiltered subset whose rows they scan."""
        sets_by_prefilter: dict[ColumnSet, list[tuple[int, ColumnSet]]] = {}
        for set_no, columns in enumerate(column_sets):
            sets_by_prefilter.setdefault(self._narrowed_part(columns), []).append(
                (set_no, columns)
            )
        return [
            (part, dict(batch))
            for part, numbered_sets in sets_by_prefilter.items()
            for batch in _split_into_batches(numbered_sets)
        ]

    def _counted_along(
        self, needed: Sequence[ColumnSet], candidate_sets: Sequence[ColumnSet]
    ) -> list[ColumnSet]:
        """Select the first candidate sets that can each reuse a single shuffle required by `needed`."""
        known_sets = {*needed, *self._distinct_counts}
        selected_sets = []
        for part, batch in self._passes(needed):
            if self._shares_shuffles(part, len(batch)):
                routes = [
                    self._anchors.route(_column_names(columns))
                    for columns in batch.values()
                ]
                direct_routes = [
                    route for route in routes if len(route) == 1 and None not in route
                ]
                eligible_sets = [
                    columns
                    for columns in candidate_sets
                    if columns not in known_sets
                    and self._narrowed_part(columns) == part
                    and self._anchors.route(_column_names(columns)) in direct_routes
                ]
                selected_sets += eligible_sets[: _SETS_PER_SCAN - len(batch)]
        return selected_sets

    def _count(
        self,
        part: ColumnSet,
        column_sets: Mapping[int, ColumnSet],
        along: Collection[int],
    ) -> DataFrame:
        df = self._narrowed.get(part, self._table)
        names_by_set = {
            set_no: _column_names(columns) for set_no, columns in column_sets.items()
        }
        if self._shares_shuffles(part, len(names_by_set)):
            return count_duplicates_by_anchor(
                df, self._row_count_of(part), names_by_set, self._anchors, along
            )
        return count_duplicates_per_set(df, names_by_set)

    def _shares_shuffles(self, part: ColumnSet, set_count: int) -> bool:
        df = self._narrowed.get(part, self._table)
        return (
            not is_broadcastable(df)
            and self._row_count_of(part) * set_count > _FEW_COMBINATIONS
        )

    def _row_count_of(self, part: ColumnSet) -> int:
        if part not in self._row_counts:
            self._row_counts[part] = self._narrowed.get(part, self._table).count()
        return self._row_counts[part]

    def _narrowed_part(self, columns: ColumnSet) -> ColumnSet:
        return next((part for part in self._narrowed if set(part) <= set(columns)), ())


def _column_names(columns: Sequence[int]) -> list[str]:
    return [f"c{position}" for position in columns]


def _split_into_batches(items: list, size: int = _SETS_PER_SCAN) -> list[list]:
    return [items[start : start + size] for start in range(0, len(items), size)]
