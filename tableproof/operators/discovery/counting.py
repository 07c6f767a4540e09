"""Count duplicate value combinations for several column sets while limiting shuffle volume.

Sets with a common column can share one shuffle that uses it as the partition key (the anchor). A
combination is counted under the first of its anchors whose value is not a hot key. This depends
only on its values, so all its rows land in the same partition. Combinations with no such anchor
consist of frequent values and are partially aggregated before the shuffle.
"""

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tableproof.functions.expressions import (
    any_of,
    bitmask,
    is_one_of,
    literal,
    alias_columns,
)
from tableproof.functions.hashing import row_hash
from tableproof.operators.frames import union_all
from tableproof.operators.grouping import (
    CellExpressions,
    estimate_group_stats,
    choose_partition_count,
)

# Column names by set ID. The names do not require quoting.
ColumnSetsById = Mapping[int, Sequence[str]]

# Below this cardinality, map-side aggregation is already effective.
_MIN_ANCHOR_VALUES = 100_000

# When sizing partitions, this many bytes of text count as one extra row.
_TEXT_BYTES_PER_ROW = 100

# Row weight added by a payload column, relative to a counted column.
_PAYLOAD_COLUMN_WEIGHT = 0.25

# Below this ratio of duplicates to rows, a set prunes most of the work for its supersets.
LOW_DUPLICATE_RATIO = 0.1

_NO_HOT_KEY_FILTER = "true"

_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)
_TEXT_TYPES = (StringType(), BinaryType())


@dataclass(frozen=True)
class AnchorColumns:
    """High-cardinality columns, highest first, each with a predicate that excludes hot keys."""

    is_rare: Mapping[str, str]
    row_weight: float = 1

    def route(self, columns: Sequence[str]) -> list[str | None]:
        """Return the anchors used to count a column set, followed by None if rows may remain."""
        anchors = []
        for anchor, is_rare in self.is_rare.items():
            if anchor in columns:
                anchors.append(anchor)
                if is_rare == _NO_HOT_KEY_FILTER:
                    return anchors
        return [*anchors, None]


def find_anchors(df: DataFrame) -> AnchorColumns:
    """Choose anchors from a sample, or none if Arrow cannot compare every column as Spark does."""
    types = {field.name: field.dataType for field in df.schema}
    if not all(
        isinstance(dtype, _FIXED_WIDTH_TYPES) or dtype in _TEXT_TYPES
        for dtype in types.values()
    ):
        return AnchorColumns({})
    cell_exprs = [
        CellExpressions(
            str(index),
            row_hash([name]),
            f"octet_length({name})" if dtype in _TEXT_TYPES else "0",
        )
        for index, (name, dtype) in enumerate(types.items())
    ]
    column_stats = sorted(
        estimate_group_stats(df, cell_exprs),
        key=lambda stats: (-stats.groups, stats.kind),
    )
    is_rare = {
        df.columns[stats.kind]: (
            f"NOT {is_one_of(cell_exprs[stats.kind].hashed, stats.hot)}"
            if stats.hot
            else _NO_HOT_KEY_FILTER
        )
        for stats in column_stats
        if stats.groups >= _MIN_ANCHOR_VALUES
    }
    return AnchorColumns(
        is_rare,
        1 + sum(stats.mean_size for stats in column_stats) / _TEXT_BYTES_PER_ROW,
    )


def count_duplicates_by_anchor(
    df: DataFrame,
    row_count: int,
    column_sets: ColumnSetsById,
    anchors: AnchorColumns,
    secondary_set_ids: Collection[int] = (),
) -> DataFrame:
    """Compute `count_duplicates_per_set`, shuffling each row once per anchor instead of per set.

    `secondary_set_ids` lists the sets that only reuse other sets' shuffles. If their columns
    widen the rows, each partition gets fewer rows.
    """

    def get_sets_for_anchor(anchor: str | None) -> ColumnSetsById:
        return {
            set_id: columns
            for set_id, columns in column_sets.items()
            if anchor in anchors.route(columns)
        }

    applied_filters: dict[int, list[str]] = {set_id: [] for set_id in column_sets}
    count_dfs = []
    for anchor, is_rare in anchors.is_rare.items():
        if anchor_sets := get_sets_for_anchor(anchor):
            row_filters = {
                set_id: f"NOT {any_of(applied_filters[set_id])}"
                for set_id in anchor_sets
            }
            filtered_df = (
                df.filter(is_rare)
                .filter(any_of(row_filters.values()))
                .select(_referenced_columns(anchor_sets))
            )
            required_columns = _referenced_columns(
                {
                    set_id: column_sets[set_id]
                    for set_id in anchor_sets
                    if set_id not in secondary_set_ids
                }
            )
            weight = anchors.row_weight + _PAYLOAD_COLUMN_WEIGHT * (
                len(filtered_df.columns) - len(required_columns)
            )
            partitioned_df = filtered_df.repartition(
                choose_partition_count(df.sparkSession, row_count * weight), anchor
            )
            count_dfs.append(
                _count_within_partitions(
                    partitioned_df, anchor, anchor_sets, row_filters
                )
            )
            for set_id in anchor_sets:
                applied_filters[set_id].append(is_rare)
    if remaining_sets := get_sets_for_anchor(None):
        remaining_filters = {
            set_id: f"NOT {any_of(applied_filters[set_id])}"
            for set_id in remaining_sets
        }
        count_dfs.append(
            count_duplicates_per_set(df, remaining_sets, remaining_filters)
        )
    return union_all(count_dfs)


def count_duplicates_per_set(
    df: DataFrame,
    column_sets: ColumnSetsById,
    row_filters: Mapping[int, str] | None = None,
) -> DataFrame:
    """Return each duplicate value combination with its `set_no` and `row_count`.

    Columns outside the set are null. With `row_filters`, each set counts only its matching rows.
    """
    value_exprs = {}
    for name in _referenced_columns(column_sets):
        containing_set_ids = [
            set_id for set_id, columns in column_sets.items() if name in columns
        ]
        value_exprs[name] = (
            f"if({is_one_of('set_no', containing_set_ids)}, {name}, NULL)"
        )
    row_filters = row_filters or dict.fromkeys(column_sets, "true")
    set_ids_sql = ", ".join(
        f"if({condition}, {set_id}, -1)" for set_id, condition in row_filters.items()
    )
    return (
        df.filter(any_of(row_filters.values()))
        .selectExpr("*", f"explode(array({set_ids_sql})) AS set_no")
        .filter("set_no >= 0")
        .select("set_no", *alias_columns(**value_exprs))
        .groupBy("set_no", *value_exprs)
        .agg(*alias_columns(row_count="count(*)"))
        .filter("row_count > 1")
    )


def _count_within_partitions(
    df: DataFrame,
    anchor: str,
    column_sets: ColumnSetsById,
    row_filters: Mapping[int, str],
) -> DataFrame:
    """Compute `count_duplicates_per_set` for rows partitioned by a column common to all sets.

    Subsets are counted first, since a set has duplicates only for anchor values where they do.
    """
    input_columns = df.columns
    column_sets = dict(sorted(column_sets.items(), key=lambda item: len(item[1])))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (buffered_batches := list(batches)):
            return
        partition = pa.Table.from_batches(buffered_batches)
        candidate_masks: dict[frozenset[str], pa.ChunkedArray] = {}
        for bit, (set_id, columns) in enumerate(column_sets.items()):
            row_mask = pc.not_equal(pc.bit_wise_and(partition["due"], 1 << bit), 0)
            subset_masks = [
                mask
                for subset, mask in candidate_masks.items()
                if subset.issubset(columns)
            ]
            row_mask = reduce(pc.and_, subset_masks, row_mask)
            candidates = (
                partition
                if pc.all(row_mask).as_py()
                else partition.select(columns).filter(row_mask)
            )
            counts = candidates.group_by(columns, use_threads=False).aggregate(
                [([], "count_all")]
            )
            duplicates = counts.filter(pc.greater(counts["count_all"], 1))
            has_superset = any(
                set(columns) < set(other) for other in column_sets.values()
            )
            if (
                has_superset
                and not subset_masks
                and len(duplicates) < LOW_DUPLICATE_RATIO * len(candidates)
            ):
                candidate_masks[frozenset(columns)] = pc.is_in(
                    partition[anchor], duplicates[anchor]
                )
            value_arrays = {
                name: (
                    duplicates[name]
                    if name in columns
                    else pa.nulls(len(duplicates), partition[name].type)
                )
                for name in input_columns
            }
            set_ids = pa.repeat(pa.scalar(set_id, pa.int32()), len(duplicates))
            result = pa.table(
                {
                    **value_arrays,
                    "set_no": set_ids,
                    "row_count": duplicates["count_all"],
                }
            )
            yield from result.combine_chunks().to_batches()

    value_exprs = {field.name: _normalize_floats(field) for field in df.schema}
    filter_bitmask = bitmask([row_filters[set_id] for set_id in column_sets])
    schema = StructType(
        [StructField(field.name, field.dataType) for field in df.schema]
    )
    schema = schema.add("set_no", IntegerType()).add("row_count", LongType())
    return df.select(*alias_columns(**value_exprs, due=filter_bitmask)).mapInArrow(
        count_partition, schema
    )


def _normalize_floats(field: StructField) -> str:
    """Return SQL that normalizes signed zeros and NaNs, since Arrow compares floats bitwise."""
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return f"nanvl({field.name} + float(0), float('NaN'))"
    return field.name


def _referenced_columns(column_sets: ColumnSetsById) -> list[str]:
    return sorted(set().union(*column_sets.values()))
