"""Partition sizing for high-cardinality aggregations, with nearly as many groups as rows.

A plain `groupBy` works well for few groups. With many, partial aggregation builds a hash table in
each map task that reduces nothing and spills. Post-shuffle partitions are also sized by compressed
bytes, which are a poor proxy for the number of groups each task must hold.
"""

import math
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from tableproof.functions.expressions import (
    is_one_of,
    alias_columns,
    explode_structs,
    quoted,
    named_struct,
)
from tableproof.functions.hashing import row_hash
from tableproof.operators.joins import is_broadcastable, materialize_if_shuffle_join

ROWS_PER_TASK = 1_000_000

# The sample only selects each group's aggregation strategy; it never affects results.
_SAMPLE_FRACTION = 0.01

# Below this average group size, map-side partial aggregation barely reduces the row count.
_MIN_ROWS_TO_PREAGGREGATE = 5

# These types are either unhashable or allow equal values to have different hashes.
_UNHASHABLE_TYPE = re.compile("map<| collate ")


class CellExpressions(NamedTuple):
    """SQL expressions for a cell's kind (a low-cardinality integer), hash and size in bytes."""

    kind: str
    hashed: str
    size: str = "0"


def aggregate_in_partitions(
    rows: DataFrame, kind: str, keys: Sequence[str], /, **agg_exprs: str
) -> DataFrame:
    """Compute `rows.groupBy(*keys).agg(...)`, keeping task size bounded as the input grows.

    `kind` is a low-cardinality integer column in `keys`, such as the ID of a stacked column.
    Kinds with many small groups are shuffled without pre-aggregation into partitions of about
    `ROWS_PER_TASK` rows. Their hot keys, and all other kinds, are pre-aggregated before the shuffle.
    Large inputs are scanned three times and must be deterministic.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*map(quoted, keys)).agg(*alias_columns(**agg_exprs))

    if rows.isStreaming or is_broadcastable(rows):
        return aggregate(rows)
    rows, key_types = (
        materialize_if_shuffle_join(rows),
        rows.select(*map(quoted, keys)).dtypes,
    )
    hashable_keys = [
        quoted(key)
        for key, data_type in key_types
        if not _UNHASHABLE_TYPE.search(data_type)
    ]
    cell = CellExpressions(quoted(kind), row_hash(hashable_keys))
    max_groups = rows.sparkSession.sparkContext.defaultParallelism * ROWS_PER_TASK
    high_cardinality_stats = [
        estimate
        for estimate in estimate_group_stats(rows, [cell])
        if estimate.groups > min(estimate.rows / _MIN_ROWS_TO_PREAGGREGATE, max_groups)
    ]
    if sum(stats.groups for stats in high_cardinality_stats) <= ROWS_PER_TASK:
        return aggregate(rows)
    is_hot = is_one_of(
        cell.hashed,
        sorted(key_hash for stats in high_cardinality_stats for key_hash in stats.hot),
    )
    is_rare = f"{is_one_of(cell.kind, sorted(stats.kind for stats in high_cardinality_stats))} AND NOT {is_hot}"
    partition_count = choose_partition_count(
        rows.sparkSession, sum(stats.rows for stats in high_cardinality_stats)
    )
    rare_keys_df = rows.filter(is_rare).repartition(partition_count, *hashable_keys)
    return aggregate(rare_keys_df).union(aggregate(rows.filter(f"NOT ({is_rare})")))


def choose_partition_count(spark: SparkSession, rows: float) -> int:
    """Return a shuffle partition count that uses all cores and targets at most `ROWS_PER_TASK` rows each."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(rows / ROWS_PER_TASK / cores))


def estimate_group_stats(
    rows: DataFrame, cells: Sequence[CellExpressions]
) -> list[Row]:
    """Estimate `rows`, `groups`, `mean_size` and `hot` key hashes per cell `kind` from a sample.

    A key is hot if its rows alone would fill half a task. The number of unsampled groups is
    estimated from those sampled once and twice (Chao, Scandinavian Journal of Statistics, 1984).
    """
    sample_df = rows.sample(_SAMPLE_FRACTION, seed=0)
    group_counts_df = (
        sample_df.selectExpr(
            explode_structs(named_struct(**cell._asdict()) for cell in cells)
        )
        .groupBy("kind", "hashed")
        .agg(*alias_columns(times="count(*)", size="sum(size)"))
    )
    singletons = "double(count_if(times = 1))"
    doubletons = "count_if(times = 2)"
    unseen_groups = f"least({singletons} * {singletons} / (2 * {doubletons} + 2), {singletons} / {_SAMPLE_FRACTION}D)"
    is_hot = f"times >= {ROWS_PER_TASK * _SAMPLE_FRACTION / 2}"
    estimate_exprs = alias_columns(
        rows=f"sum(times) / {_SAMPLE_FRACTION}D",
        groups=f"count(*) + {unseen_groups}",
        mean_size="coalesce(sum(size), 0) / sum(times)",
        hot=f"sort_array(collect_list(hashed) FILTER (WHERE {is_hot}))",
    )
    return group_counts_df.groupBy("kind").agg(*estimate_exprs).collect()
