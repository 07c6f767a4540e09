"""Blocking for the similarity join: group candidate sets without enumerating pairs.

Similar sets share some of their rarest shingles (prefix filtering: Chaudhuri, Ganti and Kaushik,
ICDE 2006). Each such shingle maps to an anchor (`home`), the lowest-numbered set with it in its
prefix, so a cluster of similar sets maps to only one or two anchors however many shingles it
shares. Each anchor's sets are then split into size bands, since similar sets are close in size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from math import log
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from tableproof.functions.expressions import alias_columns
from tableproof.llm.jaccard.shingles import ShingleFrequencyOrder, JaccardSimilarity
from tableproof.llm.support.arrays import (
    list_array,
    lengths_to_offsets,
    iter_python_rows,
)
from tableproof.llm.support.frames import (
    Columns,
    add_columns,
    iter_batch_slices,
    map_partitions,
    map_sorted_partitions,
)
from tableproof.llm.support.storage import CheckpointStore
from tableproof.operators.joins import lookup_join

_NUM_COUNTER_RANGES = 256
# Band width on a log scale, as a multiple of the maximum size ratio between similar sets.
_BAND_WIDTH = 4


@dataclass(frozen=True)
class BlockingTables:
    """Checkpointed tables in which every pair of similar texts shares at least one block."""

    # One row per distinct text: `digest`, `number`, `size`, `copies` and the minimum id, `first_id`.
    sets: DataFrame
    # Block membership: `block`, `number` and `size`.
    members: DataFrame
    # The `number` and `text` of each member.
    texts: DataFrame


def build_blocking_tables(
    texts: DataFrame, similarity: JaccardSimilarity, checkpoints: CheckpointStore
) -> BlockingTables:
    """Build the blocking tables from `texts`, which has each document's `id`, `digest` and `text`."""
    sets = checkpoints.store(_compute_prefixes(texts, similarity))
    postings = sets.selectExpr("number", "explode(prefix) AS shingle")
    shingle_stats = postings.groupBy("shingle").agg(
        *alias_columns(home="min(number)", sets="count(*)")
    )
    anchors = checkpoints.store(shingle_stats.filter("sets > 1").drop("sets"))
    shared_postings = lookup_join(postings, anchors, "shingle", "inner")
    candidates = checkpoints.store(_find_candidates(shared_postings, sets, similarity))
    distinct_texts = texts.select("digest", "text").dropDuplicates(["digest"])
    return BlockingTables(
        sets.drop("prefix"),
        checkpoints.store(_assign_blocks(candidates, similarity)),
        checkpoints.store(
            distinct_texts.join(candidates, "digest").select("number", "text")
        ),
    )


def _compute_prefixes(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    broadcast_order = texts.sparkSession.sparkContext.broadcast(
        _count_shingle_frequencies(texts, similarity)
    )

    def compute_sizes_and_prefixes(text_batch: pa.Array) -> Columns:
        sets = similarity.shingle_sets(text_batch)
        prefixes = [
            broadcast_order.value.first(
                shingles, similarity.prefix_length(len(shingles))
            )
            for shingles in sets
        ]
        prefix_column = list_array(
            np.concatenate(prefixes), lengths_to_offsets(map(len, prefixes))
        )
        return list(map(len, sets)), prefix_column

    return (
        add_columns(
            texts,
            ["text"],
            compute_sizes_and_prefixes,
            "size bigint, prefix array<bigint>",
        )
        .groupBy("digest")
        .agg(
            *alias_columns(first_id="min(id)", copies="count(*)"),
            *alias_columns(size="first(size)", prefix="first(prefix)"),
        )
        .withColumn("number", monotonically_increasing_id())
    )


def _count_shingle_frequencies(
    texts: DataFrame, similarity: JaccardSimilarity
) -> ShingleFrequencyOrder:
    """Count shingles across all texts. Each task emits a bounded number of counters."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(2**ShingleFrequencyOrder.BITS, np.int64)
        for (text_batch,) in iter_batch_slices(batches):
            np.add.at(
                counts,
                ShingleFrequencyOrder.counters(
                    np.concatenate(similarity.shingle_sets(text_batch))
                ),
                1,
            )
        ranges = counts.astype(np.float32).reshape(_NUM_COUNTER_RANGES, -1)
        nonempty_range_ids = np.flatnonzero(ranges.any(axis=1))
        yield nonempty_range_ids, [
            ranges[range_id].tobytes() for range_id in nonempty_range_ids
        ]

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for range_id, rows in groupby(iter_python_rows(batches), itemgetter(0)):
            total = sum(
                np.frombuffer(counts, np.float32).astype(np.int64) for _, counts in rows
            )
            yield [range_id], [total.tobytes()]

    schema = "number int, counts binary"
    totals = np.zeros(2**ShingleFrequencyOrder.BITS, np.int64)
    partial_counts = map_partitions(texts.select("text"), count_partition, schema)
    for range_id, counts in map_sorted_partitions(
        partial_counts, ["number"], merge_counts, schema
    ).collect():
        totals.reshape(_NUM_COUNTER_RANGES, -1)[range_id] = np.frombuffer(
            counts, np.int64
        )
    return ShingleFrequencyOrder(totals)


def _find_candidates(
    shared_postings: DataFrame, sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the sets with enough shared prefix shingles to match, and their anchors (`homes`).

    Two similar sets share at least `needed` prefix shingles but need only one anchor in common.
    Each can therefore prune anchors that together cover fewer than half that many. This avoids
    candidates from coincidentally shared phrases, which grow quadratically with corpus size.
    """
    ascending_count_window = "OVER (PARTITION BY number ORDER BY count, home DESC)"
    return (
        shared_postings.groupBy("number", "home")
        .count()
        .join(sets.select("number", "digest", "size"), "number")
        .select(
            "*",
            *alias_columns(needed=similarity.least_shared_prefix_sql("size")),
            *alias_columns(so_far=f"sum(count) {ascending_count_window}"),
        )
        .filter("2 * so_far >= needed")
        .groupBy("number", "digest", "size", "needed")
        .agg(*alias_columns(homes="collect_list(home)", total="max(so_far)"))
        .filter("total >= needed")
    )


def _assign_blocks(candidates: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Assign candidates to blocks keyed by anchor and size band.

    Each anchor is remapped to its own lowest anchor, which merges a cluster's many small blocks.
    A set belongs to the band for its own size and the band for its smallest possible match.
    """
    anchor_mapping = candidates.selectExpr(
        "number AS home", "array_min(homes) AS moved_to"
    )
    set_anchors = candidates.selectExpr("number", "size", "explode(homes) AS home")
    band_width = max(_BAND_WIDTH * log(1 / similarity.threshold), 0.01)
    min_band, max_band = (
        f"floor(ln({size}) / {band_width}D)"
        for size in (similarity.least_overlap_sql("size"), "size")
    )
    banded = lookup_join(set_anchors, anchor_mapping, "home").selectExpr(
        "*", f"explode(sequence({min_band}, {max_band})) AS band"
    )
    block_expr = "xxhash64(coalesce(moved_to, home), band) AS block"
    return banded.selectExpr(block_expr, "number", "size").distinct()
