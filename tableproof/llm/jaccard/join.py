"""Near-duplicate detection and deduplication by Jaccard similarity of shingle sets.

Blocks of candidate sets are split into chunks of bounded weight, and each tile compares a chunk
with itself or with another chunk. Nothing is capped or sampled, so no similar pair is missed;
the only approximation is that shingles are represented by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct

from tableproof.functions.expressions import alias_columns, quoted
from tableproof.functions.numbers import ceil_div
from tableproof.llm.jaccard.blocks import BlockingTables, build_blocking_tables
from tableproof.llm.jaccard.shingles import JaccardSimilarity
from tableproof.llm.jaccard.tiles import find_pairs_in_tiles
from tableproof.llm.support.arrays import iter_python_rows
from tableproof.llm.support.frames import (
    Columns,
    content_digest,
    join_by_text_digest,
    map_partitions,
    map_sorted_partitions,
    text_bytes,
    temp_column_name,
)
from tableproof.llm.support.storage import (
    CheckpointStore,
    checkpoint_result,
    working_steps,
)
from tableproof.operators.components import connected_components, union_find
from tableproof.operators.joins import lookup_join


@dataclass(frozen=True)
class TilingConfig:
    """Limits on the average number of sets and shingles per chunk. Neither affects the result."""

    sets: int = 1024
    shingles: int = 1 << 20


def group_near_duplicates(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    doc_id: str = "doc_id",
    text: str = "text",
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the minimum id in the document's connected component.

    A text that is null or has no words matches nothing, not even its exact duplicates. Rows that
    share an id are each evaluated on their own text. Null ids are ignored when taking the
    minimum, so `component_id` is null only if every id in the component is null.
    """
    clusters = _cluster_texts(documents, similarity, doc_id, text, tiling)
    clustered_docs = join_by_text_digest(
        documents, text, clusters.select("digest", "n_shingles", "component_id")
    )
    component_id_expr = f"if(n_shingles = 0, {quoted(doc_id)}, component_id)"
    return clustered_docs.withColumn("component_id", expr(component_id_expr))


def drop_near_duplicates(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    doc_id: str = "doc_id",
    text: str = "text",
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Keep exactly one row, with the minimum id, from each `group_near_duplicates` cluster.

    Ties on id are broken by text digest. Rows without words are only deduplicated on id and
    text.
    """
    clusters = _cluster_texts(documents, similarity, doc_id, text, tiling)
    cluster_col = temp_column_name("group")
    representatives = clusters.filter("leads").select(
        "digest", struct("n_shingles", "component_id", "copies").alias(cluster_col)
    )
    retained_docs = join_by_text_digest(documents, text, representatives).filter(
        f"{cluster_col}.n_shingles = 0 OR {cluster_col}.component_id <=> {quoted(doc_id)}"
    )
    deduplicated_docs = retained_docs.filter(
        f"{cluster_col}.copies > 1"
    ).dropDuplicates([doc_id, text])
    return (
        retained_docs.filter(f"{cluster_col}.copies = 1")
        .union(deduplicated_docs)
        .drop(cluster_col)
    )


def find_similar_pairs(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    doc_id: str = "doc_id",
    text: str = "text",
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return all similar pairs of distinct texts as `left_id`, `right_id`, `overlap` and `jaccard`.

    Each text is identified by the minimum id among its exact duplicates. A large cluster of near
    duplicates produces a quadratic number of pairs; `group_near_duplicates` avoids that cost.
    """
    with working_steps(documents.sparkSession) as checkpoints:
        blocks = build_blocking_tables(
            _select_texts_with_digest(documents, doc_id, text), similarity, checkpoints
        )
        pairs = _TiledSimilarityJoin(
            blocks, similarity, tiling, checkpoints
        ).all_links()
        for side in "ab":
            side_columns = alias_columns(
                **{side: "number", f"{side}_id": "first_id", f"{side}_size": "size"}
            )
            pairs = checkpoints.store(
                lookup_join(pairs, blocks.sets.select(*side_columns), side)
            )
        ids = alias_columns(
            left_id="if(b_id < a_id, b_id, a_id)",
            right_id="if(b_id < a_id, a_id, b_id)",
        )
        jaccard = alias_columns(jaccard="overlap / (a_size + b_size - overlap)")
        return checkpoint_result(pairs.select(*ids, "overlap", *jaccard))


def _select_texts_with_digest(
    documents: DataFrame, doc_id: str, text: str
) -> DataFrame:
    content = text_bytes(text)
    return documents.select(
        *alias_columns(id=quoted(doc_id), digest=content_digest(content), text=content)
    )


def _cluster_texts(
    documents: DataFrame,
    similarity: JaccardSimilarity,
    doc_id: str,
    text: str,
    tiling: TilingConfig,
) -> DataFrame:
    """Return `n_shingles`, `copies`, `component_id` and `leads` for each distinct text.

    `leads` is true if the text is its cluster's representative.
    """
    with working_steps(documents.sparkSession) as checkpoints:
        blocks = build_blocking_tables(
            _select_texts_with_digest(documents, doc_id, text), similarity, checkpoints
        )
        edges = _TiledSimilarityJoin(
            blocks, similarity, tiling, checkpoints
        ).spanning_links()
        sets = checkpoints.store(
            blocks.sets.join(_find_connected_components(edges), "number", "left")
        )
        matched_sets = sets.filter("component IS NOT NULL")
        representatives = matched_sets.groupBy("component").agg(
            *alias_columns(
                leader="min(struct(first_id IS NULL AS unnamed, first_id, digest))"
            )
        )
        clustered_sets = lookup_join(
            matched_sets, checkpoints.store(representatives), "component"
        ).unionByName(sets.filter("component IS NULL"), allowMissingColumns=True)
        output_columns = alias_columns(
            n_shingles="size",
            component_id="coalesce(leader.first_id, first_id)",
            leads="leader IS NULL OR leader.digest = digest",
        )
        return checkpoint_result(
            clustered_sets.select("digest", "copies", *output_columns)
        )


def _find_connected_components(pairs: DataFrame) -> DataFrame:
    """Return the `component` of each matched `number`. The final, bounded step runs in one task."""

    def run_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        labels = union_find(iter_python_rows(batches))
        yield list(labels), list(labels.values())

    components = connected_components(
        pairs.select("a", "b"),
        finish=lambda edges: map_partitions(
            edges.coalesce(1), run_union_find, "node bigint, label bigint"
        ),
    )
    return components.select(*alias_columns(number="node"), "component")


@dataclass(frozen=True)
class _TiledSimilarityJoin:
    blocks: BlockingTables
    similarity: JaccardSimilarity
    tiling: TilingConfig
    steps: CheckpointStore

    def all_links(self) -> DataFrame:
        members = self.blocks.members.withColumn("settled", lit(False))
        edges = self._compare(self._crossed(self._chunked(members)), spanning=False)
        canonical_edges = edges.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b", "overlap"
        )
        return self.steps.store(canonical_edges.distinct())

    def spanning_links(self) -> DataFrame:
        """Return enough edges to span every connected component.

        Comparing all chunk pairs in a large block is quadratic in its size, so each chunk is
        first compared with the next, which connects most of a cluster. The block's largest
        component is then marked `settled` and compared only with the sets outside it.
        """
        members = self.blocks.members.withColumn("settled", lit(False))
        chunked = self._chunked(members)
        large_blocks = chunked.filter("chunks > 2")
        if large_blocks.isEmpty():
            return self._compare(self._crossed(chunked), spanning=True)
        ring_tiles = large_blocks.selectExpr(
            "*", "explode(array(chunk, (chunk + 1) % chunks)) AS low"
        )
        initial_edges = self.steps.store(
            self._compare(
                ring_tiles.selectExpr("*", "low AS high", "0 AS side"), spanning=True
            )
        )
        member_components = self.steps.store(
            large_blocks.select("block", "number", "size").join(
                _find_connected_components(initial_edges), "number", "left"
            )
        )
        component_sizes = (
            member_components.filter("component IS NOT NULL")
            .groupBy("block", "component")
            .count()
        )
        largest_components = component_sizes.groupBy("block").agg(
            *alias_columns(largest="max_by(component, count)")
        )
        flagged_members = lookup_join(
            member_components, self.steps.store(largest_components), "block"
        ).selectExpr(
            "block", "number", "size", "coalesce(component = largest, false) AS settled"
        )
        remaining_chunks = chunked.filter("chunks <= 2").unionByName(
            self._chunked(flagged_members)
        )
        return initial_edges.union(
            self._compare(self._crossed(remaining_chunks), spanning=True)
        )

    def _chunked(self, members: DataFrame) -> DataFrame:
        """Hash-partition each block into `chunks`. Members not `settled` go in the first `open`."""
        weight = f"greatest(size * {self.tiling.sets}, {self.tiling.shingles})"
        capacity = self.tiling.sets * self.tiling.shingles
        chunk_count_exprs = {
            kind: ceil_div(
                f"sum(if({condition}, least({weight}, {capacity}), 0))", capacity
            )
            for kind, condition in (("open", "NOT settled"), ("closed", "settled"))
        }
        block_sizes = members.groupBy("block").agg(
            *alias_columns(**chunk_count_exprs, members="count(*)")
        )
        active_blocks = self.steps.store(
            block_sizes.filter("members > 1 AND open > 0").drop("members")
        )
        hash_expr = "xxhash64(block, number)"
        return lookup_join(members, active_blocks, "block", "inner").selectExpr(
            "*",
            "open + closed AS chunks",
            f"if(settled, open + pmod({hash_expr}, closed), pmod({hash_expr}, open)) AS chunk",
        )

    @staticmethod
    def _crossed(chunked: DataFrame) -> DataFrame:
        """Replicate each member to every tile of its chunk, unless both chunks are `settled`."""
        other_chunks_expr = (
            "explode(sequence(0L, if(settled, open, chunks) - 1)) AS other"
        )
        return chunked.selectExpr("*", other_chunks_expr).selectExpr(
            "*",
            "least(chunk, other) AS low",
            "greatest(chunk, other) AS high",
            "int(sign(chunk - other)) AS side",
        )

    def _compare(self, tile_members: DataFrame, spanning: bool) -> DataFrame:
        similarity = self.similarity
        keyed_members = tile_members.selectExpr(
            "concat_ws(' ', block, low, high) AS tile", "number", "side"
        )
        return map_sorted_partitions(
            keyed_members.join(self.blocks.texts, "number").select(
                "text", "tile", "number", "side"
            ),
            ["tile"],
            lambda batches: find_pairs_in_tiles(batches, similarity, spanning),
            "a bigint, b bigint, overlap bigint",
        )
