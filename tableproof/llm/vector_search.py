"""Exact top-k inner product search using vector-approximation files (VA-files).

Each vector component is quantized to a cell index. The cells alone give lower and upper bounds on
a query's score. Distance is the negated score, so a scan of the exact vectors in ascending order
of distance lower bound can stop as soon as the next bound is worse than the k-th result (Weber,
Schek and Blott, VLDB 1998).
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import IntegralType

from tableproof.functions.expressions import alias_columns, quoted
from tableproof.llm.support.frames import (
    Columns,
    iter_batch_slices,
    map_partitions,
    ship_library,
)
from tableproof.llm.support.storage import checkpoint_result
from tableproof.operators.joins import shuffle_partitions

# Number of bounds (queries times vectors) held in memory at once.
_BOUNDS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class IndexBlock:
    """A block of exact vectors and their VA-file approximations."""

    ids: np.ndarray
    # Cell boundaries: cell `c` of dimension `d` spans `marks[c, d]` to `marks[c + 1, d]`.
    marks: np.ndarray
    cells: np.ndarray
    exact: np.ndarray

    @classmethod
    def approximate(cls, ids: np.ndarray, vectors: np.ndarray, bits: int) -> Self:
        """Quantize each dimension into `2**bits` cells of roughly equal frequency."""
        quantile_indices = (
            np.linspace(0, len(vectors) - 1, 2**bits + 1).round().astype(np.int64)
        )
        boundaries = np.sort(vectors, axis=0)[quantile_indices]
        cells = [
            np.searchsorted(edges[1:-1], values)
            for edges, values in zip(boundaries.T, vectors.T)
        ]
        return cls(ids, boundaries, np.stack(cells, axis=1).astype(np.uint8), vectors)

    @classmethod
    def from_bytes(cls, content: bytes) -> Self:
        """Deserialize a block written by `to_bytes`."""
        with np.load(io.BytesIO(content)) as arrays:
            return cls(**arrays)

    def to_bytes(self) -> bytes:
        """Serialize to a NumPy archive, downcasting integer vectors to the smallest lossless type."""
        buffer, exact = io.BytesIO(), self.exact
        if exact.dtype.kind == "i":
            exact = exact.astype(np.min_scalar_type(-np.abs(exact).max() - 1))
        np.savez(buffer, ids=self.ids, marks=self.marks, cells=self.cells, exact=exact)
        return buffer.getvalue()

    def bounds(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, yield lower and upper bounds on its distance to every vector."""
        boundaries = self.marks.astype(np.float64)
        low, high = (
            np.take_along_axis(edges, self.cells, 0)
            for edges in (boundaries[:-1], boundaries[1:])
        )
        # Widen cells by more than the worst rounding error so the bounds hold in floating point.
        tolerance = (
            8
            * boundaries.shape[1]
            * np.finfo(np.float64).eps
            * np.abs(boundaries).max(axis=0)
        )
        centres = (low + high) / 2
        radii = (high - low) / 2 + tolerance
        batch_size = max(1, _BOUNDS_PER_BATCH // len(self.ids))
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size].astype(np.float64)
            estimates = -batch @ centres.T
            margins = np.abs(batch) @ radii.T
            yield from zip(estimates - margins, estimates + margins)

    def nearest(
        self,
        query: np.ndarray,
        candidates: np.ndarray,
        lower: np.ndarray,
        upper: np.ndarray,
        k: int,
        previous_top_k: tuple[np.ndarray, np.ndarray] | None = None,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top `k` ids and scores among the candidate rows, and the number of vectors read.

        `previous_top_k` holds ids and scores from other blocks. They are merged into the result
        and allow most candidates to be pruned without being read.
        """
        ids, scores = previous_top_k or (self.ids[:0], query[:0])
        distances, n_read = -scores, 0
        if len(ids) == k:
            candidates = candidates[lower[candidates] <= distances[-1]]
        if len(candidates) > k:
            candidates = candidates[
                lower[candidates] <= np.partition(upper[candidates], k - 1)[k - 1]
            ]
        candidates = candidates[np.argsort(lower[candidates])]
        while n_read < len(candidates) and (
            len(ids) < k or lower[candidates[n_read]] <= distances[-1]
        ):
            batch = candidates[n_read : n_read + max(k, n_read // 2)]
            ids = np.append(ids, self.ids[batch])
            distances = np.append(distances, -(self.exact[batch] @ query))
            top_k = np.lexsort((ids, distances))[:k]
            ids = ids[top_k]
            distances = distances[top_k]
            n_read = n_read + len(batch)
        return ids, -distances, n_read


def build_index(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    bits: int = 6,
) -> DataFrame:
    """Build a VA-file index with one row per block of vectors, without a shuffle.

    The index is a regular table that can be saved and searched later. Integer vectors are scored
    exactly, and others in double precision. A row is skipped if its id, vector or any component
    is null or non-finite, or if its squared norm would overflow. Shorter vectors are treated as
    zero-padded.
    """
    if not 1 <= bits <= 8:
        raise ValueError(f"a cell number takes 1 to 8 bits, not {bits}")
    numeric_type = _infer_numeric_type(vectors, vector_col)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch_vectors, ids in iter_batch_slices(batches):
            n_dims = max(1, batch_vectors.value_lengths().to_numpy().max())
            block = IndexBlock.approximate(
                ids.to_numpy(), _to_matrix(batch_vectors, n_dims), bits
            )
            yield [block.to_bytes()], [len(ids)], [numeric_type == "bigint"]

    schema = "content binary, n_vectors bigint, is_integral boolean"
    blocks = map_partitions(
        _filter_valid_vectors(vectors, id_col, vector_col, numeric_type),
        build_blocks,
        schema,
    )
    return checkpoint_result(blocks.withColumn("block", monotonically_increasing_id()))


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    query_id_col: str = "vec_id",
    vector_col: str = "embedding",
    skip_own_id: bool = False,
    queries_per_task: int = 4096,
    blocks_per_task: int = 8,
) -> DataFrame:
    """Return up to `k` top-scoring matches per query as `query_id`, `rank`, `vec_id`, `score`.

    Ties are broken by the smaller id. Queries are validated like indexed vectors, and neither
    side is deduplicated. Each task searches a few blocks for one batch of queries, so neither
    side has to fit in memory. A task keeps a running top `k` per query across its blocks and
    emits only the final results.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    ship_library(index.sparkSession)
    n_blocks, has_floats = index.selectExpr(
        "greatest(count(*), 1)", "any(NOT is_integral)"
    ).first()
    numeric_type = "double" if has_floats else _infer_numeric_type(queries, vector_col)
    valid_queries = _filter_valid_vectors(
        queries, query_id_col, vector_col, numeric_type
    )
    keyed_queries = checkpoint_result(
        valid_queries.withColumn("query", monotonically_increasing_id())
    )
    n_batches = ceil(keyed_queries.count() / queries_per_task) or 1
    shards_for_parallelism = ceil(shuffle_partitions(index.sparkSession) / n_batches)
    n_shards = max(
        ceil(n_blocks / blocks_per_task), min(n_blocks, shards_for_parallelism)
    )

    def search_tile(blocks: pa.Table, batch: pa.Table) -> pa.Table:
        return _search_tile(blocks, batch, k, skip_own_id)

    block_side = index.selectExpr(
        "*",
        f"explode(sequence(0L, {n_batches - 1})) AS batch",
        f"{_hash_bucket('block', n_shards)} AS shard",
    )
    query_side = keyed_queries.selectExpr(
        "*",
        f"{_hash_bucket('query', n_batches)} AS batch",
        f"explode(sequence(0L, {n_shards - 1})) AS shard",
    )
    tiles = block_side.groupBy("batch", "shard").cogroup(
        query_side.groupBy("batch", "shard")
    )
    tile_top_k = tiles.applyInArrow(
        search_tile,
        f"query bigint, query_id bigint, vec_id bigint, score {numeric_type}",
    )
    rank = "row_number() OVER (PARTITION BY query ORDER BY score DESC, vec_id) AS rank"
    return tile_top_k.selectExpr("query_id", rank, "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _hash_bucket(column: str, n_buckets: int) -> str:
    return f"pmod(xxhash64({column}), {n_buckets})"


def _infer_numeric_type(df: DataFrame, vector_col: str) -> str:
    element_type = df.select(quoted(vector_col)).schema[0].dataType.elementType
    return "bigint" if isinstance(element_type, IntegralType) else "double"


def _filter_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, numeric_type: str
) -> DataFrame:
    """Drop rows with a null id or a squared norm that is null, non-finite or too large.

    An inner product never exceeds the larger squared norm, so this one check prevents overflow
    and also catches null or non-finite components.
    """
    typed_df = df.select(
        *alias_columns(
            vector=f"CAST({quoted(vector_col)} AS array<{numeric_type}>)",
            id=f"bigint({quoted(id_col)})",
        )
    )
    squared_norm = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
    max_squared_norm = "9.2e18" if numeric_type == "bigint" else "1e300"
    return typed_df.filter(f"id IS NOT NULL AND {squared_norm} < {max_squared_norm}")


def _to_matrix(vectors: pa.Array, n_dims: int) -> np.ndarray:
    """Zero-pad or truncate vectors to `n_dims`; truncated components would only multiply zeros."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=n_dims)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :n_dims]


def _search_tile(
    blocks: pa.Table, batch: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    query_vectors = batch["vector"].combine_chunks()
    query_ids = batch["id"].to_numpy()
    top_k = {}
    for content in blocks["content"] if len(batch) else ():
        block = IndexBlock.from_bytes(content.as_py())
        queries = _to_matrix(query_vectors, block.exact.shape[1])
        all_rows = np.arange(len(block.ids))
        for row, (lower, upper) in enumerate(block.bounds(queries)):
            candidates = (
                all_rows[block.ids != query_ids[row]] if skip_own_id else all_rows
            )
            top_k[row] = block.nearest(
                queries[row], candidates, lower, upper, k, top_k.get(row)
            )[:2]
    query_indices = []
    match_ids = []
    match_scores = []
    for row, (ids, scores) in top_k.items():
        query_indices += [row] * len(ids)
        match_ids += ids.tolist()
        match_scores += scores.tolist()
    query_keys = batch.select(["query", "id"]).take(pa.array(query_indices, pa.int64()))
    match_cols = [
        pa.array(match_ids, pa.int64()),
        pa.array(match_scores, query_vectors.type.value_type),
    ]
    return pa.table(
        [*query_keys.columns, *match_cols], ["query", "query_id", "vec_id", "score"]
    )
