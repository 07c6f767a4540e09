"""Tests for exact vector search against brute-force pairwise scoring."""

from math import inf, nan

import numpy as np
import pytest

from tableproof.llm.plans.search import NEAREST_EMBEDDINGS_SQL, find_nearest_embeddings
from tableproof.llm.vector_search import IndexBlock, build_index, search
from tests.support import assert_same_rows, query, collect_sorted_rows

SCHEMA = "vec_id bigint, embedding array<bigint>"


def brute_force_top_k(queries, vectors, k):
    for query_id, query_vector in queries:
        scored = [
            (-sum(x * y for x, y in zip(query_vector, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        for rank, (distance, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -distance


@pytest.mark.parametrize("bits", [1, 6])
def test_distance_bounds_hold_and_prune_most_reads(bits):
    vectors = np.random.default_rng(0).integers(-100, 100, (3000, 32))
    block = IndexBlock.approximate(np.arange(3000), vectors, bits)
    row_indices = np.arange(3000)
    for query_vector, (lower, upper) in zip(vectors[:20], block.bounds(vectors[:20])):
        distances = -(vectors @ query_vector)
        ids, _, n_reads = block.nearest(query_vector, row_indices, lower, upper, 5)
        assert (lower <= distances).all() and (distances <= upper).all()
        assert ids.tolist() == np.argsort(distances, kind="stable")[:5].tolist()
        assert bits == 1 or n_reads < 60


def test_running_top_k_merges_across_blocks_and_reduces_reads():
    vectors = np.random.default_rng(2).integers(-100, 100, (8000, 16))
    row_indices = np.arange(500)
    query_vector = vectors[0]
    top_k = None
    reads_with_top_k = 0
    baseline_reads = 0
    for ids in np.arange(8000).reshape(-1, 500):
        block = IndexBlock.approximate(ids, vectors[ids], 6)
        ((lower, upper),) = block.bounds(vectors[:1])
        nearest_ids, scores, n_reads = block.nearest(
            query_vector, row_indices, lower, upper, 5, top_k
        )
        top_k = (nearest_ids, scores)
        reads_with_top_k = reads_with_top_k + n_reads
        baseline_reads += block.nearest(query_vector, row_indices, lower, upper, 5)[2]
    assert (
        nearest_ids.tolist()
        == np.argsort(-(vectors @ query_vector), kind="stable")[:5].tolist()
    )
    assert reads_with_top_k < baseline_reads / 2


@pytest.mark.usefixtures("as_if_large")
def test_handles_ties_duplicates_ragged_and_large_vectors_across_tiles(table):
    random_vectors = np.random.default_rng(1).integers(-2, 3, (150, 4)).tolist()
    # The scores of these vectors are indistinguishable in double precision.
    large_vectors = [[2 * 10**9, 0, 0, 1], [2 * 10**9, 0, 0, 2], [2 * 10**9, 0, 0, 3]]
    vectors = list(
        enumerate(
            [
                *random_vectors,
                *[[2, 2, 2, 2]] * 70,
                [],
                [5],
                [1, 1, 1, 1, 9],
                *large_vectors,
            ]
        )
    )
    vectors += vectors[:1]
    invalid_rows = [
        (300, None),
        (301, [1, None]),
        (None, [9, 9, 9, 9]),
        (302, [2**62, 2**62]),
    ]
    queries = vectors[::9] + vectors[-7:]
    vectors_df = table(SCHEMA, *vectors, *invalid_rows).selectExpr(
        "*", "1 AS id", "2 AS block", "3 AS score"
    )
    index = build_index(vectors_df.repartition(5), bits=2)
    result_df = search(
        index,
        table(SCHEMA, *queries, *invalid_rows),
        4,
        skip_own_id=True,
        queries_per_task=7,
    )
    assert_same_rows(result_df.collect(), brute_force_top_k(queries, vectors, 4))


def test_handles_float_vectors_fewer_than_k_results_and_empty_inputs(table):
    vectors_df = table(
        "vec_id int, embedding array<float>", (1, [0.5]), (2, [-1.5]), (3, [nan])
    )
    index = build_index(vectors_df)
    assert collect_sorted_rows(search(index, table(SCHEMA, (1, [2])), 5)) == [
        (1, 1, 1, 1.0),
        (1, 2, 2, -3.0),
    ]
    assert search(index, table(SCHEMA), 5).collect() == []
    assert search(build_index(table(SCHEMA)), vectors_df, 5).collect() == []


def test_floors_components_and_drops_invalid_vectors(spark, table, tmp_path):
    rows = [
        (0, [1.0]),
        (1, [-0.001]),
        (2, [0.003]),
        (3, [inf]),
        (50, [nan]),
        (100, None),
    ]
    embeddings_df = table(
        "vec_id bigint, embedding array<float>", *rows, (4, [None]), (5, [3e38])
    )
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert collect_sorted_rows(find_nearest_embeddings(spark, str(tmp_path))) == [
        (0, 1, 2, 0),
        (0, 2, 1, -256),
    ]


def test_sample_embeddings_match_reference(spark, sample_folder):
    actual = find_nearest_embeddings(spark, sample_folder).collect()
    assert_same_rows(actual, query(sample_folder, NEAREST_EMBEDDINGS_SQL))
