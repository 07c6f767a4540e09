"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tableproof.llm.jaccard.join import (
    TilingConfig,
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from tableproof.llm.jaccard.shingles import JaccardSimilarity
from tableproof.llm.jaccard.tiles import (
    build_bitmaps,
    find_similar_set_pairs,
    overlap_upper_bounds,
)
from tableproof.llm.plans.duplicates import NEAR_DUPLICATES_SQL, find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    create_documents_df,
    make_near_duplicate,
    generate_text,
)
from tests.support import assert_same_rows, query

SET_STRATEGY = st.sets(st.integers(0, 300), min_size=1).map(sorted).map(np.uint64)


def shingles(text, size=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def all_links(texts, similarity=JaccardSimilarity()):
    sets = [shingles(text, similarity.words) for text in texts]
    return {
        (a, b): len(sets[a] & sets[b])
        for a, b in combinations(range(len(sets)), 2)
        if sets[a]
        and len(sets[a] & sets[b]) >= similarity.threshold * len(sets[a] | sets[b])
    }


def assert_matches_brute_force(spark, rows, **options):
    components = [{index} for index in range(len(rows))]
    for a, b in all_links([text for _, text in rows]):
        for index in (merged := components[a] | components[b]):
            components[index] = merged
    expected = [
        (
            *row,
            len(shingles(row[1])),
            min({rows[n][0] for n in component} - {None}, default=None),
        )
        for row, component in zip(rows, components)
    ]
    actual = collect_and_check_passthrough(
        group_near_duplicates(create_documents_df(spark, rows), **options)
    )
    assert Counter(
        (r.doc_id, r.text, r.n_shingles, r.component_id) for r in actual
    ) == Counter(expected)


def make_near_duplicate_clusters():
    """Generate near-duplicates around the threshold, a chain of prefixes, and texts sharing boilerplate."""
    rng = random.Random(1)
    base_text = generate_text(1, 150)
    chain_words = generate_text(2, 900).split()
    return [
        *(make_near_duplicate(base_text, n, rng.randint(1, 5)) for n in range(90)),
        *(" ".join(chain_words[: int(20 * 1.2**n)]) for n in range(21)),
        *(
            f"{generate_text(100 + n, rng.randint(1, 20))} {generate_text(3, 40)}"
            for n in range(40)
        ),
    ]


@given(SET_STRATEGY, SET_STRATEGY)
def test_bitmaps_never_underestimate_overlap(a, b):
    bitmaps = build_bitmaps([a, b])
    (bound,) = overlap_upper_bounds(bitmaps[:1], bitmaps[1], len(a) + len(b))
    assert bound >= len(np.intersect1d(a, b))


def test_bitmaps_prune_unrelated_sets_and_spanning_mode_skips_redundant_pairs():
    sets = list(
        np.sort(np.random.default_rng(0).integers(0, 2**63, (20, 500), np.uint64))
    )
    bitmaps = build_bitmaps(sets)
    assert (
        not JaccardSimilarity()
        .links(overlap_upper_bounds(bitmaps[1:], bitmaps[0], 1000), 1000)
        .any()
    )
    cluster = [np.delete(sets[0], n) for n in range(50)]
    sides = np.zeros(50, int)
    assert (
        len(
            list(
                find_similar_set_pairs(
                    cluster, sides, JaccardSimilarity(), spanning=True
                )
            )
        )
        == 49
    )
    assert (
        len(
            list(
                find_similar_set_pairs(
                    cluster, sides, JaccardSimilarity(), spanning=False
                )
            )
        )
        == 50 * 49 // 2
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    def make_prefix(seed, n_shingles):
        return " ".join(generate_text(seed, 200).split()[: n_shingles + 4])

    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            make_prefix(1, 100),
            make_prefix(1, 75),
            make_prefix(2, 100),
            make_prefix(2, 74),
        ),
        *(
            "Two Words",
            "two\t\nwords ",
            "two words more",
            "Été",
            "été",
            "two\u00a0words",
        ),
    ]
    duplicate_id_rows = [
        (None, generate_text(3, 50)),
        (None, generate_text(4, 50)),
        (90, generate_text(4, 51)),
        (90, generate_text(5, 50)),
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts), *duplicate_id_rows, duplicate_id_rows[-1]]
    )


@pytest.mark.usefixtures("as_if_large")
def test_tiling_large_clusters_preserves_connected_components(spark):
    rows = list(
        enumerate([*make_near_duplicate_clusters(), *[generate_text(9, 30)] * 70])
    )
    assert_matches_brute_force(spark, rows, tiling=TilingConfig(sets=8, shingles=1000))


@pytest.mark.parametrize(
    "similarity", [JaccardSimilarity(), JaccardSimilarity(2, Fraction(1, 2))]
)
def test_finds_all_similar_pairs_of_distinct_texts(spark, similarity):
    texts = list(dict.fromkeys(make_near_duplicate_clusters()))
    documents_df = create_documents_df(spark, enumerate(texts * 2))
    pairs = find_similar_pairs(
        documents_df, similarity, tiling=TilingConfig(sets=16)
    ).collect()
    expected = [
        (*pair, overlap) for pair, overlap in all_links(texts, similarity).items()
    ]
    assert_same_rows([pair[:3] for pair in pairs], expected)
    assert all(similarity.threshold <= pair.jaccard <= 1 for pair in pairs)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    def make_similar_pair(seed):
        return [generate_text(seed, 60), generate_text(seed, 61)]

    rows = [
        *zip((5, 3, 3, None), [*make_similar_pair(1), *reversed(make_similar_pair(1))]),
        *zip((None, None), make_similar_pair(2)),
        *zip((7, 7), make_similar_pair(3)),
        *((8, None), (9, None), (9, None), (10, generate_text(4, 60))),
    ]
    documents_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    ids = [row.doc_id for row in collect_and_check_passthrough(deduplicated_df)]
    assert Counter(ids) == Counter([3, None, 7, 8, 9, 10])


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_sample_documents_match_reference(spark, sample_folder):
    actual = find_near_duplicates(spark, sample_folder).collect()
    assert_same_rows(actual, query(sample_folder, NEAR_DUPLICATES_SQL))
