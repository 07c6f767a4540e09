"""Tests for substring deduplication against a brute-force sliding-window count."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tableproof.llm.plans.duplicates import find_repeated_passages
from tableproof.llm.repeats.anchors import find_anchor_ranges
from tableproof.llm.repeats.dedup import ShardingConfig, remove_repeated_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    create_documents_df,
    make_near_duplicate,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_same_rows, collect_by_key


def brute_force_repeats(texts, length):
    """Yield each text's repeated spans and the bytes remaining after their removal."""
    encoded_texts = [(text or "").encode() for text in texts]
    windows = [
        [encoded[i : i + length] for i in range(len(encoded) - length + 1)]
        for encoded in encoded_texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for data, doc_windows in zip(encoded_texts, windows):
        removal_mask = bytearray(len(data))
        for i in (i for i, window in enumerate(doc_windows) if counts[window] > 1):
            removal_mask[i : i + length] = b"\1" * length
        spans, retained, start = [], b"", 0
        for is_removed, run in groupby(removal_mask):
            end = start + len(list(run))
            spans += [(start, end)] * is_removed
            retained = retained + data[start:end] * (not is_removed)
            start = end
        yield tuple(spans), retained


def assert_matches_brute_force(spark, rows, length, **options):
    result_df = remove_repeated_substrings(
        create_documents_df(spark, rows), length, whole_characters=False, **options
    )
    actual = collect_and_check_passthrough(result_df)
    expected = brute_force_repeats([text for _, text in rows], length)
    assert Counter(
        (row.doc_id, row.text, tuple(map(tuple, row.repeated_spans)), bytes(row.kept))
        for row in actual
    ) == Counter((*row, *output) for row, output in zip(rows, expected))


@given(
    st.lists(st.text("ab", max_size=30), max_size=4),
    st.integers(2, 8),
    st.integers(1, 8),
)
def test_identical_windows_share_a_repeated_anchor(texts, length, spacing):
    anchor_ranges = find_anchor_ranges(
        pa.array(texts, pa.string()), length, min(spacing, length)
    )
    occurrences_by_window = {}
    for doc_index, (text, doc_ranges) in enumerate(
        zip(texts, anchor_ranges.to_pylist())
    ):
        starts = [
            (i, span) for span in doc_ranges for i in range(span["start"], span["stop"])
        ]
        assert [i for i, _ in starts] == list(range(len(text) - length + 1))
        for i, anchor_range in starts:
            occurrences_by_window.setdefault(text[i : i + length], []).append(
                (doc_index, *anchor_range.values())
            )
    for occurrences in occurrences_by_window.values():
        assert len({anchor for _, anchor, *_ in occurrences}) == 1
        assert len(occurrences) == 1 or len(set(occurrences)) > 1 or occurrences[0][-1]


def test_handles_edge_case_rows_and_min_length_boundary(spark):
    long, short, left, right = (
        generate_text(seed, 60).replace("é", "e") for seed in range(4)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"<{long[:200]}>", f"[{long[:200]}]", f"<{short[:199]}>", f"[{short[:199]}]"),
        # These would match if a substring could cross document boundaries.
        *(left[:150], right[:150], left[:150] + right[:150]),
        *(
            "y" * 200,
            "z" * 201,
            f"{generate_text(5, 50)} and again {generate_text(5, 50)}",
        ),
    ]
    duplicate_id_rows = [
        (None, generate_text(6, 80)),
        (None, generate_text(7, 80)),
        (0, generate_text(8, 80)),
    ]
    assert_matches_brute_force(
        spark,
        [*enumerate(texts), *duplicate_id_rows, *[(9, generate_text(9, 80))] * 2],
        200,
    )


@pytest.mark.usefixtures("as_if_large")
def test_matches_brute_force_with_skew_repartitioning_and_external_sort(spark):
    rng = random.Random(1)
    shared_passage = generate_text(0, 12)
    base_text = generate_text(1, 60)
    texts = [
        *(
            f"{generate_text(100 + n, 6)} {shared_passage} {generate_text(200 + n, 6)}"
            for n in range(60)
        ),
        *(make_near_duplicate(base_text, n, 3) for n in range(30)),
        *("".join(rng.choices("ab", weights=(9, 1), k=120)) for _ in range(10)),
        *[generate_text(2, 40)] * 50,
    ]
    small_shard_config = ShardingConfig(
        shard_bytes=4000, memory_bytes=200_000, crowded_anchor=8, crowded_home=16
    )
    assert_matches_brute_force(
        spark, list(enumerate(texts)), 40, sharding=small_shard_config
    )


def test_removed_spans_expand_to_utf8_character_boundaries(spark):
    # The two texts differ in the first byte of one character and in the last of another.
    rows = [(1, "aé-shared words-éb"), (2, "c©-shared words-èd")]
    actual = collect_by_key(
        remove_repeated_substrings(create_documents_df(spark, rows), 10), "doc_id"
    )
    assert [bytes(actual[doc_id].kept) for doc_id in (1, 2)] == [b"ab", b"cd"]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(create_documents_df(spark, [])).collect() == []


def test_sample_documents_match_reference(spark, sample_folder):
    rows = read_stored_rows(sample_folder, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size := len(text.encode()),
            size - len(retained),
            len(spans),
            sha256(retained).hexdigest(),
        )
        for (doc_id, text), (spans, retained) in zip(
            rows, brute_force_repeats([text for _, text in rows], 200)
        )
    ]
    assert_same_rows(find_repeated_passages(spark, sample_folder).collect(), expected)
