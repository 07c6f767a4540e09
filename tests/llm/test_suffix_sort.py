"""Tests for external suffix sorting against a brute-force in-memory sort."""

import os
import tracemalloc
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from tableproof.llm.repeats import external
from tableproof.llm.repeats.external import (
    ExternalPriorityQueue,
    PagedArray,
    SpillWorkspace,
)
from tableproof.llm.repeats.suffix_sort import sort_suffixes
from tests.llm.corpus import generate_text

BYTE_CHUNKS_STRATEGY = st.lists(
    st.sampled_from([b"a", b"b", b"ab", b"aab", b"\x00", b"\xff", b"banana"])
)


def make_paged_array(text, workspace):
    data = np.frombuffer(text, np.uint8)
    return PagedArray(
        (data[start : start + 100] for start in range(0, len(data), 100)), workspace
    )


def brute_force_suffix_sort(text, depth):
    suffix_array = sorted(range(len(text)), key=lambda position: text[position:])
    common_prefixes = (
        os.path.commonprefix([text[a:], text[b:]])
        for a, b in pairwise([len(text), *suffix_array])
    )
    return [
        (position, min(depth, len(prefix)))
        for position, prefix in zip(suffix_array, common_prefixes)
    ]


@settings(max_examples=150)
@given(
    pieces=BYTE_CHUNKS_STRATEGY,
    times=st.integers(1, 4),
    depth=st.sampled_from([1, 2, 7, 1000]),
    memory_bytes=st.sampled_from([600, 50_000, 1 << 24]),
)
def test_suffix_order_and_lcps_match_brute_force(
    tmp_path_factory, pieces, times, depth, memory_bytes
):
    text = b"".join(pieces) * times
    workspace = SpillWorkspace(str(tmp_path_factory.getbasetemp()), memory_bytes)
    batches = sort_suffixes(make_paged_array(text, workspace), depth, workspace)
    assert [
        pair for batch in batches for pair in zip(*batch)
    ] == brute_force_suffix_sort(text, depth)


@pytest.mark.parametrize("storage", ["memory", "mounted", "remote"])
def test_sorts_fibonacci_word_requiring_deep_recursion(tmp_path, monkeypatch, storage):
    if storage == "remote":
        non_mmap_fs = SubTreeFileSystem("/", LocalFileSystem())
        monkeypatch.setattr(external, "open_location", lambda path: (non_mmap_fs, path))
    previous_text, text = b"b", b"a"
    while len(text) < 1500:
        previous_text, text = text, text + previous_text
    workspace = SpillWorkspace(
        str(tmp_path), 1 << 24 if storage == "memory" else 12_000
    )
    batches = sort_suffixes(make_paged_array(text, workspace), 2000, workspace)
    assert [
        pair for batch in batches for pair in zip(*batch)
    ] == brute_force_suffix_sort(text, 2000)


def test_large_sort_respects_memory_limit_and_cleans_up_spill_files(tmp_path):
    text = generate_text(1, 20_000).encode() * 2
    workspace = SpillWorkspace(str(tmp_path), 2 << 20)
    seen, previous = np.zeros(len(text), bool), b""
    tracemalloc.start()
    try:
        batches = sort_suffixes(make_paged_array(text, workspace), 20, workspace)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    for positions, lcps in batches:
        seen[positions] = True
        for position, lcp in zip(positions.tolist(), lcps.tolist()):
            suffix = text[position : position + 20]
            assert previous <= suffix and (lcp == 20) == (previous == suffix)
            previous = suffix
    assert (
        seen.all() and peak_bytes < workspace.memory_bytes < workspace.spilled_bytes / 5
    )
    assert not list(tmp_path.iterdir())


def test_priority_queue_is_stable_across_spills_and_accepts_pushes_while_draining(
    tmp_path,
):
    workspace = SpillWorkspace(str(tmp_path), 600)
    queue = ExternalPriorityQueue(np.array([0, 5, 6, 10]), workspace)
    keys = np.random.default_rng(0).integers(0, 9, 200)
    for start in range(0, 200, 10):
        queue.push(np.stack([keys[start : start + 10], np.arange(start, start + 10)]))
    popped = []
    for batch in queue.drain():
        if not popped:
            queue.push(np.array([[9, 5], [200, 201]]))
        popped += zip(*batch.tolist())
    assert (
        popped == sorted([*zip(keys, range(200)), (9, 200), (5, 201)])
        and workspace.spilled_bytes
    )
